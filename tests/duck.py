"""Run reference SQL in DuckDB over a folder of lake tables."""

from __future__ import annotations

import duckdb

from feedlake.sources.tables import LAKE_TABLES


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in LAKE_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).fetchall()
