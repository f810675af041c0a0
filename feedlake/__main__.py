"""Command line for the lake jobs, meant for ``spark-submit``.

    spark-submit --py-files feedlake.zip feedlake/__main__.py daily-refresh --tables T --lake L [--date D]
    spark-submit --py-files feedlake.zip feedlake/__main__.py backfill --tables T --lake L
    spark-submit --py-files feedlake.zip feedlake/__main__.py refresh-gold --lake L
    python -m feedlake query NAME --tables T --out PATH      (local session)

``--tables`` is the folder of the five Parquet tables; ``--lake`` the lake
root.  The session comes from the submitting environment (master, memory,
``spark.checkpoint.dir``); nothing here sets them.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from feedlake import queries
from feedlake.plans import daily, gold
from feedlake.sources.tables import read_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="feedlake")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("daily-refresh", help="land, ingest and derive one run date, then refresh gold")
    p.add_argument("--tables", required=True)
    p.add_argument("--lake", required=True)
    p.add_argument("--date", type=dt.date.fromisoformat)
    p = sub.add_parser("backfill", help="catch up every fetched run date, restartably")
    p.add_argument("--tables", required=True)
    p.add_argument("--lake", required=True)
    p.add_argument("--days-per-batch", type=int, default=7)
    p = sub.add_parser("refresh-gold", help="rebuild the six gold tables from the lake's silver tables")
    p.add_argument("--lake", required=True)
    p = sub.add_parser("query", help="run one named query and store its result as Parquet")
    p.add_argument("name")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"feedlake-{args.command}").getOrCreate()
    if args.command == "daily-refresh":
        pages = read_table(spark, args.tables, "listing_pages")
        daily.daily_refresh(spark, args.lake, pages, args.date).show(truncate=False)
    elif args.command == "backfill":
        pages = read_table(spark, args.tables, "listing_pages")
        daily.backfill_landing(spark, args.lake, pages, args.days_per_batch).show(truncate=False)
    elif args.command == "refresh-gold":
        gold.refresh_gold(spark, args.lake).show(truncate=False)
    else:
        getattr(queries, args.name)(spark, args.tables).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
