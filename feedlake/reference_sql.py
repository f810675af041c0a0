"""Reference SQL of the queries whose result SQL can state exactly.

Each query with such a statement has a ``<name>.sql`` file in the ``sql``
folder beside the module that implements it.  The statements read the lake
tables as views named after them (``post_history`` and so on) and are written
for DuckDB, so an engine independent of Spark can check every result.
"""

from __future__ import annotations

from pathlib import Path

_FOLDERS = [Path(__file__).parent / sub / "sql" for sub in ("operators", "plans", "streaming")]


def reference_sql(name: str) -> str | None:
    """The reference SQL of query ``name``, or None when it has none."""
    for folder in _FOLDERS:
        f = folder / f"{name}.sql"
        if f.exists():
            return f.read_text()
    return None


def reference_sql_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted({f.stem for folder in _FOLDERS if folder.exists() for f in folder.glob("*.sql")})
