"""The six monthly gold rollups: recomputed whole, or brought up to date by run date.

``refresh_gold`` aggregates the full silver history.  ``update_gold`` follows
changed run dates without reading it again.  It keeps two layers of partial
rollups beside the gold tables::

    gold_parts/days/<name>/created_date=<date>/   the rollup of one silver day
    gold_parts/months/<name>/period=<yyyy-MM>/    the rollup of one month

A run date belongs to one month.  Its change makes one silver day be rolled up,
that month's days be merged, and gold be written from the months.  A day's part
counts as current while it is newer than the silver files it was made from, so
replays, repairs and imports need no bookkeeping.
"""

from __future__ import annotations

import datetime as _dt
from calendar import monthrange
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.operators import rollups
from feedlake.sources import lake

# Gold table name -> (silver table it reads, rollup that builds it).
GOLD_ROLLUPS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "popular_top_authors": ("popular", rollups.engagement_by_author),
    "popular_top_subreddits": ("popular", rollups.engagement_by_subreddit),
    "gildings_top_authors": ("gildings", rollups.gilds_by_author),
    "gildings_top_subreddits": ("gildings", rollups.gilds_by_subreddit),
    "awardings_top_authors": ("awardings", rollups.awards_by_author),
    "awardings_top_subreddits": ("awardings", rollups.awards_by_subreddit),
}

CHANGES = "gold_table string, inserted_rows long, updated_rows long, deleted_rows long, row_count long"


def _for_each_table(work: Callable[[str], tuple]) -> list[tuple]:
    """Run one job per gold table; submitted together, their scans and shuffles overlap."""
    with ThreadPoolExecutor(max_workers=len(GOLD_ROLLUPS)) as pool:
        return list(pool.map(work, GOLD_ROLLUPS))


def refresh_gold(
    spark: SparkSession,
    root: str,
    silver: dict[str, DataFrame] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Overwrite the six gold tables from the silver history; return row counts.

    ``silver`` maps ``popular``/``gildings``/``awardings`` to DataFrames; by
    default the lake's own silver tables are read whole.  Each rollup scans
    only the columns it needs, so reading a table twice costs two pruned
    columnar scans rather than a cached copy of the whole history.  Row
    counts come from the written files' footers.
    """
    silver = silver or {t: lake.scan_history(spark, root, t, fmt) for t in ("popular", "gildings", "awardings")}

    def write(name: str) -> tuple[str, int]:
        table, build = GOLD_ROLLUPS[name]
        lake.overwrite_rollup(build(silver[table]), root, name, fmt)
        stored = lake.scan_rollup(spark, root, name, fmt)
        if lake.exists(spark, _months_path(root, name)):
            _write_months(stored, root, name, fmt)
        return name, stored.count()

    schema = T.StructType([T.StructField("gold_table", T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(_for_each_table(write), schema)


def _days_path(root: str, name: str) -> str:
    return lake.path(root, "gold_parts", "days", name)


def _months_path(root: str, name: str) -> str:
    return lake.path(root, "gold_parts", "months", name)


def _period(d: _dt.date) -> str:
    return d.strftime("%Y-%m")


def _days_of(periods: Iterable[str]) -> list[_dt.date]:
    """Every calendar day of the given months."""
    firsts = [_dt.date.fromisoformat(f"{p}-01") for p in periods]
    return [first.replace(day=n) for first in firsts for n in range(1, monthrange(first.year, first.month)[1] + 1)]


def _write_months(gold: DataFrame, root: str, name: str, fmt: str) -> None:
    """Store a whole gold table by month."""
    rows = gold.withColumn("period", F.format_string("%04d-%02d", "year", "month"))
    lake.laid_out(rows, "period").write.format(fmt).mode("overwrite").partitionBy("period").save(_months_path(root, name))


def _stored_days(spark: SparkSession, root: str, name: str, periods: Iterable[str]) -> dict[_dt.date, bool]:
    """The silver days of the given months, and whether each has a part newer than its silver files."""
    days = _days_of(periods)
    silver = lake.silver_files(spark, root, GOLD_ROLLUPS[name][0], days)
    parts = lake.partition_files(spark, _days_path(root, name), "created_date", {str(d) for d in days})
    return {
        d: max(f.modified for f in files) < min((f.modified for f in parts.get(str(d), [])), default=0)
        for d, files in silver.items()
    }


def _roll_up_days(spark: SparkSession, root: str, name: str, days: list[_dt.date], fmt: str) -> None:
    """Store the rollups of single silver days, reading those days only."""
    table, build = GOLD_ROLLUPS[name]
    by_day = [build(lake.scan_history(spark, root, table, fmt, [d])).withColumn("created_date", F.lit(d)) for d in days]
    if by_day:
        lake.replace_partitions(reduce(DataFrame.union, by_day), _days_path(root, name), "created_date", days, fmt)


def has_gold(spark: SparkSession, root: str) -> bool:
    """Whether the lake holds all gold tables."""
    return all(lake.exists(spark, lake.gold_path(root, name)) for name in GOLD_ROLLUPS)


def prepare_gold(spark: SparkSession, root: str, run_dates: Iterable[_dt.date], fmt: str = "parquet") -> None:
    """Store what later updates of the given run dates need: gold by month, and the parts of those months' days."""
    periods = {_period(d) for d in run_dates}

    def prepare(name: str) -> tuple:
        if not lake.exists(spark, _months_path(root, name)):
            _write_months(lake.scan_rollup(spark, root, name, fmt), root, name, fmt)
        _roll_up_days(spark, root, name, [d for d, current in _stored_days(spark, root, name, periods).items() if not current], fmt)
        return ()

    if not has_gold(spark, root):
        refresh_gold(spark, root, fmt=fmt)
    _for_each_table(prepare)


def _changes(before: DataFrame, after: DataFrame) -> tuple[int, int, int]:
    """How many gold rows are new, changed and gone, matched by key with NULL as a key value."""
    values = [c for c in after.columns if c.startswith("total_") or c == "score"]
    keys = [c for c in after.columns if c not in values]
    value = F.struct(*values)
    none = F.lit(None).cast(after.select(value.alias("v")).schema["v"].dataType)
    both = before.select(*keys, value.alias("old"), none.alias("new")).union(
        after.select(*keys, none.alias("old"), value.alias("new"))
    ).groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    return tuple(both.agg(
        F.count(F.when(F.col("old").isNull(), 1)),
        F.count(F.when(F.col("old").isNotNull() & F.col("new").isNotNull() & ~F.col("old").eqNullSafe(F.col("new")), 1)),
        F.count(F.when(F.col("new").isNull(), 1)),
    ).first())


def update_gold(spark: SparkSession, root: str, run_dates: Iterable[_dt.date], fmt: str = "parquet") -> DataFrame:
    """Bring gold up to date after the silver rows of ``run_dates`` changed; return what changed in each table.

    Reads those silver days, the partial rollups of their months, and the
    stored months.  The result is the one ``refresh_gold`` would give; updating
    again without a change reports none.
    """
    run_dates = list(run_dates)
    prepare_gold(spark, root, run_dates, fmt)
    periods = sorted({_period(d) for d in run_dates})

    def update(name: str) -> tuple:
        columns = lake.scan_rollup(spark, root, name, fmt).schema
        by_day = T.StructType([*columns, T.StructField("created_date", T.DateType())])
        days = _stored_days(spark, root, name, periods)
        stored = lake.read_partitions(spark, _days_path(root, name), by_day, "created_date", days, fmt)
        months = T.StructType([*columns, T.StructField("period", T.StringType())])
        after = rollups.merged_rollup(stored.select(*columns.names))
        before = lake.read_partitions(spark, _months_path(root, name), months, "period", periods, fmt).select(*columns.names)
        changes = _changes(before, after)
        if any(changes):
            rows = after.withColumn("period", F.format_string("%04d-%02d", "year", "month"))
            lake.replace_partitions(rows, _months_path(root, name), "period", periods, fmt)
            whole = lake.read_partitions(spark, _months_path(root, name), months, "period", None, fmt)
            lake.overwrite_rollup(whole.select(*columns.names), root, name, fmt)
        return name, *changes, lake.scan_rollup(spark, root, name, fmt).count()

    return spark.createDataFrame(_for_each_table(update), CHANGES)


def apply_run_dates(
    spark: SparkSession, root: str, run_dates: Iterable[_dt.date], derive: Callable[[_dt.date], None], fmt: str = "parquet"
) -> DataFrame:
    """Replace one silver day after the other and keep gold in step; return each date's changes in each gold table.

    ``derive`` replaces the silver rows of a run date.
    """
    run_dates = sorted(run_dates)
    prepare_gold(spark, root, run_dates, fmt)
    report = []
    for d in run_dates:
        derive(d)
        report += [(d, *row) for row in update_gold(spark, root, [d], fmt).collect()]
    return spark.createDataFrame(report, f"run_date date, {CHANGES}")


def gold_counts(spark: SparkSession, root: str, fmt: str = "parquet") -> list[tuple[str, int]]:
    """Row counts of the stored gold tables."""
    return [(name, lake.scan_rollup(spark, root, name, fmt).count()) for name in GOLD_ROLLUPS]


def gold_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One stored gold table."""
    return lake.scan_rollup(spark, root, name, fmt)
