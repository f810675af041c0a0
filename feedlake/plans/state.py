"""A stored current-state table of posts, merged one silver day at a time.

The state is partitioned by the run date on which each post was last seen.
Posts stay popular for a few days, so a new day moves rows out of a few recent
partitions only.  Each merge writes those partitions anew under its own version,
and a progress record says which version holds each of them.  A merge counts once
it is recorded: a job that stops before leaves the former state readable, and a
restart skips dates already merged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators.history import latest_rows
from feedlake.schemas import SILVER_POPULAR
from feedlake.sources import lake
from feedlake.sources.workspace import staging

#: One row per merge and run date it wrote; ``filled`` is false where no post was last seen then any more.
_LOG_SCHEMA = "dateid string, version int, seen date, filled boolean"


def _versions_path(root: str) -> str:
    return lake.path(root, "post_state")


def _log_path(root: str) -> str:
    return lake.path(root, "_state", "post_state_merges")


def _merge_log(spark: SparkSession, root: str) -> list[tuple[str, int, dt.date | None, bool]]:
    if not lake.exists(spark, _log_path(root)):
        return []
    return [tuple(r) for r in spark.read.schema(_LOG_SCHEMA).parquet(_log_path(root)).collect()]


def _write_version(spark: SparkSession, root: str, df: DataFrame, version: int, dateid: str, days: set[dt.date]) -> None:
    """Store ``df`` as the whole content of ``days`` and of every other run date it holds."""
    location = lake.path(_versions_path(root), f"v={version}")
    rows = lake.laid_out(df.select(*SILVER_POPULAR.names), "created_date")
    rows.write.mode("overwrite").partitionBy("created_date").parquet(location)
    filled = {dt.date.fromisoformat(d) for d in lake.partition_files(spark, location, "created_date")}
    entries = [(dateid, version, d, d in filled) for d in sorted(days | filled)] or [(dateid, version, None, False)]
    spark.createDataFrame(entries, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(_log_path(root))


def current_state(spark: SparkSession, root: str) -> DataFrame:
    """The post-state table; a filter on ``created_date`` reads only those run dates."""
    log = _merge_log(spark, root)
    if not log:
        raise ValueError("post state has not been initialised")
    newest = {seen: (version, filled) for _, version, seen, filled in sorted(log, key=lambda entry: entry[1])}
    folders = [
        lake.path(_versions_path(root), f"v={version}", f"created_date={seen}")
        for seen, (version, filled) in newest.items()
        if filled
    ]
    if not folders:
        return spark.createDataFrame([], SILVER_POPULAR)
    rows = spark.read.schema(SILVER_POPULAR).option("basePath", _versions_path(root)).parquet(*folders)
    return rows.select(*SILVER_POPULAR.names)


def init_post_state(spark: SparkSession, root: str, history: DataFrame) -> None:
    """Start the state from the latest observation of every post in ``history``."""
    if _merge_log(spark, root):
        return
    _write_version(spark, root, latest_rows(history), 0, "", set())


def merge_post_day(spark: SparkSession, root: str, batch: DataFrame, dateid: str) -> bool:
    """Merge one day of silver popular rows into the state; False if already merged.

    Of the whole state only post ids are read, to find the run dates on which the
    batch's posts were last seen; just those dates and the batch's own are rewritten.
    """
    log = _merge_log(spark, root)
    if any(entry[0] == dateid for entry in log):
        return False
    state = current_state(spark, root)
    seen = state.select("post_id", "created_date").join(batch.select("post_id"), "post_id", "left_semi")
    touched = seen.select("created_date").union(batch.select("created_date")).distinct()
    days = {r[0] for r in touched.collect()}
    merged = latest_rows(state.where(F.col("created_date").isin(days)).unionByName(batch))
    _write_version(spark, root, merged, max(entry[1] for entry in log) + 1, dateid, days)
    return True


def upsert_post_state(spark: SparkSession, root: str, history: DataFrame, source: DataFrame) -> DataFrame:
    """Initialise from ``history`` if needed, then merge ``source`` day by day.

    ``source`` holds silver popular rows; its run dates are merged in
    ascending order.  Returns the final state.
    """
    init_post_state(spark, root, history)
    with staging(spark) as stage:
        source = stage(source, "created_date").select(*SILVER_POPULAR.names)
        for day in sorted(r[0] for r in source.select("created_date").distinct().collect()):
            merge_post_day(spark, root, source.where(F.col("created_date") == F.lit(day)), f"{day:%Y%m%d}")
    return current_state(spark, root)
