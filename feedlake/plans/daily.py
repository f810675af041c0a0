"""Landing to gold: the daily refresh, backfills and replays.

Every write replaces whole run-date partitions, so any step can be re-run
and a rerun leaves the same tables.  Run dates are handled in batches whose
completion is recorded under ``_state/``; a restarted backfill skips the
recorded ones.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.functions.columns import landing_key
from feedlake.operators import ranking, rollups
from feedlake.operators.listings import archived_posts, bronze_posts, landing_lines, quarantine_rows, valid_listings
from feedlake.operators.salvage import salvaged_bronze, salvaged_posts
from feedlake.plans.gold import apply_run_dates, gold_table, has_gold, refresh_gold, update_gold
from feedlake.plans.silver import DERIVATIONS
from feedlake.schemas import SILVER_SCHEMAS
from feedlake.sources import lake

SILVER_TABLES = ["popular", "gildings", "awardings"]

COUNTS_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])


def _dateid(d: _dt.date) -> str:
    return d.strftime("%Y%m%d")


def _object_key(d: _dt.date) -> str:
    return f"landing/popular_{_dateid(d)}.json"


def _of_dates(pages: DataFrame, run_dates: list[_dt.date]) -> DataFrame:
    """The fetched pages of some run dates, dealt to all cores: few files hold many pages, and each takes long to parse."""
    return pages.where(F.col("run_date").isin(run_dates)).repartition(4 * pages.sparkSession.sparkContext.defaultParallelism)


def land_listings(pages: DataFrame, root: str, run_dates: Iterable[_dt.date]) -> None:
    """Land the valid listings of the given run dates; quarantine the rest.

    Each run date's landing object is replaced, and emptied when the date
    has no valid body; its quarantine rows are replaced likewise.
    """
    run_dates = list(run_dates)
    pages = _of_dates(pages, run_dates)
    lines = landing_lines(pages).select(landing_key("run_date").alias("object_key"), "line")
    lake.write_landing(lines, root, [_object_key(d) for d in run_dates])
    lake.write_quarantine(quarantine_rows(pages), root, run_dates)


def ingest_bronze(spark: SparkSession, root: str, run_dates: Iterable[_dt.date], fmt: str = "parquet") -> None:
    """Unpack the landed listings of the given run dates into bronze snapshots."""
    run_dates = list(run_dates)
    landed = lake.scan_landing(spark, root, [_object_key(d) for d in run_dates])
    bronze = bronze_posts(landed, body="line", run_date="run_date")
    lake.write_snapshot(bronze, root, [_dateid(d) for d in run_dates], fmt)


def ingest_pages(
    spark: SparkSession, root: str, pages: DataFrame, run_dates: Iterable[_dt.date], fmt: str = "parquet"
) -> None:
    """Unpack fetched pages straight into bronze snapshots of the given run
    dates, quarantining the invalid ones (no landing copy in between)."""
    run_dates = list(run_dates)
    pages = _of_dates(pages, run_dates)
    lake.write_quarantine(quarantine_rows(pages), root, run_dates)
    bronze = bronze_posts(valid_listings(pages))
    lake.write_snapshot(bronze, root, [_dateid(d) for d in run_dates], fmt)


def salvage_pages(spark: SparkSession, root: str, pages: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Write fetched pages into bronze together with the new posts saved from cut-off ones; return all saved posts.

    Snapshots are replaced as a whole, so a second run adds nothing twice.
    """
    run_dates = sorted(r[0] for r in pages.select("run_date").distinct().collect())
    lake.write_quarantine(quarantine_rows(pages), root, run_dates)
    bronze = bronze_posts(valid_listings(pages)).unionByName(salvaged_bronze(pages))
    lake.write_snapshot(bronze, root, [_dateid(d) for d in run_dates], fmt)
    return salvaged_posts(pages)


def archive_posts(spark: SparkSession, root: str, pages: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Store every landed post whole, undeclared fields included, by run date; return the archive of these dates.

    A run date's earlier archive is replaced.  A field adopted later is read
    from ``post``, for instance with ``parse_json`` and ``variant_get``.
    """
    run_dates = sorted(r[0] for r in pages.select("run_date").distinct().collect())
    posts = archived_posts(pages)
    lake.replace_partitions(posts, lake.path(root, "archive"), "run_date", run_dates, fmt)
    stored = lake.read_partitions(spark, lake.path(root, "archive"), posts.schema, "run_date", run_dates, fmt)
    return stored.select(posts.columns)


def derive_silver(spark: SparkSession, root: str, run_dates: Iterable[_dt.date], fmt: str = "parquet") -> None:
    """Derive the three silver tables' rows of the given run dates from bronze,
    replacing those dates' partitions.  Gildings files keep rows ordered by
    gold gilds, highest first, within each date."""
    run_dates = list(run_dates)
    bronze = lake.scan_snapshot(spark, root, [_dateid(d) for d in run_dates], fmt)

    def write(table: str) -> None:
        lake.append_partitioned(DERIVATIONS[table](bronze), root, table, run_dates, fmt=fmt)

    # The three derivations read the same bronze days and write different
    # tables: independent jobs, submitted together.
    with ThreadPoolExecutor(max_workers=len(SILVER_TABLES)) as pool:
        list(pool.map(write, SILVER_TABLES))


def seed_silver(root: str, history: dict[str, DataFrame], fmt: str = "parquet") -> None:
    """Import existing silver history tables into a lake root (partitioned by date)."""
    for table, df in history.items():
        rows = lake.laid_out(df.select(*SILVER_SCHEMAS[table].names), "created_date", lake.stored_order(table))
        rows.write.format(fmt).mode("overwrite").partitionBy("created_date").save(lake.silver_path(root, table))


def seed_bronze(root: str, bronze: DataFrame, fmt: str = "parquet") -> None:
    """Import existing bronze snapshots into a lake root (partitioned by run date)."""
    rows = lake.laid_out(bronze.select(*lake.BRONZE.names), "dateid")
    rows.write.format(fmt).mode("overwrite").partitionBy("dateid").save(lake.bronze_path(root))


def day_counts(spark: SparkSession, root: str, run_dates: Iterable[_dt.date], fmt: str = "parquet") -> DataFrame:
    """Rows per run date of bronze and the three silver tables (0 when none).

    The report is computed now, not lazily, so it stays valid when the
    tables are rewritten afterwards.
    """
    run_dates = list(run_dates)
    dates = spark.createDataFrame([(d,) for d in run_dates], "run_date date")
    parts = [
        lake.scan_snapshot(spark, root, [_dateid(d) for d in run_dates], fmt)
        .groupBy(F.to_date("dateid", "yyyyMMdd").alias("run_date"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("table_name", F.lit("bronze"))
    ]
    for table in SILVER_TABLES:
        parts.append(
            lake.scan_history(spark, root, table, fmt, run_dates)
            .groupBy(F.col("created_date").alias("run_date"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .withColumn("table_name", F.lit(f"silver_{table}"))
        )
    counted = parts[0]
    for p in parts[1:]:
        counted = counted.unionByName(p)
    names = F.explode(F.array(*[F.lit(n) for n in ["bronze"] + [f"silver_{t}" for t in SILVER_TABLES]]))
    grid = dates.select("run_date", names.alias("table_name"))
    result = grid.join(counted, ["run_date", "table_name"], "left").select(
        "run_date", "table_name", F.coalesce("row_count", F.lit(0)).cast(T.LongType()).alias("row_count")
    )
    # A few rows per date; materialised so later rewrites of the tables cannot
    # invalidate the returned report.
    return spark.createDataFrame(result.collect(), result.schema)


def latest_run_date(pages: DataFrame) -> _dt.date:
    d = pages.agg(F.max("run_date")).first()[0]
    if d is None:
        raise ValueError("no fetched listing pages")
    return d


def daily_refresh(
    spark: SparkSession, root: str, pages: DataFrame, run_date: _dt.date | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Take one run date from landing to gold and report the rows written.

    Validates and lands the date's fetches, writes its bronze snapshot,
    replaces its partition in the three silver tables, then brings the six
    gold tables up to date.  Fails before any write when the date has no fetch.
    Running a date twice leaves every table unchanged.
    """
    d = run_date or latest_run_date(pages)
    day = pages.where(F.col("run_date") == F.lit(d))
    if day.limit(1).count() == 0:
        raise ValueError(f"no fetch for run date {d}")
    land_listings(day, root, [d])
    ingest_bronze(spark, root, [d], fmt)
    derive_silver(spark, root, [d], fmt)
    # Only the first run reads the whole silver history.
    gold = update_gold(spark, root, [d], fmt) if has_gold(spark, root) else refresh_gold(spark, root, fmt=fmt)
    gold = gold.select(F.col("gold_table").alias("table_name"), "row_count")
    written = day_counts(spark, root, [d], fmt).select("table_name", "row_count")
    return written.unionByName(gold)


#: A finished run date, how many fetches it had, and the largest fetch id.
PROGRESS = "run_date date, fetches long, last_fetch long"


def _done_path(root: str) -> str:
    return lake.path(root, "_state", "backfill_done")


def _finished(spark: SparkSession, root: str) -> set[tuple]:
    """Run dates a backfill has finished, each with the fetches it had and the last one's id."""
    if not lake.exists(spark, _done_path(root)):
        return set()
    return {tuple(r) for r in spark.read.schema(PROGRESS).parquet(_done_path(root)).collect()}


def completed_run_dates(spark: SparkSession, root: str) -> set[_dt.date]:
    """Run dates a backfill has finished at least once."""
    return {r[0] for r in _finished(spark, root)}


def backfill_landing(
    spark: SparkSession, root: str, pages: DataFrame, days_per_batch: int = 7, fmt: str = "parquet"
) -> DataFrame:
    """Catch up every fetched run date in date order, restartably.

    Dates go in batches of ``days_per_batch``: land, bronze and silver for
    the whole batch in one job each (partitions replaced, so a batch
    interrupted half-way is simply redone), then the batch's dates are
    recorded as finished, with what had been fetched for them: a page fetched
    later makes its date pending again.  Gold is refreshed once after the last batch.
    Returns the final rows per run date of bronze and the silver tables.
    """
    fetched = {
        d: (n, last)
        for d, n, last in pages.groupBy("run_date").agg(F.count(F.lit(1)), F.max("fetch_id")).collect()
    }
    all_dates = sorted(fetched)
    done = _finished(spark, root)
    pending = [d for d in all_dates if (d, *fetched[d]) not in done]
    for i in range(0, len(pending), days_per_batch):
        batch = pending[i : i + days_per_batch]
        land_listings(pages, root, batch)
        ingest_bronze(spark, root, batch, fmt)
        derive_silver(spark, root, batch, fmt)
        spark.createDataFrame([(d, *fetched[d]) for d in batch], PROGRESS).write.mode("append").parquet(_done_path(root))
    refresh_gold(spark, root, fmt=fmt)
    return day_counts(spark, root, all_dates, fmt)


def replay_run_date(spark: SparkSession, root: str, dateid: str, times: int = 2, fmt: str = "parquet") -> DataFrame:
    """Re-derive one bronze run date into silver ``times`` times in a row.

    Each run replaces the date's partition of all three silver tables, so the
    result equals a single run.  Returns the silver popular rows of the date.
    """
    d = _dt.datetime.strptime(dateid, "%Y%m%d").date()
    for _ in range(times):
        derive_silver(spark, root, [d], fmt)
    return lake.scan_history(spark, root, "popular", fmt, dates=[d])


def incremental_gold(spark: SparkSession, root: str, dateids: Iterable[str], fmt: str = "parquet") -> DataFrame:
    """Derive bronze run dates into silver one by one, with gold following each.

    Returns, per run date and gold table, how many rows the date added,
    changed and removed, and the table's size afterwards.
    """
    dates = [_dt.datetime.strptime(d, "%Y%m%d").date() for d in dateids]
    return apply_run_dates(spark, root, dates, lambda d: derive_silver(spark, root, [d], fmt), fmt)


def catch_up(
    spark: SparkSession, root: str, pages: DataFrame, snapshots: DataFrame, fmt: str = "parquet"
) -> DataFrame:
    """Bring the lake up to date from waiting bronze snapshots and landing pages; return both top-five reports.

    Fetched pages give a run date's bronze rows, also where a snapshot holds the
    same date.  Every processed date replaces its silver rows, even if it has
    none, and gold follows once at the end.
    """
    fetched = sorted(r[0] for r in pages.select("run_date").distinct().collect())
    captured = sorted(r[0] for r in snapshots.select("dateid").distinct().collect())
    waiting = [d for d in captured if d not in {_dateid(f) for f in fetched}]
    lake.write_snapshot(snapshots.where(F.col("dateid").isin(waiting)), root, waiting, fmt)
    ingest_pages(spark, root, pages, fetched, fmt)
    derive_silver(spark, root, sorted([*fetched, *(_dt.datetime.strptime(d, "%Y%m%d").date() for d in waiting)]), fmt)
    refresh_gold(spark, root, fmt=fmt)
    gilds = ranking.top_subreddits_by_gilds(rollups.subreddit_gild_totals(gold_table(spark, root, "gildings_top_subreddits", fmt)))
    month_scores = rollups.author_month_score(gold_table(spark, root, "awardings_top_authors", fmt))
    scores = ranking.top_authors_by_score(rollups.author_score_totals(month_scores))
    rows = [("subreddits_by_gilds", i, r.subreddit, r.total_gilds) for i, r in enumerate(gilds.collect(), 1)]
    rows += [("authors_by_score", i, r.author, r.score) for i, r in enumerate(scores.collect(), 1)]
    return spark.createDataFrame(rows, "report string, rank int, name string, value long")


def latest_dateid(bronze: DataFrame) -> str:
    return bronze.agg(F.max("dateid")).first()[0]


__all__ = [
    "backfill_landing",
    "catch_up",
    "daily_refresh",
    "derive_silver",
    "incremental_gold",
    "ingest_bronze",
    "land_listings",
    "replay_run_date",
    "seed_bronze",
    "seed_silver",
]

