"""Streaming jobs over arriving listing pages."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedlake.operators.listings import ingest_bronze_rows, listing_elements, quarantine_rows, valid_listings, with_fields
from feedlake.schemas import BRONZE, LISTING_PAGES
from feedlake.sources import lake
from feedlake.streaming.common import BATCH_ID, file_stream, read_batches, read_batches_of, run, write_batch

QUARANTINE = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("reason", T.StringType()),
        T.StructField("body_length", T.IntegerType()),
    ]
)


def start_landing_to_bronze(
    spark: SparkSession,
    source: str,
    root: str,
    checkpoint: str,
    path_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Ingest arriving landing pages into bronze (by run date) and quarantine.

    Each micro-batch is parsed once (persisted), its valid bodies unpacked
    into ``bronze/dateid=<d>/batch_id=<n>`` and its invalid ones written to
    the quarantine.  Late pages still go to their own run date.
    """
    bronze_loc, quarantine_loc = lake.bronze_path(root), lake.quarantine_path(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(ingest_bronze_rows(batch), bronze_loc, batch_id, ["dateid"])
            write_batch(quarantine_rows(batch), quarantine_loc, batch_id)
        finally:
            batch.unpersist()

    stream = file_stream(spark, source, LISTING_PAGES, path_glob, max_files_per_trigger)
    return run(stream, handle, checkpoint, available_now)


def streamed_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows written by the streaming ingest, columns in bronze order."""
    return read_batches(spark, lake.bronze_path(root), BRONZE).select(*BRONZE.names)


def streamed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, lake.quarantine_path(root), QUARANTINE).drop(BATCH_ID)


# Fields of a post element kept by the first-arrival de-duplication.
_FIRST_FIELDS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("num_comments", T.LongType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("author", T.StringType()),
    ]
)

UNIQUE_OBSERVATIONS = T.StructType(
    [
        T.StructField("post_id", T.StringType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("score", T.LongType()),
        T.StructField("num_comments", T.LongType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("run_date", T.DateType()),
    ]
)


def _candidates(pages: DataFrame) -> DataFrame:
    """Post elements of valid pages with their fetch and position in the body."""
    elements = listing_elements(valid_listings(pages), "fetch_id", "run_date")
    posts = with_fields(elements, "c", _FIRST_FIELDS)
    return posts.where(F.col("c.id").isNotNull()).select(
        F.col("c.id").alias("post_id"), "fetch_id", F.col("position").cast(T.IntegerType()).alias("position"),
        "c.score", "c.num_comments", "c.subreddit", "c.author", "run_date",
    )


def _first_per_key(rows: DataFrame) -> DataFrame:
    """The row with the smallest (fetch_id, position) per (run_date, post_id)."""
    best = F.min(F.struct("fetch_id", "position", "score", "num_comments", "subreddit", "author")).alias("_b")
    return rows.groupBy("run_date", "post_id").agg(best).select(
        "post_id", "_b.fetch_id", "_b.position", "_b.score", "_b.num_comments", "_b.subreddit", "_b.author", "run_date"
    )


def start_unique_post_observations(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    path_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the first arrival of every (run date, post) as pages stream in.

    The stored output is the de-duplication state: a micro-batch keeps its
    own first arrivals unless an earlier batch stored the key with a smaller
    fetch id (a join against only the partitions of the batch's run dates).
    Files may arrive in any order: reading the output picks the smallest.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            firsts = _first_per_key(_candidates(batch))
            dates = [r[0] for r in batch.select("run_date").distinct().collect()]
            seen = read_batches_of(spark, out, UNIQUE_OBSERVATIONS, "run_date", dates, batch_id)
            stored = seen.groupBy("run_date", "post_id").agg(F.min("fetch_id").alias("_stored"))
            firsts = (
                firsts.join(stored, ["run_date", "post_id"], "left")
                .where(F.col("_stored").isNull() | (F.col("fetch_id") < F.col("_stored")))
                .select(firsts.columns)
            )
            write_batch(firsts, out, batch_id, ["run_date"])
        finally:
            batch.unpersist()

    stream = file_stream(spark, source, LISTING_PAGES, path_glob, max_files_per_trigger)
    return run(stream, handle, checkpoint, available_now)


def streamed_unique_observations(spark: SparkSession, out: str) -> DataFrame:
    """One row per (run date, post): the first arrival."""
    stored = read_batches(spark, out, UNIQUE_OBSERVATIONS).drop(BATCH_ID)
    return _first_per_key(stored).select("run_date", "post_id", "fetch_id", "score", "num_comments", "subreddit", "author")


_ACTIVITY_FIELDS = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("subreddit", T.StringType()), T.StructField("score", T.LongType())]
)

POST_DAY_PEAKS = T.StructType(
    [
        T.StructField("subreddit", T.StringType()),
        T.StructField("post_id", T.StringType()),
        T.StructField("peak", T.LongType()),
        T.StructField("run_date", T.DateType()),
    ]
)
LATE_PAGES = T.StructType([T.StructField("fetch_id", T.LongType()), T.StructField("run_date", T.DateType())])


def is_late(days: int = 2):
    """A page is late when fetched at or after 00:00 UTC ``days`` after its run date."""
    return F.unix_micros("fetched_at") >= (F.unix_date("run_date").cast(T.LongType()) + days) * F.lit(86_400_000_000)


def start_daily_subreddit_activity(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    path_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    late_after_days: int = 2,
    available_now: bool = True,
) -> StreamingQuery:
    """Per-day community activity from arriving pages; late pages set aside.

    Each micro-batch folds its on-time posts to one peak score per (run
    date, community, post) before writing, so the stored partial state is
    at most one row per post and day per batch; late pages' fetch ids go to
    ``late/``.
    """
    peaks_loc, late_loc = f"{out}/peaks", f"{out}/late"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = valid_listings(batch).withColumn("_late", is_late(late_after_days)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(batch.where(F.col("_late")).select("fetch_id", "run_date"), late_loc, batch_id)
            posts = with_fields(listing_elements(batch.where(~F.col("_late")), "run_date"), "data", _ACTIVITY_FIELDS)
            peaks = (
                posts.where(F.col("data.subreddit").isNotNull())
                .groupBy("run_date", F.col("data.subreddit").alias("subreddit"), F.col("data.id").alias("post_id"))
                .agg(F.max("data.score").alias("peak"))
            )
            write_batch(peaks.select("subreddit", "post_id", "peak", "run_date"), peaks_loc, batch_id, ["run_date"])
        finally:
            batch.unpersist()

    stream = file_stream(spark, source, LISTING_PAGES, path_glob, max_files_per_trigger)
    return run(stream, handle, checkpoint, available_now)


def daily_subreddit_activity(spark: SparkSession, out: str) -> DataFrame:
    """Final per (run date, community) activity from the stored partial peaks."""
    peaks = read_batches(spark, f"{out}/peaks", POST_DAY_PEAKS)
    per_post = peaks.groupBy("run_date", "subreddit", "post_id").agg(F.max("peak").alias("peak"))
    return per_post.groupBy("run_date", "subreddit").agg(
        F.countDistinct("post_id").cast(T.LongType()).alias("distinct_posts"),
        F.sum("peak").cast(T.LongType()).alias("total_score"),
    )


def late_pages(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/late", LATE_PAGES).drop(BATCH_ID)
