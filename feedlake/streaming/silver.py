"""Incremental silver popular from arriving bronze snapshots."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlake.plans.silver import silver_popular
from feedlake.schemas import BRONZE, SILVER_POPULAR
from feedlake.streaming.common import file_stream, read_batches, read_batches_of, run, write_batch


def start_silver_popular(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    path_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Derive silver popular rows from bronze as it arrives, without repeats.

    Rows of any run date may arrive in any batch.  A micro-batch derives its
    distinct silver rows, removes those already stored for the same run
    dates by earlier batches (``EXCEPT``, which compares NULLs as equal,
    against only those dates' partitions), and appends the rest under
    ``created_date``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows = silver_popular(batch)
            dates = [r[0] for r in batch.select(F.to_date("dateid", "yyyyMMdd")).distinct().collect()]
            stored = read_batches_of(spark, out, SILVER_POPULAR, "created_date", dates, batch_id)
            rows = rows.subtract(stored.select(*SILVER_POPULAR.names))
            write_batch(rows, out, batch_id, ["created_date"])
        finally:
            batch.unpersist()

    stream = file_stream(spark, source, BRONZE, path_glob, max_files_per_trigger)
    return run(stream, handle, checkpoint, available_now)


def streamed_silver_popular(spark: SparkSession, out: str) -> DataFrame:
    """The stored silver popular rows, columns in published order."""
    return read_batches(spark, out, SILVER_POPULAR).select(*SILVER_POPULAR.names)
