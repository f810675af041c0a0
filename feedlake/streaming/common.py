"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedlake.sources.lake import exists

BATCH_ID = "batch_id"


def file_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    path_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A Parquet file stream over a folder, optionally one table's files only."""
    reader = spark.readStream.schema(schema)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def write_batch(df: DataFrame, location: str, batch_id: int, partition_cols: list[str] | None = None) -> None:
    """Write one micro-batch's rows, replacing only what this batch wrote before."""
    cols = [*(partition_cols or []), BATCH_ID]
    (
        df.withColumn(BATCH_ID, F.lit(batch_id).cast(T.LongType()))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(location)
    )


def read_batches(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """All stored micro-batch rows of a streaming output (with ``batch_id``)."""
    full = T.StructType(schema.fields + [T.StructField(BATCH_ID, T.LongType())])
    if not exists(spark, location):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(location)


def read_batches_of(
    spark: SparkSession, location: str, schema: T.StructType, part_col: str, values: list, before_batch: int
) -> DataFrame:
    """Stored rows of earlier micro-batches in the given partitions only.

    Lists just those partitions' folders, so the cost of looking back stays
    proportional to the run dates a batch touches, not to the whole history
    of batches.
    """
    full = T.StructType(schema.fields + [T.StructField(BATCH_ID, T.LongType())])
    paths = [f"{location}/{part_col}={v}" for v in values]
    paths = [p for p in paths if exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).option("basePath", location).parquet(*paths)
    return df.where(F.col(BATCH_ID) < before_batch)


def run(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query; with ``available_now`` it processes what
    has arrived and stops."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
