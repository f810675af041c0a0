"""Reading the lake's input tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The five tables of a popular-posts lake, one Parquet table each.
LAKE_TABLES = ["listing_pages", "post_snapshots", "post_history", "gild_history", "award_history"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_source(spark: SparkSession, folder: str, name: str) -> dict[str, str | None]:
    """Where to stream a table from: its own folder of part files, or its one file in ``folder``.

    A stream cannot start at a single file, so that one is picked by name.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}.parquet")
    status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
    if status.isDirectory():
        return {"source": path.toString(), "path_glob": None}
    return {"source": folder, "path_glob": f"{name}.parquet"}
