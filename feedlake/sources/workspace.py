"""Where jobs put tables they create for a caller who gave no location.

The shared folder is the session's ``spark.checkpoint.dir``, which a cluster
points at durable shared storage.  When it is unset, a local session gets a
fresh temporary folder; a cluster session refuses, since a machine-local
folder would be invisible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local one when unset locally."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running lake jobs")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feedlake-checkpoint-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_root(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint folder for one job's tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/feedlake/{name}-{uuid.uuid4().hex}"


def _write_and_read(df: DataFrame, location: str, *partition: str) -> DataFrame:
    df.write.partitionBy(*partition).parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a table in the checkpoint folder and read it back.

    Used for intermediate results that later passes read several times, and
    for the state of iterative jobs: the result lives in shared storage
    rather than executor memory, survives the loss of an executor, and the
    re-read table starts a fresh plan.  (A plain ``checkpoint()`` would carry
    the original plan's constraints forward, which grow with every round of
    an iterative job.)
    """
    return _write_and_read(df, scratch_root(df.sparkSession, "stage"))


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Give a ``materialize`` whose tables are deleted when the block ends.

    It also takes the names of columns to partition the table by.

    What the block returns to its caller must not read those tables any more:
    pass it through the plain ``materialize`` first.
    """
    root = scratch_root(spark, "staging")
    try:
        yield lambda df, *partition: _write_and_read(df, f"{root}/{uuid.uuid4().hex}", *partition)
    finally:
        location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
        location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(location, True)
