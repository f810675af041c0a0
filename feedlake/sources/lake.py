"""Paths and partition-aware writes of one lake root.

Layout under ``root``::

    landing/object_key=<key>/        one JSON listing per line (text)
    quarantine/run_date=<date>/      fetches whose body is not a listing
    bronze/dateid=<yyyyMMdd>/        one post element per row
    silver/{popular,gildings,awardings}/created_date=<date>/
    gold/{popular,gildings,awardings}/top_{authors,subreddits}/
    gold_parts/                      partial rollups by day and month
    _rewrite/, _state/               copies of unfinished rewrites, progress records

Writes replace whole partitions, so re-running a day never duplicates it.
A single partition is replaced by a static ``INSERT OVERWRITE ... PARTITION``.
Several are replaced by Spark's dynamic partition overwrite in one job;
requested partitions that received no rows (their files are unchanged) are
then cleared with a static overwrite of no rows, so a day whose new batch is
empty loses its old rows as well.  The batch is computed once, by the write.

Every partitioned write shuffles rows by partition first (``laid_out``), so the
files of a run date follow its size, not the number of tasks, and a large date
is still written by many.  ``fmt`` is one of Spark's own columnar file formats.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Iterable
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.schemas import BRONZE, SILVER_SCHEMAS

GOLD_TABLES = {
    "popular_top_authors": "gold/popular/top_authors",
    "popular_top_subreddits": "gold/popular/top_subreddits",
    "gildings_top_authors": "gold/gildings/top_authors",
    "gildings_top_subreddits": "gold/gildings/top_subreddits",
    "awardings_top_authors": "gold/awardings/top_authors",
    "awardings_top_subreddits": "gold/awardings/top_subreddits",
}

LANDING_SCHEMA = T.StructType([T.StructField("value", T.StringType()), T.StructField("object_key", T.StringType())])


class FileInfo(NamedTuple):
    name: str
    size: int
    modified: int


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("body_length", T.IntegerType()),
        T.StructField("run_date", T.DateType()),
    ]
)


def path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def landing_path(root: str) -> str:
    return path(root, "landing")


def quarantine_path(root: str) -> str:
    return path(root, "quarantine")


def bronze_path(root: str) -> str:
    return path(root, "bronze")


def silver_path(root: str, table: str) -> str:
    return path(root, "silver", table)


def gold_path(root: str, name: str) -> str:
    return path(root, GOLD_TABLES[name])


def _sql_literal(value: object) -> str:
    if isinstance(value, _dt.date):
        return f"DATE'{value.isoformat()}'"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def exists(spark: SparkSession, location: str) -> bool:
    """Whether a file or folder exists at ``location`` (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(location)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def laid_out(df: DataFrame, part_col: str, order: list[Column] | None = None) -> DataFrame:
    """Shuffle rows for a write partitioned by ``part_col``.

    Without an order, adaptive execution joins small partitions and splits
    large ones to its target size.  With one, tasks take consecutive ranges of
    the order, so that it holds within each file and across a partition's
    files by name; rows that tie in it spread over tasks by their hash.
    """
    if not order:
        return df.hint("rebalance", part_col)
    rest = F.xxhash64(*[c for c in df.columns if c != part_col])
    return df.repartitionByRange(part_col, *order, rest).sortWithinPartitions(part_col, *order)


def replace_partitions(
    df: DataFrame,
    location: str,
    part_col: str,
    values: Iterable[object],
    fmt: str = "parquet",
    order: list[Column] | None = None,
    layout: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Make the ``part_col = v`` partitions of a table hold exactly ``df``'s rows.

    ``values`` lists every partition the batch stands for, including those for
    which ``df`` has no row.  Other partitions are untouched.  ``layout``
    replaces the usual shuffle before the write.
    """
    spark = df.sparkSession
    values = list(values)
    if not values:
        return
    layout = layout or (lambda rows: laid_out(rows, part_col, order))
    ordered = df.select(*[c for c in df.columns if c != part_col], part_col)
    if len(values) == 1:
        # One partition: a static INSERT OVERWRITE replaces it in one job,
        # whether or not the batch has rows.
        part_type = df.schema[part_col].dataType
        rows = layout(ordered.where(F.col(part_col) == F.lit(values[0]).cast(part_type)))
        _insert_partitions(spark, rows, location, part_col, values, fmt)
        return
    wanted = {str(v): v for v in values}
    before = partition_files(spark, location, part_col, wanted)
    (
        layout(ordered).write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(part_col)
        .save(location)
    )
    # Every write names its files uniquely, so a requested partition whose
    # files are unchanged received no rows from this batch: clear it.
    after = partition_files(spark, location, part_col, wanted)
    empty = [wanted[k] for k, files in before.items() if files and after.get(k) == files]
    if empty:
        _insert_partitions(spark, ordered.where("false"), location, part_col, empty, fmt)


def partition_files(
    spark: SparkSession, location: str, part_col: str, wanted: Iterable[str] | None = None
) -> dict[str, list[FileInfo]]:
    """The data files of a table's partitions, or of the wanted ones only (one listing per partition)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(location)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return {}
    out = {}
    prefix = f"{part_col}="
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            value = unquote(name[len(prefix):])
            if wanted is None or value in wanted:
                files = [FileInfo(f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in fs.listStatus(status.getPath())]
                out[value] = sorted(f for f in files if not f.name.startswith(("_", ".")))
    return out


def _insert_partitions(spark: SparkSession, rows: DataFrame, location: str, part_col: str, values: list, fmt: str) -> None:
    """Overwrite each given partition with ``rows``, whose partition column is left out."""
    name = f"feedlake_{uuid.uuid4().hex}"
    data_cols = [f for f in rows.schema.fields if f.name != part_col]
    schema = _ddl(T.StructType([*data_cols, rows.schema[part_col]]))
    rows.createOrReplaceTempView(f"{name}_rows")
    spark.sql(f"CREATE TABLE {name} ({schema}) USING {fmt} PARTITIONED BY (`{part_col}`) LOCATION '{location}'")
    try:
        cols = ", ".join(f"`{f.name}`" for f in data_cols)
        for value in values:
            spark.sql(f"INSERT OVERWRITE {name} PARTITION (`{part_col}` = {_sql_literal(value)}) SELECT {cols} FROM {name}_rows")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.dropTempView(f"{name}_rows")


def write_landing(lines: DataFrame, root: str, object_keys: Iterable[str]) -> None:
    """Store each run date's valid lines as its landing object, replacing it.

    ``lines`` holds ``object_key`` and ``line``; the object of a key is the
    text partition ``landing/object_key=<key>``.
    """
    replace_partitions(
        lines.select(F.col("line").alias("value"), "object_key"), landing_path(root), "object_key", object_keys, "text"
    )


def scan_landing(spark: SparkSession, root: str, object_keys: Iterable[str] | None = None) -> DataFrame:
    """Landed JSON lines with their ``object_key`` and ``run_date``."""
    df = spark.read.schema(LANDING_SCHEMA).text(landing_path(root)) if exists(spark, landing_path(root)) else (
        spark.createDataFrame([], LANDING_SCHEMA)
    )
    if object_keys is not None:
        df = df.where(F.col("object_key").isin(list(object_keys)))
    run_date = F.to_date(F.regexp_extract("object_key", r"popular_(\d{8})\.json$", 1), "yyyyMMdd")
    return df.select(F.col("value").alias("line"), "object_key", run_date.alias("run_date"))


def write_quarantine(rows: DataFrame, root: str, run_dates: Iterable[_dt.date]) -> None:
    """Replace the quarantine rows of the given run dates."""
    replace_partitions(
        rows.select("fetch_id", "reason", "body_length", "run_date"), quarantine_path(root), "run_date", run_dates
    )


def scan_quarantine(spark: SparkSession, root: str) -> DataFrame:
    if not exists(spark, quarantine_path(root)):
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path(root))


def write_snapshot(bronze: DataFrame, root: str, dateids: Iterable[str], fmt: str = "parquet") -> None:
    """Replace the bronze snapshots of the given ``yyyyMMdd`` run dates."""
    finish_rewrite(bronze.sparkSession, root, "bronze", fmt)
    replace_partitions(bronze.select(*BRONZE.names), bronze_path(root), "dateid", dateids, fmt)


def read_partitions(
    spark: SparkSession, location: str, schema: T.StructType, part_col: str, values: Iterable[object] | None, fmt: str
) -> DataFrame:
    """Read a partitioned table, listing only the requested partitions' folders.

    Path-based tables list every file of every partition before pruning; for
    a few run dates out of a long history, naming their folders (with the
    table root as ``basePath``) keeps the listing proportional to the days
    read.
    """
    if not exists(spark, location):
        return spark.createDataFrame([], schema)
    reader = spark.read.format(fmt).schema(schema)
    if values is None:
        return reader.load(location)
    paths = [path(location, f"{part_col}={v}") for v in values]
    paths = [p for p in paths if exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], schema)
    return reader.option("basePath", location).load(paths)


def scan_snapshot(spark: SparkSession, root: str, dateids: Iterable[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Bronze rows, optionally of some run dates only."""
    return read_partitions(spark, bronze_path(root), BRONZE, "dateid", dateids, fmt).select(*BRONZE.names)


#: Silver tables whose rows are stored in an order within each run date.
STORED_ORDER = {"gildings": ["gild_gold"]}


def stored_order(table: str) -> list[Column]:
    """How a silver table's rows are ordered within a run date: gildings by gold gilds, highest first."""
    return [F.col(c).desc() for c in STORED_ORDER.get(table, [])]


def append_partitioned(
    df: DataFrame,
    root: str,
    table: str,
    dates: Iterable[_dt.date],
    replace: bool = True,
    fmt: str = "parquet",
) -> None:
    """Add a batch to a silver table partitioned by ``created_date``.

    With ``replace`` (the default) the batch's dates are replaced, so reruns
    never duplicate rows; ``replace=False`` appends as-is.
    """
    finish_rewrite(df.sparkSession, root, table, fmt)
    df = df.select(*SILVER_SCHEMAS[table].names)
    location = silver_path(root, table)
    if replace:
        replace_partitions(df, location, "created_date", dates, fmt, stored_order(table))
        return
    laid_out(df, "created_date", stored_order(table)).write.format(fmt).mode("append").partitionBy("created_date").save(location)


def scan_history(
    spark: SparkSession, root: str, table: str, fmt: str = "parquet", dates: Iterable[_dt.date] | None = None
) -> DataFrame:
    """A silver table, whole or of some run dates, columns in published order."""
    schema = SILVER_SCHEMAS[table]
    return read_partitions(spark, silver_path(root, table), schema, "created_date", dates, fmt).select(*schema.names)


def silver_files(
    spark: SparkSession, root: str, table: str, dates: Iterable[_dt.date] | None = None
) -> dict[_dt.date, list[FileInfo]]:
    """The stored files of a silver table's run dates."""
    wanted = None if dates is None else {str(d) for d in dates}
    found = partition_files(spark, silver_path(root, table), "created_date", wanted)
    return {_dt.date.fromisoformat(d): files for d, files in found.items() if files}


def partitioned_table(root: str, table: str) -> tuple[str, T.StructType, str]:
    """Location, schema and partition column of ``bronze`` or a silver table."""
    if table == "bronze":
        return bronze_path(root), BRONZE, "dateid"
    return silver_path(root, table), SILVER_SCHEMAS[table], "created_date"


def rewrite_days(
    root: str, table: str, rows: DataFrame, fmt: str = "parquet", layout: Callable[[DataFrame], DataFrame] | None = None
) -> list:
    """Replace the run dates that ``rows`` holds, which may be read from the table itself; return them.

    The rows are stored as a copy under ``_rewrite/`` first.  If the job stops
    while it replaces the dates, the next write to the table finishes it.
    """
    _, schema, _ = partitioned_table(root, table)
    # The copy is one flat table: only the write that replaces the dates needs a shuffle.
    rows.select(*schema.names).write.format(fmt).mode("overwrite").save(path(root, "_rewrite", table))
    return finish_rewrite(rows.sparkSession, root, table, fmt, layout)


def finish_rewrite(
    spark: SparkSession, root: str, table: str, fmt: str = "parquet", layout: Callable[[DataFrame], DataFrame] | None = None
) -> list:
    """Replace a table's run dates from the complete copy of a rewrite, if one is waiting; return them."""
    location, schema, part_col = partitioned_table(root, table)
    copy = path(root, "_rewrite", table)
    if not exists(spark, f"{copy}/_SUCCESS"):
        return []
    rows = spark.read.format(fmt).schema(schema).load(copy)
    days = sorted(r[0] for r in rows.select(part_col).distinct().collect())
    if days:
        replace_partitions(rows, location, part_col, days, fmt, stored_order(table), layout)
        spark.createDataFrame([], schema).write.format(fmt).mode("overwrite").save(copy)
    return days


def overwrite_rollup(df: DataFrame, root: str, name: str, fmt: str = "parquet") -> None:
    """Replace a gold table, unpartitioned."""
    df.write.format(fmt).mode("overwrite").save(gold_path(root, name))


def scan_rollup(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a gold table."""
    return spark.read.format(fmt).load(gold_path(root, name))
