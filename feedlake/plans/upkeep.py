"""Rewrites of stored history: compaction, repair of repeated appends, removal of deleted posts' data.

Only run dates with something to change are rewritten, through a stored copy
(``lake.rewrite_days``), so stopping at any point loses and repeats nothing.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from feedlake.plans.gold import has_gold, refresh_gold, update_gold
from feedlake.schemas import SILVER_SCHEMAS
from feedlake.sources import lake

SILVER_NAMES = {"popular": "post_history", "gildings": "gild_history", "awardings": "award_history"}
TARGET_BYTES = 128 << 20
DELETED = "[deleted]"


def _in_files(rows: DataFrame, files: dict[_dt.date, int], order: list[str], tasks: int) -> DataFrame:
    """Shuffle rows so that each run date is written as at most ``files[date]`` files.

    Each row gets the number of its file: its place in the date's order, or its
    hash, scaled to the date's files.  Rows that tie in the order are placed by
    hash within their tie, so that one frequent value fills several files.
    Dates of one file each need no places, so their rows move only once.
    """
    if max(files.values()) == 1:
        return rows.repartitionByRange(tasks, "created_date").sortWithinPartitions("created_date", *[F.col(c).desc() for c in order])
    spark = rows.sparkSession
    wanted = F.broadcast(spark.createDataFrame(list(files.items()), "created_date date, _files int"))
    share = F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 20)) / (1 << 20)
    if order:
        ahead = Window.partitionBy("created_date").orderBy(*[F.col(c).desc() for c in order])
        ties = rows.groupBy("created_date", *order).agg(F.count(F.lit(1)).alias("_ties"))
        ties = ties.withColumn("_ahead", F.sum("_ties").over(ahead) - F.col("_ties")).withColumn(
            "_all", F.sum("_ties").over(Window.partitionBy("created_date"))
        )
        same = [F.col(f"r.{c}").eqNullSafe(F.col(f"t.{c}")) for c in ["created_date", *order]]
        placed = rows.alias("r").join(ties.alias("t"), same).select("r.*", "_ties", "_ahead", "_all")
        share = (F.col("_ahead") + share * F.col("_ties")) / F.col("_all")
    else:
        placed = rows
    placed = placed.join(wanted, "created_date").withColumn("_file", F.floor(share * F.col("_files")))
    return (
        placed.repartitionByRange(tasks, "created_date", "_file")
        .sortWithinPartitions("created_date", *[F.col(c).desc() for c in order])
        .select(*rows.columns)
    )


def compact_silver(
    spark: SparkSession, root: str, target_bytes: int = TARGET_BYTES, dates: Iterable[_dt.date] | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Rewrite silver run dates into at most ``1 + stored bytes / target_bytes`` files each.

    Rows keep their values and number; gildings are ordered by gold gilds across
    a date's files.  Dates that already have few enough files and no order to
    restore stay untouched.  Returns each table's run dates with their rows and
    files.
    """
    dates = None if dates is None else list(dates)
    counts = []
    for table, name in SILVER_NAMES.items():
        lake.finish_rewrite(spark, root, table, fmt)
        order = lake.STORED_ORDER.get(table, [])
        stored = lake.silver_files(spark, root, table, dates)
        most = {d: 1 + sum(f.size for f in files) // target_bytes for d, files in stored.items()}
        todo = [d for d, files in stored.items() if order or len(files) > most[d]]
        if todo:
            tasks = 1 + sum(f.size for d in todo for f in stored[d]) // target_bytes
            lake.rewrite_days(root, table, lake.scan_history(spark, root, table, fmt, todo), fmt,
                         lambda rows, order=order, tasks=tasks, most=most: _in_files(rows, most, order, tasks))
        rows = lake.scan_history(spark, root, table, fmt, dates).groupBy("created_date").agg(F.count(F.lit(1)).alias("row_count"))
        files = {d: len(found) for d, found in lake.silver_files(spark, root, table, dates).items()}
        counts += [(name, d, n, files[d]) for d, n in rows.collect()]
    return spark.createDataFrame(counts, "table_name string, created_date date, row_count long, file_count long")


def _whole_row(schema: T.StructType) -> Column:
    """A digest of all columns that tells NULL from any value."""
    return F.md5(F.to_json(F.struct(*schema.names), {"ignoreNullFields": "false"}))


def repair_reruns(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Undo run dates that were appended to silver more than once, and bring gold up to date.

    How often a date was appended is how often its least repeated row occurs.
    Popular keeps each distinct row once; in the other tables one run may write
    equal rows, so a row stays as often as one append wrote it, rounded up.
    Digests find the dates to repair; only those are read and written whole.
    Returns each table's run dates with ``appends`` and the rows before and after.
    """
    report, repaired = [], set()
    for table, name in SILVER_NAMES.items():
        lake.finish_rewrite(spark, root, table, fmt)
        schema = SILVER_SCHEMAS[table]
        rows = lake.scan_history(spark, root, table, fmt)
        one_run = F.lit(1) if table == "popular" else F.ceil(F.col("_times") / F.col("appends")).cast("int")
        times = rows.select("created_date", _whole_row(schema).alias("_row")).groupBy("created_date", "_row").agg(F.count(F.lit(1)).alias("_times"))
        appends = times.groupBy("created_date").agg(F.min("_times").alias("appends"))
        days = times.join(appends, "created_date").groupBy("created_date").agg(
            F.first("appends").alias("appends"), F.sum("_times").alias("rows_before"), F.sum(one_run).cast("long").alias("rows_after")
        ).collect()
        report += [(name, *d) for d in days]
        todo = [(d.created_date, d.appends) for d in days if d.rows_after < d.rows_before]
        if todo:
            repeated = lake.scan_history(spark, root, table, fmt, [d for d, _ in todo])
            counted = repeated.groupBy(*schema.names).agg(F.count(F.lit(1)).alias("_times"))
            known = spark.createDataFrame(todo, "created_date date, appends long")
            kept = counted.join(known, "created_date").withColumn("_copy", F.explode(F.sequence(F.lit(1), one_run)))
            repaired |= set(lake.rewrite_days(root, table, kept, fmt))
    _follow(spark, root, repaired, fmt)
    return spark.createDataFrame(report, "table_name string, created_date date, appends long, rows_before long, rows_after long")


def _follow(spark: SparkSession, root: str, dates: set[_dt.date], fmt: str) -> None:
    """Bring gold in line with changed silver dates."""
    if not has_gold(spark, root):
        refresh_gold(spark, root, fmt=fmt)
    elif dates:
        update_gold(spark, root, dates, fmt)


def scrub_deleted(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Remove author and text of posts that were seen as deleted from bronze, silver and gold.

    A post is deleted once any stored row names its author ``[deleted]``.  Only
    run dates with something to remove are rewritten.  Returns, per table and
    deleted post, its rows and how many of them changed.
    """
    tables = {"bronze": "post_snapshots", **SILVER_NAMES}
    for table in tables:
        lake.finish_rewrite(spark, root, table, fmt)

    def scan(table: str, days: list | None = None) -> DataFrame:
        bronze = table == "bronze"
        rows = lake.scan_snapshot(spark, root, days, fmt) if bronze else lake.scan_history(spark, root, table, fmt, days)
        return rows.withColumn("_post", F.col("id" if table == "bronze" else "post_id"))

    deleted = None
    for table in tables:
        own = scan(table).where(F.col("author") == DELETED).select("_post")
        deleted = own if deleted is None else deleted.union(own)
    known = lake.path(root, "_rewrite", "deleted_posts")  # kept apart, as the tables it comes from are rewritten
    deleted.distinct().write.mode("overwrite").parquet(known)
    deleted = spark.read.schema("_post string").parquet(known)

    report, changed = [], set()
    for table, name in tables.items():
        _, schema, part_col = lake.partitioned_table(root, table)
        private = [c for c in ("author_fullname", "author_premium", "selftext", "selftext_html") if c in schema.names]
        dirty = ~F.col("author").eqNullSafe(F.lit(DELETED))
        for c in private:
            dirty = dirty | F.col(c).isNotNull()
        # Counted before the join, which then moves no texts.
        marks = scan(table).groupBy(F.col("_post"), part_col).agg(
            F.count(F.lit(1)).alias("row_count"), F.count(F.when(dirty, 1)).alias("changed_rows")
        )
        counts = marks.join(deleted, "_post", "left_semi").withColumnRenamed("_post", "post_id")
        stored = lake.path(root, "_rewrite", f"{table}_counts")
        counts.write.mode("overwrite").parquet(stored)
        counts = spark.read.schema(counts.schema).parquet(stored)
        report.append(counts.groupBy("post_id").agg(F.sum("row_count").alias("row_count"), F.sum("changed_rows").alias("changed_rows"))
                      .select(F.lit(name).alias("table_name"), "post_id", "row_count", "changed_rows"))
        days = [r[0] for r in counts.where("changed_rows > 0").select(part_col).distinct().collect()]
        if not days:
            continue
        marked = scan(table, days).join(deleted.withColumn("_gone", F.lit(True)), "_post", "left")
        clean = marked.withColumn("author", F.when(F.col("_gone"), F.lit(DELETED)).otherwise(F.col("author")))
        for c in private:
            clean = clean.withColumn(c, F.when(F.col("_gone").isNull(), F.col(c)))
        done = lake.rewrite_days(root, table, clean, fmt)
        changed |= set(done) if table != "bronze" else set()
    _follow(spark, root, changed, fmt)
    out = report[0]
    for part in report[1:]:
        out = out.union(part)
    return out
