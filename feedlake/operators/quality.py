"""Data-quality checks over the silver history.

Reconciliations stack both sides with ``unionByName`` and fold them in one
aggregation keyed by (post, date) instead of aggregating each side and
joining: one shuffle, with partial aggregation absorbing repeated days.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OBS = ["post_id", "created_date"]


def silver_day_quality(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and run date: rows, distinct rows, repeats and NULL counts.

    Distinct rows are counted by folding each table to its distinct rows
    first (an aggregation keyed by every column, so exact repeats meet on
    one reducer only as one partial row each), then counting per date.
    """
    parts = []
    for name, df in tables.items():
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_day = per_row.groupBy("created_date").agg(
            F.sum("_n").cast(T.LongType()).alias("rows"),
            F.count(F.lit(1)).cast(T.LongType()).alias("distinct_rows"),
            *[
                F.sum(F.when(F.col(c).isNull(), F.col("_n")).otherwise(0)).cast(T.LongType()).alias(f"null_{c}")
                for c in ("author", "subreddit", "score")
            ],
        )
        parts.append(
            per_day.select(
                F.lit(name).alias("table_name"),
                "created_date",
                "rows",
                "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
                "null_author",
                "null_subreddit",
                "null_score",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_run_dates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Dates within the overall history span on which a table got no rows.

    The span is a calendar sequence (a few hundred dates), crossed with the
    handful of table names, then anti-joined with each table's dates.
    """
    dated = None
    for name, df in tables.items():
        d = df.select(F.lit(name).alias("table_name"), F.col("created_date").alias("missing_date")).distinct()
        dated = d if dated is None else dated.unionByName(d)
    span = dated.agg(F.min("missing_date").alias("_lo"), F.max("missing_date").alias("_hi"))
    names = F.array(*[F.lit(n) for n in tables])
    calendar = span.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi")).alias("missing_date")
    ).select(F.explode(names).alias("table_name"), "missing_date")
    return calendar.join(dated, ["table_name", "missing_date"], "left_anti")


def award_count_reconciliation(popular: DataFrame, awardings: DataFrame) -> DataFrame:
    """Post observations whose award total disagrees with their award rows."""
    left = popular.select(
        *OBS,
        F.col("total_awards_received").cast(T.LongType()).alias("_tar"),
        F.lit(None).cast(T.LongType()).alias("_cnt"),
    )
    right = awardings.select(*OBS, F.lit(None).cast(T.LongType()).alias("_tar"), F.col("count").cast(T.LongType()).alias("_cnt"))
    folded = left.unionByName(right).groupBy(*OBS).agg(
        F.max("_tar").alias("total_awards_received"),
        F.coalesce(F.sum("_cnt"), F.lit(0).cast(T.LongType())).cast(T.LongType()).alias("award_count"),
    )
    tar, cnt = F.col("total_awards_received"), F.col("award_count")
    return folded.where((tar.isNull() & (cnt > 0)) | (tar.isNotNull() & (tar != cnt)))


def gild_count_reconciliation(popular: DataFrame, gildings: DataFrame) -> DataFrame:
    """Post observations whose gilded counter disagrees with their tier total."""
    left = popular.select(
        *OBS, F.col("gilded").cast(T.LongType()).alias("_g"), F.lit(None).cast(T.LongType()).alias("_t")
    )
    tiers = (F.col("gild_silver") + F.col("gild_gold") + F.col("gild_platinum")).cast(T.LongType())
    right = gildings.select(*OBS, F.lit(None).cast(T.LongType()).alias("_g"), tiers.alias("_t"))
    folded = left.unionByName(right).groupBy(*OBS).agg(
        F.max("_g").alias("gilded"), F.max("_t").alias("tier_total")
    )
    g, t = F.col("gilded"), F.col("tier_total")
    return folded.where((g.isNull() != t.isNull()) | (g.isNotNull() & t.isNotNull() & (g != t)))


def identity_conflicts(popular: DataFrame) -> DataFrame:
    """Names and ids that map to more than one counterpart."""
    parts = []
    for a, b in (("subreddit_id", "subreddit"), ("author", "author_fullname")):
        pairs = popular.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(a, b).distinct()
        for kind, other in ((a, b), (b, a)):
            c = pairs.groupBy(kind).agg(F.count(F.lit(1)).cast(T.LongType()).alias("counterparts"))
            parts.append(
                c.where(F.col("counterparts") > 1).select(
                    F.lit(kind).alias("kind"), F.col(kind).alias("value"), "counterparts"
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
