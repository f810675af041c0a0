"""Monthly rollups (gold tables) and the all-time totals behind the reports.

Every rollup is a plain ``groupBy().agg()``: Spark aggregates partially on the
map side before the shuffle, so a community or author holding a large share
of all rows costs one partial row per task, not a hot reducer.  A NULL key
forms its own group, and a sum with no non-NULL input is NULL, as in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.functions.columns import row_total

MONTH = ["year", "month"]

# Engagement counters summed by the popular rollups, with their output names.
ENGAGEMENT_SUMS = [
    ("downs", "total_downs"),
    ("gilded", "total_gilded"),
    ("num_crossposts", "total_num_crossposts"),
    ("score", "total_score"),
    ("total_awards_received", "total_awards_received"),
    ("ups", "total_ups"),
]

# Gild tiers of the gildings rollups, with their output names.
GILD_SUMS = [
    ("gild_silver", "total_silver_gilds"),
    ("gild_gold", "total_gold_gilds"),
    ("gild_platinum", "total_platinum_gilds"),
]


def _long_sum(c: str):
    return F.sum(F.col(c)).cast(T.LongType())


def engagement_by(popular: DataFrame, dim: str) -> DataFrame:
    """Monthly engagement totals per ``dim`` (``author`` or ``subreddit``).

    Every observation adds its full counters, so a post that stays popular
    for several days, or a day appended twice, counts each time.
    """
    out = popular.groupBy(*MONTH, dim).agg(*[_long_sum(src).alias(dst) for src, dst in ENGAGEMENT_SUMS])
    return out.select(
        *MONTH,
        dim,
        "total_downs",
        "total_gilded",
        "total_num_crossposts",
        "total_score",
        "total_awards_received",
        "total_ups",
    )


def merged_rollup(parts: DataFrame) -> DataFrame:
    """The monthly rollup of rows whose rollups by day, or by any other split, are ``parts``.

    Sums add up and largest scores compare; parts carry the rollup's own columns.
    """
    values = [c for c in parts.columns if c.startswith("total_") and c != "total_gilds" or c == "score"]
    keys = [c for c in parts.columns if c not in values and c != "total_gilds"]
    out = parts.groupBy(*keys).agg(*[(F.max(c) if c == "score" else _long_sum(c)).alias(c) for c in values])
    if "total_gilds" in parts.columns:
        out = out.withColumn("total_gilds", row_total(*[dst for _, dst in GILD_SUMS]))
    return out.select(*parts.columns)


def engagement_by_author(popular: DataFrame) -> DataFrame:
    """Gold ``popular/top_authors``: monthly engagement per author."""
    return engagement_by(popular, "author")


def engagement_by_subreddit(popular: DataFrame) -> DataFrame:
    """Gold ``popular/top_subreddits``: monthly engagement per community."""
    return engagement_by(popular, "subreddit")


def gilds_by(gildings: DataFrame, dim: str) -> DataFrame:
    """Monthly silver, gold and platinum gild totals per ``dim``, plus their sum."""
    out = gildings.groupBy(*MONTH, dim).agg(*[_long_sum(src).alias(dst) for src, dst in GILD_SUMS])
    return out.withColumn(
        "total_gilds", row_total("total_silver_gilds", "total_gold_gilds", "total_platinum_gilds")
    )


def gilds_by_author(gildings: DataFrame) -> DataFrame:
    """Gold ``gildings/top_authors``."""
    return gilds_by(gildings, "author")


def gilds_by_subreddit(gildings: DataFrame) -> DataFrame:
    """Gold ``gildings/top_subreddits``."""
    return gilds_by(gildings, "subreddit")


def awards_by(awardings: DataFrame, dim: str) -> DataFrame:
    """Monthly award totals per ``dim`` and award class.

    ``score`` is the largest post score among the group's rows: the score of
    one awarded post, not a total.  The coin sums are plain sums over award
    rows: prices are not weighted by ``count``, and ``total_coin_count``
    adds up award counts.  Identical rows all count.
    """
    keys = [*MONTH, dim, "award_sub_type", "award_type"]
    return awardings.groupBy(*keys).agg(
        F.max("score").cast(T.LongType()).alias("score"),
        _long_sum("coin_price").alias("total_coin_price"),
        _long_sum("coin_reward").alias("total_coin_reward"),
        _long_sum("count").alias("total_coin_count"),
    )


def awards_by_author(awardings: DataFrame) -> DataFrame:
    """Gold ``awardings/top_authors``."""
    return awards_by(awardings, "author")


def awards_by_subreddit(awardings: DataFrame) -> DataFrame:
    """Gold ``awardings/top_subreddits``."""
    return awards_by(awardings, "subreddit")


def author_month_score(awards: DataFrame) -> DataFrame:
    """Per author and month, the largest awarded-post score.

    Works on the awardings history or on its author rollup alike, since the
    largest of the per-class maxima is the overall maximum.
    """
    return awards.groupBy(*MONTH, "author").agg(F.max("score").cast(T.LongType()).alias("score"))


def subreddit_gild_totals(gilds: DataFrame) -> DataFrame:
    """All-time gild totals per community; NULL communities are dropped.

    Accepts the gildings history or its monthly community rollup: the sum
    over months of monthly sums is the sum over rows.  Sums of nothing are 0.
    """
    if "gild_silver" in gilds.columns:
        cols = GILD_SUMS
    else:
        cols = [(dst, dst) for _, dst in GILD_SUMS]
    out = (
        gilds.where(F.col("subreddit").isNotNull())
        .groupBy("subreddit")
        .agg(*[F.coalesce(_long_sum(src), F.lit(0).cast(T.LongType())).alias(dst) for src, dst in cols])
    )
    return out.withColumn(
        "total_gilds", row_total("total_silver_gilds", "total_gold_gilds", "total_platinum_gilds")
    )


def author_score_totals(month_scores: DataFrame) -> DataFrame:
    """All-time score per author: the sum of the author's monthly scores.

    NULL authors are dropped; an author whose months all have NULL scores
    gets 0.
    """
    return (
        month_scores.where(F.col("author").isNotNull())
        .groupBy("author")
        .agg(F.coalesce(_long_sum("score"), F.lit(0).cast(T.LongType())).alias("score"))
    )


def engagement_rollup(popular: DataFrame) -> DataFrame:
    """Score totals per (community, author), per community and overall.

    One ``ROLLUP`` pass; ``grouping_id`` tells the subtotal levels apart from
    groups whose key is really NULL.
    """
    g = popular.rollup("subreddit", "author").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).cast(T.LongType()).alias("observations"),
        _long_sum("score").alias("total_score"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("subreddit_author"))
        .when(F.col("_gid") == 1, F.lit("subreddit"))
        .otherwise(F.lit("all"))
    )
    return g.select(level.alias("level"), "subreddit", "author", "observations", "total_score")


def coin_spend_weighted(awardings: DataFrame) -> DataFrame:
    """Monthly coins spent and rewarded per community, weighted by count."""
    zero = F.lit(0).cast(T.LongType())
    return awardings.groupBy(*MONTH, "subreddit").agg(
        F.coalesce(F.sum(F.col("coin_price") * F.col("count")), zero).cast(T.LongType()).alias("coins_spent"),
        F.coalesce(F.sum(F.col("coin_reward") * F.col("count")), zero).cast(T.LongType()).alias("coins_rewarded"),
        F.count(F.lit(1)).cast(T.LongType()).alias("award_rows"),
    )


def award_mix_by_subreddit(awardings: DataFrame) -> DataFrame:
    """Award counts per community and award class, with each class's share.

    The share divides by the community's total over its classes; the window
    runs over the already aggregated classes of one community, a handful of
    rows however large the community is.
    """
    from pyspark.sql import Window

    per_class = (
        awardings.where(F.col("subreddit").isNotNull())
        .groupBy("subreddit", "award_type", "award_sub_type")
        .agg(
            F.count(F.lit(1)).cast(T.LongType()).alias("award_rows"),
            F.coalesce(_long_sum("count"), F.lit(0).cast(T.LongType())).alias("total_count"),
        )
    )
    total = F.sum("total_count").over(Window.partitionBy("subreddit"))
    share = F.when(total != 0, F.col("total_count") / total)
    return per_class.withColumn("share", share.cast(T.DoubleType()))


# Award sub-types that get their own column in the pivot, in column order.
PIVOT_SUB_TYPES = [
    ("GLOBAL", "global_count"),
    ("PREMIUM", "premium_count"),
    ("COMMUNITY", "community_count"),
    ("APPRECIATION", "appreciation_count"),
    ("GROUP", "group_count"),
]


def award_subtype_pivot(awardings: DataFrame) -> DataFrame:
    """One wide row per community: award counts split by sub-type.

    Conditional sums in a single aggregation; sub-types outside the list,
    NULL included, land in ``other_count``.
    """
    zero = F.lit(0).cast(T.LongType())
    sub = F.col("award_sub_type")
    known = [name for name, _ in PIVOT_SUB_TYPES]
    aggs = [
        F.coalesce(F.sum(F.when(sub == name, F.col("count"))), zero).cast(T.LongType()).alias(out)
        for name, out in PIVOT_SUB_TYPES
    ]
    other = F.when(sub.isNull() | ~sub.isin(*known), F.col("count"))
    aggs.append(F.coalesce(F.sum(other), zero).cast(T.LongType()).alias("other_count"))
    return awardings.where(F.col("subreddit").isNotNull()).groupBy("subreddit").agg(*aggs)


def monthly_kpis(popular: DataFrame, gildings: DataFrame, awardings: DataFrame, dim: str) -> DataFrame:
    """One monthly scorecard per ``dim`` across the three silver tables.

    Each table is aggregated on its own, the three results are stacked with
    ``unionByName`` and folded by a last aggregation.  That replaces two full
    outer joins with one small shuffle and treats a NULL key as a group.
    """
    keys = [*MONTH, dim]
    null_long = F.lit(None).cast(T.LongType())
    pop = popular.groupBy(*keys).agg(
        F.countDistinct("post_id").cast(T.LongType()).alias("distinct_posts"),
        _long_sum("score").alias("total_score"),
        _long_sum("ups").alias("total_ups"),
    )
    pop = pop.select(*keys, "distinct_posts", "total_score", "total_ups", F.lit(True).alias("_pop"),
                     null_long.alias("total_gilds"), F.lit(False).alias("_gild"),
                     null_long.alias("total_coin_price"), null_long.alias("total_coin_count"),
                     F.lit(False).alias("_award"))
    gild = gildings.groupBy(*keys).agg(
        row_total(_long_sum("gild_silver"), _long_sum("gild_gold"), _long_sum("gild_platinum")).alias("total_gilds")
    )
    gild = gild.select(*keys, null_long.alias("distinct_posts"), null_long.alias("total_score"),
                       null_long.alias("total_ups"), F.lit(False).alias("_pop"), "total_gilds",
                       F.lit(True).alias("_gild"), null_long.alias("total_coin_price"),
                       null_long.alias("total_coin_count"), F.lit(False).alias("_award"))
    award = awardings.groupBy(*keys).agg(
        _long_sum("coin_price").alias("total_coin_price"),
        _long_sum("count").alias("total_coin_count"),
    )
    award = award.select(*keys, null_long.alias("distinct_posts"), null_long.alias("total_score"),
                         null_long.alias("total_ups"), F.lit(False).alias("_pop"),
                         null_long.alias("total_gilds"), F.lit(False).alias("_gild"),
                         "total_coin_price", "total_coin_count", F.lit(True).alias("_award"))
    stacked = pop.unionByName(gild).unionByName(award)
    # Each group has at most one row per source, so max() picks that row's value.
    return stacked.groupBy(*keys).agg(
        F.coalesce(F.max("distinct_posts"), F.lit(0).cast(T.LongType())).alias("distinct_posts"),
        F.max("total_score").alias("total_score"),
        F.max("total_ups").alias("total_ups"),
        F.max("total_gilds").alias("total_gilds"),
        F.max("total_coin_price").alias("total_coin_price"),
        F.max("total_coin_count").alias("total_coin_count"),
    )


def subreddit_monthly_kpis(popular: DataFrame, gildings: DataFrame, awardings: DataFrame) -> DataFrame:
    """Monthly community scorecard: posts, score, ups, gilds and coins."""
    return monthly_kpis(popular, gildings, awardings, "subreddit")


def author_monthly_kpis(popular: DataFrame, gildings: DataFrame, awardings: DataFrame) -> DataFrame:
    """Monthly author scorecard: posts, score, ups, gilds and coins."""
    return monthly_kpis(popular, gildings, awardings, "author")


def subreddit_month_over_month(popular: DataFrame) -> DataFrame:
    """Monthly community score beside the previous calendar month's.

    The monthly rollup is joined to itself on (community, month index - 1);
    both sides are already aggregated, so the join is small.
    """
    monthly = engagement_by_subreddit(popular).where(F.col("subreddit").isNotNull())
    idx = F.col("year") * 12 + F.col("month") - 1
    cur = monthly.select("year", "month", "subreddit", "total_score", idx.alias("_idx"))
    prev = monthly.select(
        F.col("subreddit").alias("_psub"),
        (idx + 1).alias("_pidx"),
        F.col("total_score").alias("previous_total_score"),
    )
    joined = cur.join(
        prev, (cur["subreddit"] == prev["_psub"]) & (cur["_idx"] == prev["_pidx"]), "left"
    )
    return joined.select(
        "year",
        "month",
        "subreddit",
        "total_score",
        "previous_total_score",
        (F.col("total_score") - F.col("previous_total_score")).cast(T.LongType()).alias("change"),
    )


def rollup_totals_check(popular: DataFrame, gildings: DataFrame, awardings: DataFrame) -> DataFrame:
    """Compare each month's grand totals of the author and community rollups."""

    def month_total(rollup: DataFrame, measure: str, alias: str) -> DataFrame:
        return rollup.groupBy(*MONTH).agg(_long_sum(measure).alias(alias))

    parts = []
    for name, by_author, by_subreddit in (
        ("total_score", engagement_by_author(popular), engagement_by_subreddit(popular)),
        ("total_gilds", gilds_by_author(gildings), gilds_by_subreddit(gildings)),
        ("total_coin_price", awards_by_author(awardings), awards_by_subreddit(awardings)),
    ):
        a = month_total(by_author, name, "by_author")
        s = month_total(by_subreddit, name, "by_subreddit")
        j = a.join(s, MONTH, "full").select(
            *MONTH,
            F.lit(name).alias("measure"),
            "by_author",
            "by_subreddit",
            F.col("by_author").eqNullSafe(F.col("by_subreddit")).alias("equal"),
        )
        parts.append(j)
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
