"""Sorts, top-k reports and per-group leaderboards.

Per-group top-k uses ``row_number()`` over a window followed by a filter on
the rank.  Spark plans this as a partial ``WindowGroupLimit`` before the
shuffle and a final one after it, so each task forwards at most k rows per
group: a month or day holding a third of all rows never reaches one task
whole.  Global top-k (``orderBy().limit()``) plans as
``TakeOrderedAndProject`` and returns only k rows to the caller.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.operators.rollups import engagement_by_author, gilds_by_subreddit


def sort_by_gold(gildings: DataFrame) -> DataFrame:
    """All gildings rows ordered by gold gilds, highest first.

    Most rows have no gold gild, so a hash of the observation orders ties and
    lets them spread over many sort partitions.
    """
    return gildings.orderBy(F.col("gild_gold").desc(), F.xxhash64("post_id", "created_date"))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order``."""
    return df.orderBy(*order).limit(k)


def top_subreddits_by_gilds(totals: DataFrame, k: int = 5) -> DataFrame:
    """The k communities with the most gilds; ties go to the smaller name."""
    return top_k(totals, [F.col("total_gilds").desc(), F.col("subreddit").asc()], k)


def top_authors_by_score(totals: DataFrame, k: int = 5) -> DataFrame:
    """The k authors with the highest all-time score; ties go to the smaller name."""
    return top_k(totals, [F.col("score").desc(), F.col("author").asc()], k)


def top_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Keep the first ``k`` rows of every group under ``order``, numbered 1..k."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast(T.IntegerType())).where(
        F.col(rank_col) <= k
    )


def monthly_subreddit_leaderboard(gildings: DataFrame, k: int = 5) -> DataFrame:
    """For every month, the k communities with the most gilds, ranked."""
    monthly = gilds_by_subreddit(gildings).where(F.col("subreddit").isNotNull())
    ranked = top_per_group(
        monthly, ["year", "month"], [F.col("total_gilds").desc(), F.col("subreddit").asc()], k
    )
    return ranked.select("year", "month", "rank", "subreddit", "total_gilds")


def monthly_author_leaderboard(popular: DataFrame, k: int = 10) -> DataFrame:
    """For every month, the k authors with the highest summed score, ranked."""
    monthly = engagement_by_author(popular).where(
        F.col("author").isNotNull() & F.col("total_score").isNotNull()
    )
    ranked = top_per_group(
        monthly, ["year", "month"], [F.col("total_score").desc(), F.col("author").asc()], k
    )
    return ranked.select("year", "month", "rank", "author", "total_score", "total_ups")


def daily_post_scores(popular: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """A post's score on a run date: the largest non-NULL score of its rows.

    ``extra`` columns are taken from a row carrying that score (the largest
    such values, for a deterministic pick).  Posts with only NULL scores on a
    date are left out.
    """
    scored = popular.where(F.col("score").isNotNull())
    if not extra:
        return scored.groupBy("created_date", "post_id").agg(F.max("score").alias("score"))
    best = F.max(F.struct(F.col("score"), *[F.col(c) for c in extra])).alias("_best")
    return scored.groupBy("created_date", "post_id").agg(best).select(
        "created_date", "post_id", *[F.col(f"_best.{c}").alias(c) for c in ["score", *extra]]
    )


def top_posts_by_day(popular: DataFrame, k: int = 10) -> DataFrame:
    """For every run date, the k highest-scoring posts."""
    daily = daily_post_scores(popular, ["subreddit", "title"])
    ranked = top_per_group(
        daily, ["created_date"], [F.col("score").desc(), F.col("post_id").asc()], k
    )
    return ranked.select("created_date", "rank", "post_id", "score", "subreddit", "title")


def top_risers_by_day(popular: DataFrame, k: int = 10) -> DataFrame:
    """For every run date, the k posts whose score grew most since last seen.

    The previous observation comes from a window per post, whose rows are the
    few days the post stayed popular; the top-k per date then uses the
    bounded window limit.
    """
    daily = daily_post_scores(popular)
    w = Window.partitionBy("post_id").orderBy("created_date")
    with_prev = daily.select(
        "created_date",
        "post_id",
        "score",
        F.lag("created_date").over(w).alias("previous_date"),
        F.lag("score").over(w).alias("_prev_score"),
    ).where(F.col("previous_date").isNotNull())
    gains = with_prev.withColumn("gain", (F.col("score") - F.col("_prev_score")).cast(T.LongType()))
    ranked = top_per_group(gains, ["created_date"], [F.col("gain").desc(), F.col("post_id").asc()], k)
    return ranked.select("created_date", "rank", "post_id", "previous_date", "gain")


def daily_top_awarded_posts(awardings: DataFrame, k: int = 10) -> DataFrame:
    """For every run date, the k posts that drew the most coins in awards.

    Per post observation: ``award_kinds`` is the number of distinct award ids,
    ``award_count`` the sum of counts and ``coins`` the sum of price times
    count (rows lacking either add nothing).  Ranked by coins, then award
    count, then post id; ties in all three are impossible since post ids
    differ.  Posts whose rows carry no coins at all rank with 0.  Equal awards of
    a post count once per date, so a day appended twice shows no false spike.
    """
    zero = F.lit(0).cast(T.LongType())
    awards = awardings.select("created_date", "post_id", "id", "coin_price", "count").distinct()
    per_post = awards.groupBy("created_date", "post_id").agg(
        F.countDistinct("id").cast(T.LongType()).alias("award_kinds"),
        F.coalesce(F.sum("count"), zero).cast(T.LongType()).alias("award_count"),
        F.coalesce(F.sum(F.col("coin_price") * F.col("count")), zero).cast(T.LongType()).alias("coins"),
    )
    ranked = top_per_group(
        per_post,
        ["created_date"],
        [F.col("coins").desc(), F.col("award_count").desc(), F.col("post_id").asc()],
        k,
    )
    return ranked.select("created_date", "rank", "post_id", "award_kinds", "award_count", "coins")


def similar_subreddits(popular: DataFrame, k: int = 10) -> DataFrame:
    """For each community, the k others whose authors overlap most with its own.

    Similarity is shared authors over authors in either community.  Authors
    fold to their set of communities and equal sets are counted together, so
    pairs come from distinct sets, not from authors or posts.
    """
    known = popular.where(F.col("subreddit").isNotNull() & (F.col("author") != "[deleted]"))
    sets = (
        known.groupBy("author").agg(F.sort_array(F.collect_set("subreddit")).alias("_set"))
        .groupBy("_set").agg(F.count(F.lit(1)).alias("_n"))
    )
    one = sets.select("_set", "_n", F.explode("_set").alias("subreddit"))
    sizes = one.groupBy("subreddit").agg(F.sum("_n").alias("_size"))
    pairs = (
        one.select("subreddit", "_n", F.explode("_set").alias("similar_subreddit"))
        .where(F.col("subreddit") != F.col("similar_subreddit"))
        .groupBy("subreddit", "similar_subreddit")
        .agg(F.sum("_n").alias("shared_authors"))
    )
    both = pairs.join(sizes, "subreddit").join(sizes.toDF("similar_subreddit", "_other_size"), "similar_subreddit")
    either = F.col("_size") + F.col("_other_size") - F.col("shared_authors")
    scored = both.withColumn("similarity", F.col("shared_authors") / either)
    ranked = top_per_group(scored, ["subreddit"], [F.col("similarity").desc(), F.col("similar_subreddit").asc()], k)
    return ranked.select("subreddit", "rank", "similar_subreddit", "shared_authors", "similarity")
