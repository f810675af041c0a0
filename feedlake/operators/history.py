"""Post, community and award histories derived from the silver tables.

Windows here are partitioned by post or by community id and ordered by date,
so a window partition holds one row per day the entity was seen: bounded by
the calendar, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.schemas import SILVER_POPULAR


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop rows equal in every column, NULLs comparing equal.

    Planned as an aggregation keyed by all columns, with partial
    aggregation, so repeated rows fold on the map side before the shuffle.
    """
    return df.dropDuplicates()


def latest_rows(df: DataFrame, key: str | list[str] = "post_id", columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``: latest ``created_date``, then largest ``score``,
    then the largest row compared column by column (NULL lowest).

    ``max`` over a struct compares field by field with NULL lowest and
    strings byte-wise; groups hold the few observations of one post.
    """
    columns = columns or SILVER_POPULAR.names
    best = F.max(F.struct(F.col("created_date").alias("_d"), F.col("score").alias("_s"),
                          *[F.col(c) for c in columns])).alias("_best")
    return df.groupBy(key).agg(best).select(*[F.col(f"_best.{c}").alias(c) for c in columns])


def post_latest_state(popular: DataFrame) -> DataFrame:
    """Current state of every post: its most recent observation."""
    return latest_rows(popular)


def post_lifecycle(popular: DataFrame) -> DataFrame:
    """How long each post stayed popular and how its score moved."""
    daily = popular.groupBy("post_id", "created_date").agg(F.max("score").alias("_score"))
    return daily.groupBy("post_id").agg(
        F.min("created_date").alias("first_date"),
        F.max("created_date").alias("last_date"),
        F.count(F.lit(1)).cast(T.IntegerType()).alias("days_seen"),
        F.min_by("_score", "created_date").cast(T.LongType()).alias("first_score"),
        F.max_by("_score", "created_date").cast(T.LongType()).alias("last_score"),
        F.max("_score").cast(T.LongType()).alias("max_score"),
    )


def daily_new_and_dropped_posts(popular: DataFrame) -> DataFrame:
    """Per run date: posts, new ones, ones carried over and ones dropped.

    The previous observation of each post comes from a window per post; the
    previous run date of the table from a window over the distinct dates, a
    calendar-sized list.  Dropped posts of D are the posts of the previous
    date minus those carried over into D.
    """
    obs = popular.select("post_id", "created_date").distinct()
    prev_obs = F.lag("created_date").over(Window.partitionBy("post_id").orderBy("created_date"))
    obs = obs.withColumn("_prev_obs", prev_obs)
    dates = obs.select("created_date").distinct()
    dates = dates.withColumn("_prev_date", F.lag("created_date").over(Window.orderBy("created_date")))
    flagged = obs.join(dates, "created_date")
    per_day = flagged.groupBy("created_date", "_prev_date").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("posts"),
        F.count(F.when(F.col("_prev_obs").isNull(), 1)).cast(T.LongType()).alias("new_posts"),
        F.count(F.when(F.col("_prev_obs") == F.col("_prev_date"), 1)).cast(T.LongType()).alias("returning_posts"),
    )
    prev_counts = per_day.select(F.col("created_date").alias("_p"), F.col("posts").alias("_prev_posts"))
    out = per_day.join(prev_counts, per_day["_prev_date"] == prev_counts["_p"], "left")
    dropped = F.coalesce(F.col("_prev_posts") - F.col("returning_posts"), F.lit(0)).cast(T.LongType())
    return out.select("created_date", "posts", "new_posts", "returning_posts", dropped.alias("dropped_posts"))


def _subscriber_days(popular: DataFrame) -> DataFrame:
    """Per (community id, run date), the largest non-NULL subscriber count."""
    return (
        popular.where(F.col("subreddit_id").isNotNull() & F.col("subreddit_subscribers").isNotNull())
        .groupBy("subreddit_id", "created_date")
        .agg(F.max("subreddit_subscribers").alias("_v"))
    )


def subscriber_history(popular: DataFrame) -> DataFrame:
    """Slowly changing history of subscriber counts: one row per interval.

    Consecutive days with equal values form an interval (gaps and islands
    over each community's dated values).
    """
    days = _subscriber_days(popular)
    w = Window.partitionBy("subreddit_id").orderBy("created_date")
    starts = days.withColumn("_prev", F.lag("_v").over(w)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("_v"))
    )
    return starts.select(
        "subreddit_id",
        F.col("created_date").alias("valid_from"),
        F.lead("created_date").over(w).alias("valid_to"),
        F.col("_v").cast(T.LongType()).alias("subscribers"),
    )


def subreddit_growth(popular: DataFrame) -> DataFrame:
    """Subscriber growth of each community between its first and last days."""
    days = _subscriber_days(popular)
    g = days.groupBy("subreddit_id").agg(
        F.min("created_date").alias("first_date"),
        F.max("created_date").alias("last_date"),
        F.min_by("_v", "created_date").cast(T.LongType()).alias("first_subscribers"),
        F.max_by("_v", "created_date").cast(T.LongType()).alias("last_subscribers"),
    )
    growth = F.when(
        F.col("first_subscribers") != 0,
        F.col("last_subscribers").cast(T.DoubleType()) / F.col("first_subscribers") - 1,
    )
    return g.withColumn("growth", growth.cast(T.DoubleType()))


def author_activity(popular: DataFrame) -> DataFrame:
    """Per author: distinct posts, communities and active days, first and last date."""
    return (
        popular.where(F.col("author").isNotNull())
        .groupBy("author")
        .agg(
            F.countDistinct("post_id").cast(T.LongType()).alias("distinct_posts"),
            F.countDistinct("subreddit").cast(T.LongType()).alias("distinct_subreddits"),
            F.countDistinct("created_date").cast(T.LongType()).alias("active_days"),
            F.min("created_date").alias("first_date"),
            F.max("created_date").alias("last_date"),
        )
    )


def author_retention(popular: DataFrame) -> DataFrame:
    """Per month of first appearance, the share of authors seen again in each later month.

    Each author folds to the set of their months first; what follows is
    counted per pair of months, so it stays as small as the calendar.
    """
    months = (
        popular.where(F.col("author") != "[deleted]")
        .groupBy("author")
        .agg(F.collect_set(F.trunc("created_date", "month")).alias("_months"))
    )
    active = (
        months.select(F.array_min("_months").alias("cohort_month"), F.explode("_months").alias("month"))
        .groupBy("cohort_month", "month")
        .agg(F.count(F.lit(1)).alias("active_authors"))
    )
    latest = F.max("month").over(Window.partitionBy())
    grid = (
        active.withColumn("_latest", latest)
        .where(F.col("cohort_month") == F.col("month"))
        .select(
            "cohort_month",
            F.explode(F.sequence("cohort_month", "_latest", F.expr("INTERVAL 1 MONTH"))).alias("month"),
            F.col("active_authors").alias("cohort_authors"),
        )
    )
    seen = F.coalesce("active_authors", F.lit(0).cast(T.LongType()))
    return grid.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", "month", "cohort_authors", seen.alias("active_authors"),
        (seen / F.col("cohort_authors")).alias("retention"),
    )


# Attributes that identify one version of an award in the catalog.
AWARD_VERSION = ["id", "name", "description", "award_type", "award_sub_type", "coin_price", "coin_reward"]


def award_catalog_history(awardings: DataFrame) -> DataFrame:
    """Each award's distinct attribute versions with the dates they were seen."""
    return (
        awardings.where(F.col("id").isNotNull())
        .groupBy(*AWARD_VERSION)
        .agg(
            F.min("created_date").alias("first_date"),
            F.max("created_date").alias("last_date"),
            F.count(F.lit(1)).cast(T.LongType()).alias("award_rows"),
            F.sum("count").cast(T.LongType()).alias("total_count"),
        )
    )


def author_streaks(popular: DataFrame) -> DataFrame:
    """Per author, the longest run of consecutive run dates with a popular post.

    Run dates are the dates with any row, numbered in order, so a day on which
    no run took place breaks no streak.  Gaps and islands: over each author's
    distinct dates (a window of at most one row per run date), the date's
    number less ``row_number`` is constant within a run of consecutive dates.
    Ties between equally long runs go to the earliest.
    """
    run_dates = popular.select("created_date").distinct().withColumn(
        "_n", F.row_number().over(Window.orderBy("created_date"))
    )
    days = popular.where(F.col("author").isNotNull()).select("author", "created_date").distinct()
    rn = F.row_number().over(Window.partitionBy("author").orderBy("created_date"))
    runs = (
        days.join(run_dates, "created_date")
        .withColumn("_island", F.col("_n") - rn)
        .groupBy("author", "_island")
        .agg(
            F.count(F.lit(1)).alias("_len"),
            F.min("created_date").alias("_start"),
            F.max("created_date").alias("_end"),
        )
    )
    best = F.max(F.struct(F.col("_len"), (-F.unix_date("_start")).alias("_neg_start"), "_start", "_end"))
    return runs.groupBy("author").agg(best.alias("_b"), F.sum("_len").cast(T.LongType()).alias("active_days")).select(
        "author",
        F.col("_b._len").cast(T.IntegerType()).alias("longest_streak"),
        F.col("_b._start").alias("streak_start"),
        F.col("_b._end").alias("streak_end"),
        "active_days",
    )
