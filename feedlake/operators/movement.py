"""How posts change and move from one run date to the next.

Windows are partitioned by post, or by word, and ordered by date: a window
partition has at most one row per run date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.operators.history import latest_rows, post_lifecycle
from feedlake.operators.ranking import top_per_group
from feedlake.operators.text import title_words
from feedlake.schemas import SILVER_POPULAR

CALENDAR_COLUMNS = {"year", "month", "created_date"}


def post_change_feed(popular: DataFrame) -> DataFrame:
    """Every first state of a post and every later change, with the names of the changed columns.

    A post's state on a date is its latest row there (``latest_rows``).  The
    calendar columns always differ and are not compared.
    """
    states = latest_rows(popular, ["post_id", "created_date"])
    compared = [c for c in SILVER_POPULAR.names if c not in CALENDAR_COLUMNS]
    earlier = F.lag(F.struct(*compared)).over(Window.partitionBy("post_id").orderBy("created_date"))
    known = states.withColumn("_old", earlier)
    differing = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_old.{c}")), F.lit(c)) for c in compared]), lambda name: name.isNotNull()
    )
    first = F.col("_old").isNull()
    changes = known.select(
        F.when(first, "insert").otherwise("update").alias("change"),
        F.when(first, F.array().cast("array<string>")).otherwise(differing).alias("changed_columns"),
        *SILVER_POPULAR.names,
    )
    return changes.where((F.col("change") == "insert") | (F.size("changed_columns") > 0))


def _day_scores(popular: DataFrame, *keys: str) -> DataFrame:
    """The largest score and award count of each key and date, with the post's first date there."""
    days = popular.groupBy(*keys, "created_date").agg(F.max("score").alias("score"), F.max("total_awards_received").alias("awards"))
    return days.withColumn("first_date", F.min("created_date").over(Window.partitionBy(*keys)))


def award_lift(popular: DataFrame) -> DataFrame:
    """Per community, next-day score growth of awarded posts beside that of equally old posts without awards."""
    days = _day_scores(popular.where(F.col("subreddit").isNotNull()), "subreddit", "post_id")
    following = Window.partitionBy("subreddit", "post_id").orderBy("created_date")
    seen = days.withColumn("_next", F.lead(F.struct("created_date", "score")).over(following)).where(
        (F.col("score") > 0) & F.col("awards").isNotNull() & F.col("_next.score").isNotNull()
        & (F.col("_next.created_date") == F.date_add("created_date", 1))
    )
    growth, awarded = F.col("_next.score") / F.col("score"), F.col("awards") > 0
    ages = seen.groupBy("subreddit", F.date_diff("created_date", "first_date").alias("age")).agg(
        F.count(F.when(awarded, 1)).alias("n"), F.sum(F.when(awarded, growth)).alias("awarded"), F.avg(F.when(~awarded, growth)).alias("usual")
    ).where("n > 0 and usual is not null")
    return ages.groupBy("subreddit").agg(
        F.sum("n").alias("awarded_days"),
        (F.sum("awarded") / F.sum("n")).alias("awarded_growth"),
        (F.sum(F.col("n") * F.col("usual")) / F.sum("n")).alias("usual_growth"),
    )


def trending_title_words(popular: DataFrame, k: int = 10, days: int = 7) -> DataFrame:
    """Per run date, the ``k`` title words that new posts use most beyond what the days before suggest.

    A post counts on its first date, with each word of its titles there once.
    ``burst`` is the log-likelihood gain of the observed over the expected
    number of posts with the word.
    """
    rows = popular.where(F.col("title").isNotNull()).select("post_id", "created_date", title_words().alias("words"))
    # Folds repeated rows and titles before the per-post window.
    states = rows.groupBy("post_id", "created_date").agg(F.array_distinct(F.flatten(F.collect_set("words"))).alias("words"))
    first = states.groupBy("post_id").agg(F.min_by("words", "created_date").alias("words"), F.min("created_date").alias("created_date"))
    day = F.unix_date("created_date")
    before = Window.orderBy(day).rangeBetween(-days, -1)
    totals = first.groupBy("created_date").agg(F.count(F.lit(1)).alias("_n")).withColumn("_m", F.sum("_n").over(before)).where("_m > 0")
    words = first.select("created_date", F.explode("words").alias("word")).groupBy("created_date", "word").agg(F.count(F.lit(1)).alias("posts"))
    words = words.withColumn("_c", F.coalesce(F.sum("posts").over(Window.partitionBy("word").orderBy(day).rangeBetween(-days, -1)), F.lit(0)))
    scored = words.join(totals, "created_date").withColumn("expected_posts", F.col("_n") * (F.col("_c") + 0.5) / (F.col("_m") + 1)).where(
        F.col("posts") > F.col("expected_posts")
    )
    burst = F.col("posts") * F.log(F.col("posts") / F.col("expected_posts")) - F.col("posts") + F.col("expected_posts")
    ranked = top_per_group(scored.withColumn("burst", burst), ["created_date"], [F.col("burst").desc(), F.col("word").asc()], k)
    return ranked.select("created_date", "rank", "word", "posts", "expected_posts", "burst")


def repost_tracker(popular: DataFrame) -> DataFrame:
    """Posts whose title or text has the same words as an earlier post's, with both best scores.

    Words are compared in order, through a digest, whatever their case, spacing
    and punctuation.  The earliest created post of a set is its original.
    """
    posts = latest_rows(popular, columns=SILVER_POPULAR.names).join(post_lifecycle(popular).select("post_id", "max_score"), "post_id")
    texts = {"title": "title", "text": "selftext"}
    keyed = posts.select(
        "post_id", "author", "created_utc", "max_score",
        F.explode(F.create_map(*[x for kind, c in texts.items() for x in (F.lit(kind), title_words(c))])).alias("matched_on", "_words"),
    ).where(F.size("_words") > 0).withColumn("_key", F.sha2(F.concat_ws(" ", "_words"), 256)).drop("_words")
    age = F.struct(F.col("created_utc").isNull(), "created_utc", "post_id", "author", "max_score")
    originals = keyed.groupBy("matched_on", "_key").agg(F.min(age).alias("_o"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    copies = keyed.join(originals, ["matched_on", "_key"]).where(F.col("post_id") != F.col("_o.post_id"))
    same = (F.col("author") == F.col("_o.author")) & (F.col("author") != "[deleted]")
    return copies.select(
        "matched_on", "post_id", F.col("_o.post_id").alias("original_post_id"), F.coalesce(same, F.lit(False)).alias("same_author"),
        "max_score", F.col("_o.max_score").alias("original_max_score"),
    )


def next_score_forecast(popular: DataFrame) -> DataFrame:
    """Forecast every post's score on the next run date, for the latest month of the history.

    Scores grow by a factor that falls with the number of days a post has been
    popular.  The factors are learned from the months before: summed next
    scores over summed scores.  A day number without an example takes the
    factor of all days, and without any history scores are expected to stay.
    """
    days = popular.groupBy("post_id", "created_date").agg(F.max("score").alias("score"))
    dates = days.select("created_date").distinct()
    dates = dates.withColumn("_next_date", F.lead("created_date").over(Window.orderBy("created_date")))
    month = dates.agg(F.trunc(F.max("created_date"), "month").alias("_month"))
    by_post = Window.partitionBy("post_id").orderBy("created_date")
    known = days.where(F.col("score").isNotNull()).withColumn("_seen", F.row_number().over(by_post)).withColumn(
        "_later", F.lead(F.struct("created_date", "score")).over(by_post)
    )
    known = known.join(F.broadcast(dates), "created_date").join(F.broadcast(month)).withColumn(
        "next_score", F.when(F.col("_later.created_date") == F.col("_next_date"), F.col("_later.score"))
    )
    # Only pairs that lie before the forecast month as a whole are examples.
    past = known.where((F.col("_next_date") < F.col("_month")) & F.col("next_score").isNotNull())
    grouped = past.cube("_seen").agg((F.sum("next_score") / F.nullif(F.sum("score"), F.lit(0))).alias("factor"))
    overall = grouped.where("_seen is null").agg(F.max("factor").alias("_overall"))
    forecast = known.where(F.col("created_date") >= F.col("_month"))
    forecast = forecast.join(F.broadcast(grouped.where("_seen is not null")), "_seen", "left").join(F.broadcast(overall))
    return forecast.select(
        "post_id", "created_date", "score", "next_score",
        (F.col("score") * F.coalesce("factor", "_overall", F.lit(1.0))).alias("predicted_score"),
    )
