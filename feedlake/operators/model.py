"""A model of how likely a post observation is to carry any award.

Features are the community, the format flags, text lengths and the engagement
and award counters of the post's first day, with the days since then.  Only
later days are examples, so no feature comes from the observation it predicts.
Observations are split into training and held-out
sets by a hash of the post id, so all observations of one post fall on the
same side.  Training is Spark ML logistic regression, distributed over the
rows; the community enters through feature hashing, so the feature width is
fixed however many communities appear.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_FEATURES = [
    "log_early_score",
    "log_early_comments",
    "log_early_awards",
    "log_early_gilded",
    "early_upvote_ratio",
    "days_since_first",
    "title_length",
    "selftext_length",
    "is_video",
    "is_self",
    "is_original_content",
    "author_premium",
]

_EARLY = ["score", "num_comments", "total_awards_received", "gilded", "upvote_ratio"]


def _log1p(c: str):
    return F.log1p(F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(0)).cast(T.DoubleType()))


def award_examples(popular: DataFrame, awardings: DataFrame) -> DataFrame:
    """One labelled example per distinct post observation (post, run date).

    The label is 1.0 when the observation has award rows.  All features come
    from the post's first day, which is itself no example; of several rows on
    that day the largest values count.
    """
    awarded = awardings.select("post_id", "created_date").distinct().withColumn("_awarded", F.lit(1.0))
    days = popular.groupBy("post_id", "created_date").agg(
        F.max("subreddit").alias("subreddit"),
        F.max(F.char_length("title")).alias("title_length"),
        F.max(F.char_length("selftext")).alias("selftext_length"),
        *[F.max(F.coalesce(F.col(c), F.lit(False)).cast(T.DoubleType())).alias(c)
          for c in ("is_video", "is_self", "is_original_content", "author_premium")],
        *[F.max(c).alias(c) for c in _EARLY],
    )
    features = [c for c in days.columns if c != "post_id"]
    first = days.groupBy("post_id").agg(F.min_by(F.struct(*features), "created_date").alias("_e"))
    later = days.select("post_id", "created_date").join(first, "post_id").where("created_date > _e.created_date")
    ex = later.join(awarded, ["post_id", "created_date"], "left").select(
        "post_id",
        "created_date",
        F.coalesce("_e.subreddit", F.lit("")).alias("subreddit"),
        _log1p("_e.score").alias("log_early_score"),
        _log1p("_e.num_comments").alias("log_early_comments"),
        _log1p("_e.total_awards_received").alias("log_early_awards"),
        _log1p("_e.gilded").alias("log_early_gilded"),
        F.coalesce(F.col("_e.upvote_ratio"), F.lit(0.0)).alias("early_upvote_ratio"),
        F.datediff("created_date", "_e.created_date").cast(T.DoubleType()).alias("days_since_first"),
        F.coalesce("_e.title_length", F.lit(0)).cast(T.DoubleType()).alias("title_length"),
        F.coalesce("_e.selftext_length", F.lit(0)).cast(T.DoubleType()).alias("selftext_length"),
        "_e.is_video",
        "_e.is_self",
        "_e.is_original_content",
        "_e.author_premium",
        F.coalesce("_awarded", F.lit(0.0)).alias("label"),
    )
    return ex.withColumn("held_out", F.pmod(F.xxhash64("post_id"), F.lit(5)) == 0)


def award_likelihood_model(
    popular: DataFrame, awardings: DataFrame, max_iter: int = 50,
    numeric: Sequence[str] = NUMERIC_FEATURES, community_buckets: int = 1 << 12,
) -> DataFrame:
    """Train on 80% of posts and score the held-out 20%.

    Returns the held-out observations with ``label`` (1.0 when the
    observation has award rows) and ``probability`` of an award.  ``numeric``
    names the numeric features to use; with more communities than
    ``community_buckets`` some share a weight.
    """
    examples = award_examples(popular, awardings)
    train = examples.where(~F.col("held_out"))
    test = examples.where(F.col("held_out"))
    pipeline = Pipeline(
        stages=[
            FeatureHasher(inputCols=["subreddit"], outputCol="_community", numFeatures=community_buckets),
            VectorAssembler(inputCols=[*numeric, "_community"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=1e-3),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test)
    return scored.select(
        "post_id",
        "created_date",
        "subreddit",
        "label",
        vector_to_array("probability")[1].alias("probability"),
    )
