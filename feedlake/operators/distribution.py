"""Distinct counts, quantiles, sketches, heavy hitters and sampling.

Exact per-group order statistics use radix selection (``select_ranks``):
passes over digits of at most 20 bits of the 64-bit value, each an
aggregation into at most 2^20 buckets per group plus a running sum over
those buckets.  No task ever holds a whole group, whatever its size, so a
community with a third of all rows costs the same per task as a small one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.operators.rollups import MONTH
from feedlake.sources.workspace import materialize

_LONG_MIN = -(1 << 63)
# Widest digit resolved per pass: at most 2^20 buckets per group and pass.
_DIGIT_BITS = 20


def select_ranks(
    values: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str | None = None,
) -> DataFrame:
    """Exact k-th smallest value per group, for any number of targets.

    ``values`` holds ``keys``, a BIGINT ``value`` column and optionally a
    ``weight`` (how many times the value occurs).  ``targets`` holds ``keys``,
    a target id ``_tid`` and a 1-based rank ``_t`` no larger than the group's
    total weight.  Returns ``keys``, ``_tid`` and ``value``: the smallest value
    v whose cumulative weight reaches ``_t``.

    Values are mapped to unsigned order by flipping the sign bit.  Leading
    bits shared by the global minimum and maximum are shared by every value
    and fixed up front; the remaining bits are resolved from the top, one
    digit of at most ``_DIGIT_BITS`` bits per pass: a histogram of that digit
    per group, a running sum over its buckets, and the bucket holding the
    target rank.  A pass thus orders at most 2^_DIGIT_BITS buckets per group,
    however large the group.  Scores need one pass, 64-bit hashes four.  All
    passes form one plan; each pass's state (one row per group and target)
    feeds the next pass's join, which adaptive execution broadcasts only when
    its measured size is under the broadcast threshold.  Callers should hand
    in ``values`` already materialised, since every pass reads it.
    """
    keys = list(keys)
    w = F.col(weight).cast(T.LongType()) if weight else F.lit(1).cast(T.LongType())
    vals = values.select(
        *keys, F.col(value).cast(T.LongType()).bitwiseXOR(F.lit(_LONG_MIN)).alias("_u"), w.alias("_w")
    )
    lo, hi = values.agg(F.min(value), F.max(value)).first()
    mask64 = (1 << 64) - 1
    ulo = ((lo if lo is not None else 0) ^ _LONG_MIN) & mask64
    uhi = ((hi if hi is not None else 0) ^ _LONG_MIN) & mask64
    free_bits = (ulo ^ uhi).bit_length()
    prefix = ulo >> free_bits if free_bits < 64 else 0
    if prefix >= 1 << 63:
        prefix -= 1 << 64
    state = targets.select(*keys, "_tid", F.col("_t").cast(T.LongType()).alias("_t"),
                           F.lit(prefix).cast(T.LongType()).alias("_prefix"))
    remaining = free_bits
    while remaining > 0:
        width = min(_DIGIT_BITS, remaining)
        shift = remaining - width
        cand = vals.join(state, keys)
        if shift + width < 64:
            cand = cand.where(F.shiftrightunsigned("_u", shift + width) == F.col("_prefix"))
        digit = F.shiftrightunsigned("_u", shift).bitwiseAND(F.lit((1 << width) - 1)).alias("_d")
        hist = cand.groupBy(*keys, "_tid", "_t", "_prefix", digit).agg(F.sum("_w").alias("_c"))
        win = Window.partitionBy(*keys, "_tid").orderBy("_d").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        hist = hist.withColumn("_cum", F.sum("_c").over(win))
        chosen = hist.where((F.col("_cum") - F.col("_c") < F.col("_t")) & (F.col("_cum") >= F.col("_t")))
        state = chosen.select(
            *keys,
            "_tid",
            (F.col("_t") - (F.col("_cum") - F.col("_c"))).alias("_t"),
            F.shiftleft("_prefix", width).bitwiseOR(F.col("_d")).alias("_prefix"),
        )
        remaining = shift
    return state.select(*keys, "_tid", F.col("_prefix").bitwiseXOR(F.lit(_LONG_MIN)).alias(value))


def _rank_target(n: Column, percent: int) -> Column:
    """ceil(percent/100 * n), in exact integer arithmetic."""
    exact = n.cast(T.DecimalType(38, 0)) * F.lit(percent).cast(T.DecimalType(38, 0))
    return F.ceil(exact / F.lit(100).cast(T.DecimalType(38, 0))).cast(T.LongType())


# Percent points reported by the percentile queries, with their column names.
PERCENTILES = [(50, "p50"), (90, "p90"), (99, "p99")]


def score_percentiles_by_subreddit(popular: DataFrame) -> DataFrame:
    """Exact median, 90th and 99th percentile of observed scores per community.

    The p-quantile is the smallest score v with at least p*n scores <= v.
    Scores are first counted per (community, score), which folds repeats
    before any shuffle, then ranked with radix selection.
    """
    rows = popular.where(F.col("subreddit").isNotNull() & F.col("score").isNotNull())
    counts = materialize(rows.groupBy("subreddit", "score").agg(F.count(F.lit(1)).alias("_n")))
    sizes = counts.groupBy("subreddit").agg(F.sum("_n").cast(T.LongType()).alias("n_scores"))
    targets = sizes.select(
        "subreddit",
        F.explode(
            F.array(*[F.struct(F.lit(p).alias("_tid"), _rank_target(F.col("n_scores"), p).alias("_t"))
                      for p, _ in PERCENTILES])
        ).alias("_x"),
    ).select("subreddit", "_x._tid", "_x._t")
    picked = select_ranks(counts, targets, ["subreddit"], "score", weight="_n")
    wide = picked.groupBy("subreddit").agg(
        *[F.max(F.when(F.col("_tid") == p, F.col("score"))).alias(name) for p, name in PERCENTILES]
    )
    return sizes.join(wide, "subreddit").select("subreddit", "n_scores", "p50", "p90", "p99")


def approx_score_percentiles(popular: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate score percentiles per community from mergeable sketches.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    merges partial summaries across tasks; its rank error is at most
    n/accuracy.
    """
    rows = popular.where(F.col("subreddit").isNotNull() & F.col("score").isNotNull())
    fractions = F.array(*[F.lit(p / 100.0) for p, _ in PERCENTILES])
    agg = rows.groupBy("subreddit").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("n_scores"),
        F.percentile_approx("score", fractions, accuracy).alias("_q"),
    )
    return agg.select(
        "subreddit",
        "n_scores",
        *[F.col("_q")[i].cast(T.LongType()).alias(name) for i, (_, name) in enumerate(PERCENTILES)],
    )


def distinct_authors_by_subreddit_month(popular: DataFrame) -> DataFrame:
    """Exact distinct non-NULL authors per community and month.

    Spark rewrites the single distinct aggregate into two aggregations, the
    first keyed by (month, community, author), which spreads a hot community
    over many reducers.
    """
    return popular.groupBy(*MONTH, "subreddit").agg(
        F.countDistinct("author").cast(T.LongType()).alias("authors")
    )


def approx_distinct_authors(popular: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct authors per community and month via HLL sketches.

    ``hll_sketch_agg`` builds mergeable sketches (exact while small); daily
    sketches could be stored and unioned for long histories.
    """
    return popular.groupBy(*MONTH, "subreddit").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("author", lg_config_k)).cast(T.LongType()).alias("authors_estimate")
    )


def heavy_hitter_authors(popular: DataFrame, share: float = 0.01, items_tracked: int = 10000) -> DataFrame:
    """Authors holding at least ``share`` of all post observations, estimated.

    A frequent-items sketch (``approx_top_k``) is built with partial
    aggregation, so memory is bounded by ``items_tracked`` however many
    authors exist; its count error stays below 3.5/items_tracked of all
    rows.  Reported authors are those whose estimate reaches three quarters
    of the threshold: every true heavy hitter passes, and nobody under half
    of it does.  The sketch is asked for its 2/share most frequent items:
    fewer than that many authors can even hold half the threshold, so no
    qualifying author is cut off.
    """
    candidates = math.ceil(2 / share)
    rows = popular.where(F.col("author").isNotNull())
    sk = rows.agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k(author, {candidates}, {items_tracked})").alias("_top"),
    )
    items = sk.select("_n", F.inline("_top"))
    return items.where(F.col("count") >= F.lit(0.75 * share) * F.col("_n")).select(
        F.col("item").alias("author"), F.col("count").cast(T.LongType()).alias("count_estimate")
    )


def sample_posts_by_subreddit(popular: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Stratified sample: exactly ceil(fraction * m) distinct posts per community.

    Every (community, post) gets a seeded 64-bit hash as its random key; the
    sample is the posts with the smallest keys.  The cut-off key is found
    with radix selection, so a large community is never ranked in one task.
    """
    pairs = popular.where(F.col("subreddit").isNotNull()).select("subreddit", "post_id").distinct()
    keyed = materialize(pairs.withColumn("_r", F.xxhash64(F.lit(seed), "subreddit", "post_id")))
    frac = F.lit(Decimal(repr(fraction))).cast(T.DecimalType(20, 18))
    sizes = keyed.groupBy("subreddit").agg(F.count(F.lit(1)).alias("_m"))
    targets = sizes.select("subreddit", F.lit(0).alias("_tid"),
                           F.ceil(frac * F.col("_m")).cast(T.LongType()).alias("_t"))
    cut = select_ranks(keyed.select("subreddit", "_r"), targets, ["subreddit"], "_r")
    cut = cut.select("subreddit", F.col("_r").alias("_cut"))
    return keyed.join(cut, "subreddit").where(F.col("_r") <= F.col("_cut")).select("subreddit", "post_id")


def _per_post(popular: DataFrame, keys: Sequence[str], flags: dict[str, Column]) -> DataFrame:
    """Fold rows to one per (keys, post_id), OR-ing each flag."""
    return popular.groupBy(*keys, "post_id").agg(
        *[F.max(F.coalesce(c, F.lit(False)).cast(T.IntegerType())).alias(name) for name, c in flags.items()]
    )


def post_format_mix(popular: DataFrame) -> DataFrame:
    """Distinct posts per community and month, and how many had each format flag.

    Two aggregations instead of five distinct counts: rows fold to one per
    post first (shuffled by post, so a hot community spreads out), then the
    per-post flags are summed.
    """
    keys = [*MONTH, "subreddit"]
    flags = {
        "video_posts": F.col("is_video"),
        "self_posts": F.col("is_self"),
        "oc_posts": F.col("is_original_content"),
        "premium_author_posts": F.col("author_premium"),
    }
    posts = _per_post(popular, keys, flags)
    return posts.groupBy(*keys).agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("posts"),
        *[F.sum(name).cast(T.LongType()).alias(name) for name in flags],
    )


def gild_rate_by_subreddit_month(gildings: DataFrame) -> DataFrame:
    """Share of a community's distinct posts in a month that got any gild."""
    keys = [*MONTH, "subreddit"]
    gilded = (F.col("gild_silver") + F.col("gild_gold") + F.col("gild_platinum")) > 0
    posts = _per_post(gildings, keys, {"_gilded": gilded})
    out = posts.groupBy(*keys).agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("posts"),
        F.sum("_gilded").cast(T.LongType()).alias("gilded_posts"),
    )
    return out.withColumn("gild_rate", (F.col("gilded_posts") / F.col("posts")).cast(T.DoubleType()))


def upvote_ratio_summary(popular: DataFrame) -> DataFrame:
    """Mean, lowest and highest upvote ratio per community over its rows."""
    rows = popular.where(F.col("subreddit").isNotNull() & F.col("upvote_ratio").isNotNull())
    return rows.groupBy("subreddit").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("observations"),
        F.avg("upvote_ratio").alias("avg_ratio"),
        F.min("upvote_ratio").alias("min_ratio"),
        F.max("upvote_ratio").alias("max_ratio"),
    )


def deduplicated_monthly_engagement(popular: DataFrame) -> DataFrame:
    """Monthly community engagement counting each post once, at its peak."""
    keys = [*MONTH, "subreddit"]
    peaks = popular.groupBy(*keys, "post_id").agg(
        F.max("score").alias("_peak_score"), F.max("num_comments").alias("_peak_comments")
    )
    return peaks.groupBy(*keys).agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("distinct_posts"),
        F.sum("_peak_score").cast(T.LongType()).alias("total_peak_score"),
        F.sum("_peak_comments").cast(T.LongType()).alias("total_peak_comments"),
    )


def creation_hour_profile(popular: DataFrame) -> DataFrame:
    """Posts and mean peak score per community and UTC hour of creation.

    The hour comes from epoch arithmetic, so the session time zone plays no
    part.
    """
    rows = popular.where(F.col("subreddit").isNotNull() & F.col("created_utc").isNotNull())
    hour = F.pmod(F.floor(F.col("created_utc") / 3600), F.lit(24)).cast(T.IntegerType()).alias("hour")
    peaks = rows.groupBy("subreddit", "post_id", hour).agg(F.max("score").alias("_peak"))
    return peaks.groupBy("subreddit", "hour").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("posts"),
        F.avg("_peak").alias("avg_peak_score"),
    )
