"""Word statistics over post titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.operators.ranking import top_per_group

# A word: a maximal run of Unicode letters and decimal digits (Java regex classes).
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def title_words(title: str = "title"):
    """The lower-cased words of a title, in order (Unicode default case mapping)."""
    return F.transform(F.regexp_extract_all(F.col(title), F.lit(WORD_PATTERN), 0), lambda w: F.lower(w))


def title_word_counts(popular: DataFrame, k: int = 10) -> DataFrame:
    """The k words used by the most distinct posts' titles in each community.

    Words are exploded per row, folded to distinct (community, word, post)
    triples (shuffled by all three, so a hot community spreads out), counted
    per word, and ranked with the bounded per-group window limit.
    """
    rows = popular.where(F.col("subreddit").isNotNull() & F.col("title").isNotNull())
    words = rows.select("subreddit", "post_id", F.explode(title_words()).alias("word")).distinct()
    counts = words.groupBy("subreddit", "word").agg(F.count(F.lit(1)).cast(T.LongType()).alias("posts"))
    ranked = top_per_group(counts, ["subreddit"], [F.col("posts").desc(), F.col("word").asc()], k)
    return ranked.select("subreddit", "rank", "word", "posts")
