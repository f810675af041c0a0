"""Declared schemas and column contracts of every lake layer.

Bronze keeps every declared post field plus the extra fields that appear on
some days; the silver tables publish fixed column lists whose order is part of
the contract.  Declared types always win over what JSON inference would pick.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields of one award kind inside a post's all_awardings array.
AWARD = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("award_type", T.StringType()),
        T.StructField("award_sub_type", T.StringType()),
        T.StructField("coin_price", T.LongType()),
        T.StructField("coin_reward", T.LongType()),
        T.StructField("count", T.LongType()),
        T.StructField("subreddit_id", T.StringType()),
        T.StructField("icon_url", T.StringType()),
    ]
)

# Award-tier counters: silver, gold, platinum and a tier of unknown meaning.
GILDINGS = T.StructType([T.StructField(f"gid_{i}", T.LongType()) for i in (1, 2, 3, 4)])

# Scalar post fields in listing order, shared by bronze and silver popular.
POST_SCALARS = [
    ("author", T.StringType()),
    ("author_fullname", T.StringType()),
    ("author_premium", T.BooleanType()),
    ("subreddit", T.StringType()),
    ("subreddit_id", T.StringType()),
    ("created_utc", T.DoubleType()),
    ("downs", T.LongType()),
    ("gilded", T.LongType()),
    ("is_original_content", T.BooleanType()),
    ("is_self", T.BooleanType()),
    ("is_video", T.BooleanType()),
    ("name", T.StringType()),
    ("num_comments", T.LongType()),
    ("num_crossposts", T.LongType()),
    ("permalink", T.StringType()),
    ("score", T.LongType()),
    ("selftext", T.StringType()),
    ("selftext_html", T.StringType()),
    ("subreddit_name_prefixed", T.StringType()),
    ("subreddit_subscribers", T.LongType()),
    ("subreddit_type", T.StringType()),
    ("title", T.StringType()),
    ("total_awards_received", T.LongType()),
    ("ups", T.LongType()),
    ("upvote_ratio", T.DoubleType()),
]

# Fields that only some days carry; bronze keeps them, silver drops them.
EXTRA_FIELDS = [("link_flair_text", T.StringType()), ("over_18", T.BooleanType())]

POST = T.StructType(
    [T.StructField("id", T.StringType())]
    + [T.StructField(n, t) for n, t in POST_SCALARS]
    + [
        T.StructField("gildings", GILDINGS),
        T.StructField("all_awardings", T.ArrayType(AWARD)),
    ]
    + [T.StructField(n, t) for n, t in EXTRA_FIELDS]
)

BRONZE = T.StructType(POST.fields + [T.StructField("dateid", T.StringType())])

CALENDAR = [
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("created_date", T.DateType()),
]

SILVER_POPULAR = T.StructType(
    [T.StructField("post_id", T.StringType())]
    + [T.StructField(n, t) for n, t in POST_SCALARS]
    + CALENDAR
)

SILVER_GILDINGS = T.StructType(
    [
        T.StructField("post_id", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("subreddit_id", T.StringType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("gild_silver", T.LongType()),
        T.StructField("gild_gold", T.LongType()),
        T.StructField("gild_platinum", T.LongType()),
        T.StructField("is_video", T.BooleanType()),
        T.StructField("score", T.LongType()),
    ]
    + CALENDAR
)

SILVER_AWARDINGS = T.StructType(
    [
        T.StructField("post_id", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("subreddit_id", T.StringType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("award_sub_type", T.StringType()),
        T.StructField("award_type", T.StringType()),
        T.StructField("coin_price", T.LongType()),
        T.StructField("coin_reward", T.LongType()),
        T.StructField("count", T.LongType()),
        T.StructField("description", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
    + CALENDAR
)

LISTING_PAGES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("object_key", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

SILVER_SCHEMAS = {
    "popular": SILVER_POPULAR,
    "gildings": SILVER_GILDINGS,
    "awardings": SILVER_AWARDINGS,
}


def _typed(df: DataFrame, name: str, dtype: T.DataType) -> Column:
    if name in df.columns:
        return F.col(name).cast(dtype).alias(name)
    return F.lit(None).cast(dtype).alias(name)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Give ``df`` exactly the declared columns: absent ones become typed NULLs.

    Columns present but typed differently are cast to the declared type, so a
    day on which inference saw only NULLs or empty arrays still fits.  Extra
    columns are dropped.
    """
    return df.select(*[_typed(df, f.name, f.dataType) for f in schema.fields])


def project_contract(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select a table's published columns, in their published order."""
    return df.select(*schema.names)
