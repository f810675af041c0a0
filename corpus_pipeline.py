"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes what its predecessor kept, as a written table.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.packing import pack_documents
from feedlake.llm.quality import fit_quality, keep_good
from feedlake.llm.queries import KEY
from feedlake.llm.repeats import cut_repeats
from feedlake.llm.similar import one_per_group
from feedlake.llm.surrogates import replace_personal_data
from feedlake.sources.tables import read_table
from feedlake.sources.workspace import materialize


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good(docs, fit_quality(docs, read_table(spark, sf_dir, "labels")))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_per_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document holds."""
    return cut_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by surrogates."""
    return replace_personal_data(docs, KEY).drop("n_replaced").withColumn("n_chars", F.length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", quality),
    ("near copies", near_copies),
    ("repeated passages", repeated_passages),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is a Parquet table that the next stage reads."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
