"""Corpus-building queries over a folder of tables.

Each function takes a session and a folder that holds ``documents``, ``pages``,
``embeddings`` and ``labels``, applies one operator to the whole table, and
returns its full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.alignment import alignment_summary
from feedlake.llm.clusters import cluster_vectors
from feedlake.llm.exact import exact_copies
from feedlake.llm.language import fit_languages, identify_language
from feedlake.llm.neighbours import nearest_neighbours
from feedlake.llm.ordering import write_training_order
from feedlake.llm.packing import pack_documents
from feedlake.llm.pages import extract_main_text
from feedlake.llm.quality import fit_quality, judge_quality
from feedlake.llm.repeats import remove_repeats
from feedlake.llm.segments import decode_pieces, encode_pieces
from feedlake.llm.similar import similar_groups
from feedlake.llm.surrogates import replace_personal_data
from feedlake.sources.tables import read_table

#: Orders and surrogates depend on a key; a production run passes its own secret one.
KEY = "corpus"


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Slot, shard, byte offset and checksum of every token sequence, written in keyed random order."""
    return write_training_order(read_table(spark, folder, "documents"), KEY)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and near-copy group of every document."""
    return similar_groups(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_shingles", "component_id"
    )


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's pieces lie in sequences of 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))


def best_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """The eight best piece segmentations of every document: size, score, checksum, and whether they spell the text."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    spelled = decode_pieces(encode_pieces(documents, n=8).withColumn("n_pieces", F.size("ids").cast("long")).withColumn(
        "ids_hash", F.xxhash64("ids")
    ))
    return spelled.select("doc_id", "rank", "n_pieces", "score", "ids_hash", F.sha2("text", 256).alias("text_sha256"))


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and a digest of every document without passages that earlier documents hold."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def private_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    return replace_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"), KEY)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them by a hash of the id."""
    documents = read_table(spark, folder, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    )
    model = fit_languages(documents.where("not held_out"))
    found = identify_language(documents.select("doc_id", "text"), model)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return judge_quality(documents, fit_quality(documents, read_table(spark, folder, "labels")))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector after five rounds around forty centroids."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, and whether it is the one that stays."""
    return exact_copies(read_table(spark, folder, "documents"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document."""
    return alignment_summary(read_table(spark, folder, "documents"))
