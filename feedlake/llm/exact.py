"""Exact de-duplication of texts by two passes over a Bloom filter.

Texts are equal when they are the same without white space.  The first pass
records each text's hash in a Bloom filter and keeps only the bits that were set
more than once.  The second asks that filter for every text: one with a bit that
was set once has no copy and passes straight through.  The others, real copies
and a few percent of false alarms, are shuffled by their full digest and grouped
exactly.  Texts themselves never move.

A filter has a fixed largest size.  A corpus too large for one is handled in
ranges of hashes, each with its own filter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.bits import often_set, slot_counts
from feedlake.sources.workspace import materialize, staging

WHITE_SPACE = " \t\n\v\f\r"
BITS_PER_ROW = 8
LEAST_BITS, MOST_BITS = 20, 30

Batches = Iterator[pa.RecordBatch]


def _slots(digests: pa.Array, bits: int) -> np.ndarray:
    """The two filter bits of each 32-byte digest."""
    raw = np.frombuffer(b"".join(digests.to_pylist()), ">u8").reshape(-1, 4)
    return (raw[:, 1:3] >> np.uint64(64 - bits)).astype(np.int64)


def _set_bits(bits: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        yield from slot_counts((_slots(batch.column(0), bits).ravel() for batch in batches), most=2)

    return run


def _mark(shared, bits: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            slots = _slots(batch.column("digest"), bits)
            hit = (shared.value[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1
            yield batch.append_column("repeated", pa.array(hit.all(axis=1)))

    return run


def _digest(text_col: str) -> Column:
    """SHA-256 of a text without white space, in hexadecimal; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE, ""), 256)


def exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_bits: int = MOST_BITS
) -> DataFrame:
    """Which rows hold equal texts, and which one of each group stays.

    Returns one row per input row: the id; ``keep_id``, the id of the row of
    its group that stays; ``group_size``; ``kept``; and ``text_sha256``, the
    digest of the text without white space.  The row with the most characters
    stays, then the smallest id; of rows repeated under one id, exactly one.  A
    null text counts as empty.  A null id stays only where its group has no
    other for the longest text.  Other columns are ignored.  ``most_bits`` is
    the power of two of the largest filter.
    """
    with staging(docs.sparkSession) as stage:
        rows = docs.select(
            F.col(id_col).alias("id"),
            F.unhex(_digest(text_col)).alias("digest"),
            F.coalesce(F.char_length(text_col), F.lit(0)).alias("length"),
        )
        digests = stage(rows.withColumn("row", F.monotonically_increasing_id()))
        wanted = max(1, digests.count() * BITS_PER_ROW)
        bits = min(most_bits, max(LEAST_BITS, (wanted - 1).bit_length()))
        ranges = -(-wanted // (1 << bits)) if bits == most_bits else 1
        if ranges > 1:
            part = F.pmod(F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long"), F.lit(ranges)).cast("int")
            digests = stage(digests.withColumn("range", part), "range")
        return materialize(_by_range(digests, ranges, bits, stage).select(
            F.col("id").alias(id_col), F.col("keep_id"), "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
        ))


def _by_range(digests: DataFrame, ranges: int, bits: int, stage: Callable[..., DataFrame]) -> DataFrame:
    spark = digests.sparkSession
    schema = "id {}, digest binary, length int, row long".format(digests.schema["id"].dataType.simpleString())
    done = None
    for k in range(ranges):
        part = digests.where(F.col("range") == k).drop("range") if ranges > 1 else digests
        counts = part.select("digest").mapInArrow(_set_bits(bits), "block int, positions binary")
        shared = spark.sparkContext.broadcast(often_set(counts, bits, [2])[0])
        marked = stage(part.mapInArrow(_mark(shared, bits), f"{schema}, repeated boolean"))
        shared.unpersist()
        repeated = marked.where("repeated")
        order = F.struct(-F.col("length"), F.col("id").isNull(), "id", "row")
        groups = stage(repeated.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"), F.min(order).alias("first")))
        grouped = repeated.join(groups, "digest").select(
            "id", F.col("first.id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "digest"
        )
        alone = marked.where("not repeated").select(
            "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest"
        )
        done = alone.union(grouped) if done is None else done.union(alone).union(grouped)
    return done


def one_per_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: one of each group of equal texts.

    Only the ids and digests of dropped rows are joined.  Rows without an id
    can't be told apart by it and all stay.
    """
    copies = exact_copies(docs.select(id_col, text_col), id_col, text_col).where("not kept")
    key = [id_col, "text_sha256"]
    own = F.col(id_col).eqNullSafe(F.col("keep_id"))
    marked = docs.drop("text_sha256").withColumn("text_sha256", _digest(text_col))
    left = marked.join(copies.where(~own).select(key), key, "left_anti")
    again = copies.where(own).select(key).distinct()
    once = left.join(again, key, "left_semi").dropDuplicates(key)
    return left.join(again, key, "left_anti").select(docs.columns).union(once.select(docs.columns))
