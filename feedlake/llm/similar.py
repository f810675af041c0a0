"""Exact Jaccard join of documents over word shingles, as groups of linked documents.

Two documents link when their sets of word shingles have a Jaccard similarity
of at least a given percentage.  The join rests on set relations:

* shingles are ordered rarest first, and a set is indexed only under its first
  shingles, enough for any partner to share one of them (prefix filter).  Each
  index entry carries the set's size and the shingle's position, so whole
  blocks of a list that cannot reach the similarity are skipped;
* in each list every set is first compared with the list's most central one
  only.  Sets that link to it share its group, and a set whose distance to it
  is known needs no comparison with sets that the triangle inequality places
  too far away: their answers follow from the central set's.

Rarity comes from counts in a fixed number of slots.  It only orders the shingles,
so its coarseness costs time, never a link.  Texts that share a passage but have
enough words of their own meet in no list at all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.bits import BLOCK_BITS, hash_filter, maybe_in, often_set, slot_counts
from feedlake.llm.components import connected_components
from feedlake.llm.words import Texts, chunks, mix, span_hash, windows, words
from feedlake.sources.workspace import materialize, staging

ORDER_BITS = 28
#: From how many occurrences on a shingle counts as repeated, and as frequent.
FREQUENT = (2, 32)
BINS = 128
_RANK_BITS = 2
RANK_SHIFT = np.uint64(64 - _RANK_BITS)


def _shingles(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each ``width``-word window; a shorter text is one shingle as a whole."""
    found = words(texts, lower=True)
    start, hashes = windows(found.row, found.hash, width)
    n = np.bincount(found.row, minlength=len(texts.offsets) - 1)
    short = np.flatnonzero((n > 0) & (n < width))
    first = (np.cumsum(n) - n)[short]
    return (
        np.concatenate((found.row[start], short)),
        np.concatenate((hashes, span_hash(found.hash, first, first + n[short]))),
    )


def _order_slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def _frequent(texts: DataFrame, width: int) -> np.ndarray:
    """Two filters of the shingles that occur more than once, and often, in the whole corpus.

    They have about two bits for each word, up to ``ORDER_BITS``.
    """
    size = texts.agg(F.sum(F.octet_length(texts.columns[0]))).first()[0] or 0
    bits = min(ORDER_BITS, max(BLOCK_BITS, int(size // 3).bit_length()))

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from slot_counts(
            (_order_slots(_shingles(part, width)[1], bits) for batch in batches for part in chunks(batch.column(0))), most=max(FREQUENT)
        )

    return often_set(texts.mapInArrow(slots, "block int, positions binary"), bits, list(FREQUENT))


def _token_sets(texts: Texts, width: int, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each document's distinct shingles, rarest first: row, token, and per document size and set key."""
    row, hashes = _shingles(texts, width)
    slot = _order_slots(hashes, (8 * ranks.shape[1]).bit_length() - 1)
    rank = sum((often[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 for often in ranks).astype(np.uint64)
    tokens = (rank << RANK_SHIFT) | (mix(hashes) >> (np.uint64(64) - RANK_SHIFT))
    order = np.lexsort((tokens, row))
    row, tokens = row[order], tokens[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (tokens[1:] != tokens[:-1])
    row, tokens = row[new], tokens[new]
    size = np.bincount(row, minlength=len(texts.offsets) - 1)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(tokens), dtype=np.uint64)))
    end = np.cumsum(size)
    return row, tokens, size, mix(total[end] - total[end - size] + size.astype(np.uint64))


def _bin_counts(row: np.ndarray, tokens: np.ndarray, rows: int) -> pa.Array:
    """How many of each set's shingles fall into each of ``BINS`` bins, modulo 256 in a byte each."""
    counts = np.bincount(row * BINS + (tokens % np.uint64(BINS)).astype(np.int64), minlength=rows * BINS)
    return pa.array([x.tobytes() for x in counts.astype(np.uint8).reshape(rows, BINS)], pa.binary())


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _prefixes(width: int, percent: int, ranks) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(1), rows=4096):
                row, tokens, size, key = _token_sets(texts, width, ranks.value)
                position = np.arange(len(row)) - (np.cumsum(size) - size)[row]
                length = np.where(size > 0, size - (percent * size + 99) // 100 + 1, 0)
                # The first tokens, of rank 0, occur nowhere else.
                taken = (position < length[row]) & (tokens >> RANK_SHIFT > 0)
                lengths = np.bincount(row[taken], minlength=len(size))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(size)), pa.array(key.view(np.int64), mask=size == 0), pa.array(size),
                     pa.array(length - lengths), _lists(tokens[taken], lengths), _bin_counts(row, tokens, len(size))],
                    ["id", "key", "size", "skipped", "prefix", "bins"],
                )

    return index


def _entries(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One index entry for each prefix shingle that may occur in another document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            lengths = np.asarray(lists.value_lengths())
            token = np.asarray(lists.flatten())
            row = np.repeat(np.arange(len(lengths)), lengths)
            position = np.arange(len(token)) + (np.asarray(batch.column(2)) - np.cumsum(lengths) + lengths)[row]
            take = maybe_in(shared.value, token << _RANK_BITS)
            row = pa.array(row[take])
            yield pa.RecordBatch.from_arrays(
                [pa.array(token[take]), batch.column(0).take(row), batch.column(1).take(row).cast(pa.int32()),
                 pa.array(position[take].astype(np.int32))],
                ["token", "key", "size", "position"],
            )

    return run


def _full_sets(width: int, ranks, wanted) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(0)):
                row, tokens, size, key = _token_sets(texts, width, ranks.value)
                take = (size > 0) & maybe_in(wanted.value, key)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[take].view(np.int64)), _lists(tokens[take[row]], size[take])], ["key", "tokens"]
                )

    return build


def _reachable(a: str, b: str, percent: int):
    """Whether two entries of one list can belong to sets similar enough, by size and position.

    Taken as the first shingle the sets share, what follows it bounds how many
    more they can share.  Linked sets pass at least where that is so.
    """
    size_a, size_b, at_a, at_b = (F.col(f"{x}.{y}") for y in ("size", "position") for x in (a, b))
    most = F.least(size_a - at_a, size_b - at_b)
    return (
        (100 * size_a >= percent * size_b)
        & (100 * size_b >= percent * size_a)
        & ((100 + percent) * most >= percent * (size_a + size_b))
    )


def _block_pairs(lists: DataFrame, percent: int) -> DataFrame:
    """(token, block, other): the pairs of blocks of each list that can hold sets similar enough.

    A block has the entries of about one size and position; its extremes bound them all.
    """
    blocks = lists.groupBy("token", "block").agg(
        F.min("size").alias("least"), F.max("size").alias("most"), F.max(F.col("size") - F.col("position")).alias("left")
    )
    a, b = blocks.alias("a"), blocks.alias("b")
    return a.join(b, F.col("a.token") == F.col("b.token")).where(
        (100 * F.col("a.most") >= percent * F.col("b.least"))
        & (100 * F.col("b.most") >= percent * F.col("a.least"))
        & ((100 + percent) * F.least("a.left", "b.left") >= percent * (F.col("a.least") + F.col("b.least")))
    ).select("a.token", "a.block", F.col("b.block").alias("other"))


def _in_blocks(lists: DataFrame) -> DataFrame:
    """Number the block of each entry: sizes within a fifth of each other, positions within a sixteenth of the size."""
    level = F.floor(F.log("size") / F.log(F.lit(1.2)))
    return lists.withColumn("block", (16 * level + F.least(F.floor(16 * F.col("position") / F.col("size")), F.lit(15))).cast("int"))


def _plausible(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Drop pairs whose bin counts show that too many shingles are in one set only: at least the counts' differences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, BINS) for c in (3, 4))
            apart = np.minimum(a - b, b - a).sum(axis=1, dtype=np.int64)  # bytes wrap around, as the counts do
            keep = (100 + percent) * apart <= (100 - percent) * np.asarray(batch.column(2))
            yield batch.select([0, 1]).filter(pa.array(keep))

    return run


def _compared(
    pairs: DataFrame, bins: DataFrame, texts: DataFrame, width: int, percent: int, ranks: Broadcast, stage: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """(a, b, distance, linked) of each pair of set keys, from the whole sets."""
    counted = pairs.distinct().join(bins.toDF("a", "size_a", "bins_a"), "a").join(bins.toDF("b", "size_b", "bins_b"), "b")
    sizes = (F.col("size_a") + F.col("size_b")).alias("sizes")
    pairs = stage(counted.select("a", "b", sizes, "bins_a", "bins_b").mapInArrow(_plausible(percent), "a long, b long"))
    wanted = hash_filter(pairs.select("a").union(pairs.select("b")))
    sets = stage(
        texts.mapInArrow(_full_sets(width, ranks, wanted), "key long, tokens array<long>")
        .groupBy("key").agg(F.first("tokens").alias("tokens"))
    )
    both = pairs.join(sets.select(F.col("key").alias("a"), F.col("tokens").alias("of_a")), "a").join(
        sets.select(F.col("key").alias("b"), F.col("tokens").alias("of_b")), "b"
    )
    shared = both.select(
        "a", "b", F.size(F.array_intersect("of_a", "of_b")).alias("shared"), (F.size("of_a") + F.size("of_b")).alias("sizes")
    )
    union = F.col("sizes") - F.col("shared")
    return stage(shared.select(
        "a", "b", (1 - F.col("shared") / union).alias("distance"), (100 * F.col("shared") >= percent * union).alias("linked")
    ))


def similar_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents linked, directly or through others, by similar sets of word shingles.

    Returns one row per input row: the id, ``n_shingles`` (size of its set) and
    ``component_id`` (smallest id of its group).  Words are lower-cased in
    A-Z; a text shorter than a shingle is one shingle; a null or wordless text
    has an empty set and is a group of its own.  Repeated rows are grouped
    together; a null id takes part by its text but never names a group, unless
    the whole group has none (then the component is null).  Other columns are
    ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ranks = spark.sparkContext.broadcast(_frequent(rows.select("text"), width))
    id_type = rows.schema["id"].dataType.simpleString()
    with staging(spark) as stage:
        documents = stage(
            rows.mapInArrow(_prefixes(width, percent, ranks), f"id {id_type}, key long, size long, skipped long, prefix array<long>, bins binary")
        )
        # Equal sets have one key: only a shingle that different sets hold can find anything.
        tokens = documents.select("key", F.explode("prefix").alias("token"))
        repeated = tokens.groupBy("token").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high")
        shared = hash_filter(repeated.select(F.shiftleft("token", _RANK_BITS)))
        index = stage(
            documents.select("key", "size", "skipped", "prefix")
            .mapInArrow(_entries(shared), "token long, key long, size int, position int").dropDuplicates(["token", "key"])
        )
        texts = rows.select("text")
        bins = documents.where("key is not null").groupBy("key").agg(F.first("size").alias("size"), F.first("bins").alias("bins"))
        bins = stage(bins.join(index.select("key").distinct(), "key", "left_semi"))
        central = index.groupBy("token").agg(F.min(F.struct("position", "key", "size")).alias("c"))
        first = _compared(
            index.alias("e").join(central, "token")
            .where((F.col("e.key") != F.col("c.key")) & _reachable("e", "c", percent))
            .select(F.col("e.key").alias("a"), F.col("c.key").alias("b")),
            bins, texts, width, percent, ranks, stage,
        )
        links = first.where("linked").select("a", "b")
        roots = connected_components(links, stage)

        placed = index.join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn(
            "root", F.coalesce("root", "key")
        )
        split = placed.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
        known = first.select(F.col("a").alias("key"), F.col("b").alias("centre"), "distance")
        open_lists = stage(_in_blocks(
            placed.join(split.select("token"), "token")
            .join(central.select("token", F.col("c.key").alias("centre")), "token")
            .join(known, ["key", "centre"], "left")
            .withColumn("distance", F.when(F.col("key") == F.col("centre"), 0.0).otherwise(F.col("distance")))
        ))
        apart = F.coalesce(F.abs(F.col("x.distance") - F.col("y.distance")), F.lit(0.0))
        rest = (
            open_lists.join(_block_pairs(open_lists, percent), ["token", "block"]).alias("x")
            .join(open_lists.alias("y"), (F.col("x.token") == F.col("y.token")) & (F.col("x.other") == F.col("y.block")))
            .where((F.col("x.root") < F.col("y.root")) & _reachable("x", "y", percent))
            .where(apart <= 1 - percent / 100 + 1e-9)
            .select(F.col("x.key").alias("a"), F.col("y.key").alias("b"))
        )
        more = _compared(rest, bins, texts, width, percent, ranks, stage).where("linked").select("a", "b")
        if not more.isEmpty():
            roots = connected_components(links.union(more), stage)
        grouped = documents.select("id", "key", "size").join(roots.withColumnRenamed("node", "key"), "key", "left").select(
            "id", "size", F.coalesce("root", "key").alias("root")
        )
        names = grouped.where("root is not null").groupBy("root").agg(F.min("id").alias("name"))
        result = materialize(
            grouped.join(names, "root", "left").select(
                F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                F.when(F.col("root").isNull(), F.col("id")).otherwise(F.col("name")).alias("component_id"),
            )
        )
    ranks.destroy()
    return result


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group of linked documents the smallest id stays.

    All columns stay.  Rows repeated under one id stay once; rows without an id
    cannot be told apart from their group by name and all stay.
    """
    groups = similar_groups(docs, id_col, text_col, width, percent)
    first = groups.where(F.col(id_col) == F.col("component_id")).select(id_col).distinct()
    named = docs.join(first, id_col, "left_semi").dropDuplicates([id_col, text_col])
    return named.select(docs.columns).union(docs.where(F.col(id_col).isNull()))
