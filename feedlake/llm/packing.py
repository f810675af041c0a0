"""Best-fit packing of tokenized documents into fixed-length training sequences.

Documents are range-sorted by length, so each of the at most ``capacity``
lengths is a class whose members are numbered across partitions.  Packing then
runs in bulk rounds, longest length first: a round offers all documents of one
length to the smallest gaps that hold them, the k-th document takes the k-th gap,
and the gaps shrink before the next round.  All members of a class behave
alike, so a round works on class counts, whose number never grows with the data;
every document finds its place from its length and number alone.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.tokens import CHUNK_BYTES, TextEncoder, default_vocabulary
from feedlake.llm.words import chunks
from feedlake.sources.workspace import materialize, staging

Batches = Iterator[pa.RecordBatch]


def _pieces(vocabulary: str, end_id: int, capacity: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        encoder = TextEncoder(vocabulary)
        for batch in batches:
            for texts in chunks(batch.column(1), CHUNK_BYTES):
                ids, offsets = encoder.encode(texts, end_id)
                size = np.diff(offsets)
                count = -(-size // capacity)
                row = np.repeat(np.arange(len(size)), count)
                piece = np.arange(len(row)) - (np.cumsum(count) - count)[row]
                start = piece * capacity
                length = np.minimum(capacity, size[row] - start)
                begin = (offsets[:-1][row] + start).tolist()
                raw = memoryview(ids.astype("<u4").tobytes())
                crc = [zlib.crc32(raw[4 * b:4 * (b + n)]) for b, n in zip(begin, length.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + texts.first)),
                     *map(pa.array, (piece, start, length)), pa.array(crc, pa.int64())],
                    ["id", "piece", "start", "length", "ids_crc32"],
                )

    return run


def _numbered(capacity: int) -> Callable[[Batches], Batches]:
    """Number the rows of each length within their partition."""

    def run(batches: Batches) -> Batches:
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            length = np.asarray(batch.column("length"))
            order = np.argsort(length, kind="stable")
            count = np.bincount(length, minlength=capacity + 1)
            number = np.empty(len(length), np.int64)
            number[order] = np.arange(len(length)) - np.repeat(np.cumsum(count) - count, count)
            yield batch.append_column("number", pa.array(number + seen[length]))
            seen += count

    return run


def best_fit_rounds(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Place ``counts[n]`` documents of each length n; rows of (length, first number, first sequence, offset).

    A row says that from this number on, documents of this length lie in
    consecutive sequences from the given one, all at the same offset.
    """
    placed: list[tuple[int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []

    def free(size: int, first: int, count: int) -> None:
        if size and count:
            if size not in gaps:
                insort(sizes, size)
            gaps.setdefault(size, []).append((first, count))

    opened = 0
    for length in range(capacity, 0, -1):
        number, left = 0, int(counts[length])
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                count = -(-left // (capacity // length))
                free(capacity, opened, count)
                opened += count
                continue
            size = sizes[at]
            first, count = gaps[size].pop()
            if not gaps[size]:
                del gaps[size], sizes[at]
            taken = min(count, left)
            placed.append((length, number, first, capacity - size))
            free(size, first + taken, count - taken)
            free(size - length, first, taken)
            number, left = number + taken, left - taken
    return np.array(placed, np.int64).reshape(-1, 4)


def _placed(base: np.ndarray, rounds: np.ndarray) -> Callable[[Batches], Batches]:
    """Turn partition, length and number of each piece into its sequence and offset."""

    def run(batches: Batches) -> Batches:
        place = (rounds[:, 0] << 48) | rounds[:, 1]
        order = np.argsort(place)
        class_key = (base[:, 0] << 24) | base[:, 1]
        for batch in batches:
            part, length, number = (np.asarray(batch.column(c)) for c in ("part", "length", "number"))
            number = number + base[np.searchsorted(class_key, (part << 24) | length), 2]
            at = order[np.searchsorted(place[order], (length << 48) | number, "right") - 1]
            sequence = rounds[at, 2] + number - rounds[at, 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "piece", "start", "length", "ids_crc32")),
                 pa.array(sequence), pa.array(rounds[at, 3])],
                ["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    return run


def pack_documents(
    docs: DataFrame,
    vocabulary: str | None = None,
    capacity: int = 4096,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize every text and pack the documents into as few sequences as best fit finds.

    A document is its text's ids followed by ``end_id``; a null or empty text is
    that id alone.  Only documents longer than ``capacity`` are cut, into full
    pieces and a rest.  Returns one row per piece: the id, ``piece``, ``start``,
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.  Repeated rows and
    null ids are packed like any other row; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, piece long, start long, length long, ids_crc32 long"
    with staging(spark) as stage:
        pieces = stage(rows.mapInArrow(_pieces(vocabulary or default_vocabulary(), end_id, capacity), schema))
        sorted_pieces = pieces.repartitionByRange("length", F.xxhash64("id", "piece")).withColumn(
            "part", F.spark_partition_id().cast("long")
        )
        numbered = stage(sorted_pieces.mapInArrow(_numbered(capacity), f"{schema}, part long, number long"))
        # Range partitions meet in at most one length each: partitions + capacity rows.
        classes = numbered.groupBy("part", "length").count().orderBy("length", "part").collect()
        classes = np.array(classes, np.int64).reshape(-1, 3)
        counts = np.bincount(classes[:, 1], classes[:, 2], minlength=capacity + 1).astype(np.int64)
        before = np.cumsum(classes[:, 2]) - classes[:, 2]
        base = np.column_stack((classes[:, :2], before - (np.cumsum(counts) - counts)[classes[:, 1]]))
        base = base[np.lexsort((base[:, 1], base[:, 0]))]
        rounds = best_fit_rounds(counts, capacity)
        return materialize(
            numbered.mapInArrow(_placed(base, rounds), f"{schema}, sequence_id long, offset long")
            .withColumnRenamed("id", id_col)
        )
