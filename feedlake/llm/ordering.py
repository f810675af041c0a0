"""Training-order materialisation: token sequences in a keyed random order, as binary shards.

Texts become one stream of token ids, cut into sequences of equal length.  A
keyed Feistel permutation gives every sequence its global slot: it permutes the
next power of four above the number of sequences, and a slot outside is permuted
again until it falls inside (cycle walking).  The order needs no sort key table
and can be recomputed from the key alone.

Each shard holds a fixed range of slots as little-endian ids with a fixed
stride, so the sequence in slot ``s`` starts at byte ``(s % shard) * stride`` of
shard ``s // shard``, and a reader can resume anywhere.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.tokens import CHUNK_BYTES, TextEncoder, default_vocabulary
from feedlake.llm.words import chunks, mix
from feedlake.sources.workspace import materialize, scratch_root, staging

ROUNDS = 6

Batches = Iterator[pa.RecordBatch]


def slots(index: np.ndarray, count: int, key: str) -> np.ndarray:
    """The slot from 0 to ``count`` - 1 of each sequence index: a permutation chosen by ``key``."""
    half = np.uint64(max(1, -(-max(1, count - 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.frombuffer(hashlib.sha512(key.encode()).digest(), np.uint64)[:ROUNDS]
    slot = index.astype(np.uint64)
    outside = np.ones(len(slot), bool)
    while outside.any():
        left, right = slot[outside] >> half, slot[outside] & mask
        for round_key in keys:
            left, right = right, left ^ (mix(right ^ round_key) & mask)
        slot[outside] = (left << half) | right
        outside = slot >= count
    return slot.astype(np.int64)


def _sequences(vocabulary: str, end_id: int, length: int) -> Callable[[Batches], Batches]:
    """Cut a task's texts into full sequences; the last one is filled up with ``end_id``."""

    def rows(ids: np.ndarray, number: int) -> pa.RecordBatch:
        cut = [pa.compress(x.astype("<u2"), "zstd", asbytes=True) for x in ids.reshape(-1, length)]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.arange(number, number + len(cut))), pa.array(cut, pa.binary())], ["number", "ids"]
        )

    def run(batches: Batches) -> Batches:
        encoder, rest, number = TextEncoder(vocabulary), np.empty(0, np.uint32), 0
        for batch in batches:
            for texts in chunks(batch.column(0), CHUNK_BYTES):
                ids = np.concatenate((rest, encoder.encode(texts, end_id)[0]))
                full = len(ids) // length * length
                yield rows(ids[:full], number)
                rest, number = ids[full:], number + full // length
        if len(rest):
            yield rows(np.pad(rest, (0, length - len(rest)), constant_values=end_id), number)

    return run


def _with_slots(first: dict[int, int], count: int, key: str) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            part = batch.column("part").to_pylist()
            index = np.asarray(batch.column("number")) + np.array([first[p] for p in part], np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(slots(index, count, key)), batch.column("ids")], ["slot", "ids"])

    return run


def _shards(location: str, length: int, per_shard: int) -> Callable[[Batches], Batches]:
    """Write each shard of a sorted partition under a temporary name, then give it its own."""

    def run(batches: Batches) -> Batches:
        store, folder = fs.FileSystem.from_uri(location)
        store.create_dir(folder, recursive=True)
        shard, out, temporary = -1, None, ""

        def finish() -> None:
            if out:
                out.close()
                store.move(temporary, f"{folder}/shard-{shard:08d}.bin")

        for batch in batches:
            slot = np.asarray(batch.column("slot"))
            sums = []
            for s, packed in zip(slot.tolist(), batch.column("ids"), strict=True):
                if s // per_shard != shard:
                    finish()
                    shard = s // per_shard
                    temporary = f"{folder}/.shard-{shard:08d}-{np.random.default_rng().integers(1 << 62):x}"
                    out = store.open_output_stream(temporary)
                ids = pa.decompress(packed.as_buffer(), 2 * length, "zstd", asbytes=True)
                out.write(ids)
                sums.append(zlib.crc32(ids))
            yield pa.RecordBatch.from_arrays(
                [batch.column("slot"), pa.array(slot // per_shard), pa.array(slot % per_shard * 2 * length), pa.array(sums, pa.int64())],
                ["slot", "shard", "byte_offset", "ids_crc32"],
            )
        finish()

    return run


def write_training_order(
    docs: DataFrame, key: str, location: str | None = None, vocabulary: str | None = None,
    length: int = 2048, per_shard: int = 4096, end_id: int = 1, text_col: str = "text",
) -> DataFrame:
    """Write all texts as shards of token sequences in the order that ``key`` chooses.

    Every text is closed by ``end_id``; null and empty texts are that id alone.
    Ids are two bytes each, so the vocabulary must have at most 65,536.  Returns
    one row per sequence: ``slot``, ``shard``, ``byte_offset`` and ``ids_crc32``,
    which a reader can check.  ``location`` is a folder that all executors
    reach; without one the shards go to the checkpoint folder.  A task that runs
    again writes the same shard anew.  An empty table gives no shard.
    """
    spark = docs.sparkSession
    location = location or scratch_root(spark, "shards")
    with staging(spark) as stage:
        cut = stage(
            docs.select(text_col).mapInArrow(_sequences(vocabulary or default_vocabulary(), end_id, length), "number long, ids binary")
            .withColumn("part", F.spark_partition_id())
        )
        sizes = cut.groupBy("part").count().orderBy("part").collect()  # one row per task
        first, count = {}, 0
        for part, size in sizes:
            first[part], count = count, count + size
        shards = max(1, -(-count // per_shard))
        placed = cut.mapInArrow(_with_slots(first, count, key), "slot long, ids binary")
        ordered = placed.repartitionByRange(shards, F.floor(F.col("slot") / per_shard)).sortWithinPartitions("slot")
        return materialize(
            ordered.mapInArrow(_shards(location, length, per_shard), "slot long, shard long, byte_offset long, ids_crc32 long")
        )
