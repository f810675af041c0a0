"""Bounded bit filters over 64-bit hashes.

A filter keeps one bit per hash bucket in a fixed number of bits, so it can be
broadcast whatever the data volume.  A set bit means "perhaps present": callers
use it only to skip work, and confirm what passes exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 26
_BLOCK = 1 << 15
#: Slots of a counted filter are shuffled as two-byte positions in blocks of this many bits.
BLOCK_BITS = 16
_HELD = 1 << 21


def hash_filter(hashes: DataFrame, bits: int = FILTER_BITS) -> Broadcast:
    """Broadcast a filter of ``2**bits`` bits holding the hashes in the first column."""
    slot = F.shiftrightunsigned(F.col(hashes.columns[0]), 64 - bits) + 1
    blocks = (
        hashes.groupBy(F.bitmap_bucket_number(slot).alias("block"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    )
    filled = np.zeros((1 << bits) // 8, np.uint8)
    for block, part in blocks.toLocalIterator():
        at = (block - 1) * _BLOCK // 8
        filled[at:at + len(part)] = np.frombuffer(bytes(part), np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(filled)


def maybe_in(filled: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash's bit is set."""
    bits = int(len(filled) * 8).bit_length() - 1
    slot = (hashes.view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64)
    return (filled[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def slot_counts(slots: Iterator[np.ndarray], most: int) -> Iterator[pa.RecordBatch]:
    """(block, positions) of a task's slots, for ``often_set``: each at most ``most`` times, a bounded number at once."""

    def emit(held: list[np.ndarray]) -> pa.RecordBatch:
        slot, times = np.unique(np.concatenate(held), return_counts=True)
        slot = np.repeat(slot, np.minimum(times, most))
        blocks, first = np.unique(slot >> BLOCK_BITS, return_index=True)
        positions = (slot & ((1 << BLOCK_BITS) - 1)).astype(np.uint16)
        parts = [p.tobytes() for p in np.split(positions, first[1:])] if len(slot) else []
        return pa.RecordBatch.from_arrays([pa.array(blocks.astype(np.int32)), pa.array(parts, pa.binary())], ["block", "positions"])

    held, size = [], 0
    for part in slots:
        held.append(part)
        size += len(part)
        if size >= _HELD:
            yield emit(held)
            held, size = [], 0
    if size:
        yield emit(held)


def often_set(counts: DataFrame, bits: int, least: list[int]) -> np.ndarray:
    """For each number in ``least``, a row with a filter of the slots that occur at least so often in ``slot_counts`` of all tasks."""

    def count(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        times = np.bincount(np.frombuffer(b"".join(parts["positions"]), np.uint16), minlength=1 << BLOCK_BITS)
        return pd.DataFrame({"block": [key[0]], "bits": [b"".join(np.packbits(times >= n, bitorder="little").tobytes() for n in least)]})

    filled = np.zeros((len(least), 1 << (bits - BLOCK_BITS), 1 << (BLOCK_BITS - 3)), np.uint8)
    for block, part in counts.groupBy("block").applyInPandas(count, "block int, bits binary").toLocalIterator():
        filled[:, block] = np.frombuffer(part, np.uint8).reshape(len(least), -1)
    return filled.reshape(len(least), -1)
