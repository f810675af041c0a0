"""Vectorised word and window hashing over Arrow text columns.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  Texts are handled as UTF-8 bytes,
a chunk of documents at a time, so memory stays bounded by the chunk size or
the longest single document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * 2 + 1
_BASE = 0x9E3779B97F4A7C15


class Texts(NamedTuple):
    """Documents ``first .. first + len(offsets) - 2`` of a batch as one byte array."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """The words of some documents: owning row, 64-bit hash, byte span."""

    row: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray


def chunks(
    column: pa.Array | pa.ChunkedArray, size: int = CHUNK_BYTES, rows: int = 1 << 16
) -> Iterator[Texts]:
    """Cut a string column into runs of whole documents of about ``size`` bytes and at most ``rows``; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, first + rows, len(column))
        cut = offsets[first:last + 1]
        yield Texts(first, data[cut[0]:cut[-1]], cut - cut[0])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective finaliser that spreads every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _power_table(length: int) -> tuple[np.ndarray, np.ndarray]:
    powers = np.ones((2, length), np.uint64)
    powers[0, 1:], powers[1, 1:] = _BASE, pow(_BASE, -1, 2**64)
    return tuple(np.cumprod(powers, axis=1, dtype=np.uint64))


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    size = CHUNK_BYTES + 1
    while size < length:
        size *= 2
    up, down = _power_table(size)
    return up[:length], down[:length]


def span_hash(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Rabin-Karp hashes of ``values[start:end]`` for many spans at once, from one running sum."""
    up, down = _powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def words(texts: Texts, lower: bool = False) -> Words:
    """All words of a chunk in order; ``lower`` folds A-Z before hashing."""
    inside = ~SEPARATOR[texts.data]
    before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
    after = np.concatenate((inside[1:], [False])) if len(inside) else inside
    edges = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    before[edges] = False
    after[edges[1:] - 1] = False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    data = LOWER[texts.data] if lower else texts.data
    row = np.searchsorted(texts.offsets, start, "right") - 1
    return Words(row, span_hash(BYTE_VALUES[data], start, end), start, end)


def windows(row: np.ndarray, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Start index and hash of every run of ``width`` consecutive words of one document."""
    start = np.arange(max(0, len(row) - width + 1))
    start = start[row[start] == row[start + width - 1]] if len(start) else start
    return start, span_hash(hashes, start, start + width)
