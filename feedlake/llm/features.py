"""Hashed n-gram counts of texts, as fixed-width vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from feedlake.llm.words import Texts

_SPREAD = np.uint32(2654435761)


def trigram_buckets(texts: Texts, bits: int) -> np.ndarray:
    """The bucket of the three bytes that start at each byte of a chunk (the last two have none)."""
    data = texts.data.astype(np.uint32)
    joined = data[:-2] | (data[1:-1] << np.uint32(8)) | (data[2:] << np.uint32(16))
    return (joined * _SPREAD) >> np.uint32(32 - bits)


def within(texts: Texts, width: int) -> np.ndarray:
    """Row of each byte that starts ``width`` bytes of one document, or -1 where they reach over its end."""
    size = np.diff(texts.offsets)
    row = np.repeat(np.arange(len(size)), size)
    if len(row) < width:
        return row[:0]
    return np.where(row[:len(row) - width + 1] == row[width - 1:], row[:len(row) - width + 1], -1)


def count_rows(row: np.ndarray, bucket: np.ndarray, rows: int, width: int) -> np.ndarray:
    """Dense counts per row and bucket; entries of row -1 are left out."""
    own = row >= 0
    flat = row[own] * width + bucket[own].astype(np.int64)
    return np.bincount(flat, minlength=rows * width).reshape(rows, width).astype(np.float32)


def packed(matrix: np.ndarray) -> pa.Array:
    """Rows of a float matrix as binary values."""
    return pa.array([row.tobytes() for row in np.ascontiguousarray(matrix, np.float32)], pa.binary())
