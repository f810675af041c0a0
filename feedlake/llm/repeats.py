"""Removal of long word sequences that repeat across documents.

A window is a fixed number of consecutive words.  A window is removed where its
word sequence also starts in a document with a smaller id; overlapping windows
merge into maximal intervals.  Windows are compared by rolling (Rabin-Karp)
hashes, counted in Spark.

Most windows occur once, so a lossless first pass tells where repeats can be:
each window is named by the smallest hash among the short word groups inside
it.  Equal windows have equal names, and neighbouring windows mostly share one:
they form a run.  Where a smaller document holds a whole run, all its windows are
removed at once.  Windows are compared one by one only in the first document of
each run, and only where runs of one name differ.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.bits import hash_filter, maybe_in
from feedlake.llm.words import SEPARATOR, Texts, Words, chunks, span_hash, windows, words
from feedlake.sources.workspace import materialize, staging

GROUP_WORDS = 10
_PLACE_BITS = 36

Batches = Iterator[pa.RecordBatch]


def _named_windows(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and name of every window: the least hash of the word groups in it."""
    group = max(1, min(GROUP_WORDS, width // 2))
    start = np.arange(max(0, len(found.row) - width + 1))
    least = np.full(len(found.row), np.iinfo(np.uint64).max, np.uint64)
    at, hashes = windows(found.row, found.hash, group)
    least[at] = hashes
    reach, span = 1, width - group + 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        reach += step
    inside = found.row[start] == found.row[start + width - 1] if len(start) else start.astype(bool)
    return start[inside], least[start[inside]]


class Runs(NamedTuple):
    """Consecutive windows under one name, at most as many as a window has words."""

    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    name: np.ndarray


def _runs(found: Words, width: int) -> Runs:
    start, names = _named_windows(found, width)
    row = found.row[start]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (names[1:] != names[:-1])
    at = np.arange(len(row))
    at = np.flatnonzero((at - np.maximum.accumulate(np.where(new, at, 0))) % width == 0)
    return Runs(row[at], start[at], np.diff(np.append(at, len(row))), names[at])


def _run_hashes(found: Words, runs: Runs, width: int) -> np.ndarray:
    """A hash of all the words that the windows of each run cover."""
    return span_hash(found.hash, runs.start, runs.start + runs.count + width - 1)


def _names(width: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for texts in chunks(batch.column(1)):
                runs = _runs(words(texts), width)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(runs.row + texts.first)), pa.array(runs.name.view(np.int64))], ["id", "name"]
                )

    return run


def _places(batch: pa.RecordBatch, texts: Texts, found: Words, row: np.ndarray, start: np.ndarray) -> list[pa.Array]:
    """Ids, and tags joined with the place of a word in its document."""
    tag = np.asarray(batch.column(2).slice(texts.first, len(texts.offsets) - 1))[row]
    place = start - np.searchsorted(found.row, row)
    return [batch.column(0).take(pa.array(row + texts.first)), pa.array((tag << _PLACE_BITS) | place)]


def _repeatable_runs(width: int, repeated) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for texts in chunks(batch.column(1)):
                found = words(texts)
                runs = _runs(found, width)
                runs = Runs(*(part[maybe_in(repeated.value, runs.name)] for part in runs))
                hashes = _run_hashes(found, runs, width)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(runs.name.view(np.int64)), pa.array(hashes.view(np.int64)),
                     *_places(batch, texts, found, runs.row, runs.start), pa.array(runs.count - 1)],
                    ["name", "run", "id", "place", "more"],
                )

    return run


def _windows_of_runs(width: int, wanted) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for texts in chunks(batch.column(1)):
                found = words(texts)
                runs = _runs(found, width)
                own = np.asarray(batch.column(3).slice(texts.first, len(texts.offsets) - 1)).view(np.uint64)[runs.row]
                runs = Runs(*(part[maybe_in(wanted.value, _run_hashes(found, runs, width) ^ own)] for part in runs))
                before = np.cumsum(runs.count) - runs.count
                start = np.repeat(runs.start - before, runs.count) + np.arange(runs.count.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(span_hash(found.hash, start, start + width).view(np.int64)),
                     *_places(batch, texts, found, np.repeat(runs.row, runs.count), start)],
                    ["window", "id", "place"],
                )

    return run


def _covered(row: np.ndarray, hits: pa.ListArray, width: int) -> np.ndarray:
    """Which words lie in a removed window, given each document's window starts."""
    lengths = np.asarray(hits.value_lengths().fill_null(0))
    change = np.zeros(len(row) + 1, np.int64)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    at = np.searchsorted(row, owner) + np.asarray(hits.flatten())
    np.add.at(change, at, 1)
    np.add.at(change, at + width, -1)
    return np.cumsum(change[:-1]) > 0


def _joined(texts: Texts, found: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each document joined by one space."""
    n = len(texts.offsets) - 1
    start, end, row = found.start[keep], found.end[keep], found.row[keep]
    change = np.zeros(len(texts.data) + 1, np.int8)
    change[start] += 1
    change[end] -= 1
    take = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    follows = row[:-1] == row[1:]
    take[end[:-1][follows]] = True
    size = np.concatenate(([0], np.cumsum(take)))[texts.offsets]
    text = np.where(SEPARATOR[texts.data], np.uint8(0x20), texts.data)[take]
    return pa.StringArray.from_buffers(n, pa.py_buffer(size.astype(np.int32)), pa.py_buffer(text.tobytes()))


def _removed(width: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for texts in chunks(batch.column(1)):
                n = len(texts.offsets) - 1
                found = words(texts)
                gone = _covered(found.row, batch.column(2).slice(texts.first, n), width)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, n), pa.array(np.bincount(found.row, minlength=n)),
                     pa.array(np.bincount(found.row[gone], minlength=n)), _joined(texts, found, ~gone)],
                    ["id", "n_words", "n_removed", "kept"],
                )

    return run


def _cut(width: int, text_at: int) -> Callable[[Batches], Batches]:
    """Put the kept words in the place of each text that lost some, and drop texts that lost all."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            starts = batch.column(batch.num_columns - 1)
            for texts in chunks(batch.column(text_at)):
                n = len(texts.offsets) - 1
                rows = batch.slice(texts.first, n)
                found = words(texts)
                gone = _covered(found.row, starts.slice(texts.first, n), width)
                changed = np.bincount(found.row[gone], minlength=n) > 0
                empty = changed & (np.bincount(found.row[~gone], minlength=n) == 0)
                text = pc.if_else(pa.array(changed), _joined(texts, found, ~gone), rows.column(text_at))
                columns = [text if i == text_at else rows.column(i) for i in range(batch.num_columns - 1)]
                yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1]).filter(pa.array(~empty))

    return run


def _place(text_col: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(text_col), _PLACE_BITS + 1)


def _repeated_starts(docs: DataFrame, id_col: str, text_col: str, width: int, stage) -> DataFrame:
    """(id, tag, starts): first words of the removed windows of each text that has any."""
    known = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), _place(text_col).alias("tag"), F.xxhash64(id_col).alias("own")
    ).where("id is not null and text is not null")
    id_type = known.schema["id"].dataType.simpleString()
    spread = (F.min("id").alias("low"), F.max("id").alias("high"))
    names = known.select("id", "text").mapInArrow(_names(width), f"id {id_type}, name long")
    repeated = hash_filter(names.groupBy("name").agg(*spread).where("low < high").select("name"))

    runs = stage(known.mapInArrow(_repeatable_runs(width, repeated), f"name long, run long, id {id_type}, place long, more long"))
    known_runs = stage(runs.groupBy("run").agg(F.first("name").alias("name"), *spread))
    whole = runs.join(known_runs.where("low < high").select("run", "low"), "run").where("id > low").select(
        "id", F.explode(F.array("place", F.col("place") + F.col("more"))).alias("place")
    )

    differing = known_runs.groupBy("name").agg(
        F.min("run").alias("one"), F.max("run").alias("other"), F.min("low").alias("low"), F.max("high").alias("high")
    ).where("one < other and low < high")
    wanted = hash_filter(known_runs.join(differing.select("name"), "name", "left_semi").select(
        F.col("run").bitwiseXOR(F.xxhash64("low"))
    ))
    found = stage(known.mapInArrow(_windows_of_runs(width, wanted), f"window long, id {id_type}, place long"))
    first = found.groupBy("window").agg(*spread).where("low < high").select("window", "low")
    single = found.join(first, "window").where("id > low").select("id", "place")
    return stage(
        whole.union(single).groupBy("id", F.shiftright("place", _PLACE_BITS).alias("tag"))
        .agg(F.collect_list(F.col("place").bitwiseAND((1 << _PLACE_BITS) - 1)).alias("starts"))
    )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 50) -> DataFrame:
    """Remove the words of every ``width``-word window that starts in a smaller document too.

    Returns one row per input row: the id, ``n_words``, ``n_removed`` and
    ``kept``, the remaining words joined by one space.  A null or wordless text
    has no words and an empty ``kept``.  Rows that share an id are never
    compared with each other.  A row without an id keeps all its words and
    removes none elsewhere.  Other columns are ignored.
    """
    with staging(docs.sparkSession) as stage:
        starts = _repeated_starts(docs, id_col, text_col, width, stage)
        rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), _place(text_col).alias("tag"))
        id_type = rows.schema["id"].dataType.simpleString()
        return materialize(
            rows.join(starts, ["id", "tag"], "left").select("id", "text", "starts")
            .mapInArrow(_removed(width), f"id {id_type}, n_words long, n_removed long, kept string")
            .withColumnRenamed("id", id_col)
        )


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 50) -> DataFrame:
    """The rows of ``docs`` without repeated windows in their texts.

    As ``remove_repeats``, but all columns stay, a text without repeats stays
    untouched, and a row whose text lost every word is left out.
    """
    with staging(docs.sparkSession) as stage:
        starts = _repeated_starts(docs, id_col, text_col, width, stage)
        own = (docs[id_col] == starts["id"]) & (_place(text_col) == starts["tag"])
        rows = docs.join(starts, own, "left").select(*(docs[c] for c in docs.columns), starts["starts"].alias("_starts"))
        return materialize(rows.mapInArrow(_cut(width, docs.columns.index(text_col)), docs.schema))
