"""Quality rules for documents: fixed text statistics and a trained classifier.

The classifier is a logistic regression over hashed words and character
trigrams.  It is fitted on a bounded sample of labelled documents, its scores
are calibrated to probabilities on labelled documents it was not fitted on, and
texts are scored in Arrow batches against a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.features import count_rows, packed, trigram_buckets, within
from feedlake.llm.words import BYTE_VALUES, SEPARATOR, Texts, Words, chunks, span_hash, windows, words

BITS = 12
WIDTH = 1 << BITS
SYMBOLS = b"#*$%&|<>"
KEEP_FROM = 0.5

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS)] = True
_RULES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

Batches = Iterator[pa.RecordBatch]


class Classifier(NamedTuple):
    """Weights of word buckets then trigram buckets, and the calibration of their sum."""

    weights: np.ndarray
    slope: float
    shift: float


def _per_text(texts: Texts, flags: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flags)))
    return total[texts.offsets[1:]] - total[texts.offsets[:-1]]


def _repeated_words(found: Words, n: int, width: int = 3) -> np.ndarray:
    """Words inside a run of ``width`` words that its text holds twice or more."""
    start, hashes = windows(found.row, found.hash, width)
    order = np.lexsort((hashes, found.row[start]))
    same = (np.diff(hashes[order].view(np.int64)) == 0) & (np.diff(found.row[start][order]) == 0)
    again = np.zeros(len(start), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(len(found.row), bool)
    for shift in range(width):
        covered[start[again] + shift] = True
    return np.bincount(found.row[covered], minlength=n)


def _repeated_lines(texts: Texts) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    n = len(texts.offsets) - 1
    breaks = np.flatnonzero(texts.data == 0x0A)
    start = np.unique(np.concatenate((texts.offsets[:-1], breaks + 1)))  # an empty text starts where the next one does
    owner = np.searchsorted(texts.offsets[:-1], start, "right") - 1
    end = np.minimum(np.append(breaks, len(texts.data))[np.searchsorted(breaks, start)], texts.offsets[1:][owner])
    end = np.maximum(end, start)
    filled = np.concatenate(([0], np.cumsum(~SEPARATOR[texts.data])))
    worded = filled[end] > filled[start]
    start, end, owner = start[worded], end[worded], owner[worded]
    hashes = span_hash(BYTE_VALUES[texts.data], start, end)
    order = np.lexsort((hashes, owner))
    same = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    return np.bincount(owner[order][1:][same], minlength=n)


def _statistics(texts: Texts, found: Words) -> list[np.ndarray]:
    n = len(texts.offsets) - 1
    characters = ~SEPARATOR[texts.data] & ((texts.data & 0xC0) != 0x80)
    return [
        np.bincount(found.row, minlength=n),
        _per_text(texts, characters),
        _per_text(texts, _SYMBOL[texts.data]),
        _repeated_lines(texts),
        _repeated_words(found, n),
    ]


def _word_buckets(found: Words) -> np.ndarray:
    return (found.hash >> np.uint64(64 - BITS)).astype(np.int64)


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(1, counts.sum(axis=1, keepdims=True))


def _labelled_features(batches: Batches) -> Batches:
    for batch in batches:
        for texts in chunks(batch.column(1), rows=256):
            n = len(texts.offsets) - 1
            found = words(texts)
            matrix = np.hstack((
                _shares(count_rows(found.row, _word_buckets(found), n, WIDTH)),
                _shares(count_rows(within(texts, 3), trigram_buckets(texts, BITS), n, WIDTH)),
            ))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(texts.first, n) for c in ("good", "turn")), packed(matrix)],
                ["good", "turn", "features"],
            )


def _logistic(features: np.ndarray, good: np.ndarray, decay: float, steps: int) -> tuple[np.ndarray, float]:
    """Gradient descent with momentum on the mean log loss; returns weights and intercept."""
    weights, bias = np.zeros(features.shape[1], features.dtype), 0.0
    speed, bias_speed = np.zeros_like(weights), 0.0
    rate = 4.0 / (np.square(features).sum(axis=1).mean() + 1)
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(features @ weights + bias))) - good
        speed = 0.9 * speed - 0.1 * rate * (features.T @ error / len(good) + decay * weights)
        bias_speed = 0.9 * bias_speed - 0.1 * rate * error.mean()
        weights, bias = weights + speed, bias + bias_speed
    return weights, float(bias)


def fit_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "quality", per_class: int = 600,
) -> Classifier | None:
    """Fit and calibrate the classifier; None when the labels do not hold both classes.

    At most ``per_class`` good and as many bad documents are used, picked by a
    hash of their id, with their whole texts.  A quarter of them calibrates.
    """
    given = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("good"))
    picked = None
    for good in (0, 1):
        some = given.where(F.col("good") == good).distinct().orderBy(F.xxhash64("id"), "id").limit(per_class)
        picked = some if picked is None else picked.union(some)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    sample = texts.join(F.broadcast(picked), "id").dropDuplicates(["id", "good"])
    rows = (
        sample.select("good", "text", F.xxhash64("id", "text").alias("turn"))
        .mapInArrow(_labelled_features, "good int, turn long, features binary").toPandas().sort_values("turn")
    )
    good = rows["good"].to_numpy(np.float32)
    if len(set(good)) < 2:
        return None
    features = np.frombuffer(b"".join(map(bytes, rows["features"])), np.float32).reshape(len(good), -1)
    scale = 1 / np.sqrt(np.square(features).mean(axis=0) + 1e-6)
    calibrating = np.arange(len(good)) % 4 == 0
    if len(set(good[calibrating])) < 2 or len(set(good[~calibrating])) < 2:
        calibrating[:] = True
        fitted = calibrating
    else:
        fitted = ~calibrating
    weights, bias = _logistic(features[fitted] * scale, good[fitted], 1e-3, 300)
    weights = weights * scale
    raw = (features[calibrating] @ weights + bias)[:, None]
    spread = float(raw.std()) or 1.0
    slope, shift = _logistic(raw / spread, good[calibrating], 1e-2, 500)
    slope = float(slope[0]) / spread
    return Classifier(weights, slope, shift + slope * bias)


def _score(texts: Texts, found: Words, model: Classifier) -> np.ndarray:
    n = len(texts.offsets) - 1
    of_words = model.weights[:WIDTH][_word_buckets(found)]
    row = within(texts, 3)
    own = row >= 0
    of_trigrams = model.weights[WIDTH:][trigram_buckets(texts, BITS)[own]]
    raw = np.zeros(n)
    for rows, values in ((found.row, of_words), (row[own], of_trigrams)):
        raw += np.bincount(rows, values, minlength=n) / np.maximum(1, np.bincount(rows, minlength=n))
    return 1 / (1 + np.exp(-(model.slope * raw + model.shift)))


def _verdict(texts: Texts, model: Classifier | None) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The statistics, whether the base rules fail, and the probability of good quality."""
    found = words(texts)
    rules = _statistics(texts, found)
    failed = (rules[0] < 50) | (100 * rules[4] > 50 * rules[0])
    return rules, failed, _score(texts, found, model) if model else np.ones(len(failed))


def _judged(model: Classifier | None, keep_from: float) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for texts in chunks(batch.column(1)):
                rules, failed, score = _verdict(texts, model)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(failed)), *map(pa.array, rules), pa.array(failed),
                     pa.array(~failed & (score >= keep_from)), pa.array(score)],
                    ["id", *_RULES, "base_failed", "kept", "quality"],
                )

    return run


def judge_quality(
    docs: DataFrame, model: Classifier | None, id_col: str = "doc_id", text_col: str = "text", keep_from: float = KEEP_FROM
) -> DataFrame:
    """Text statistics, the classifier's probability and the verdict for every document.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words`` (words in
    three-word runs that occur twice), ``base_failed`` (under 50 words, or over
    half of them repeated), ``kept`` and ``quality``.  A null or empty text has
    no words and fails.  Without a model every document that passes the base
    rules is kept.  Repeated rows give repeated results; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    columns = ", ".join(f"{name} long" for name in _RULES)
    return rows.mapInArrow(
        _judged(model, keep_from),
        f"id {rows.schema['id'].dataType.simpleString()}, {columns}, base_failed boolean, kept boolean, quality double",
    ).withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, model: Classifier | None, text_col: str = "text", keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns."""
    at = docs.columns.index(text_col)

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for texts in chunks(batch.column(at)):
                _, failed, score = _verdict(texts, model)
                yield batch.slice(texts.first, len(failed)).filter(pa.array(~failed & (score >= keep_from)))

    return docs.mapInArrow(run, docs.schema)
