"""Language identification by nearest centroids of character trigrams.

Texts become normalised TF-IDF vectors over hashed trigrams of their letters.
Each language is described by several centroids, found by clustering its sample,
since one language is written in different ways.  A text gets the language of
the centroid with the highest cosine, and is marked as rejected when even that
one is farther away than nearly all texts of the language were in training.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.features import count_rows, packed, trigram_buckets, within
from feedlake.llm.words import Texts, chunks

BITS = 12
WIDTH = 1 << BITS
UNKNOWN = "und"

_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[:128] = 0x20
_LETTERS[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)

Batches = Iterator[pa.RecordBatch]


class Centroids(NamedTuple):
    """Trigram weights, and for each centroid its unit vector, language and least accepted cosine."""

    weights: np.ndarray
    vectors: np.ndarray
    languages: list[str]
    least: np.ndarray


def _trigram_counts(texts: Texts) -> np.ndarray:
    letters = Texts(texts.first, _LETTERS[texts.data], texts.offsets)
    buckets = trigram_buckets(letters, BITS)
    row = within(letters, 3)
    blank = letters.data == 0x20
    if len(row):
        row = np.where(blank[:-2] & blank[1:-1] | blank[1:-1] & blank[2:], -1, row)
    return count_rows(row, buckets, len(texts.offsets) - 1, WIDTH)


def _texts(column: pa.Array) -> Iterator[Texts]:
    for start in range(0, len(column), 1024):
        yield from (
            t._replace(first=t.first + start) for t in chunks(pc.utf8_lower(column.slice(start, 1024)), rows=256)
        )


def _unit(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(1e-9, np.linalg.norm(matrix, axis=1, keepdims=True))


def _document_counts(batches: Batches) -> Batches:
    """How many of a task's texts hold each trigram; bucket -1 counts the texts."""
    total, held = 0, np.zeros(WIDTH, np.int64)
    for batch in batches:
        for texts in _texts(batch.column(0)):
            counts = _trigram_counts(texts)
            total += len(counts)
            held += (counts > 0).sum(axis=0)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(-1, WIDTH)), pa.array(np.concatenate(([total], held)))], ["bucket", "n"]
    )


def _sample_counts(batches: Batches) -> Batches:
    for batch in batches:
        for texts in _texts(batch.column(2)):
            own = [batch.column(c).slice(texts.first, len(texts.offsets) - 1) for c in (0, 1)]
            yield pa.RecordBatch.from_arrays([*own, packed(_trigram_counts(texts))], ["lang", "turn", "counts"])


def _clusters(vectors: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """Centroids of unit vectors by cosine; starts from vectors far apart from each other."""
    centres = _unit(vectors.mean(axis=0, keepdims=True))
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack((centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]))
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        used = np.unique(nearest)
        centres = _unit(np.stack([vectors[nearest == c].mean(axis=0) for c in used]))
    return centres


def fit_languages(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 400, centroids: int = 4
) -> Centroids | None:
    """Learn trigram weights from all given texts and centroids from a sample; None without labelled text.

    Rows with a null text or language are left out.  At most ``per_language``
    whole texts of each language, picked by hash, are clustered.
    """
    rows = docs.select(F.col(lang_col).alias("lang"), F.xxhash64(text_col).alias("turn"), F.col(text_col).alias("text"))
    rows = rows.where("lang is not null and text rlike '\\\\p{L}'")
    held = rows.select("text").mapInArrow(_document_counts, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    totals = np.zeros(WIDTH + 1)
    for bucket, n in held.collect():
        totals[bucket + 1] = n
    if not totals[0]:
        return None
    weights = (np.log((1 + totals[0]) / (1 + totals[1:])) + 1e-3).astype(np.float32)

    by_language = Window.partitionBy("lang").orderBy("turn")
    picked = rows.select("lang", "turn").distinct().withColumn("n", F.row_number().over(by_language))
    picked = picked.where(F.col("n") <= per_language).drop("n")
    sample = (
        rows.join(F.broadcast(picked), ["lang", "turn"]).dropDuplicates(["lang", "turn"])
        .mapInArrow(_sample_counts, "lang string, turn long, counts binary").toPandas().sort_values(["lang", "turn"])
    )
    vectors, languages, least = [], [], []
    for language, group in sample.groupby("lang"):
        counts = np.frombuffer(b"".join(map(bytes, group["counts"])), np.float32).reshape(len(group), WIDTH)
        own = _unit(np.log1p(counts) * weights)
        centres = _clusters(own, centroids)
        vectors.append(centres)
        languages += [language] * len(centres)
        least += [np.quantile((own @ centres.T).max(axis=1), 0.01)] * len(centres)
    return Centroids(weights, np.vstack(vectors), languages, np.array(least))


def _predicted(model: Centroids | None) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for texts in _texts(batch.column(1)):
                n = len(texts.offsets) - 1
                known = np.asarray(batch.column(2).slice(texts.first, n).fill_null(False))
                if model is None:
                    nearest, score, least, names = np.zeros(n, int), np.zeros(n), np.ones(n), np.array([UNKNOWN])
                else:
                    cosine = _unit(np.log1p(_trigram_counts(texts)) * model.weights) @ model.vectors.T
                    nearest, score = cosine.argmax(axis=1), cosine.max(axis=1).clip(0, 1)
                    least, names = model.least[nearest], np.array(model.languages)
                lang = np.where(known, names[nearest], UNKNOWN)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, n), pa.array(lang.tolist(), pa.string()),
                     pa.array(np.where(known, score, 0.0).astype(float)), pa.array(~known | (score < least))],
                    ["id", "lang_pred", "score", "rejected"],
                )

    return run


def identify_language(
    docs: DataFrame, model: Centroids | None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The nearest language of every whole text: ``lang_pred``, cosine ``score`` and ``rejected``.

    A null text, or one without a letter, is ``und`` with score 0 and rejected;
    so is every text when there is no model.  A rejected text keeps the name of
    its nearest language.  Repeated rows give repeated results.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(text_col).rlike(r"\p{L}").alias("lettered")
    )
    return rows.mapInArrow(
        _predicted(model),
        f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double, rejected boolean",
    ).withColumnRenamed("id", id_col)
