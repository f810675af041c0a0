"""Alignment of two tokenizers' tokens over the same texts.

Tokenizer A is a byte-level BPE vocabulary, tokenizer B a SentencePiece one.
Both cut a text's bytes into tokens.  Where an A and a B token end at the same
byte, the two are linked and the text is cut: the tokens between two cuts spell
the same bytes in both vocabularies.

All documents of a chunk are merged in lockstep.  One state vector holds an A
and a B pointer for each span of text; every step compares the byte ends that
all pointers stand at, emits the links it finds, advances the pointers behind,
and drops finished spans.  A long document enters as many spans, so no document
runs on alone.

Neither vocabulary joins a space to what stands before it, unless that is a
space too.  Texts are therefore tokenized in parts that start at such spaces,
each distinct part once per task.
"""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.words import BYTE_VALUES, Texts, chunks, span_hash
from feedlake.sources.workspace import materialize, staging

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
SPAN_BYTES = 1024
CACHE_PARTS = 300_000
TOGETHER = 500
_ROWS = 1000
_SPACE = 0x20

# First bytes of characters that are no white space: printable ASCII, and UTF-8 lead bytes that begin none.
_STARTS_WORD = np.zeros(256, bool)
_STARTS_WORD[0x21:0x7F] = _STARTS_WORD[0xC3:0xF5] = True
_STARTS_WORD[[0xE1, 0xE2, 0xE3]] = False

Batches = Iterator[pa.RecordBatch]


def default_vocabularies() -> tuple[str, str]:
    """The byte-level and the piece vocabulary in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, BYTE_VOCABULARY), os.path.join(folder, PIECE_VOCABULARY)


def _byte_level(vocabulary: str):
    """The byte-level tokenizer and the bytes of each of its tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    # Byte-level vocabularies write printable bytes as themselves and number the others from U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    byte = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    spelled = [b""] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab().items():
        spelled[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
    return tokenizer, spelled


def _pieces(vocabulary: str):
    """The SentencePiece processor and the bytes of each of its pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=vocabulary)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return model, [
        bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)
    ]


def possible_pairs(spelled_a: list[bytes], spelled_b: list[bytes]) -> np.ndarray:
    """Every pair of ids that a link can hold, as sorted ``a * len(spelled_b) + b``.

    Tokens that end at one byte of a text spell the same last bytes, so one is
    a suffix of the other.  That bounds the pairs by the vocabularies alone.
    """

    def suffixes(own: list[bytes], other: list[bytes], shortest: int) -> Iterator[tuple[int, int]]:
        ids = defaultdict(list)
        for i, token in enumerate(other):
            ids[token].append(i)
        for i, token in enumerate(own):
            for start in range(shortest, len(token)):
                for j in ids.get(token[start:], ()):
                    yield i, j

    pairs = [a * len(spelled_b) + b for a, b in suffixes(spelled_a, spelled_b, 0)]
    pairs += [a * len(spelled_b) + b for b, a in suffixes(spelled_b, spelled_a, 1)]
    return np.unique(np.array(pairs, np.int64))


def _ends_in_space(part: bytes) -> bool:
    if part[-1] < 0x80:
        return part[-1] <= _SPACE
    return part[-4:].decode("utf-8", "ignore")[-1:].isspace()


def _spread(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The runs of ``size`` values from each ``start``, joined."""
    return values[np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())]


def lockstep_links(ends_a: np.ndarray, ends_b: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of equal values in two ascending arrays, ordered.

    ``bounds`` cuts the range of values into spans that are merged side by side.
    """
    at_a, at_b = (np.searchsorted(ends, bounds, "right") for ends in (ends_a, ends_b))
    a, stop_a, b, stop_b = at_a[:-1], at_a[1:], at_b[:-1], at_b[1:]
    links_a, links_b = [], []
    while True:
        going = (a < stop_a) & (b < stop_b)
        if not going.all():
            a, stop_a, b, stop_b = a[going], stop_a[going], b[going], stop_b[going]
        if not len(a):
            break
        end_a, end_b = ends_a[a], ends_b[b]
        linked = end_a == end_b
        links_a.append(a[linked])
        links_b.append(b[linked])
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
    if not links_a:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first, second = np.concatenate(links_a), np.concatenate(links_b)
    order = np.argsort(first)
    return first[order], second[order]


class Aligned(NamedTuple):
    """The tokens of a chunk's documents in both vocabularies, and the token pairs that end together."""

    ids_a: np.ndarray
    ids_b: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray
    n_links: np.ndarray


class PartTokens:
    """The ids of distinct parts in one vocabulary, one after the other."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], spelled: list[bytes]):
        self._encode, self.spelled = encode, spelled
        self.bytes_of = np.array([len(token) for token in spelled], np.int64)
        self.clear()

    def clear(self) -> None:
        self.ids, self.start, self.size = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, lots: list[list[bytes]]) -> np.ndarray:
        """Encode each lot of parts as one text and store the ids by part; returns which lots they spell byte for byte."""
        same, ids, size = [], [self.ids], [self.size]
        for lot, found in zip(lots, self._encode([b"".join(lot).decode("utf-8", "replace") for lot in lots]), strict=True):
            same.append(b"".join([self.spelled[i] for i in found]) == b"".join(lot))
            found = np.array(found if same[-1] else [], np.int32)
            ends = np.searchsorted(np.cumsum(self.bytes_of[found]), np.cumsum([len(part) for part in lot]), "right")
            ids.append(found)
            size.append(np.diff(ends, prepend=0))
        self.ids, self.size = np.concatenate(ids), np.concatenate(size)
        self.start = np.cumsum(self.size) - self.size
        return np.array(same, bool)


class Aligner:
    """Tokenizes and aligns chunks of texts; keeps the tokens of a bounded number of distinct parts."""

    def __init__(self, vocabulary_a: str, vocabulary_b: str):
        byte_level, spelled_a = _byte_level(vocabulary_a)
        pieces, spelled_b = _pieces(vocabulary_b)
        self._a = PartTokens(lambda texts: [x.ids for x in byte_level.encode_batch_fast(texts, add_special_tokens=False)], spelled_a)
        # Every part begins with a space, which this encoder puts there itself.
        self._b = PartTokens(lambda texts: pieces.encode([text[1:] for text in texts], num_threads=1), spelled_b)
        self._place: dict[int, int] = {}
        self._same = np.zeros(0, bool)

    def _add(self, hashes: list[int], parts: list[bytes], together: int) -> None:
        """Encode new parts, many at a time; those of a lot that isn't spelled alike are tried again alone."""
        lots = [parts[i:i + together] for i in range(0, len(parts), together)]
        same = np.repeat(self._a.add(lots) & self._b.add(lots), [len(lot) for lot in lots]) if lots else np.zeros(0, bool)
        self._place.update(zip(hashes, range(len(self._same), len(self._same) + len(parts)), strict=True))
        self._same = np.append(self._same, same)
        if together > 1 and not same.all():
            odd = np.flatnonzero(~same).tolist()
            self._add([hashes[i] for i in odd], [parts[i] for i in odd], together=1)

    def _places(self, hashes: list[int], part: Callable[[int], bytes]) -> np.ndarray:
        if len(self._same) > CACHE_PARTS:
            self._place.clear()
            self._same = self._same[:0]
            self._a.clear()
            self._b.clear()
        new = [(h, part(i)) for i, h in enumerate(hashes) if h not in self._place]
        # White space at the end of a text would run on into the next part.
        last = [_ends_in_space(p) for _, p in new]
        for together in (TOGETHER, 1):
            own = [x for x, alone in zip(new, last, strict=True) if alone == (together == 1)]
            self._add([h for h, _ in own], [p for _, p in own], together)
        return np.array([self._place[h] for h in hashes], np.int64)

    def align(self, texts: Texts) -> Aligned:
        """Align a chunk.  A text that is empty, or that the two vocabularies don't spell alike, has no tokens."""
        n = len(texts.offsets) - 1
        filled = np.diff(texts.offsets) > 0
        data = np.insert(texts.data, texts.offsets[:-1][filled], _SPACE)
        offsets = texts.offsets + np.concatenate(([0], np.cumsum(filled)))
        first = np.zeros(len(data), bool)
        first[1:-1] = (data[1:-1] == _SPACE) & (data[:-2] != _SPACE) & _STARTS_WORD[data[2:]]
        first[offsets[:-1][filled]] = True
        start = np.flatnonzero(first)
        end = np.append(start[1:], len(data))[:len(start)]
        part, hashes = pd.factorize(span_hash(BYTE_VALUES[data], start, end))
        one = np.empty(len(hashes), np.int64)
        one[part[::-1]] = np.arange(len(part))[::-1]
        raw = data.tobytes()
        place = self._places(hashes.tolist(), lambda i: raw[start[one[i]]:end[one[i]]])[part]
        row = np.searchsorted(offsets, start, "right") - 1
        odd = np.bincount(row, ~self._same[place], minlength=n) > 0
        place, row = place[~odd[row]], row[~odd[row]]
        ids_a, ids_b = (_spread(own.ids, own.start[place], own.size[place]) for own in (self._a, self._b))
        n_a, n_b = (np.bincount(row, own.size[place], minlength=n).astype(np.int64) for own in (self._a, self._b))
        ends_a, ends_b = np.cumsum(self._a.bytes_of[ids_a]), np.cumsum(self._b.bytes_of[ids_b])
        total = int(ends_a[-1]) if len(ends_a) else 0
        link_a, link_b = lockstep_links(ends_a, ends_b, np.append(np.arange(0, total, SPAN_BYTES), total))
        n_links = np.bincount(np.searchsorted(np.cumsum(n_a), link_a, "right"), minlength=n)
        return Aligned(ids_a, ids_b, n_a, n_b, link_a, link_b, n_links)


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)), pa.array(values.astype(np.int32)))


def _each(vocabularies: tuple[str, str], shape: Callable[[pa.Array, Aligned], pa.RecordBatch]) -> Callable[[Batches], Batches]:
    """Align the texts in a batch's second column and give each chunk the wanted shape."""

    def run(batches: Batches) -> Batches:
        aligner = Aligner(*vocabularies)
        for batch in batches:
            for texts in chunks(batch.column(1)):
                yield shape(batch.column(0).slice(texts.first, len(texts.offsets) - 1), aligner.align(texts))

    return run


def _token_lists(ids: pa.Array, found: Aligned) -> pa.RecordBatch:
    before_a, before_b = (np.repeat(np.cumsum(n) - n, found.n_links) for n in (found.n_a, found.n_b))
    return pa.RecordBatch.from_arrays(
        [ids, _lists(found.ids_a, found.n_a), _lists(found.ids_b, found.n_b),
         _lists(found.link_a - before_a, found.n_links), _lists(found.link_b - before_b, found.n_links)],
        ["id", "ids_a", "ids_b", "link_a", "link_b"],
    )


def align_tokens(
    docs: DataFrame, vocabularies: tuple[str, str] | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokens of every whole text in both vocabularies, and which of them end together.

    Returns one row per input row: the id, ``ids_a`` and ``ids_b``, and
    ``link_a`` and ``link_b``, the positions (from 0) of linked tokens in them.
    Texts are tokenized with a space in front; special tokens' strings are
    plain text.  A null or empty text, and one that a vocabulary doesn't spell
    byte for byte, has four empty lists.  Repeated rows give repeated results;
    other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        _each(vocabularies or default_vocabularies(), _token_lists),
        f"id {kind}, ids_a array<int>, ids_b array<int>, link_a array<int>, link_b array<int>",
    ).withColumnRenamed("id", id_col)


def _group_texts(found: Aligned) -> Iterator[bytes]:
    """Each document's groups as ``a1,a2|b1;a3|b2,b3``."""
    n_a, n_b = len(found.ids_a), len(found.ids_b)
    last_a, last_b = np.zeros(n_a, bool), np.zeros(n_b, bool)
    last_a[found.link_a] = last_b[found.link_b] = True
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    # A group's A tokens come first, then its B tokens.
    at_a = np.arange(n_a) + np.concatenate(([0], found.link_b + 1))[group_a]
    at_b = np.arange(n_b) + np.append(found.link_a + 1, n_a)[group_b]
    value, mark = np.empty(n_a + n_b, np.int32), np.empty(n_a + n_b, np.uint8)
    value[at_a], value[at_b] = found.ids_a, found.ids_b
    mark[at_a], mark[at_b] = np.where(last_a, ord("|"), ord(",")), np.where(last_b, ord(";"), ord(","))
    width = len(str(value.max())) if len(value) else 1
    written = np.empty((len(value), width + 1), np.uint8)
    written[:, -1] = mark
    taken = np.ones(written.shape, bool)
    for place in range(width):
        power = 10 ** (width - 1 - place)
        written[:, place] = ord("0") + value // power % 10
        taken[:, place] = (value >= power) | (power == 1)
    ends = np.concatenate(([0], np.cumsum(taken.sum(axis=1))))[np.concatenate(([0], np.cumsum(found.n_a + found.n_b)))]
    raw = written[taken].tobytes()
    for start, end in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        yield raw[start:max(start, end - 1)]


def _summary(pairs, size_b: int) -> Callable[[pa.Array, Aligned], pa.RecordBatch]:
    def shape(ids: pa.Array, found: Aligned) -> pa.RecordBatch:
        code, keys = pd.factorize(found.ids_a[found.link_a].astype(np.int64) * size_b + found.ids_b[found.link_b])
        digests = [hashlib.sha256(text).hexdigest() if text else "" for text in _group_texts(found)]
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(found.n_a), pa.array(found.n_b), pa.array(found.n_links.astype(np.int64)), pa.array(digests, pa.string()),
             _lists(np.searchsorted(pairs.value, keys)[code], found.n_links)],
            ["id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs"],
        )

    return shape


def _slices(batches: Batches) -> Batches:
    """Fewer rows at a time, as each holds a whole text's links."""
    for batch in batches:
        for first in range(0, batch.num_rows, _ROWS):
            yield batch.slice(first, _ROWS)


def _pair_counts(size: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        counts = np.zeros(size, np.int64)
        for batch in _slices(batches):
            counts += np.bincount(np.asarray(batch.column(0).flatten()), minlength=size)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["pair", "n"])

    return run


def _link_scores(shared) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        counts, best = shared.value
        for batch in _slices(batches):
            lists = batch.column(batch.num_columns - 1)
            found = np.asarray(lists.flatten())
            ends = np.cumsum(np.concatenate(([0], np.asarray(lists.value_lengths()))))
            sums = [np.diff(np.concatenate(([0], np.cumsum(values[found])))[ends]) for values in (best, counts)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *map(pa.array, sums)], [*batch.schema.names[:-1], "n_best", "count_sum"]
            )

    return run


def alignment_summary(
    docs: DataFrame, vocabularies: tuple[str, str] | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """How well the two vocabularies' tokens match in every whole text, weighed by the whole corpus.

    Returns one row per input row: the id; ``n_a``, ``n_b``, ``n_groups`` and
    ``n_links`` (tokens, groups between cuts, linked token pairs); ``n_best``,
    links whose id pair is the most frequent of its B id over all texts, ties
    included; ``count_sum``, the sum over links of how often their id pair is
    linked; and ``groups_sha256``, a digest of the groups.  Texts without
    tokens (see ``align_tokens``) have zeros and an empty digest.
    """
    spark = docs.sparkSession
    vocabularies = vocabularies or default_vocabularies()
    spelled_a, spelled_b = _byte_level(vocabularies[0])[1], _pieces(vocabularies[1])[1]
    pairs = possible_pairs(spelled_a, spelled_b)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string"
    with staging(spark) as stage:
        found = stage(rows.mapInArrow(
            _each(vocabularies, _summary(spark.sparkContext.broadcast(pairs), len(spelled_b))), f"{schema}, pairs array<int>"
        ))
        counts = np.zeros(len(pairs), np.int64)
        totals = found.select("pairs").mapInArrow(_pair_counts(len(pairs)), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
        table = totals.toArrow()  # at most one row per possible pair
        counts[np.asarray(table["pair"])] = np.asarray(table["n"])
        most = np.zeros(len(spelled_b), np.int64)
        np.maximum.at(most, pairs % len(spelled_b), counts)
        shared = spark.sparkContext.broadcast((counts, (counts == most[pairs % len(spelled_b)]).astype(np.int64)))
        return materialize(
            found.mapInArrow(_link_scores(shared), f"{schema}, n_best long, count_sum long").select(
                F.col("id").alias(id_col), "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"
            )
        )
