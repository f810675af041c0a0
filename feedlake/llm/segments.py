"""N-best segmentation of texts into the pieces of a SentencePiece vocabulary.

The ways to cut a text into pieces form a lattice.  A forward Viterbi pass gives
each position its best score, which is the exact remaining cost of an A* search
that runs backward from the end; complete paths leave that search best first.

No piece crosses certain pairs of neighbouring characters, such as a letter and
the space after it, so a text's lattice falls into short independent parts.
The forward pass gives each distinct part's best path and what its second best
would lose.  Only the few parts of a text that lose least by a change can differ
from the best, so only those are searched for more paths.
"""

from __future__ import annotations

import os
from bisect import insort
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.words import BYTE_VALUES, Texts, chunks, span_hash

PIECE_VOCABULARY = "piece_bpe_32k.model"
#: Bytes of distinct parts that are segmented together, and the longest part among them.
TOGETHER = 1 << 16
LONG_PART = 1024
#: Bytes of texts that are encoded, and ids that are decoded, at a time.
ENCODED_BYTES = 1 << 18
DECODED_IDS = 1 << 17
SPACE = "▁"
NOWHERE = float("-inf")
#: More than sums of the same scores in another order differ by.
ROUNDING = 1e-6
#: Bytes of the UTF-8 character that starts with a byte; 0 inside a character.
WIDTH = np.repeat(np.array([1, 0, 2, 3, 4], np.int8), [0x80, 0x40, 0x20, 0x10, 0x10])

Batches = Iterator[pa.RecordBatch]
Path = tuple[float, tuple[int, ...]]
Change = tuple[float, tuple[tuple[int, int], ...]]


def default_pieces() -> str:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_VOCABULARY)


class Lattice:
    """Best segmentations of short strings, where a space stands for the space mark of the pieces."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int]):
        self.pieces: dict[str, tuple] = {piece[:k]: () for piece in pieces for k in range(1, len(piece))}
        self.pieces.update({piece: (score, (i,)) for piece, (i, score) in pieces.items()})
        self.longest = max(map(len, pieces), default=1)
        self.byte_ids = byte_ids
        self.byte_score = min((score for _, score in pieces.values()), default=0.0) - 10

    def _spelled(self, character: str) -> tuple[float, tuple[int, ...]]:
        """Score and ids of a character that is no piece, spelled in bytes."""
        raw = character.encode("utf-8", "surrogatepass")
        return self.byte_score * len(raw), tuple(self.byte_ids[b] for b in raw)

    def forward(self, text: str) -> tuple[list[float], float, list[tuple[int, tuple[int, ...]]]]:
        """Per position the best score and the last step that gives it, and the second best score of the whole text."""
        size = len(text)
        first = [0.0] + [NOWHERE] * size
        second = [NOWHERE] * (size + 1)
        steps: list[tuple[int, tuple[int, ...]]] = [(0, ())] * (size + 1)
        find = self.pieces.get
        for start in range(size):
            base, other = first[start], second[start]
            end = start + 1
            edge = find(text[start:end]) or self._spelled(text[start])
            while edge is not None:  # else no piece begins like this
                if edge:
                    reached = base + edge[0]
                    if reached > first[end]:
                        changed = other + edge[0]
                        second[end] = changed if changed > first[end] else first[end]
                        first[end] = reached
                        steps[end] = (start, edge[1])
                    elif reached > second[end]:
                        second[end] = reached
                end += 1
                if end > size:
                    break
                edge = find(text[start:end])
        return first, second[size], steps

    def top(self, text: str) -> tuple[float, float, tuple[int, ...]]:
        """Score of the best segmentation, what the second best loses against it, and the best one's ids."""
        scores, runner_up, steps = self.forward(text)
        taken, at = [], len(text)
        while at:
            at, ids = steps[at]
            taken.append(ids)
        return scores[-1], scores[-1] - runner_up, tuple(i for ids in reversed(taken) for i in ids)

    def best(self, text: str, n: int) -> list[Path]:
        """Up to ``n`` (score, ids) of ``text``, best first; ties fall the same way on every run.

        As remaining costs are exact, each waiting entry stands for one complete
        path, so no more entries wait than paths are still wanted.
        """
        ahead, _, _ = self.forward(text)
        find = self.pieces.get
        serial = 0
        waiting: list[tuple] = [(-ahead[-1], serial, len(text), 0.0, None)]
        paths: list[Path] = []
        while waiting and len(paths) < n:
            _, _, at, score, taken = waiting.pop(0)
            if at == 0:
                ids: list[int] = []
                while taken:
                    ids += taken[0]
                    taken = taken[1]
                paths.append((score, tuple(ids)))
                continue
            wanted = n - len(paths)
            for start in range(max(0, at - self.longest), at):
                edge = find(text[start:at]) or (self._spelled(text[start]) if start == at - 1 else None)
                if edge:
                    total = score + edge[0]
                    cost = -(total + ahead[start])
                    if len(waiting) < wanted or cost < waiting[-1][0]:
                        serial += 1
                        insort(waiting, (cost, serial, start, total, (edge[1], taken)))
                        del waiting[wanted:]
        return paths


class Tops(NamedTuple):
    """The best segmentation of each of many parts: ``size`` ids of ``flat`` from ``begin``."""

    score: np.ndarray
    loss: np.ndarray
    begin: np.ndarray
    size: np.ndarray
    flat: np.ndarray


class PieceTree:
    """Takes the forward pass of ``Lattice`` over many short parts at once, with the same sums and ties."""

    def __init__(self, pieces: dict[str, tuple[int, float]]):
        known = {piece.encode(): found for piece, found in pieces.items()}
        inner = dict.fromkeys([b"", *(piece[:k] for piece in known for k in range(1, len(piece)))])
        nodes = {start: n for n, start in enumerate([*inner, *(piece for piece in known if piece not in inner)])}
        self.inner = len(inner)
        self.after = np.full((len(inner), 256), len(nodes), np.min_scalar_type(len(nodes)))
        self.piece = np.full(len(nodes) + 1, -1, np.int32)
        self.score = np.zeros(len(nodes) + 1)
        for start, n in nodes.items():
            if start:
                self.after[nodes[start[:-1]], start[-1]] = n
            if start in known:
                self.piece[n], self.score[n] = known[start]

    def _edges(self, data: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and node of every piece in ``data`` that ends by its start's ``stop``."""
        at, node, length, found = np.arange(len(data)), np.zeros(len(data), self.after.dtype), 0, []
        while len(at):
            node = self.after[node, data[at + length]]
            length += 1
            hit = self.piece[node] >= 0
            found.append((at[hit], np.full(np.count_nonzero(hit), length), node[hit]))
            on = (node < self.inner) & (at + length < stop[at])
            at, node = at[on], node[on]
        return tuple(np.concatenate(column) for column in zip(*found, strict=True))

    def tops(self, data: np.ndarray, sizes: np.ndarray) -> tuple[Tops, np.ndarray]:
        """The best segmentations of consecutive parts, and which parts hold a character that is no piece.

        What is found for those parts is incomplete.
        """
        ends = np.cumsum(sizes)
        row = np.repeat(np.arange(len(sizes)), sizes)
        start, length, node = self._edges(data, ends[row])
        spelled = WIDTH[data] > 0
        spelled[start[length == WIDTH[data[start]]]] = False
        unknown = np.bincount(row[spelled], minlength=len(sizes)) > 0

        # A part has one place more than bytes, so each part before moves its places by one.
        depth = start - (ends - sizes)[row[start]]
        order = np.argsort(depth.astype(np.uint16), kind="stable")
        source, node = (start + row[start])[order], node[order]
        target, weight = source + length[order], self.score[node]
        last = ends + np.arange(len(sizes))
        origin = last - sizes
        first, second = np.full((2, len(data) + len(sizes)), NOWHERE)
        step = np.zeros(len(first), np.int64)
        first[origin] = 0.0
        bounds = np.cumsum(np.bincount(depth)).tolist()
        for a, b in zip([0, *bounds], bounds, strict=False):  # edges from one depth never end at the same place
            s, e, w = source[a:b], target[a:b], weight[a:b]
            reached, changed, best = first[s] + w, second[s] + w, first[e]
            better = reached > best
            second[e] = np.where(better, np.maximum(changed, best), np.maximum(second[e], reached))
            first[e] = np.where(better, reached, best)
            step[e[better]] = np.arange(a, b)[better]

        first[last[unknown]] = 0.0
        taken = np.zeros(len(first), bool)
        at, left = last[~unknown], origin[~unknown]
        while len(at):
            taken[at] = True
            at = source[step[at]]
            at, left = at[at > left], left[at > left]
        count = np.concatenate(([0], np.cumsum(taken)))
        begin = count[origin]
        return Tops(first[last], first[last] - second[last], begin, count[last + 1] - begin, self.piece[node[step[taken]]]), unknown


def _changed(best: list[Change], part: int, losses: list[float], n: int) -> list[Change]:
    """The ``n`` cheapest sets of (part, alternative) changes once one more part may change at the given losses."""
    most = best[-1][0] if len(best) == n else np.inf
    more = [(cost + loss, (*taken, (part, k + 1))) for cost, taken in best for k, loss in enumerate(losses) if cost + loss <= most]
    return sorted(best + more)[:n]


def _vocabulary(file: str) -> Iterator[tuple[bytes, float | None]]:
    """What each id of a SentencePiece model file spells, and its score; byte pieces and control marks have none."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=file)
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            yield bytes([int(piece[3:5], 16)]), None
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            yield b"", None
        else:
            yield piece.replace(SPACE, " ").encode(), model.get_score(i)


class PieceEncoder:
    """Finds the ``n`` best segmentations of texts with a SentencePiece model file's pieces and scores."""

    def __init__(self, vocabulary: str, n: int):
        pieces, byte_ids = {}, [0] * 256
        joined = np.zeros((256, 256), bool)
        for i, (raw, score) in enumerate(_vocabulary(vocabulary)):
            if score is not None:
                pieces[raw.decode()] = (i, score)
                if len(raw) > 1:
                    joined[list(raw[:-1]), list(raw[1:])] = True
            elif raw:
                byte_ids[raw[0]] = i
        joined[0x80:] = joined[:, 0x80:] = True
        self.n, self.cut = n, ~joined
        self.lattice, self.tree = Lattice(pieces, byte_ids), PieceTree(pieces)

    def _tops(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> Tops:
        """The best segmentation of each part ``data[start:end]``."""
        sizes = end - start
        tops = Tops(np.zeros(len(sizes)), np.zeros(len(sizes)), *np.zeros((2, len(sizes)), np.int64), np.zeros(0, np.int32))
        alone, flat, filled = [np.flatnonzero(sizes > LONG_PART)], [tops.flat], 0
        short = np.flatnonzero(sizes <= LONG_PART)
        for some in np.split(short, np.flatnonzero(np.diff(np.cumsum(sizes[short]) // TOGETHER)) + 1):
            if len(some):
                ends = np.cumsum(sizes[some])
                taken = np.repeat(start[some] - ends + sizes[some], sizes[some]) + np.arange(ends[-1])
                found, unknown = self.tree.tops(data[taken], sizes[some])
                for column, values in zip(tops[:4], found[:4], strict=True):
                    column[some] = values
                tops.begin[some] += filled
                filled += len(found.flat)
                flat.append(found.flat)
                alone.append(some[unknown])
        for k in np.concatenate(alone).tolist():
            tops.score[k], tops.loss[k], ids = self.lattice.top(data[start[k]:end[k]].tobytes().decode("utf-8", "replace"))
            tops.begin[k], tops.size[k] = filled, len(ids)
            filled += len(ids)
            flat.append(np.array(ids, np.int32))
        return tops._replace(flat=np.concatenate(flat))

    def _others(self, part: str, score: float, ids: tuple[int, ...]) -> list[Path]:
        """Loss and ids of a part's best segmentations after its very best."""
        paths = self.lattice.best(part, self.n)
        return [(score - other, path) for other, path in paths if path != ids][:self.n - 1]

    def encode(self, texts: Texts) -> Iterator[tuple[int, int, float, np.ndarray]]:
        """(text, rank from 0, score, ids) of the best segmentations of each text; an empty one has one without ids."""
        filled = np.diff(texts.offsets) > 0
        data = np.insert(texts.data, texts.offsets[:-1][filled], 0x20)
        offsets = texts.offsets + np.concatenate(([0], np.cumsum(filled)))
        first = np.ones(len(data), bool)
        if len(data):
            first[1:] = self.cut[data[:-1], data[1:]]
            first[offsets[:-1][filled]] = True
        start = np.flatnonzero(first)
        end = np.append(start[1:], len(data))
        part, hashes = pd.factorize(span_hash(BYTE_VALUES[data], start, end))
        one = np.empty(len(hashes), np.int64)
        one[part[::-1]] = np.arange(len(part))[::-1]
        score, loss, begin, size, flat = self._tops(data, start[one], end[one])
        bounds = np.searchsorted(start, offsets)
        searched: dict[int, list[Path]] = {}
        for text in range(len(offsets) - 1):
            own = part[bounds[text]:bounds[text + 1]]
            sizes = size[own]
            ends = np.cumsum(sizes)
            ids = flat[np.repeat(begin[own] - ends + sizes, sizes) + np.arange(sizes.sum())]
            total = float(score[own].sum())
            others = {}
            best: list[Change] = [(0.0, ())]
            for k in np.argsort(loss[own], kind="stable")[:self.n - 1].tolist():
                p = int(own[k])
                if loss[p] == np.inf or (len(best) == self.n and loss[p] > best[-1][0] + ROUNDING):
                    break  # this part and those after it lose more than all that is wanted
                if p not in searched:
                    raw = data[start[one[p]]:end[one[p]]].tobytes()
                    ids_of_best = tuple(flat[begin[p]:begin[p] + size[p]].tolist())
                    searched[p] = self._others(raw.decode("utf-8", "replace"), float(score[p]), ids_of_best)
                others[k] = searched[p]
                best = _changed(best, k, [lost for lost, _ in searched[p]], self.n)
            for rank, (cost, taken) in enumerate(best):
                pieces, at = [], 0
                for k, alternative in sorted(taken):
                    pieces += [ids[at:ends[k] - sizes[k]], np.array(others[k][alternative - 1][1], np.int32)]
                    at = ends[k]
                yield text, rank, total - cost, np.concatenate((*pieces, ids[at:]))


class PieceDecoder:
    """Spells texts from their ids, without the tables that only encoding needs."""

    def __init__(self, vocabulary: str):
        self._texts = pa.array([raw for raw, _ in _vocabulary(vocabulary)], pa.binary())

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """The texts of consecutive runs of ``lengths`` ids."""
        _, ends, data = self._texts.take(pa.array(ids)).buffers()
        stops = np.frombuffer(ends, np.int32)[np.concatenate(([0], np.cumsum(lengths)))].tolist()
        raw = memoryview(data or b"")
        return [bytes(raw[a + 1:b]) for a, b in zip(stops, stops[1:], strict=False)]


@lru_cache(maxsize=1)
def piece_encoder(vocabulary: str, n: int) -> PieceEncoder:
    """The Python worker's encoder for a vocabulary file."""
    return PieceEncoder(vocabulary, n)


@lru_cache(maxsize=1)
def piece_decoder(vocabulary: str) -> PieceDecoder:
    """The Python worker's decoder for a vocabulary file."""
    return PieceDecoder(vocabulary)


def _encoded(vocabulary: str, n: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        encoder = piece_encoder(vocabulary, n)
        for batch in batches:
            for texts in chunks(batch.column(1), ENCODED_BYTES):
                text, rank, score, ids = zip(*encoder.encode(texts), strict=True)
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.array(text) + texts.first)), pa.array(np.array(rank, np.int32) + 1),
                     pa.array(score), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))],
                    ["id", "rank", "score", "ids"],
                )

    return run


def encode_pieces(
    docs: DataFrame, n: int = 1, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The ``n`` best segmentations of every whole text: the id, ``rank`` from 1, ``score`` and ``ids``.

    A text with fewer ways to cut it has fewer rows; a null or empty one has a
    single row without ids.  Characters outside the vocabulary become byte
    pieces.  Repeated rows give repeated results; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(
        _encoded(vocabulary or default_pieces(), n),
        f"id {rows.schema['id'].dataType.simpleString()}, rank int, score double, ids array<int>",
    ).withColumnRenamed("id", id_col)


def _decoded(vocabulary: str) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        decoder = piece_decoder(vocabulary)
        for batch in batches:
            ids = batch.column(batch.num_columns - 1)
            lengths = np.asarray(ids.value_lengths().fill_null(0))
            total = np.cumsum(lengths)
            first = 0
            while first < len(lengths):  # a bounded number of ids at a time, or one long text
                before = total[first] - lengths[first]
                last = max(first + 1, int(np.searchsorted(total, before + DECODED_IDS, "right")))
                texts = decoder.decode(np.asarray(ids[first:last].flatten()), lengths[first:last])
                yield batch.slice(first, last - first).append_column(
                    "text", pa.array([t.decode("utf-8", "replace") for t in texts], pa.string())
                )
                first = last

    return run


def decode_pieces(encoded: DataFrame, vocabulary: str | None = None, ids_col: str = "ids") -> DataFrame:
    """Add the ``text`` that the ids of each row spell; null or empty ids spell an empty text."""
    rows = encoded.select(*(c for c in encoded.columns if c not in (ids_col, "text")), ids_col)
    schema = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes)
    return rows.mapInArrow(_decoded(vocabulary or default_pieces()), f"{schema}, text string")
