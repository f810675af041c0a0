"""Fast whole-text tokenization with a word-level BPE vocabulary.

Such a vocabulary splits a text at white space and between letters, digits and
punctuation before it merges anything, so the parts can be tokenized alone.
Parts repeat all the time: each distinct one goes through the tokenizer once
per task, and texts are put together from the stored ids.  The string of a
special token is a part of its own, which the tokenizer gives that token's id.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd

from feedlake.llm.words import BYTE_VALUES, LOWER, SEPARATOR, Texts, span_hash

WORD_VOCABULARY = "word_bpe_49k.json"
CACHE_ENTRIES = 300_000
CHUNK_BYTES = 1 << 20
_TOGETHER = 500

_DIGIT = 2
# ASCII classes that are always split from each other: 1 letters, 2 digits, 3 marks.
# The apostrophe (contractions), control characters and non-ASCII bytes stay in class 0.
_CLASS = np.zeros(256, np.uint8)
_CLASS[0x21:0x7F] = 3
_CLASS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = 1
_CLASS[0x30:0x3A] = _DIGIT
_CLASS[0x27] = 0


def default_vocabulary() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


@lru_cache(maxsize=1)
def _vocabulary(path: str) -> tuple[object, np.ndarray, list[bytes]]:
    """A worker's tokenizer, which of its ids close a word, and the strings of its special tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    pieces = tokenizer.get_vocab()
    ends = np.zeros(max(pieces.values()) + 1, bool)
    ends[[i for piece, i in pieces.items() if piece.endswith("</w>")]] = True
    return tokenizer, ends, [token.content.encode() for token in tokenizer.get_added_tokens_decoder().values()]


class TextEncoder:
    """Token ids of texts, with a bounded store of the ids of distinct parts."""

    def __init__(self, vocabulary: str):
        self._tokenizer, self._ends, self._special = _vocabulary(vocabulary)
        self._known: dict[int, bytes] = {}

    def _keep_special(self, texts: Texts, cut: np.ndarray) -> None:
        """Let each special token's string start a part and end it."""
        raw = texts.data.tobytes()
        for token in self._special:
            at = raw.find(token)
            while at >= 0:
                end = at + len(token)
                if np.searchsorted(texts.offsets, at, "right") == np.searchsorted(texts.offsets, end - 1, "right"):
                    cut[at + 1:end] = False
                    cut[[at, *([end] if end < len(cut) else [])]] = True
                at = raw.find(token, end)

    def encode(self, texts: Texts, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a chunk (uint32) and each document's offsets into them; ``end_id`` closes each document."""
        inside = ~SEPARATOR[texts.data]
        kind = _CLASS[texts.data]
        cut = np.ones(len(inside), bool)
        if len(inside):
            both = (kind[1:] > 0) & (kind[:-1] > 0) & ((kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT))
            cut[1:] = both | ~inside[:-1]
            cut[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
            self._keep_special(texts, cut)
        start = np.flatnonzero(inside & cut)
        stop = np.append(cut[1:] | ~inside[1:], True) if len(inside) else inside
        end = np.flatnonzero(inside & stop) + 1
        data = LOWER[texts.data]
        part, hashes = pd.factorize(span_hash(BYTE_VALUES[data], start, end))
        first = np.empty(len(hashes), np.int64)
        first[part[::-1]] = np.arange(len(part))[::-1]
        ids = self._ids(data, hashes.tolist(), start[first], end[first])
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.uint32)
        row = np.searchsorted(texts.offsets, start, "right") - 1
        n = len(texts.offsets) - 1
        size = lengths[part]
        at = (np.cumsum(lengths) - lengths)[part]
        if end_id is not None:  # an end id is one more part after each document's own
            where = np.searchsorted(row, np.arange(n), "right")
            row, size = np.insert(row, where, np.arange(n)), np.insert(size, where, 1)
            at, flat = np.insert(at, where, len(flat)), np.append(flat, np.uint32(end_id))
        begin = np.cumsum(size) - size
        out = flat[np.repeat(at - begin, size) + np.arange(size.sum())]
        per_text = np.bincount(row, size, minlength=n).astype(np.int64)
        return out, np.concatenate(([0], np.cumsum(per_text)))

    def _ids(self, data: np.ndarray, hashes: list[int], start: np.ndarray, end: np.ndarray) -> list[bytes]:
        known = self._known
        new = [i for i, h in enumerate(hashes) if h not in known]
        if len(known) + len(new) > CACHE_ENTRIES:
            known.clear()
            new = range(len(hashes))
        raw = data.tobytes()
        alone, together = [], []
        for i in new:
            part = raw[start[i]:end[i]].decode("utf-8", "replace")
            (together if part.isascii() and part.isalnum() or part.lower().isalpha() else alone).append((hashes[i], part))
        known.update(self._encode_letters(together))
        found = self._tokenizer.encode_batch_fast([part for _, part in alone], add_special_tokens=False)
        known.update((h, np.asarray(x.ids, np.uint32).tobytes()) for (h, _), x in zip(alone, found, strict=True))
        return [known[h] for h in hashes]

    def _encode_letters(self, parts: list[tuple[int, str]]) -> Iterator[tuple[int, bytes]]:
        """Encode runs of letters many at a time: each ends with the one id that closes a word."""
        lots = [parts[i:i + _TOGETHER] for i in range(0, len(parts), _TOGETHER)]
        texts = [" ".join(part for _, part in lot) for lot in lots]
        for lot, found in zip(lots, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            ids = np.asarray(found.ids, np.uint32)
            ends = np.flatnonzero(self._ends[ids]) + 1
            if len(ends) != len(lot):
                raise ValueError("the vocabulary does not close every word with an end-of-word piece")
            raw, at = ids.tobytes(), 0
            for (h, _), end in zip(lot, (ends * 4).tolist(), strict=True):
                yield h, raw[at:end]
                at = end
