"""Main text of web pages by a linear-chain conditional random field.

A page is read as the sequence of its leaf blocks: runs of text between
block-level tags.  Each block is described by the tags, class names and ids it
lies in and by its text; the field scores these features and the change from
one block to the next, and Viterbi decoding labels the whole page at once.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.page_samples import labelled_pages

INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements without readable text; a raw one reaches to its end tag or the end of the page.
RAW = set("script style title textarea".split())
UNSEEN = RAW | set("head template noscript svg iframe object select button".split())
_CLOSES = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dd", "dt"}, "dd": {"dd", "dt"}, "tr": {"tr", "td", "th"},
           "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_CLOSED_BY_BLOCKS = set("article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())


# As in browsers, a quote only has a meaning where a value starts; elsewhere it is part of a name or value.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)"""
    r"""(?P<attributes>(?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+))?)*+)>"""
    r"""|<[!?/][^>]*+>|(?P<text>[^<]++|<)""",
    re.DOTALL,
)
#: Elements nested deeper count as children of the last one, as in browsers.
MOST_DEPTH = 256
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_REST = re.compile(r"(?P<end>)(?P<tag>)(?P<text>.+)", re.DOTALL)


class Block(NamedTuple):
    """Text between block-level tags, its share of link text, the elements around it, and where it starts."""

    text: str
    linked: float
    path: tuple[str, ...]
    at: int


def _end_of(tag: str, html: str, start: int) -> int:
    """Where an unread element ends; an unclosed one has no content unless it is raw."""
    if tag == "head":
        found = re.compile(r"</head\s*>|(?=<body\b)", re.IGNORECASE).search(html, start)
    else:
        found = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(html, start)
    return found.end() if found else len(html) if tag in RAW else start


def leaf_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order; scripts, styles, comments and form choices have none."""
    blocks: list[Block] = []
    around: list[tuple[str, str]] = []
    parts: list[str] = []
    linked, in_link, begins, at = 0, False, 0, 0
    last_mark = html.rfind(">")
    open_tags: Counter[str] = Counter()
    unclosed: set[str] = set()

    def leave(depth: int) -> None:
        open_tags.subtract(tag for tag, _ in around[depth:])
        del around[depth:]

    def end_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                blocks.append(Block(text, min(1.0, linked / len(text)), tuple(name for _, name in around), begins))
            parts.clear()
            linked = 0

    while found := _MARKUP.match(html, at):
        if found.end() > last_mark and found["text"] == "<":  # nothing behind it can be a tag
            found = _REST.match(html, at)
        at = found.end()
        if text := found["text"]:
            if not parts:
                begins = found.start()
            parts.append(text)
            linked += len(text) * in_link
            continue
        if not found["tag"]:
            continue
        tag = found["tag"].lower()
        if tag in INLINE:
            if tag == "a":
                in_link = not found["end"]
            elif tag == "br" and parts:
                parts.append(" ")
            continue
        end_block()
        if found["end"]:
            if open_tags[tag] > 0:
                leave(max(i for i, (name, _) in enumerate(around) if name == tag))
            continue
        if tag in UNSEEN:
            if tag not in unclosed:
                start, at = at, _end_of(tag, html, at)
                if at == start:  # no later one is closed either
                    unclosed.add(tag)
            continue
        closes = _CLOSES.get(tag, set()) | ({"p"} if tag in _CLOSED_BY_BLOCKS else set())
        while around and around[-1][0] in closes:
            leave(len(around) - 1)
        if tag not in EMPTY and len(around) < MOST_DEPTH:
            open_tags[tag] += 1
            names = " ".join("".join(name) for name in _NAMES.findall(found["attributes"]))
            around.append((tag, f"{tag} {names}".lower()))
    end_block()
    return blocks


@lru_cache(maxsize=4096)
def _path_features(path: tuple[str, ...]) -> tuple[str, ...]:
    found = {"start"}
    for depth, element in enumerate(reversed(path)):
        tag, *names = re.findall(r"[a-z0-9]+", element)
        found.add(f"in {tag}")
        found.add(f"near {tag}" if depth < 2 else "deep")
        found.update(f"name {name}" for name in names)
    return tuple(found)


def _text_features(block: Block) -> tuple[str, ...]:
    text = block.text
    return (
        f"length {min(9, int(math.log2(len(text))))}",
        f"words {min(7, (text.count(' ') + 1).bit_length())}",
        f"linked {math.ceil(block.linked * 3)}",
        f"stop {text[-1] in '.!?。…'}",
        f"sign {'©' in text or '·' in text or '|' in text[:60]}",
    )


class Field(NamedTuple):
    """Weights of each feature for (other, main), and of the step from label to label."""

    features: dict[str, int]
    weights: np.ndarray
    steps: np.ndarray


def _rows(blocks: list[Block], features: dict[str, int], add: bool = False) -> list[list[int]]:
    rows = []
    for block in blocks:
        names = _path_features(block.path) + _text_features(block)
        if add:
            rows.append([features.setdefault(name, len(features)) for name in names])
        else:
            rows.append([features[name] for name in names if name in features])
    return rows


def _labelled(parts: list[tuple[str, bool]]) -> tuple[list[Block], list[int]]:
    """A sample page's blocks, each labelled by the part its text starts in."""
    html, ends = "", []
    for part, _ in parts:
        html += part
        ends.append(len(html))
    blocks = leaf_blocks(html)
    return blocks, [int(parts[int(np.searchsorted(ends, b.at, "right"))][1]) for b in blocks]


def fit_field(pages: list[list[tuple[str, bool]]], rounds: int = 150, rate: float = 0.1, decay: float = 1e-4) -> Field:
    """Maximise the likelihood of the labels by gradient steps (Adam) over all pages at once."""
    features: dict[str, int] = {}
    read = [(_rows(blocks, features, add=True), labels) for blocks, labels in map(_labelled, pages) if blocks]
    longest = max(len(labels) for _, labels in read)
    width = max(len(row) for rows, _ in read for row in rows)
    n, unused = len(read), len(features)
    index = np.full((n, longest, width), unused)
    truth = np.zeros((n, longest, 2))
    for i, (rows, labels) in enumerate(read):
        truth[i, np.arange(len(labels)), labels] = 1
        for t, row in enumerate(rows):
            index[i, t, :len(row)] = row
    real = truth.sum(axis=2, keepdims=True)
    filled = real[:, :, 0] > 0
    index = index[filled]
    values = np.zeros((unused + 3, 2))  # feature weights, one unused row, two rows of steps
    slope, square = np.zeros_like(values), np.zeros_like(values)
    for turn in range(1, rounds + 1):
        score, steps = np.zeros_like(truth), values[-2:]
        score[filled] = values[index].sum(axis=1)
        ahead, back = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, longest):
            onward = np.logaddexp.reduce(ahead[:, t - 1, :, None] + steps, axis=1) + score[:, t]
            ahead[:, t] = np.where(real[:, t] > 0, onward, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            onward = np.logaddexp.reduce(steps + (score[:, t + 1] + back[:, t + 1])[:, None, :], axis=2)
            back[:, t] = np.where(real[:, t + 1] > 0, onward, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        error = truth - np.exp(ahead + back - total[:, None, None]) * real
        pair = ahead[:, :-1, :, None] + steps + (score[:, 1:] + back[:, 1:])[:, :, None, :] - total[:, None, None, None]
        expected = (np.exp(np.minimum(pair, 0)) * real[:, 1:, :, None]).sum(axis=(0, 1))
        gradient = np.zeros_like(values)
        for label in (0, 1):
            gradient[:unused + 1, label] = np.bincount(
                index.ravel(), np.repeat(error[filled][:, label], width), minlength=unused + 1
            )
        gradient[-2:] = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:]) - expected
        gradient = gradient / n - decay * values
        gradient[unused] = 0
        slope = 0.9 * slope + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        values = values + rate * (slope / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    return Field(features, values[:unused], values[-2:])


def main_blocks(html: str, field: Field) -> list[str]:
    """Texts of the blocks that the best label sequence calls main text."""
    blocks = leaf_blocks(html)
    if not blocks:
        return []
    scores = [field.weights[row].sum(axis=0).tolist() for row in _rows(blocks, field.features)]
    (stay_other, enter), (leave, stay_main) = field.steps.tolist()
    other, main = scores[0]
    came_from = []
    for other_score, main_score in scores[1:]:
        came_from.append((main + leave > other + stay_other, main + stay_main >= other + enter))
        other, main = (
            max(other + stay_other, main + leave) + other_score, max(other + enter, main + stay_main) + main_score
        )
    label, kept = main > other, []
    for block, back in zip(reversed(blocks), [*reversed(came_from), (False, False)], strict=True):
        if label:
            kept.append(block.text)
        label = back[int(label)]
    return kept[::-1]


def _extracted(field: Field) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [" ".join(main_blocks(page.as_py() or "", field)) for page in batch.column("html")]
            size = pa.array([len(t) for t in texts], pa.int64())
            rest = [batch.column(i) for i, name in enumerate(batch.schema.names) if name != "html"]
            yield pa.RecordBatch.from_arrays([*rest, pa.array(texts, pa.string()), size], ["page_id", "url", "text", "n_chars"])

    return run


def extract_main_text(pages: DataFrame, field: Field | None = None) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars`` (code points).

    White space inside a block becomes one space, and blocks are joined by one.
    A null or textless page gives an empty text.  Repeated rows and null ids
    pass through; other columns are ignored.  Without a ``field`` one is
    trained on the labelled example pages.
    """
    rows = pages.select("page_id", "url", "html")
    kinds = dict(rows.dtypes)
    return rows.mapInArrow(
        _extracted(field or fit_field(labelled_pages())),
        f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long",
    )
