"""Exact copies, vector clusters and token alignment against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedlake.llm.alignment import align_tokens, alignment_summary, default_vocabularies, lockstep_links
from feedlake.llm.clusters import cluster_vectors, lower_bounds
from feedlake.llm.exact import exact_copies, one_per_text
from feedlake.llm.queries import token_alignment


def _copies(rows) -> dict[int, tuple]:
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    return {
        i: (min(group)[1], len(group), i == min(group)[1], hashlib.sha256(text.encode()).hexdigest())
        for text, group in groups.items() for _, i in group
    }


@pytest.fixture(scope="module")
def copied(spark, texts):
    """The texts again with other white space, as new documents."""
    rows = texts + [(100 + i, re.sub(" ", "\v\f ", t or "") if i % 2 else t) for i, t in texts] + [(900, "a b"), (901, "ab"), (902, "a b")]
    return rows, spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, digest string, length int")


@pytest.mark.parametrize("most_bits", [30, 16])
def test_copies_match_grouping_by_text(copied, most_bits):
    rows, docs = copied
    if most_bits == 16:  # more rows than one small filter holds: several ranges of hashes
        rows = [*rows, *((1000 + i, f"text {i % 19_000}") for i in range(20_000))]
        docs = docs.sparkSession.createDataFrame(rows, "doc_id long, text string")
    assert {r[0]: tuple(r[1:]) for r in exact_copies(docs, most_bits=most_bits).collect()} == _copies(rows)


def test_one_row_of_each_text_stays(copied, documents, nothing):
    rows, docs = copied
    kept = one_per_text(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({v[0] for v in _copies(rows).values()})
    assert exact_copies(nothing).count() == one_per_text(nothing).count() == 0
    missing = documents.selectExpr("cast(null as long) doc_id", "text")
    assert one_per_text(missing).count() == documents.count()
    assert exact_copies(missing).where("kept").count() == len({v[0] for v in _copies([(r.id, r.text) for r in documents.selectExpr("monotonically_increasing_id() id", "text").collect()]).values()})


def _clusters(vectors: dict[int, list[int]], k: int, rounds: int, seed: int) -> tuple[dict[int, tuple[int, int]], list[list[int]]]:
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:k]]
    for turn in range(rounds + 1):
        found = {i: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids)) for i, v in vectors.items()}
        if turn < rounds:
            for n in range(len(centroids)):
                own = [vectors[i] for i, (_, m) in found.items() if m == n]
                centroids[n] = [sum(x) // len(own) for x in zip(*own, strict=True)] if own else centroids[n]
    return {i: (n, d) for i, (d, n) in found.items()}, centroids


def test_clusters_match_measuring_all_centroids(spark):
    rng = np.random.default_rng(3)
    points = [(i, (rng.normal(size=4) + i % 5).tolist(), 0) for i in range(300)]
    points += [(300 + i, points[7][1], 0) for i in range(40)]
    odd = [None, [], [1.0] * 3, [1.0, None, 1.0, 1.0], [1.0, math.nan, 1.0, 1.0], [1.0, math.inf, 1.0, 1.0], [1e30] * 4]
    rows = points + [(1000 + i, v, 0) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster int")
    want, centroids = _clusters({i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v, _ in points}, 12, 4, 9)
    got = {r.vec_id: r for r in cluster_vectors(table, k=12, rounds=4, width=4, seed=9).collect()}
    assert {i: (r.cluster, r.distance) for i, r in got.items()} == want
    sums = Counter()
    for n, d in want.values():
        sums[n] += d
    for r in got.values():
        assert (r.cluster_inertia, r.inertia) == (sums[r.cluster], sum(sums.values()))
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 0.25]), (1, [0.5, 0.25]), (2, None)], "vec_id long, embedding array<double>")
    assert [tuple(r[:5]) for r in cluster_vectors(table, width=2).collect()] == [(1, 0, 0, 0, 0)] * 2
    assert cluster_vectors(table.where("vec_id = 2"), width=2).count() == 0


def test_bounds_never_exceed_distances():
    rng = np.random.default_rng(4)
    vectors, centroids, pivots = (rng.integers(-300, 300, (n, 8)) for n in (200, 20, 5))
    to_pivots, distance = (np.sqrt(np.square(vectors[:, None] - p[None]).sum(axis=2)) for p in (pivots, centroids))
    bound = lower_bounds(to_pivots, centroids, pivots)
    assert (bound <= distance).all() and (bound > 0.3 * distance).mean() > 0.1


# Texts with special tokens' strings, odd white space and characters, made up for the test.
ODD_TEXTS = [
    "a <|endoftext|> b<s> </s>", "  two  spaces ", " ", "\n\n x\n y\t\tz ", "café über 你好 あ \U0001f600!", "it's  we'll 'd 1234 5,6",
    "x▁y", "  nb  sp   em 　wide", "\u0000\u0001 \u0085 \x1c a", "é ﬁ Ⅸ", "a" * 3000, "здравствуй мир " * 40,
]


def _tokens(text: str | None, a: Tokenizer, b: SentencePieceProcessor, byte: dict[str, int]) -> tuple[list, list]:
    """(id, byte end) of both vocabularies' tokens, from the text as a whole."""
    if not text:
        return [], []
    whole = (" " + text).encode()
    names, ids = a.encode(" " + text, add_special_tokens=False), b.encode(text)
    spelled_a = [bytes(byte[c] for c in t) for t in names.tokens]
    spelled_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids]
    if b"".join(spelled_a) != whole or b"".join(spelled_b) != whole:
        return [], []
    return [list(zip(i, np.cumsum([len(s) for s in own]).tolist(), strict=True)) for i, own in ((names.ids, spelled_a), (ids, spelled_b))]


def test_alignment_matches_whole_texts(spark, texts):
    vocabularies = default_vocabularies()
    a, b = Tokenizer.from_file(vocabularies[0]), SentencePieceProcessor(model_file=vocabularies[1])
    a.encode_special_tokens = True
    shown = [c for c in range(256) if chr(c).isprintable() and chr(c) != " " and c != 0xAD]
    byte = {chr(c): c for c in shown} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in shown)}
    rows = texts + [(100 + i, t) for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n_a int").repartition(3)

    want, counts, links = {}, Counter(), {}
    for i, text in rows:
        tokens_a, tokens_b = _tokens(text, a, b, byte)
        at = {end: k for k, (_, end) in enumerate(tokens_b)}
        links[i] = [(k, at[end]) for k, (_, end) in enumerate(tokens_a) if end in at]
        want[i] = [t for t, _ in tokens_a], [t for t, _ in tokens_b]
        counts.update((want[i][0][x], want[i][1][y]) for x, y in links[i])
    assert [i for i, (x, _) in want.items() if not x] == [1, 2, 106]

    for r in align_tokens(docs).collect():
        assert (r.ids_a, r.ids_b) == want[r.doc_id]
        assert list(zip(r.link_a, r.link_b, strict=True)) == links[r.doc_id]

    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    for r in alignment_summary(docs).collect():
        ids_a, ids_b = want[r.doc_id]
        pairs = [(ids_a[x], ids_b[y]) for x, y in links[r.doc_id]]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(ids_a), len(ids_b), len(pairs), len(pairs))
        assert (r.n_best, r.count_sum) == (sum(counts[p] == most[p[1]] for p in pairs), sum(counts[p] for p in pairs))
        groups, x0, y0 = [], 0, 0
        for x, y in links[r.doc_id]:
            groups.append(",".join(map(str, ids_a[x0:x + 1])) + "|" + ",".join(map(str, ids_b[y0:y + 1])))
            x0, y0 = x + 1, y + 1
        assert r.groups_sha256 == (hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")


def test_alignment_of_no_texts(nothing, spark, sf0001):
    assert alignment_summary(nothing).count() == align_tokens(nothing).count() == 0
    assert token_alignment(spark, sf0001).where("n_links > 0").count() > 0


def test_lockstep_equals_set_intersection():
    rng = np.random.default_rng(8)
    a, b = (np.unique(rng.integers(1, 5000, 1500)) for _ in range(2))
    x, y = lockstep_links(a, b, np.append(np.arange(0, 5000, 64), 5000))
    assert (a[x] == b[y]).all() and a[x].tolist() == np.intersect1d(a, b).tolist()
