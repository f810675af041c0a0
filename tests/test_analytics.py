"""Approximate, sampled, text, graph and model queries against brute force."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import regex

from feedlake import queries
from feedlake.operators import distribution, graph, history, model, text
from tests.duck import duck_rows


def test_approx_distinct_authors_within_five_percent(spark, sf001):
    exact = {(r[0], r[1], r[2]): r[3] for r in duck_rows(sf001, "SELECT year, month, subreddit, count(DISTINCT author) FROM post_history GROUP BY ALL")}
    got = {(r[0], r[1], r[2]): r[3] for r in queries.approx_distinct_authors(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert math.floor(0.95 * n) <= got[k] <= math.ceil(1.05 * n), (k, n, got[k])
        assert (got[k] == 0) == (n == 0)


def test_approx_percentiles_within_one_percent_of_rank(spark, sf001):
    scores = defaultdict(list)
    for sub, s in duck_rows(sf001, "SELECT subreddit, score FROM post_history WHERE subreddit IS NOT NULL AND score IS NOT NULL"):
        scores[sub].append(s)
    for r in queries.approx_score_percentiles(spark, sf001).collect():
        vals = np.array(sorted(scores[r["subreddit"]]))
        n = len(vals)
        assert r["n_scores"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            lo, hi = np.searchsorted(vals, v, "left") + 1, np.searchsorted(vals, v, "right")
            # The allowed rank range, rounded outward to whole ranks (exact quantiles always pass).
            assert v in vals and hi >= math.floor((p - 0.01) * n) and lo <= math.ceil((p + 0.01) * n), (r["subreddit"], col)


def test_exact_percentiles_on_small_groups(spark):
    rows = [("a", v) for v in [5, 1, 3, 3, 9, -2, 7]] + [("b", 4)] + [("c", v) for v in range(100)]
    df = spark.createDataFrame(rows, "subreddit string, score bigint")
    got = {r["subreddit"]: tuple(r)[1:] for r in distribution.score_percentiles_by_subreddit(df).collect()}
    for sub in "abc":
        vals = sorted(v for s, v in rows if s == sub)
        n = len(vals)
        want = [n] + [next(v for v in vals if sum(x <= v for x in vals) * 100 >= p * n) for p in (50, 90, 99)]
        assert list(got[sub]) == want


def test_heavy_hitters_bounds(spark, sf001):
    counts = dict(duck_rows(sf001, "SELECT author, count(*) FROM post_history WHERE author IS NOT NULL GROUP BY author"))
    n = sum(counts.values())
    got = {r["author"]: r["count_estimate"] for r in queries.heavy_hitter_authors(spark, sf001).collect()}
    for a, c in counts.items():
        if c >= 0.01 * n:
            assert a in got
        if c < 0.005 * n:
            assert a not in got
    for a, est in got.items():
        assert abs(est - counts[a]) <= 0.001 * n


def test_sample_is_exact_per_community_and_repeatable(spark, sf001):
    posts = defaultdict(set)
    for sub, pid in duck_rows(sf001, "SELECT subreddit, post_id FROM post_history WHERE subreddit IS NOT NULL"):
        posts[sub].add(pid)
    first = [tuple(r) for r in queries.sample_posts_by_subreddit(spark, sf001).collect()]
    again = [tuple(r) for r in queries.sample_posts_by_subreddit(spark, sf001).collect()]
    assert sorted(first) == sorted(again) and len(set(first)) == len(first)
    per = Counter(s for s, _ in first)
    for sub, ids in posts.items():
        assert per[sub] == math.ceil(len(ids) / 100)
    assert all(pid in posts[sub] for sub, pid in first)


def test_title_word_counts_match_python(spark):
    # Titles made up for the test: mixed case, punctuation, emoji and other scripts.
    titles = [("s", "p1", "Hello, WORLD! hello"), ("s", "p2", "world_of ÉCOLE école"), ("s", "p3", "ΟΔΟΣ οδός 42 🚀rocket"),
              ("s", "p1", "hello again"), ("t", "p4", "x² ½ İstanbul"), ("t", "p5", None), ("u", "p6", "   ")]
    df = spark.createDataFrame(titles, "subreddit string, post_id string, title string")
    got = [tuple(r) for r in text.title_word_counts(df, k=10).collect()]
    words = defaultdict(set)
    for sub, pid, t in titles:
        if t is None:
            continue
        for w in regex.findall(r"[\p{L}\p{Nd}]+", t):
            words[(sub, w.lower())].add(pid)
    want = []
    for sub in {s for s, _ in words}:
        ranked = sorted(((w, len(p)) for (s, w), p in words.items() if s == sub), key=lambda x: (-x[1], x[0]))
        want += [(sub, i + 1, w, c) for i, (w, c) in enumerate(ranked[:10])]
    assert sorted(got) == sorted(want)


def _brute_rank(edges, subs):
    idx = {s: i for i, s in enumerate(subs)}
    by_author = defaultdict(set)
    for a, s in edges:
        by_author[a].add(idx[s])
    n = len(subs)
    w = np.zeros((n, n))
    for ss in by_author.values():
        for i in ss:
            for j in ss:
                if i != j:
                    w[i, j] += 1
    out = w.sum(1)
    m = np.where(out[:, None] > 0, w / np.where(out[:, None] > 0, out[:, None], 1), 1.0 / n)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = 0.15 / n + 0.85 * (r @ m)
    return {s: r[idx[s]] for s in subs}


def test_graph_queries_on_a_small_graph(spark):
    # A made-up graph: two linked clusters, an isolated community and ignored authors.
    rows = [("ann", "a"), ("ann", "b"), ("bob", "b"), ("bob", "c"), ("cy", "d"), ("cy", "e"), ("dee", "e"),
            ("[deleted]", "a"), ("[deleted]", "d"), (None, "f"), ("eve", "g"), ("ann", None), ("ann", "a")]
    df = spark.createDataFrame(rows, "author string, subreddit string")
    comps = {r[0]: (r[1], r[2]) for r in graph.author_subreddit_components(df).collect()}
    assert comps == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 2), "e": ("d", 2), "f": ("f", 1), "g": ("g", 1)}
    edges = {(a, s) for a, s in rows if a and s and a != "[deleted]"}
    want = _brute_rank(edges, sorted({s for _, s in rows if s}))
    got = {r[0]: r[1] for r in graph.subreddit_rank(df).collect()}
    assert set(got) == set(want)
    for s, v in want.items():
        assert abs(got[s] - v) <= 1e-4 * v
    assert abs(sum(got.values()) - 1) < 1e-6


def test_subreddit_rank_on_real_rows(spark, sf0001):
    edges = duck_rows(sf0001, "SELECT DISTINCT author, subreddit FROM post_history WHERE subreddit IS NOT NULL AND author IS NOT NULL AND author <> '[deleted]'")
    subs = [r[0] for r in duck_rows(sf0001, "SELECT DISTINCT subreddit FROM post_history WHERE subreddit IS NOT NULL")]
    want = _brute_rank(edges, subs)
    got = {r[0]: r[1] for r in queries.subreddit_rank(spark, sf0001).collect()}
    assert set(got) == set(want)
    assert max(abs(got[s] - want[s]) / want[s] for s in subs) <= 1e-4


def test_award_model_beats_chance_on_held_out_posts(spark, sf001):
    scored = [(r["label"], r["probability"]) for r in queries.award_likelihood_model(spark, sf001).collect()]
    pos = [p for y, p in scored if y == 1.0]
    neg = [p for y, p in scored if y == 0.0]
    assert pos and neg
    # Rank-based AUC: the chance a random awarded observation outranks a non-awarded one.
    negs = np.array(sorted(neg))
    wins = sum(np.searchsorted(negs, p, "left") + (np.searchsorted(negs, p, "right") - np.searchsorted(negs, p, "left")) / 2 for p in pos)
    auc = wins / (len(pos) * len(neg))
    assert auc > 0.6


def test_award_features_come_from_the_first_day_only(spark):
    # Made-up observations of one post on two days; only the second day's counters differ between the tables.
    days = spark.sql("""
        SELECT 'p' AS post_id, DATE'2024-01-01' + d AS created_date, 's' AS subreddit, 'title' AS title,
               CAST(NULL AS STRING) AS selftext, false AS is_video, true AS is_self, false AS is_original_content,
               false AS author_premium, 5L + d AS score, 1L AS num_comments, 0L AS total_awards_received, 0L AS gilded,
               0.5D AS upvote_ratio
        FROM VALUES (0), (1) AS t(d)""")
    changed = days.selectExpr("* except (score, gilded, title)", "IF(created_date > '2024-01-01', 900L, score) AS score",
                              "IF(created_date > '2024-01-01', 7L, gilded) AS gilded",
                              "IF(created_date > '2024-01-01', 'another', title) AS title")
    awards = spark.sql("SELECT 'p' AS post_id, DATE'2024-01-02' AS created_date")
    first, second = (model.award_examples(t, awards).collect() for t in (days, changed))
    assert first == second and [r["label"] for r in first] == [1.0]


def test_streaks_skip_dates_without_a_run(spark):
    rows = [("a", 1), ("a", 2), ("a", 4), ("b", 1), ("b", 4), ("a", 6), ("b", 5)]
    df = spark.createDataFrame(rows, "author string, d int").selectExpr("author", "DATE'2024-01-01' + d AS created_date")
    got = {r["author"]: (r["longest_streak"], r["streak_start"].day) for r in history.author_streaks(df).collect()}
    assert got == {"a": (3, 2), "b": (2, 5)}


def test_radix_selection_matches_sorting(spark):
    rng = np.random.default_rng(7)
    groups = {
        "wide": rng.integers(-(2**63), 2**63 - 1, size=400, dtype=np.int64),
        "narrow": rng.integers(-5, 5, size=300),
        "one": np.array([42] * 7),
    }
    rows, targets = [], []
    for g, vals in groups.items():
        weights = rng.integers(1, 4, size=len(vals))
        rows += [(g, int(v), int(w)) for v, w in zip(vals, weights)]
        total = int(weights.sum())
        for tid, t in enumerate(sorted({1, total, max(1, total // 3), max(1, (total * 9) // 10)})):
            targets.append((g, tid, t))
    values = spark.createDataFrame(rows, "g string, v bigint, w bigint")
    tdf = spark.createDataFrame(targets, "g string, _tid int, _t bigint")
    got = {(r["g"], r["_tid"]): r["v"] for r in distribution.select_ranks(values, tdf, ["g"], "v", weight="w").collect()}
    for g, tid, t in targets:
        expanded = sorted(v for gg, v, w in rows if gg == g for _ in range(w))
        assert got[(g, tid)] == expanded[t - 1], (g, t)
