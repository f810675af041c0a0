"""Queries on how posts change, against plain Python over whole tables."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest
import regex

from feedlake import queries
from feedlake.operators.history import post_latest_state
from feedlake.operators.movement import next_score_forecast, post_change_feed


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    near = [os.path.join(data_root, request.param), os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)]
    found = [f for f in near if os.path.isdir(f)]
    if not found:
        pytest.skip("no folder of odd rows next to the scale folders")
    return found[0]


@pytest.fixture(scope="module")
def rows(spark, folder):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/post_history.parquet").collect()]


def _order(row: dict) -> list:
    """Rows compare column by column, NULL lowest and strings byte-wise."""
    values = [row["created_date"], row["score"], *row.values()]
    return [(v is not None, v.encode() if isinstance(v, str) else v if v is not None else 0) for v in values]


def _states(rows: list[dict]) -> dict[str, dict]:
    states: dict[str, dict] = defaultdict(dict)
    for r in rows:
        old = states[r["post_id"]].get(r["created_date"])
        if old is None or _order(r) > _order(old):
            states[r["post_id"]][r["created_date"]] = r
    return states


def test_change_feed(spark, folder, rows):
    want = {}
    for post, days in _states(rows).items():
        old = None
        for d in sorted(days):
            new = {c: v for c, v in days[d].items() if c not in ("year", "month", "created_date")}
            changed = [c for c in new if old and old[c] != new[c]]
            if old is None or changed:
                want[post, d] = ("update" if old else "insert", changed, *days[d].values())
            old = new
    got = {(r.post_id, r.created_date): tuple(r) for r in queries.post_change_feed(spark, folder).collect()}
    assert got == want


def test_latest_change_is_the_latest_state(spark, folder):
    history = spark.read.parquet(f"{folder}/post_history.parquet")
    calendar = ("year", "month", "created_date")
    last = post_latest_state(post_change_feed(history).drop("change", "changed_columns")).drop(*calendar)
    assert last.exceptAll(post_latest_state(history).drop(*calendar)).isEmpty()


def _words(text: str | None) -> list[str]:
    return [w.lower() for w in regex.findall(r"[\p{L}\p{Nd}]+", text or "")]


def test_trending_words(spark, folder, rows):
    first: dict = {}
    for r in rows:
        if r["title"] is not None:
            first[r["post_id"]] = min(first.get(r["post_id"], r["created_date"]), r["created_date"])
    words = defaultdict(set)
    for r in rows:
        if r["title"] is not None and first[r["post_id"]] == r["created_date"]:
            words[r["post_id"]] |= set(_words(r["title"]))
    posts, used = Counter(first.values()), Counter((first[p], w) for p, own in words.items() for w in own)
    want = {}
    for d in posts:
        before = [e for e in posts if 1 <= (d - e).days <= 7]
        m = sum(posts[e] for e in before)
        found = []
        for w in {w for e, w in used if e == d} if m else ():
            n, expected = used[d, w], posts[d] * (sum(used[e, w] for e in before) + 0.5) / (m + 1)
            if n > expected:
                found.append((-(n * math.log(n / expected) - n + expected), w, n, expected))
        for k, (burst, w, n, expected) in enumerate(sorted(found, key=lambda x: (round(x[0], 9), x[1]))[:10], 1):
            want[d, k] = (w, n, pytest.approx(expected), pytest.approx(-burst))
    assert {(r.created_date, r["rank"]): tuple(r[2:]) for r in queries.trending_title_words(spark, folder).collect()} == want


def test_reposts(spark, folder, rows):
    best: dict = {}
    for r in rows:
        if r["score"] is not None:
            best[r["post_id"]] = max(best.get(r["post_id"], r["score"]), r["score"])
    latest = [days[max(days)] for days in _states(rows).values()]
    want = set()
    for kind, column in (("title", "title"), ("text", "selftext")):
        sets = defaultdict(list)
        for r in latest:
            if _words(r[column]):
                sets[tuple(_words(r[column]))].append(r)
        for own in sets.values():
            origin, *copies = sorted(own, key=lambda r: (r["created_utc"] is None, r["created_utc"] or 0, r["post_id"].encode()))
            for r in copies:
                same = r["author"] is not None and r["author"] == origin["author"] != "[deleted]"
                want.add((kind, r["post_id"], origin["post_id"], same, best.get(r["post_id"]), best.get(origin["post_id"])))
    assert set(map(tuple, queries.repost_tracker(spark, folder).collect())) == want


def test_forecast_beats_standing_still_and_sees_no_future(spark, sf001):
    history = spark.read.parquet(f"{sf001}/post_history.parquet")
    rows = next_score_forecast(history).collect()
    known = [r for r in rows if r.next_score is not None]
    assert len({(r.post_id, r.created_date) for r in rows}) == len(rows) > len(known) > 0
    assert sum(abs(r.predicted_score - r.next_score) for r in known) <= 0.75 * sum(abs(r.score - r.next_score) for r in known)
    day = sorted({r.created_date for r in rows})[5]
    early = {(r.post_id, r.created_date): r.predicted_score for r in next_score_forecast(history.where(f"created_date <= '{day}'")).collect()}
    assert early == {(r.post_id, r.created_date): r.predicted_score for r in rows if r.created_date <= day}
