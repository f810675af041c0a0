"""Archived and salvaged posts, and odd elements in every reader of listings, on made-up bodies."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from feedlake import queries
from feedlake.plans import daily
from feedlake.sources import lake
from tests.tiny import listing, page, pages_df, post

DAY = "2024-02-20"
TRICKY = [
    post("a", "ann", "cats", 5, 'braces } ] and "quotes" \\ and é\n', {"gid_1": 1}, [], odd={"deep": [1, {"x": None}], "n": 12.50}),
    post("b", "bob", "dogs", None, "", {}, None, pinned=True, nothing=None),
    post("c", "cy", "owls", -3, "{", {}, []),
]


def test_archive_keeps_every_field(spark, tmp_path):
    body = json.dumps({"data": {"children": [{"data": TRICKY[0]}, 5, {"kind": "t3"}, {"data": dict(TRICKY[1], id=7)}, {"data": [1]}, None]}})
    pages = pages_df(spark, [page(1, DAY, body), page(2, DAY, "<html>"), page(3, DAY, listing(TRICKY), 30)])
    for _ in range(2):
        rows = sorted(map(tuple, daily.archive_posts(spark, str(tmp_path), pages).collect()))
    got = {(r[0], r[2]): (r[3], r[4], r[5] and json.loads(r[5])) for r in rows}
    assert got == {
        (1, 0): ("a", len(TRICKY[0]), TRICKY[0]), (1, 3): (None, len(TRICKY[1]), dict(TRICKY[1], id=7)),
        **{(1, k): (None, 0, None) for k in (1, 2, 4, 5)},
        **{(3, k): (p["id"], len(p), p) for k, p in enumerate(TRICKY)},
    }


def test_salvaged_posts_join_bronze_once(spark, tmp_path):
    cut = listing(TRICKY)[:-40]
    pages = pages_df(spark, [page(1, DAY, cut), page(2, DAY, listing(TRICKY[:1])), page(3, "2024-02-21", listing(TRICKY[1:]))])
    for _ in range(2):
        got = daily.salvage_pages(spark, str(tmp_path), pages).collect()
    assert sorted((r.fetch_id, r.position, r.post_id, r.score, r.is_new) for r in got) == [(1, 0, "a", 5, False), (1, 1, "b", None, True)]
    bronze = lake.scan_snapshot(spark, str(tmp_path)).collect()
    assert sorted((r.dateid, r.id) for r in bronze) == [("20240220", "a"), ("20240220", "b"), ("20240221", "b"), ("20240221", "c")]
    assert queries.salvage_truncated_listings(spark, _folder(spark, tmp_path, pages)).count() == 2


def _folder(spark, tmp_path, pages) -> str:
    pages.write.parquet(str(tmp_path / "tables/listing_pages.parquet"))
    return str(tmp_path / "tables")


@pytest.mark.parametrize("query", ["stream_unique_post_observations", "stream_daily_subreddit_activity", "stream_landing_to_bronze"])
def test_streams_skip_odd_elements_only(spark, tmp_path, query):
    body = json.dumps({"data": {"children": [5, "x", None, [], {"data": TRICKY[0]}]}})
    rows = getattr(queries, query)(spark, _folder(spark, tmp_path, pages_df(spark, [page(1, DAY, body)]))).collect()
    assert sum(r.asDict().get("post_id", r.asDict().get("id")) == "a" or r.asDict().get("distinct_posts") == 1 for r in rows) == 1
