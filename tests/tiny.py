"""A nine-post landing fixture that can be checked by hand.

All names, ids and numbers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from feedlake.schemas import LISTING_PAGES

# Award templates: S and T differ only in icon_url.
S = {"id": "s", "award_type": "global", "award_sub_type": "GLOBAL", "coin_price": 100, "coin_reward": 0,
     "subreddit_id": None, "icon_url": "a.png"}
T = dict(S, icon_url="b.png")
G = {"id": "g", "award_type": "global", "award_sub_type": "PREMIUM", "coin_price": 500, "coin_reward": 100,
     "subreddit_id": None, "icon_url": "g.png"}
C = {"id": "c", "award_type": "community", "award_sub_type": "COMMUNITY", "coin_price": 300, "coin_reward": 50,
     "subreddit_id": "t5_award", "icon_url": "c.png"}


def award(template: dict, count: int) -> dict:
    return dict(template, count=count)


def post(pid, author, subreddit, score, selftext, gildings, awardings, **extra) -> dict:
    p = {"id": pid, "author": author, "subreddit": subreddit,
         "subreddit_id": None if subreddit is None else f"t5_{subreddit}", "score": score,
         "selftext": selftext, "gildings": gildings}
    if awardings != "absent":
        p["all_awardings"] = awardings
    p.update(extra)
    return p


POSTS = [
    ("2023-12-31", post("p1", "ann", "cats", 100, "", {"gid_1": 2, "gid_2": 1}, [award(S, 2), award(G, 1)])),
    ("2023-12-31", post("p1", "ann", "cats", 100, "", {"gid_1": 2, "gid_2": 1}, [award(S, 2), award(G, 1)])),
    ("2023-12-31", post("p2", "bob", "dogs", 50, " ", {"gid_3": 1}, [])),
    ("2024-01-01", post("p1", "ann", "cats", 120, "", {"gid_1": 2, "gid_2": 1}, [award(S, 2), award(G, 1)])),
    ("2024-01-01", post("p3", "ann", "dogs", 30, "hi", {"gid_3": 2}, [award(S, 1), award(T, 1)])),
    ("2024-01-01", post("p4", "cy", "owls", None, None, {}, [award(C, 1)])),
    ("2024-01-01", post("p5", None, None, 999, "x", {"gid_1": 50}, [award(S, 1)])),
    ("2024-01-02", post("p3", "ann", "dogs", 40, "hi", {"gid_3": 2}, None)),
    ("2024-01-02", post("p6", "bob", "dogs", 70, "", {"gid_2": 1}, [award(G, 3)])),
]


def listing(posts: list[dict]) -> str:
    return json.dumps({"kind": "Listing", "data": {"after": None, "dist": len(posts),
                                                   "children": [{"kind": "t3", "data": p} for p in posts]}})


def page(fetch_id: int, run_date: str, body: str, late_hours: int = 0) -> tuple:
    d = dt.date.fromisoformat(run_date)
    fetched = dt.datetime(d.year, d.month, d.day, 11, 30, tzinfo=dt.timezone.utc) + dt.timedelta(hours=late_hours)
    return (fetch_id, d, fetched, f"landing/popular_{d.strftime('%Y%m%d')}.json", body)


def tiny_pages(spark: SparkSession) -> DataFrame:
    """One landing page per run date holding that date's posts."""
    by_date: dict[str, list[dict]] = {}
    for d, p in POSTS:
        by_date.setdefault(d, []).append(p)
    rows = [page(i + 1, d, listing(ps)) for i, (d, ps) in enumerate(sorted(by_date.items()))]
    return spark.createDataFrame(rows, LISTING_PAGES)


def pages_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, LISTING_PAGES)
