"""Streaming jobs: stopped and restarted part-way, they end with the same
rows as the batch jobs (or a brute-force computation)."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import Window
from pyspark.sql import functions as F
from feedlake.streaming import landing
from tests.compare import diff_rows


def _split(df, key: str, parts: int, folder: str) -> list[str]:
    """Write ``df`` as ``parts`` Parquet files ordered by ``key``; return their folders."""
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(key)))
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(folder, f"part{i:03d}")
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _feed(paths: list[str], source: str) -> None:
    """Move prepared files into the stream's source folder, in order."""
    for p in paths:
        for f in sorted(os.listdir(p)):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(source, f"{os.path.basename(p)}-{f}"))


def _run_in_two_parts(start, paths, source, first_half: int):
    _feed(paths[:first_half], source)
    start().awaitTermination()
    _feed(paths[first_half:], source)
    q = start()
    q.awaitTermination()
    assert q.exception() is None


def _children(pages):
    for r in sorted(pages.collect(), key=lambda r: r["fetch_id"]):
        try:
            d = json.loads(r["body"])
        except ValueError:
            continue
        if not (isinstance(d, dict) and isinstance(d.get("data"), dict) and isinstance(d["data"].get("children"), list)):
            continue
        for pos, c in enumerate(d["data"]["children"]):
            yield r, pos, (c or {}).get("data") or {}


def test_unique_post_observations_keep_first_arrival(spark, sf001, workdir):
    pages = spark.read.parquet(f"{sf001}/listing_pages.parquet")
    paths = _split(pages, "fetch_id", 4, os.path.join(workdir, "prep"))
    source, out = os.path.join(workdir, "source"), os.path.join(workdir, "out")
    os.makedirs(source)

    def start():
        return landing.start_unique_post_observations(spark, source, out, os.path.join(workdir, "ck"), max_files_per_trigger=1)

    _run_in_two_parts(start, paths, source, 2)
    want = {}
    for r, _, p in _children(pages):
        if p.get("id") is None:
            continue
        key = (r["run_date"], p["id"])
        if key not in want:
            want[key] = (r["run_date"], p["id"], r["fetch_id"], p.get("score"), p.get("num_comments"), p.get("subreddit"), p.get("author"))
    got = [tuple(r) for r in landing.streamed_unique_observations(spark, out).collect()]
    assert not diff_rows(got, list(want.values()))


def test_daily_activity_sets_late_pages_aside(spark, sf001, workdir):
    pages = spark.read.parquet(f"{sf001}/listing_pages.parquet")
    paths = _split(pages, "fetched_at", 4, os.path.join(workdir, "prep"))
    source, out = os.path.join(workdir, "source"), os.path.join(workdir, "out")
    os.makedirs(source)

    def start():
        return landing.start_daily_subreddit_activity(spark, source, out, os.path.join(workdir, "ck"), max_files_per_trigger=1)

    _run_in_two_parts(start, paths, source, 1)

    peaks, late = {}, set()
    for r, _, p in _children(pages):
        limit = dt.datetime.combine(r["run_date"] + dt.timedelta(days=2), dt.time(), tzinfo=dt.timezone.utc)
        if r["fetched_at"].astimezone(dt.timezone.utc) >= limit:
            late.add(r["fetch_id"])
            continue
        if p.get("subreddit") is None:
            continue
        key = (r["run_date"], p["subreddit"], p.get("id"))
        s = p.get("score")
        peaks[key] = max([v for v in (peaks.get(key), s) if v is not None], default=None)
    want = {}
    for (d, sub, pid), s in peaks.items():
        n, tot = want.get((d, sub), (0, None))
        want[(d, sub)] = (n + (pid is not None), tot if s is None else (tot or 0) + s)
    got = [tuple(r) for r in landing.daily_subreddit_activity(spark, out).collect()]
    assert not diff_rows(got, [(d, sub, n, t) for (d, sub), (n, t) in want.items()])
    assert {r["fetch_id"] for r in landing.late_pages(spark, out).collect()} == late
