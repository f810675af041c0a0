"""Schema drift, bad input and reruns on small made-up landing days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedlake.plans import daily
from feedlake.sources import lake
from tests.tiny import  listing, page, pages_df, post

DAY = dt.date(2024, 2, 20)


def test_other_days_are_untouched(spark, workdir):
    d1, d2 = dt.date(2024, 2, 20), dt.date(2024, 2, 21)
    pages = pages_df(spark, [page(1, d1.isoformat(), listing([post("a", "ann", "cats", 5, "", {}, [])])),
                             page(2, d2.isoformat(), listing([post("b", "bob", "dogs", 7, "", {}, [])]))])
    daily.backfill_landing(spark, workdir, pages)
    daily.daily_refresh(spark, workdir, pages.where(F.col("fetch_id") == 2), d2)
    got = sorted((r["post_id"], r["created_date"]) for r in lake.scan_history(spark, workdir, "popular").collect())
    assert got == [("a", d1), ("b", d2)]


def test_multi_day_rerun_clears_a_day_that_became_empty(spark, workdir):
    d1, d2 = dt.date(2024, 2, 20), dt.date(2024, 2, 21)
    first = pages_df(spark, [page(1, d1.isoformat(), listing([post("a", "ann", "cats", 5, "", {}, [])])),
                             page(2, d2.isoformat(), listing([post("b", "bob", "dogs", 7, "", {}, [])]))])
    daily.ingest_pages(spark, workdir, first, [d1, d2])
    daily.derive_silver(spark, workdir, [d1, d2])
    assert lake.scan_snapshot(spark, workdir).count() == 2
    second = pages_df(spark, [page(3, d1.isoformat(), listing([post("a", "ann", "cats", 6, "", {}, [])])),
                              page(4, d2.isoformat(), listing([]))])
    daily.ingest_pages(spark, workdir, second, [d1, d2])
    daily.derive_silver(spark, workdir, [d1, d2])
    assert [(r["id"], r["score"]) for r in lake.scan_snapshot(spark, workdir).collect()] == [("a", 6)]
    got = [(r["post_id"], r["created_date"]) for r in lake.scan_history(spark, workdir, "popular").collect()]
    assert got == [("a", d1)]
