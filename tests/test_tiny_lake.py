"""The whole lake on the nine-post fixture, checked against hand-worked results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlake.operators import ranking, rollups
from feedlake.plans import daily, gold
from feedlake.sources import lake
from tests.tiny import tiny_pages


@pytest.fixture(scope="module")
def tiny_lake(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tiny-lake"))
    counts = daily.backfill_landing(spark, root, tiny_pages(spark))
    return root, {(r["run_date"], r["table_name"]): r["row_count"] for r in counts.collect()}


def test_silver_cleaning(spark, tiny_lake):
    root, _ = tiny_lake
    popular = lake.scan_history(spark, root, "popular")
    assert popular.where(F.col("selftext").isNull()).count() == 4
    assert popular.where(F.col("post_id") == "p2").first()["selftext"] == " "
    p4_gild = lake.scan_history(spark, root, "gildings").where(F.col("post_id") == "p4").first()
    assert p4_gild["score"] == 0
    p4_pop = popular.where(F.col("post_id") == "p4").first()
    assert p4_pop["score"] is None
    p4_award = lake.scan_history(spark, root, "awardings").where(F.col("post_id") == "p4").first()
    assert p4_award["score"] is None and p4_award["subreddit_id"] == "t5_owls"
    p3 = lake.scan_history(spark, root, "awardings").where(F.col("post_id") == "p3").collect()
    assert len(p3) == 2 and p3[0] == p3[1]
    assert popular.first()["created_date"].__class__ is dt.date


def test_author_rollups(spark, tiny_lake):
    root, _ = tiny_lake
    popular = lake.scan_history(spark, root, "popular")
    gildings = lake.scan_history(spark, root, "gildings")
    awardings = lake.scan_history(spark, root, "awardings")
    a1 = {(r["year"], r["month"], r["author"]): r["total_score"] for r in rollups.engagement_by_author(popular).collect()}
    a3 = {
        (r["year"], r["month"], r["author"]): (r["total_silver_gilds"], r["total_gold_gilds"], r["total_platinum_gilds"], r["total_gilds"])
        for r in rollups.gilds_by_author(gildings).collect()
    }
    a7 = {(r["year"], r["month"], r["author"]): r["score"] for r in rollups.author_month_score(rollups.awards_by_author(awardings)).collect()}
    assert a1 == {(2023, 12, "ann"): 100, (2023, 12, "bob"): 50, (2024, 1, "ann"): 190, (2024, 1, "bob"): 70,
                  (2024, 1, "cy"): None, (2024, 1, None): 999}
    assert a3 == {(2023, 12, "ann"): (2, 1, 0, 3), (2023, 12, "bob"): (0, 0, 1, 1), (2024, 1, "ann"): (2, 1, 4, 7),
                  (2024, 1, "bob"): (0, 1, 0, 1), (2024, 1, "cy"): (0, 0, 0, 0), (2024, 1, None): (50, 0, 0, 50)}
    assert a7 == {(2023, 12, "ann"): 100, (2024, 1, "ann"): 120, (2024, 1, "bob"): 70, (2024, 1, "cy"): None,
                  (2024, 1, None): 999}


def test_award_rollup(spark, tiny_lake):
    root, _ = tiny_lake
    a5 = rollups.awards_by_author(lake.scan_history(spark, root, "awardings")).collect()
    assert len(a5) == 7
    row = [r for r in a5 if (r["year"], r["month"], r["author"], r["award_sub_type"], r["award_type"]) == (2024, 1, "ann", "GLOBAL", "global")][0]
    assert (row["score"], row["total_coin_price"], row["total_coin_reward"], row["total_coin_count"]) == (120, 300, 0, 4)


def test_reports(spark, tiny_lake):
    root, _ = tiny_lake
    o2 = ranking.top_subreddits_by_gilds(rollups.subreddit_gild_totals(gold.gold_table(spark, root, "gildings_top_subreddits")))
    assert [tuple(r) for r in o2.collect()] == [("cats", 4, 2, 0, 6), ("dogs", 0, 1, 5, 6), ("owls", 0, 0, 0, 0)]
    month_scores = rollups.author_month_score(gold.gold_table(spark, root, "awardings_top_authors"))
    o3 = ranking.top_authors_by_score(rollups.author_score_totals(month_scores))
    assert [tuple(r) for r in o3.collect()] == [("ann", 220), ("bob", 70), ("cy", 0)]


def test_rerun_changes_nothing(spark, tiny_lake, tmp_path):
    root, _ = tiny_lake
    before = {t: sorted(map(tuple, lake.scan_history(spark, root, t).collect()), key=repr) for t in daily.SILVER_TABLES}
    gold_before = dict(gold.gold_counts(spark, root))
    out = daily.daily_refresh(spark, root, tiny_pages(spark), dt.date(2024, 1, 1))
    again = daily.daily_refresh(spark, root, tiny_pages(spark), dt.date(2024, 1, 1))
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.collect()))
    after = {t: sorted(map(tuple, lake.scan_history(spark, root, t).collect()), key=repr) for t in daily.SILVER_TABLES}
    assert before == after
    assert dict(gold.gold_counts(spark, root)) == gold_before


def test_day_without_fetch_fails_before_writing(spark, tiny_lake):
    root, _ = tiny_lake
    with pytest.raises(ValueError):
        daily.daily_refresh(spark, root, tiny_pages(spark), dt.date(2030, 1, 1))
