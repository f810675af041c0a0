"""Physical-plan properties: no Python evaluation, pushed-down filters,
pruned columns, bounded top-k and partial aggregation before shuffles."""

from __future__ import annotations

import pytest

from feedlake import queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

PLAN_QUERIES = [
    "engagement_by_author",
    "gilds_by_subreddit",
    "awards_by_subreddit",
    "subreddit_monthly_kpis",
    "monthly_author_leaderboard",
    "top_posts_by_day",
    "top_risers_by_day",
    "post_latest_state",
    "post_lifecycle",
    "title_word_counts",
    "explode_post_awards",
    "award_count_reconciliation",
    "distinct_authors_by_subreddit_month",
    "approx_distinct_authors",
    "heavy_hitter_authors",
]


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_no_python_in_the_plan(spark, sf0001, name):
    plan = _plan(getattr(queries, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_top_k_is_take_ordered(spark, sf0001):
    for name in ("top_subreddits_by_gilds", "top_authors_by_score"):
        assert "TakeOrderedAndProject" in _plan(getattr(queries, name)(spark, sf0001))


def test_per_group_top_k_limits_before_the_shuffle(spark, sf0001):
    for name in ("monthly_author_leaderboard", "monthly_subreddit_leaderboard", "top_posts_by_day", "title_word_counts"):
        df = getattr(queries, name)(spark, sf0001)
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert "WindowGroupLimit" in plan and "Partial" in plan, name


def test_rollups_aggregate_partially_and_prune_columns(spark, sf0001):
    plan = _plan(queries.gilds_by_subreddit(spark, sf0001))
    assert "partial_sum" in plan
    assert "ReadSchema: struct<subreddit:string,gild_silver:bigint,gild_gold:bigint,gild_platinum:bigint,year:int,month:int>" in plan


def test_filters_reach_the_scan(spark, sf0001):
    plan = _plan(queries.subreddit_gild_totals(spark, sf0001))
    assert "PushedFilters: [IsNotNull(subreddit)]" in plan
