"""Named queries over a folder of lake tables.

Each function takes a session and the folder holding the five Parquet
tables (``listing_pages``, ``post_snapshots``, ``post_history``,
``gild_history``, ``award_history``) and returns a DataFrame.  Jobs that
write tables put them in a fresh folder under the session's checkpoint
folder and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators import distribution, graph, history, model, movement, quality, ranking, reshape, rollups, text
from feedlake.plans import daily, gold, state, upkeep
from feedlake.sources import lake
from feedlake.sources.tables import read_table, stream_source
from feedlake.sources.workspace import scratch_root
from feedlake.streaming import landing as landing_stream
from feedlake.streaming import silver as silver_stream


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _silver_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {
        "post_history": _t(spark, folder, "post_history"),
        "gild_history": _t(spark, folder, "gild_history"),
        "award_history": _t(spark, folder, "award_history"),
    }


# Gold rollups and the reports built on them.


def engagement_by_author(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.engagement_by_author(_t(spark, folder, "post_history"))


def engagement_by_subreddit(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.engagement_by_subreddit(_t(spark, folder, "post_history"))


def gilds_by_author(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.gilds_by_author(_t(spark, folder, "gild_history"))


def gilds_by_subreddit(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.gilds_by_subreddit(_t(spark, folder, "gild_history"))


def awards_by_author(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.awards_by_author(_t(spark, folder, "award_history"))


def awards_by_subreddit(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.awards_by_subreddit(_t(spark, folder, "award_history"))


def author_month_score(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.author_month_score(_t(spark, folder, "award_history"))


def subreddit_gild_totals(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.subreddit_gild_totals(_t(spark, folder, "gild_history"))


def author_score_totals(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.author_score_totals(rollups.author_month_score(_t(spark, folder, "award_history")))


def top_subreddits_by_gilds(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.top_subreddits_by_gilds(subreddit_gild_totals(spark, folder))


def top_authors_by_score(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.top_authors_by_score(author_score_totals(spark, folder))


def sort_by_gold(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.sort_by_gold(_t(spark, folder, "gild_history"))


def engagement_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.engagement_rollup(_t(spark, folder, "post_history"))


def coin_spend_weighted(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.coin_spend_weighted(_t(spark, folder, "award_history"))


def award_mix_by_subreddit(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.award_mix_by_subreddit(_t(spark, folder, "award_history"))


def award_subtype_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.award_subtype_pivot(_t(spark, folder, "award_history"))


def subreddit_monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver_tables(spark, folder)
    return rollups.subreddit_monthly_kpis(s["post_history"], s["gild_history"], s["award_history"])


def author_monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver_tables(spark, folder)
    return rollups.author_monthly_kpis(s["post_history"], s["gild_history"], s["award_history"])


def subreddit_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.subreddit_month_over_month(_t(spark, folder, "post_history"))


def rollup_totals_check(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver_tables(spark, folder)
    return rollups.rollup_totals_check(s["post_history"], s["gild_history"], s["award_history"])


# Rankings.


def monthly_subreddit_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.monthly_subreddit_leaderboard(_t(spark, folder, "gild_history"))


def monthly_author_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.monthly_author_leaderboard(_t(spark, folder, "post_history"))


def top_posts_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.top_posts_by_day(_t(spark, folder, "post_history"))


def top_risers_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.top_risers_by_day(_t(spark, folder, "post_history"))


# Distributions.


def distinct_authors_by_subreddit_month(spark: SparkSession, folder: str) -> DataFrame:
    return distribution.distinct_authors_by_subreddit_month(_t(spark, folder, "post_history"))


def approx_distinct_authors(spark: SparkSession, folder: str) -> DataFrame:
    return distribution.approx_distinct_authors(_t(spark, folder, "post_history"))


def score_percentiles_by_subreddit(spark: SparkSession, folder: str) -> DataFrame:
    return distribution.score_percentiles_by_subreddit(_t(spark, folder, "post_history"))


def approx_score_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return distribution.approx_score_percentiles(_t(spark, folder, "post_history"))


def heavy_hitter_authors(spark: SparkSession, folder: str) -> DataFrame:
    return distribution.heavy_hitter_authors(_t(spark, folder, "post_history"))


def sample_posts_by_subreddit(spark: SparkSession, folder: str) -> DataFrame:
    return distribution.sample_posts_by_subreddit(_t(spark, folder, "post_history"))


def post_format_mix(spark: SparkSession, folder: str) -> DataFrame:
    return distribution.post_format_mix(_t(spark, folder, "post_history"))


def gild_rate_by_subreddit_month(spark: SparkSession, folder: str) -> DataFrame:
    return distribution.gild_rate_by_subreddit_month(_t(spark, folder, "gild_history"))


def upvote_ratio_summary(spark: SparkSession, folder: str) -> DataFrame:
    return distribution.upvote_ratio_summary(_t(spark, folder, "post_history"))


def deduplicated_monthly_engagement(spark: SparkSession, folder: str) -> DataFrame:
    return distribution.deduplicated_monthly_engagement(_t(spark, folder, "post_history"))


def creation_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    return distribution.creation_hour_profile(_t(spark, folder, "post_history"))


# Histories.


def distinct_post_observations(spark: SparkSession, folder: str) -> DataFrame:
    return history.distinct_rows(_t(spark, folder, "post_history"))


def post_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    return history.post_latest_state(_t(spark, folder, "post_history"))


def post_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    return history.post_lifecycle(_t(spark, folder, "post_history"))


def daily_new_and_dropped_posts(spark: SparkSession, folder: str) -> DataFrame:
    return history.daily_new_and_dropped_posts(_t(spark, folder, "post_history"))


def subscriber_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.subscriber_history(_t(spark, folder, "post_history"))


def subreddit_growth(spark: SparkSession, folder: str) -> DataFrame:
    return history.subreddit_growth(_t(spark, folder, "post_history"))


def author_activity(spark: SparkSession, folder: str) -> DataFrame:
    return history.author_activity(_t(spark, folder, "post_history"))


def award_catalog_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.award_catalog_history(_t(spark, folder, "award_history"))


# Data quality.


def silver_day_quality(spark: SparkSession, folder: str) -> DataFrame:
    return quality.silver_day_quality(_silver_tables(spark, folder))


def missing_run_dates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.missing_run_dates(_silver_tables(spark, folder))


def award_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.award_count_reconciliation(_t(spark, folder, "post_history"), _t(spark, folder, "award_history"))


def gild_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.gild_count_reconciliation(_t(spark, folder, "post_history"), _t(spark, folder, "gild_history"))


def identity_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.identity_conflicts(_t(spark, folder, "post_history"))


# Landing, bronze and silver jobs.


def _run_dates(pages: DataFrame) -> list:
    return sorted(r[0] for r in pages.select("run_date").distinct().collect())


def ingest_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Unpack every fetched run date into bronze, quarantining invalid bodies; return bronze."""
    pages = _t(spark, folder, "listing_pages")
    root = scratch_root(spark, "ingest_bronze")
    daily.ingest_pages(spark, root, pages, _run_dates(pages))
    return lake.scan_snapshot(spark, root)


def archive_full_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every post of the fetched pages with all its fields; return the archive."""
    return daily.archive_posts(spark, scratch_root(spark, "archive"), _t(spark, folder, "listing_pages"))


def salvage_truncated_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Add posts saved from cut-off pages to bronze; return all that were saved."""
    return daily.salvage_pages(spark, scratch_root(spark, "salvage"), _t(spark, folder, "listing_pages"))


def _dateids(bronze: DataFrame) -> list[str]:
    return sorted(r[0] for r in bronze.select("dateid").distinct().collect())


def explode_post_awards(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.explode_post_awards(_t(spark, folder, "post_snapshots"))


def refresh_gold(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver_tables(spark, folder)
    root = scratch_root(spark, "refresh_gold")
    silver_in = {"popular": s["post_history"], "gildings": s["gild_history"], "awardings": s["award_history"]}
    return gold.refresh_gold(spark, root, silver_in)


def _seeded_lake(spark: SparkSession, folder: str, name: str) -> str:
    s = _silver_tables(spark, folder)
    root = scratch_root(spark, name)
    daily.seed_silver(root, {"popular": s["post_history"], "gildings": s["gild_history"],
                                    "awardings": s["award_history"]})
    return root


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the latest fetched run date into a lake holding the silver history."""
    root = _seeded_lake(spark, folder, "daily_refresh")
    return daily.daily_refresh(spark, root, _t(spark, folder, "listing_pages"))


def backfill_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill every fetched run date into a lake holding the silver history."""
    root = _seeded_lake(spark, folder, "backfill")
    return daily.backfill_landing(spark, root, _t(spark, folder, "listing_pages"))


def replay_run_date(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the latest bronze run date twice into a lake holding the silver history."""
    bronze = _t(spark, folder, "post_snapshots")
    root = _seeded_lake(spark, folder, "replay")
    daily.seed_bronze(root, bronze)
    return daily.replay_run_date(spark, root, daily.latest_dateid(bronze))


def incremental_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every bronze run date to a lake holding the silver history and gold; return what each changed in gold."""
    bronze = _t(spark, folder, "post_snapshots")
    root = _seeded_lake(spark, folder, "incremental_gold")
    daily.seed_bronze(root, bronze)
    gold.refresh_gold(spark, root)
    return daily.incremental_gold(spark, root, _dateids(bronze))


def compact_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Compact a lake whose silver history was appended in many small files; return rows and files per run date."""
    root = scratch_root(spark, "compact_silver")
    for table, name in upkeep.SILVER_NAMES.items():
        rows = _t(spark, folder, name)
        for k in range(4):  # four appends leave every date in several files
            part = rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(4)) == k)
            part.write.mode("append").partitionBy("created_date").parquet(lake.silver_path(root, table))
    return upkeep.compact_silver(spark, root)


def repair_rerun_days(spark: SparkSession, folder: str) -> DataFrame:
    """Undo repeated appends in a lake holding the silver history; return what was removed per run date."""
    return upkeep.repair_reruns(spark, _seeded_lake(spark, folder, "repair_reruns"))


def scrub_deleted_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Remove deleted posts' authors and texts from a lake holding bronze and silver; return the rows changed."""
    root = _seeded_lake(spark, folder, "scrub_deleted")
    daily.seed_bronze(root, _t(spark, folder, "post_snapshots"))
    return upkeep.scrub_deleted(spark, root)


def lake_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Process every waiting snapshot and landing page into a lake holding the silver history; return both reports."""
    root = _seeded_lake(spark, folder, "catch_up")
    return daily.catch_up(spark, root, _t(spark, folder, "listing_pages"), _t(spark, folder, "post_snapshots"))


# Text, graph and model analytics.


def title_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return text.title_word_counts(_t(spark, folder, "post_history"))


def author_subreddit_components(spark: SparkSession, folder: str) -> DataFrame:
    return graph.author_subreddit_components(_t(spark, folder, "post_history"))


def subreddit_rank(spark: SparkSession, folder: str) -> DataFrame:
    return graph.subreddit_rank(_t(spark, folder, "post_history"))


def award_likelihood_model(spark: SparkSession, folder: str) -> DataFrame:
    return model.award_likelihood_model(_t(spark, folder, "post_history"), _t(spark, folder, "award_history"))


# Streaming jobs, run over the table's files until it is fully processed.


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_landing_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_root(spark, "stream_bronze")
    _await(landing_stream.start_landing_to_bronze(
        spark, root=root, checkpoint=f"{root}/_checkpoint", **stream_source(spark, folder, "listing_pages")
    ))
    return landing_stream.streamed_bronze(spark, root)


def stream_unique_post_observations(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_root(spark, "stream_unique")
    _await(landing_stream.start_unique_post_observations(
        spark, out=f"{root}/out", checkpoint=f"{root}/_checkpoint", **stream_source(spark, folder, "listing_pages")
    ))
    return landing_stream.streamed_unique_observations(spark, f"{root}/out")


def stream_daily_subreddit_activity(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_root(spark, "stream_activity")
    _await(landing_stream.start_daily_subreddit_activity(
        spark, out=f"{root}/out", checkpoint=f"{root}/_checkpoint", **stream_source(spark, folder, "listing_pages")
    ))
    return landing_stream.daily_subreddit_activity(spark, f"{root}/out")


def stream_silver_popular(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_root(spark, "stream_silver")
    _await(silver_stream.start_silver_popular(
        spark, out=f"{root}/out", checkpoint=f"{root}/_checkpoint", **stream_source(spark, folder, "post_snapshots")
    ))
    return silver_stream.streamed_silver_popular(spark, f"{root}/out")


def author_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return history.author_streaks(_t(spark, folder, "post_history"))


def daily_top_awarded_posts(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.daily_top_awarded_posts(_t(spark, folder, "award_history"))


def author_retention(spark: SparkSession, folder: str) -> DataFrame:
    return history.author_retention(_t(spark, folder, "post_history"))


def similar_subreddits(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.similar_subreddits(_t(spark, folder, "post_history"))


# Changes and movements of posts.


def post_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    return movement.post_change_feed(_t(spark, folder, "post_history"))


def award_lift(spark: SparkSession, folder: str) -> DataFrame:
    return movement.award_lift(_t(spark, folder, "post_history"))


def trending_title_words(spark: SparkSession, folder: str) -> DataFrame:
    return movement.trending_title_words(_t(spark, folder, "post_history"))


def repost_tracker(spark: SparkSession, folder: str) -> DataFrame:
    return movement.repost_tracker(_t(spark, folder, "post_history"))


def next_score_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return movement.next_score_forecast(_t(spark, folder, "post_history"))
