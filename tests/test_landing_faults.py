"""Pages that arrive odd, late, out of order or in several files lose no data."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from feedlake import queries
from feedlake.functions.columns import listing_status
from feedlake.operators.ranking import sort_by_gold
from feedlake.plans import daily
from feedlake.sources import lake

DAY = dt.date(2024, 2, 1)


def _page(*ids: str) -> str:
    return json.dumps({"kind": "Listing", "data": {"children": [{"kind": "t3", "data": {"id": i, "score": 1}} for i in ids]}})


def test_a_body_must_be_one_json_value(spark):
    bodies = {_page("a"): "valid", _page("a") + " tail": "malformed", _page("a") + '{"b":2}': "malformed",
              _page("a") + ',{"b":2}': "malformed", "": "malformed", '{"error":1}': "not_listing"}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", listing_status("body")).collect()
    assert dict(map(tuple, rows)) == bodies


@pytest.mark.parametrize("name,table", [
    ("stream_landing_to_bronze", "listing_pages"), ("stream_unique_post_observations", "listing_pages"),
    ("stream_daily_subreddit_activity", "listing_pages"), ("stream_silver_popular", "post_snapshots"),
])
def test_streams_read_tables_of_several_files(spark, sf0001, workdir, name, table):
    spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(f"{workdir}/{table}.parquet")
    query = getattr(queries, name)
    one, several = query(spark, sf0001), query(spark, workdir)
    assert one.count() == several.count() > 0
    assert one.exceptAll(several).isEmpty()


def test_a_late_page_reopens_its_finished_date(spark, workdir):
    schema = "fetch_id long, run_date date, fetched_at timestamp, object_key string, body string"
    rows = [(n, DAY, dt.datetime(2024, 2, n), "landing/popular_20240201.json", _page(f"p{n}")) for n in (1, 2)]
    daily.backfill_landing(spark, workdir, spark.createDataFrame(rows[:1], schema))
    daily.backfill_landing(spark, workdir, spark.createDataFrame(rows, schema))
    assert lake.scan_snapshot(spark, workdir).count() == 2
    assert lake.scan_history(spark, workdir, "popular").count() == 2


def test_equal_gold_counts_spread_over_sort_partitions(spark):
    rows = spark.range(20_000).selectExpr("cast(id as string) post_id", "date'2024-01-01' created_date", "0L gild_gold")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sizes = sort_by_gold(rows).rdd.glom().map(len).collect()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(sizes) < 10_000


def test_pages_of_one_file_are_parsed_by_all_cores(spark):
    pages = spark.range(20).selectExpr("id AS fetch_id", "date'2024-02-01' AS run_date").coalesce(1)
    dealt = daily._of_dates(pages, [DAY])
    assert dealt.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert sorted(r.fetch_id for r in dealt.collect()) == list(range(20))
