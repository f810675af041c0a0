"""Lake jobs over the real tables: backfill restarts, replays and merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedlake.plans import daily, state
from feedlake.operators.history import post_latest_state
from feedlake.schemas import SILVER_POPULAR
from feedlake.sources import lake


def _tables(spark, root):
    return {t: sorted(map(tuple, lake.scan_history(spark, root, t).collect()), key=repr) for t in daily.SILVER_TABLES}


def test_backfill_restart_equals_one_run(spark, sf0001, tmp_path):
    pages = spark.read.parquet(f"{sf0001}/listing_pages.parquet")
    one, two = str(tmp_path / "one"), str(tmp_path / "two")
    full = daily.backfill_landing(spark, one, pages, days_per_batch=5)
    # Stop after the first batch of dates, then restart the whole backfill.
    dates = sorted(r[0] for r in pages.select("run_date").distinct().collect())
    first = pages.where(F.col("run_date").isin(dates[:5]))
    daily.backfill_landing(spark, two, first, days_per_batch=5)
    assert daily.completed_run_dates(spark, two) == set(dates[:5])
    again = daily.backfill_landing(spark, two, pages, days_per_batch=5)
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, again.collect()))
    assert _tables(spark, one) == _tables(spark, two)
    counts = {(r["run_date"], r["table_name"]): r["row_count"] for r in full.collect()}
    assert set(d for d, _ in counts) == set(dates)


def test_a_merged_day_rewrites_only_the_dates_its_posts_leave(spark, tmp_path):
    def seen(*rows):
        own = {"post_id": F.col("p"), "score": F.col("s"), "created_date": F.to_date("d")}
        columns = [own.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SILVER_POPULAR]
        return spark.createDataFrame(rows, "p string, s long, d string").select(*columns)

    def stored():
        return {(r.post_id, r.score, str(r.created_date)) for r in state.current_state(spark, root).collect()}

    root = str(tmp_path / "state")
    state.init_post_state(spark, root, seen(("a", 1, "2024-01-01"), ("b", 2, "2024-01-02"), ("c", 3, "2024-01-03"), ("e", 9, "2024-01-04")))
    assert state.merge_post_day(spark, root, seen(("b", 1, "2024-01-04"), ("d", 5, "2024-01-04"), ("d", 5, "2024-01-04")), "20240104")
    want = {("a", 1, "2024-01-01"), ("c", 3, "2024-01-03"), ("e", 9, "2024-01-04"), ("b", 1, "2024-01-04"), ("d", 5, "2024-01-04")}
    assert stored() == want
    assert [f.name for f in (tmp_path / "state/post_state/v=1").iterdir() if f.is_dir()] == ["created_date=2024-01-04"]
    assert not state.merge_post_day(spark, root, seen(("a", 7, "2024-01-04")), "20240104")
    # A late day brings a new post and loses against what was seen after it.
    assert state.merge_post_day(spark, root, seen(("c", 8, "2024-01-02"), ("f", None, "2024-01-02")), "20240102")
    assert stored() == want | {("f", None, "2024-01-02")}
    assert state.merge_post_day(spark, root, seen(), "20240105")
    assert stored() == want | {("f", None, "2024-01-02")}


def test_gildings_are_ordered_by_gold_across_files(spark, sf0001, tmp_path):
    import pyarrow.parquet as pq

    rows = spark.read.parquet(f"{sf0001}/gild_history.parquet").repartition(6)
    days = sorted(r[0] for r in rows.select("created_date").distinct().collect())[:20]
    rows = rows.where(F.col("created_date").isin(days))
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "30"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():  # small files, as large days would have
        spark.conf.set(k, v)
    try:
        lake.append_partitioned(rows, str(tmp_path), "gildings", days)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    files = lake.silver_files(spark, str(tmp_path), "gildings")
    assert sorted(files) == days and max(map(len, files.values())) > 1
    assert sum(map(len, files.values())) <= len(days) + 30
    for d, own in files.items():
        stored = [g for f in own for g in pq.read_table(tmp_path / f"silver/gildings/created_date={d}/{f.name}", columns=["gild_gold"])["gild_gold"].to_pylist()]
        assert stored == sorted(stored, reverse=True), d


def test_day_by_day_equals_one_multi_day_run(spark, sf0001, tmp_path):
    pages = spark.read.parquet(f"{sf0001}/listing_pages.parquet")
    daily_root, bulk_root = str(tmp_path / "daily"), str(tmp_path / "bulk")
    one_by_one = daily.backfill_landing(spark, daily_root, pages, days_per_batch=1)
    all_at_once = daily.backfill_landing(spark, bulk_root, pages, days_per_batch=1000)
    assert sorted(map(tuple, one_by_one.collect())) == sorted(map(tuple, all_at_once.collect()))
    assert _tables(spark, daily_root) == _tables(spark, bulk_root)
