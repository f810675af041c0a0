"""Compaction, repairs and removals keep every row they should, in few ordered files."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedlake import queries
from feedlake.plans import daily, gold, upkeep
from feedlake.sources import lake

TABLES = upkeep.SILVER_NAMES


def _stored(spark, root) -> dict[str, Counter]:
    return {t: Counter(map(tuple, lake.scan_history(spark, root, t).collect())) for t in TABLES}


@pytest.fixture()
def history(spark, sf0001):
    return {t: spark.read.parquet(f"{sf0001}/{name}.parquet").where("month = 9") for t, name in TABLES.items()}


@pytest.mark.parametrize("target", [128 << 20, 12_000])
def test_compaction_keeps_rows_in_few_ordered_files(spark, history, tmp_path, target):
    root = str(tmp_path)
    for table, rows in history.items():
        rows.repartition(5).write.partitionBy("created_date").parquet(lake.silver_path(root, table))
    before, sizes = _stored(spark, root), {t: lake.silver_files(spark, root, t) for t in TABLES}
    report = upkeep.compact_silver(spark, root, target).collect()
    assert _stored(spark, root) == before
    names = {name: t for t, name in TABLES.items()}
    for r in report:
        table = names[r.table_name]
        assert r.file_count <= 1 + sum(f.size for f in sizes[table][r.created_date]) // target
        assert r.row_count == sum(n for row, n in before[table].items() if row[-1] == r.created_date)
    if target < 1 << 20:
        assert max(r.file_count for r in report) > 1
    for day in (tmp_path / "silver/gildings").glob("created_date=*"):
        gold_gilds = [g for f in sorted(day.glob("*.parquet")) for g in pq.read_table(f, columns=["gild_gold"])["gild_gold"].to_pylist()]
        assert gold_gilds == sorted(gold_gilds, reverse=True)


def test_a_stopped_rewrite_is_finished_by_the_next_write(spark, history, tmp_path, monkeypatch):
    root = str(tmp_path)
    daily.seed_silver(root, history)
    before = _stored(spark, root)
    day = history["popular"].first().created_date

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(lake, "replace_partitions", stop)
        with pytest.raises(RuntimeError):
            lake.rewrite_days(root, "popular", lake.scan_history(spark, root, "popular", dates=[day]))
    lake.replace_partitions(history["popular"].where("false"), lake.silver_path(root, "popular"), "created_date", [day])
    assert _stored(spark, root) != before  # the day was lost half-way
    lake.append_partitioned(history["popular"].where("false"), root, "popular", [])
    assert _stored(spark, root) == before
    assert lake.finish_rewrite(spark, root, "popular") == []


def test_repair_undoes_repeated_appends(spark, history, tmp_path):
    root = str(tmp_path)
    once = {"popular": history["popular"].distinct(), "gildings": history["gildings"], "awardings": history["awardings"]}
    day = F.col("created_date") == F.lit(history["popular"].agg(F.min("created_date")).first()[0])
    daily.seed_silver(root, {t: rows.union(rows.where(day)).union(rows.where(day)) for t, rows in once.items()})
    gold.refresh_gold(spark, root)
    want = {}
    for table, name in TABLES.items():
        days: dict = {}
        for row, n in _stored(spark, root)[table].items():
            days.setdefault(row[-1], {})[row] = n
        for d, rows in days.items():
            appends = min(rows.values())
            kept = {row: 1 if table == "popular" else math.ceil(n / appends) for row, n in rows.items()}
            want[name, d] = appends, sum(rows.values()), sum(kept.values())
            days[d] = kept
        want[table] = Counter({row: n for rows in days.values() for row, n in rows.items()})
    report = {(r.table_name, r.created_date): tuple(r[2:]) for r in upkeep.repair_reruns(spark, root).collect()}
    assert report == {k: v for k, v in want.items() if isinstance(k, tuple)}
    assert max(appends for appends, _, _ in report.values()) >= 3
    stored = _stored(spark, root)
    assert stored == {t: want[t] for t in TABLES}
    again = upkeep.repair_reruns(spark, root).where("rows_after < rows_before").count()
    assert again == 0
    updated = {name: Counter(map(tuple, gold.gold_table(spark, root, name).collect())) for name in gold.GOLD_ROLLUPS}
    gold.refresh_gold(spark, root)
    assert updated == {name: Counter(map(tuple, gold.gold_table(spark, root, name).collect())) for name in gold.GOLD_ROLLUPS}


def test_deleted_posts_lose_author_and_text_everywhere(spark, sf0001, tmp_path):
    root = str(tmp_path)
    tables = {t: spark.read.parquet(f"{sf0001}/{name}.parquet") for t, name in {"bronze": "post_snapshots", **TABLES}.items()}
    # Some observations in two of the tables are marked as deleted for the test.
    for t in ("bronze", "gildings"):
        tables[t] = tables[t].withColumn("author", F.when(F.col("score") % 11 == 0, "[deleted]").otherwise(F.col("author")))
    daily.seed_silver(root, {t: rows for t, rows in tables.items() if t != "bronze"})
    daily.seed_bronze(root, tables["bronze"])
    rows = {t: [r.asDict() for r in df.collect()] for t, df in tables.items()}
    key = {t: "id" if t == "bronze" else "post_id" for t in tables}
    gone = {r[key[t]] for t, own in rows.items() for r in own if r["author"] == "[deleted]"}
    want, clean = Counter(), {t: Counter() for t in tables}
    for t, own in rows.items():
        for r in own:
            new = dict(r)
            if r[key[t]] in gone:
                new |= {"author": "[deleted]"} | {c: None for c in ("author_fullname", "author_premium", "selftext", "selftext_html") if c in r}
                want[t, r[key[t]], "rows"] += 1
                want[t, r[key[t]], "changed"] += new != r
            clean[t][repr(new)] += 1
    names = {name: t for t, name in {"bronze": "post_snapshots", **TABLES}.items()}
    got = Counter()
    for r in upkeep.scrub_deleted(spark, root).collect():
        got[names[r.table_name], r.post_id, "rows"], got[names[r.table_name], r.post_id, "changed"] = r.row_count, r.changed_rows
    assert gone and got == want
    stored = {t: lake.scan_snapshot(spark, root) if t == "bronze" else lake.scan_history(spark, root, t) for t in tables}
    assert {t: Counter(repr(r.asDict()) for r in df.select(*tables[t].columns).collect()) for t, df in stored.items()} == clean
    assert upkeep.scrub_deleted(spark, root).agg(F.sum("changed_rows")).first()[0] == 0


def test_compaction_moves_unordered_rows_once(spark):
    day = dt.date(2020, 5, 1)
    rows = spark.range(10).selectExpr("id", "date'2020-05-01' AS created_date")
    for files in (1, 3):
        plan = upkeep._in_files(rows, {day: files}, [], 4)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in plan
    ordered = upkeep._in_files(rows, {day: 1}, ["id"], 4)._jdf.queryExecution().executedPlan().toString()
    assert ordered.count("Exchange") == 1
