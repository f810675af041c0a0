"""The command line runs a named query and a gold refresh in the current session."""

from __future__ import annotations

from feedlake.__main__ import main


def test_query_command_stores_the_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "top5")
    main(["query", "top_subreddits_by_gilds", "--tables", sf0001, "--out", out])
    assert spark.read.parquet(out).count() == 5


def test_backfill_then_refresh_gold(spark, sf0001, tmp_path):
    lake_root = str(tmp_path / "lake")
    main(["backfill", "--tables", sf0001, "--lake", lake_root, "--days-per-batch", "30"])
    main(["refresh-gold", "--lake", lake_root])
    assert spark.read.parquet(f"{lake_root}/gold/popular/top_authors").count() > 0
