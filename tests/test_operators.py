"""Small operators and column functions, and properties of whole queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake import queries
from feedlake.functions import columns
from feedlake.operators import reshape, rollups
from feedlake.schemas import SILVER_GILDINGS, conform_schema, project_contract


def test_projection_helpers(spark):
    df = spark.createDataFrame([("p1", "ann", 3)], "id string, author string, score bigint")
    assert reshape.select_aliased(df, {"id": "post_id", "score": "s"}).columns == ["post_id", "s"]
    assert reshape.rename_columns(df, {"id": "post_id", "missing": "x"}).columns == ["post_id", "author", "score"]
    assert reshape.drop_columns(df, ["score", "missing"]).columns == ["id", "author"]
    tagged = reshape.tag_batch(df, "2024-01-02")
    assert tagged.first()["dateid"] == "20240102"


def test_struct_and_array_helpers(spark):
    df = spark.createDataFrame(
        [({"children": [{"data": {"id": "a"}}, {"data": {"id": "b"}}]}, {"x": 1, "y": 2}, [{"k": "u", "n": 1}]),
         ({"children": []}, {"x": 3, "y": None}, None)],
        "data struct<children: array<struct<data: struct<id: string>>>>, s struct<x: int, y: int>, arr array<struct<k: string, n: int>>",
    )
    assert [[x["id"] for x in r["items"]] for r in reshape.pluck_path(df, "data.children.data").collect()] == [["a", "b"], []]
    assert reshape.flatten_struct(df.select("s"), "s").columns == ["x", "y"]
    assert [tuple(r) for r in reshape.explode_items(df, "arr").collect()] == [("u", 1)]
    kids = reshape.explode_children(df.withColumn("pid", F.lit("p")), "arr", ["pid"], ["k"], {"k": "key"}, position="pos")
    assert [tuple(r) for r in kids.collect()] == [("p", 0, "u")]


def test_schema_conformance(spark):
    df = spark.createDataFrame([("p1", "2", None)], "post_id string, gild_silver string, extra string")
    out = conform_schema(df, SILVER_GILDINGS)
    assert out.schema == SILVER_GILDINGS
    assert out.first()["gild_silver"] == 2 and out.first()["gild_gold"] is None
    assert project_contract(out, SILVER_GILDINGS).columns == SILVER_GILDINGS.names


def test_column_functions(spark):
    df = spark.createDataFrame([("", 1, None), (" ", None, 2), (None, 3, 4)], "t string, a bigint, b bigint")
    assert [r[0] for r in df.select(columns.empty_to_null("t")).collect()] == [None, " ", None]
    assert [tuple(r) for r in columns.fill_zero(df, ["a", "b"]).select("a", "b").collect()] == [(1, 0), (0, 2), (3, 4)]
    assert dict(columns.cast_columns(df, {"a": T.IntegerType()}).dtypes)["a"] == "int"
    stamped = columns.stamp_calendar(df, "2023-12-31").first()
    assert (stamped["year"], stamped["month"], stamped["created_date"]) == (2023, 12, dt.date(2023, 12, 31))
    assert df.select(columns.date_key(dt.date(2024, 2, 3))).first()[0] == "20240203"
    assert df.select(columns.landing_key(dt.date(2024, 2, 3))).first()[0] == "landing/popular_20240203.json"
    assert [r[0] for r in df.select(columns.row_total("a", "b")).collect()] == [None, None, 7]


def test_results_do_not_depend_on_partitioning(spark, sf001):
    history = spark.read.parquet(f"{sf001}/post_history.parquet")
    base = sorted(map(tuple, rollups.engagement_by_author(history).collect()), key=repr)
    for n in (1, 3, 17):
        shuffled = history.repartition(n, F.rand(n))
        assert sorted(map(tuple, rollups.engagement_by_author(shuffled).collect()), key=repr) == base


def test_author_and_community_rollups_agree(spark, sf001):
    assert all(r["equal"] for r in queries.rollup_totals_check(spark, sf001).collect())
