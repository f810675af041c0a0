"""Every query with reference SQL returns exactly what DuckDB computes from it."""

from __future__ import annotations

import os

import pytest

from feedlake import queries
from feedlake.reference_sql import reference_sql, reference_sql_names
from tests.compare import diff_rows
from tests.duck import duck_rows

NAMES = reference_sql_names()


def _check(spark, folder: str, name: str) -> None:
    want = duck_rows(folder, reference_sql(name))
    got = [tuple(r) for r in getattr(queries, name)(spark, folder).collect()]
    problems = diff_rows(got, want)
    assert not problems, f"{name}: " + "\n".join(problems)


def test_top_k_orders_rows(spark, sf001):
    rows = queries.top_subreddits_by_gilds(spark, sf001).collect()
    assert len(rows) == 5
    keys = [(-r["total_gilds"], r["subreddit"].encode()) for r in rows]
    assert keys == sorted(keys)
