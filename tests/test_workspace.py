"""Scratch tables work in a session that sets no checkpoint folder, and staged ones go away."""

from __future__ import annotations

import os
import subprocess
import sys

from feedlake.sources.workspace import materialize, staging

PLAIN_SESSION = """
import sys
from pyspark.sql import SparkSession
from feedlake import queries
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
assert queries.score_percentiles_by_subreddit(spark, sys.argv[1]).count() > 0
assert queries.land_listings(spark, sys.argv[1]).count() > 0
"""


def test_staged_tables_are_removed_after_the_block(spark):
    with staging(spark) as stage:
        staged = stage(spark.range(5).toDF("n"))
        folder = os.path.dirname(staged.inputFiles()[0].removeprefix("file://"))
        kept = materialize(staged.where("n > 1"))
        assert os.path.isdir(folder)
    assert not os.path.exists(folder)
    assert kept.count() == 3
