"""Connected components of a link table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(node, root) for every node of ``links``: its first two columns are the ends of a link.

    Each round a node takes the smallest label among its neighbours, then the
    label of that label, so rounds grow with the logarithm of a chain's length.
    Every round is one written table (``stage``); nothing reaches the driver
    but the question whether a label still changed.
    """
    a, b = links.columns[:2]
    edges = stage(
        links.select(F.col(a).alias("node"), F.col(b).alias("other"))
        .union(links.select(F.col(b), F.col(a)))
        .distinct()
    )
    labels = stage(edges.groupBy("node").agg(F.least("node", F.min("other")).alias("root")))
    while True:
        offers = edges.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node").agg(
            F.min("root").alias("offer")
        )
        lower = labels.join(offers, "node").select("node", "root", F.least("root", "offer").alias("near"))
        far = labels.select(F.col("node").alias("near"), F.col("root").alias("far"))
        moved = stage(
            lower.join(far, "near").select("node", F.least("near", "far").alias("root"), (F.least("near", "far") < F.col("root")).alias("moved"))
        )
        labels = moved.select("node", "root")
        if moved.where("moved").isEmpty():
            return labels
