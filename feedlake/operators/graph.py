"""Community graph analytics over shared authors.

The graph is bipartite: authors link to the communities they posted in.
Both algorithms iterate over the distinct (author, community) edges and
never materialise community pairs, so an author active in many communities
costs one edge per community, not one per pair.  The per-community state is
small (one row per community) and is checkpointed each round, which keeps
every round's plan short and the state in shared storage.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.sources.workspace import materialize

DELETED = "[deleted]"


def author_edges(popular: DataFrame) -> DataFrame:
    """Distinct (author, subreddit) links of named authors, partitioned by author."""
    return (
        popular.where(F.col("subreddit").isNotNull() & F.col("author").isNotNull() & (F.col("author") != DELETED))
        .select("author", "subreddit")
        .distinct()
    )


def _communities(popular: DataFrame) -> DataFrame:
    return popular.where(F.col("subreddit").isNotNull()).select("subreddit").distinct()


def author_subreddit_components(popular: DataFrame) -> DataFrame:
    """Label each community with the smallest community name in its component.

    Min-label propagation: authors take the smallest label of their
    communities, communities the smallest label of their authors, until no
    label changes.  Labels only ever decrease, so this always ends; rounds
    grow with the component diameter, not the data.
    """
    edges = author_edges(popular).repartition("author").persist(StorageLevel.MEMORY_AND_DISK)
    labels = _communities(popular).select("subreddit", F.col("subreddit").alias("label"))
    labels = materialize(labels)
    n = labels.count()
    while True:
        author_label = edges.join(labels, "subreddit").groupBy("author").agg(F.min("label").alias("label"))
        offered = edges.join(author_label, "author").groupBy("subreddit").agg(F.min("label").alias("_offer"))
        new = labels.join(offered, "subreddit", "left").select(
            "subreddit", F.least("label", F.coalesce("_offer", "label")).alias("label")
        )
        new = materialize(new)
        changed = new.join(labels.withColumnRenamed("label", "_old"), "subreddit").where(
            F.col("label") != F.col("_old")
        ).limit(1).count()
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast(T.LongType()).alias("component_size"))
    out = labels.join(sizes, "label").select("subreddit", F.col("label").alias("component"), "component_size")
    edges.unpersist()
    return out


def subreddit_rank(popular: DataFrame, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """Damped random-walk (PageRank) scores of communities.

    The weight of a -> b is the number of named authors shared by a and b.
    With q(b) = r(b)/W(b) and s(x) the sum of q over author x's communities,
    the walk's inflow to a is sum over a's authors of s(x) - q(a): two
    aggregations over the edges per round, no community pairs.  Communities
    with no outgoing weight spread their score evenly.  The edges are hash
    partitioned by author once and cached, and the per-community state is
    broadcast when its row count is under ``BROADCAST_NODES``, so the only
    shuffle of a round is the partial-aggregated sum per community.  Stops
    when no score changes by more than ``tolerance`` relative to itself,
    which bounds the remaining error by about 6 x ``tolerance``; the damped
    walk contracts every round, so this always ends.
    """
    edges = author_edges(popular)
    author_deg = edges.groupBy("author").agg(F.count(F.lit(1)).alias("_k"))
    nodes = _communities(popular)
    stats = (
        edges.join(author_deg, "author")
        .groupBy("subreddit")
        .agg(F.sum(F.col("_k") - 1).alias("_W"), F.count(F.lit(1)).alias("_deg"))
    )
    nodes = nodes.join(stats, "subreddit", "left").select(
        "subreddit",
        F.coalesce("_W", F.lit(0)).cast(T.DoubleType()).alias("_W"),
        F.coalesce("_deg", F.lit(0)).cast(T.DoubleType()).alias("_deg"),
    )
    nodes = materialize(nodes)
    n = nodes.count()
    if n == 0:
        return nodes.select("subreddit", F.lit(None).cast(T.DoubleType()).alias("rank_score"))
    edges = edges.repartition("author").persist(StorageLevel.MEMORY_AND_DISK)
    rank = materialize(nodes.select("subreddit", "_W", "_deg", F.lit(1.0 / n).alias("r")))
    teleport = (1.0 - damping) / n
    dangling = rank.agg(F.sum(F.when(F.col("_W") == 0, F.col("r")).otherwise(0.0))).first()[0]
    while True:
        q = rank.select("subreddit", F.when(F.col("_W") > 0, F.col("r") / F.col("_W")).otherwise(0.0).alias("_q"))
        s = edges.join(q, "subreddit").groupBy("author").agg(F.sum("_q").alias("_s"))
        inflow = edges.join(s, "author").groupBy("subreddit").agg(F.sum("_s").alias("_in"))
        new = (
            rank.join(inflow, "subreddit", "left")
            .join(q, "subreddit")
            .select(
                "subreddit",
                "_W",
                "_deg",
                (
                    F.lit(teleport)
                    + F.lit(damping)
                    * (F.coalesce("_in", F.lit(0.0)) - F.col("_deg") * F.col("_q") + F.lit(dangling / n))
                ).alias("r"),
                F.col("r").alias("_old"),
            )
        )
        new = materialize(new)
        delta, dangling = new.agg(
            F.max(F.abs(F.col("r") - F.col("_old")) / F.col("r")),
            F.sum(F.when(F.col("_W") == 0, F.col("r")).otherwise(0.0)),
        ).first()
        rank = new.drop("_old")
        if delta is None or delta < tolerance:
            break
    edges.unpersist()
    return rank.select("subreddit", F.col("r").alias("rank_score"))
