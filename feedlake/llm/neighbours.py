"""Approximate nearest neighbours through a neighbour graph (NN-descent).

Every vector starts with the nearest ones of a few small random-projection
leaves.  Then rounds of joins introduce each vector's neighbours to each other:
a neighbour of a neighbour is likely a neighbour, and closer finds replace
farther ones until hardly any list changes.  Queries walk the finished graph
greedily, always opening the nearest candidates not opened yet.

Equal vectors are one node of the graph, so a vector that many rows share is
compared once; a node carries as many of its smallest ids as an answer can show.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.sources.workspace import materialize, staging

LEAF = 1000
SLICE_ROWS = 60_000
SETTLED = 0.05

Batches = Iterator[pa.RecordBatch]
Stage = Callable[[DataFrame], DataFrame]


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def _closest(vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices and distances of each row's ``k`` nearest other rows."""
    square = np.square(vectors).sum(axis=1)
    distance = np.maximum(0, square[:, None] + square[None] - 2 * (vectors @ vectors.T))
    np.fill_diagonal(distance, np.inf)
    k = min(k, len(vectors) - 1)
    near = np.argpartition(distance, k - 1, axis=1)[:, :k] if k else np.empty((len(vectors), 0), int)
    return near, np.sqrt(np.take_along_axis(distance, near, axis=1))


def _edges(node: np.ndarray, other: np.ndarray, distance: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(node), pa.array(other), pa.array(distance)], ["node", "other", "distance"])


def _leaf_links(vectors: np.ndarray, k: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Split rows by random directions down to leaves; each row's nearest in its leaf (-1: none)."""
    near = np.full((len(vectors), k), -1)
    distance = np.full((len(vectors), k), np.inf)
    waiting = [np.arange(len(vectors))]
    while waiting:
        rows = waiting.pop()
        if len(rows) > LEAF:
            a, b = vectors[rng.choice(rows, 2, replace=False)]
            order = np.argsort(vectors[rows] @ (a - b), kind="stable")
            waiting += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
        elif len(rows) > 1:
            found, far = _closest(vectors[rows], k)
            near[rows, :found.shape[1]], distance[rows, :found.shape[1]] = rows[found], far
    return near, distance


def _merged(near: np.ndarray, distance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` nearest different entries of each row."""
    order = np.argsort(near, axis=1, kind="stable")
    near, distance = np.take_along_axis(near, order, 1), np.take_along_axis(distance, order, 1)
    distance[:, 1:][near[:, 1:] == near[:, :-1]] = np.inf
    best = np.argpartition(distance, k - 1, axis=1)[:, :k]
    return np.take_along_axis(near, best, 1), np.take_along_axis(distance, best, 1)


def _numbered(direction: np.ndarray, bounds: np.ndarray) -> Callable[[Batches], Batches]:
    """Give each row the number of its slice along a direction."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            if batch.num_rows:
                part = np.searchsorted(bounds, _matrix(batch.column(1)) @ direction, "right")
                yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), *batch.columns], ["slice", "node", "vector"])

    return run


def _leaves(k: int, seed: int, splits: int) -> Callable[[pa.Table], pa.Table]:
    """Link the rows of a slice with their nearest in ``splits`` different sets of leaves."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        nodes = np.asarray(rows["node"])
        vectors = _matrix(rows["vector"].combine_chunks()).astype(np.float32)
        rng = np.random.default_rng(seed)
        near, distance = _leaf_links(vectors, k, rng)
        for _ in range(splits - 1 if len(nodes) > LEAF else 0):
            more, far = _leaf_links(vectors, k, rng)
            near, distance = _merged(np.hstack((near, more)), np.hstack((distance, far)), k)
        real = np.isfinite(distance)
        return pa.Table.from_batches([_edges(np.repeat(nodes, real.sum(axis=1)), nodes[near[real]], distance[real].astype(float))])

    return run


def _introduced(k: int) -> Callable[[Batches], Batches]:
    """Link the nearest members of each group; rows (hub, node, fresh, vector) come sorted by hub."""

    def links(hub: np.ndarray, node: np.ndarray, fresh: np.ndarray, vectors: np.ndarray) -> Batches:
        starts = np.flatnonzero(np.concatenate(([True], hub[1:] != hub[:-1])))
        for a, b in zip(starts, [*starts[1:], len(hub)], strict=True):
            if b - a < 2 or not fresh[a:b].any():
                continue
            near, distance = _closest(vectors[a:b], k)
            useful = fresh[a:b][:, None] | fresh[a:b][near]
            yield np.repeat(node[a:b], near.shape[1])[useful.ravel()], node[a:b][near][useful], distance[useful]

    def run(batches: Batches) -> Batches:
        rest = None
        for batch in batches:
            if not batch.num_rows:
                continue
            new = (*(np.asarray(batch.column(c)) for c in range(3)), _matrix(batch.column(3)))
            rows = new if rest is None else tuple(np.concatenate(x) for x in zip(rest, new, strict=True))
            last = int(np.searchsorted(rows[0], rows[0][-1]))
            rest = tuple(x[last:] for x in rows)
            if found := list(links(*(x[:last] for x in rows))):
                yield _edges(*(np.concatenate(x) for x in zip(*found, strict=True)))
        if rest is not None and (found := list(links(*rest))):
            yield _edges(*(np.concatenate(x) for x in zip(*found, strict=True)))

    return run


_EDGE = "node long, other long, distance double"


def _nearest(edges: DataFrame, k: int, by: str = "node") -> DataFrame:
    other = "other" if by == "node" else "node"
    rank = F.row_number().over(Window.partitionBy(by).orderBy("distance", other))
    return edges.withColumn("rank", rank).where(F.col("rank") <= k).drop("rank")


def neighbour_graph(nodes: DataFrame, stage: Stage, k: int = 24, trees: int = 2, splits: int = 9) -> DataFrame:
    """(node, other, distance): about the ``k`` nearest nodes of every (node, vector)."""
    count = nodes.count()
    size = len((nodes.select("vector").first() or [[]])[0])
    found = None
    for tree in range(trees):
        direction = np.random.default_rng(tree).normal(size=size)
        slices = 1 + count // SLICE_ROWS
        along = F.aggregate(
            F.zip_with("vector", F.array(*map(F.lit, direction.tolist())), lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b
        )
        # The slices are the same however the rows are partitioned.
        cuts = [i / slices for i in range(1, slices)]
        bounds = nodes.select(along.alias("along")).approxQuantile("along", cuts, 0.1 / slices) if cuts else []
        numbered = nodes.select("node", "vector").mapInArrow(
            _numbered(direction, np.array(bounds)), f"slice int, node long, {nodes.select('vector').schema.simpleString()[7:-1].replace(':', ' ', 1)}"
        )
        links = numbered.groupBy("slice").applyInArrow(_leaves(k, tree, splits), _EDGE)
        found = links if found is None else found.union(links)
    best = found.groupBy("node", "other").agg(F.min("distance").alias("distance"))
    graph = stage(_nearest(best, k).withColumn("fresh", F.lit(True)))
    vectors = nodes.select(F.col("node").alias("member"), "vector")
    while graph.where("fresh").count() > SETTLED * k * count:
        out = graph.select(F.col("node").alias("hub"), F.col("other").alias("member"), "fresh")
        back = _nearest(graph, k, by="other").select(F.col("other").alias("hub"), F.col("node").alias("member"), "fresh")
        groups = out.union(back).groupBy("hub", "member").agg(F.max("fresh").alias("fresh"))
        # Hubs without a new link have introduced all their members already.
        stirred = groups.where("fresh").select("hub").distinct()
        met = groups.join(stirred, "hub", "left_semi").join(vectors, "member").select("hub", "member", "fresh", "vector")
        links = met.repartition("hub").sortWithinPartitions("hub").mapInArrow(_introduced(k), _EDGE)
        both = graph.select("node", "other", "distance", F.lit(False).alias("fresh")).union(
            links.withColumn("fresh", F.lit(True))
        )
        # A known link stays known: the smallest flag of equal links wins.
        merged = both.groupBy("node", "other").agg(F.min("distance").alias("distance"), F.min("fresh").alias("fresh"))
        graph = stage(_nearest(merged, k))
    return graph.select("node", "other", "distance")


def _measured(batches: Batches) -> Batches:
    """Exact distances of rows (query, node, from, to)."""
    for batch in batches:
        if batch.num_rows:
            gap = _matrix(batch.column(2)) - _matrix(batch.column(3))
            yield _edges(np.asarray(batch.column(0)), np.asarray(batch.column(1)), np.sqrt(np.square(gap).sum(axis=1)))


def search_graph(
    nodes: DataFrame, graph: DataFrame, queries: DataFrame, stage: Stage,
    beam: int = 160, opened: int = 80, reverse: int = 24,
) -> DataFrame:
    """(node, other, distance): the ``beam`` nearest nodes that a greedy walk finds from each query node.

    Each round opens the ``opened`` nearest unopened candidates of every query
    and keeps the ``beam`` nearest of all seen; the walk ends when no query has
    an unopened candidate left.
    """
    known = stage(
        graph.select(F.col("node").alias("other"), F.col("other").alias("next"))
        .union(_nearest(graph, reverse, by="other").select("other", "node"))
        .distinct()
    )
    start = queries.select("node", F.col("node").alias("other"), F.lit(0.0).alias("distance"), F.lit(False).alias("open"))
    seen = stage(start)
    while True:
        rank = F.row_number().over(Window.partitionBy("node").orderBy("open", "distance", "other"))
        turn = seen.withColumn("now", ~F.col("open") & (rank <= opened))
        if seen.where("not open").isEmpty():
            return seen.drop("open")
        reached = (
            turn.where("now").join(known, "other").select("node", F.col("next").alias("other")).distinct()
            .join(seen.select("node", "other"), ["node", "other"], "left_anti")
        )
        pairs = reached.join(nodes.select("node", F.col("vector").alias("from")), "node").join(
            nodes.select(F.col("node").alias("other"), F.col("vector").alias("to")), "other"
        )
        new = pairs.select("node", "other", "from", "to").mapInArrow(_measured, _EDGE).withColumn("open", F.lit(False))
        all_seen = turn.select("node", "other", "distance", (F.col("open") | F.col("now")).alias("open")).union(new)
        seen = stage(_nearest(all_seen, beam))


def nearest_neighbours(
    table: DataFrame, is_query, id_col: str = "vec_id", vector_col: str = "embedding", top: int = 10
) -> DataFrame:
    """The ``top`` nearest other rows found for every row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``, the
    Euclidean distance in double precision; ties go to the smaller id.  Rows
    with a null id, or a vector that is null, empty, all zero or not finite
    throughout, take no part.  Repeated rows count once.  All vectors must have
    the same length.  With fewer than ``top`` other rows, all found are returned.
    """
    wrong = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = table.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks")).where(
        F.col("id").isNotNull() & ~wrong & F.exists("vector", lambda x: x != 0)
    )
    with staging(table.sparkSession) as stage:
        same = Window.partitionBy("vector").orderBy("id")
        some = rows.select("id", "vector").distinct().withColumn("n", F.row_number().over(same)).where(F.col("n") <= top + 1)
        nodes = stage(
            some.groupBy("vector").agg(F.min("id").alias("node"), F.sort_array(F.collect_list("id")).alias("ids"))
        )
        graph = neighbour_graph(nodes, stage)
        asking = stage(rows.where("asks").select("id", "vector").distinct().join(nodes, "vector").select("id", "node"))
        found = search_graph(nodes, graph, asking.select("node").distinct(), stage)
        members = found.join(nodes.select(F.col("node").alias("other"), "ids"), "other").select(
            "node", "distance", F.explode("ids").alias("found")
        )
        answers = asking.join(members, "node").where("found != id")
        order = F.row_number().over(Window.partitionBy("id").orderBy("distance", "found"))
        return materialize(
            answers.withColumn("rank", order).where(F.col("rank") <= top)
            .select(F.col("id").alias("query_id"), "rank", F.col("found").alias(id_col), F.col("distance").alias("score"))
        )
