"""Exact centroid clustering of vectors with Ptolemaic pivots.

Vectors and centroids have whole-number components, so distances, ties and
centroids are exact and the same on every run.

Each vector's distances to a few fixed pivots are stored once.  For a pivot pair
p, q Ptolemy's inequality bounds the distance between a vector v and a centroid c
from below:

    d(v, c) >= |d(v, p) d(c, q) - d(v, q) d(c, p)| / d(p, q)

A round computes the bounds of all centroids from the stored distances, measures
the centroid with the smallest bound, and then only those that a bound, rounded
down, doesn't place farther away.  The others can't be nearest, so nothing is
lost.  Tasks return one sum per centroid and component; only these reach the
driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.sources.workspace import materialize, staging

PIVOTS = 6
LARGEST = 1 << 27
_ROWS = 1024
_SLACK = 1e-9

Batches = Iterator[pa.RecordBatch]


def _matrix(column: pa.Array, width: int, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(-1, width)


def _distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Euclidean distance of each vector to each point."""
    return np.stack([np.sqrt(np.square(vectors - p).sum(axis=1, dtype=np.int64).astype(float)) for p in points], axis=1)


def choose_pivots(points: np.ndarray, n: int = PIVOTS) -> np.ndarray:
    """Up to ``n`` distinct points far from each other, starting with the first."""
    chosen = [0] if len(points) else []
    while chosen and len(chosen) < n:
        nearest = _distances(points, points[chosen]).min(axis=1)
        if nearest.max() == 0:
            break
        chosen.append(int(nearest.argmax()))
    return points[chosen]


def lower_bounds(to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Ptolemaic lower bounds of the distance between each vector and each centroid, rounded down."""
    own = _distances(centroids, pivots)
    bound = np.zeros((len(to_pivots), len(centroids)))
    for p, q in combinations(range(len(pivots)), 2):
        apart = float(_distances(pivots[p:p + 1], pivots[q:q + 1])[0, 0])
        left, right = np.outer(to_pivots[:, p], own[:, q]), np.outer(to_pivots[:, q], own[:, p])
        np.maximum(bound, (np.abs(left - right) - _SLACK * (left + right)) / apart, out=bound)
    return bound * (1 - _SLACK)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to the nearest centroid; of equally near ones, the smallest number."""
    bound = lower_bounds(to_pivots, centroids, pivots)
    guess = bound.argmin(axis=1)
    found = np.square(vectors - centroids[guess]).sum(axis=1)
    row, number = np.nonzero(np.square(bound) * (1 - _SLACK) <= found[:, None])
    measured = np.full(bound.shape, np.iinfo(np.int64).max)
    measured[row, number] = np.square(vectors[row] - centroids[number]).sum(axis=1)
    best = measured.argmin(axis=1)
    return best, measured[np.arange(len(best)), best]


def _with_pivots(width: int, pivots: np.ndarray) -> Callable[[Batches], Batches]:
    """Store each vector's components and pivot distances as bytes."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            vectors = np.asarray(batch.column(1).flatten()).reshape(-1, width)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([v.tobytes() for v in vectors.astype(np.int32)], pa.binary()),
                 pa.array([v.tobytes() for v in _distances(vectors, pivots)], pa.binary())],
                ["id", "vector", "to_pivots"],
            )

    return run


def _assigned(batches: Batches, width: int, centroids: np.ndarray, pivots: np.ndarray) -> Iterator[tuple]:
    for batch in batches:
        for first in range(0, batch.num_rows, _ROWS):
            part = batch.slice(first, _ROWS)
            vectors = _matrix(part.column("vector"), width, np.int32).astype(np.int64)
            to_pivots = _matrix(part.column("to_pivots"), len(pivots), np.float64)
            yield part, vectors, *nearest(vectors, to_pivots, centroids, pivots)


def _sums(width: int, centroids: np.ndarray, pivots: np.ndarray) -> Callable[[Batches], Batches]:
    """One row per centroid and component with the sum and count of a task's vectors."""

    def run(batches: Batches) -> Batches:
        total = np.zeros((len(centroids), width), np.int64)
        count = np.zeros(len(centroids), np.int64)
        for _, vectors, cluster, _ in _assigned(batches, width, centroids, pivots):
            own = (cluster == np.arange(len(centroids))[:, None]).astype(float)
            total += (own @ vectors.astype(float)).astype(np.int64)  # exact: the sums stay below 2**53
            count += own.sum(axis=1).astype(np.int64)
        number, component = np.divmod(np.arange(total.size), width)
        yield pa.RecordBatch.from_arrays(
            [pa.array(number), pa.array(component), pa.array(total.ravel()), pa.array(count[number])], ["cluster", "component", "total", "n"]
        )

    return run


def _labels(width: int, centroids: np.ndarray, pivots: np.ndarray) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for part, _, cluster, distance in _assigned(batches, width, centroids, pivots):
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"]
            )

    return run


def cluster_vectors(
    vectors: DataFrame, k: int = 40, rounds: int = 5, width: int = 64, scale: int = 256, seed: int = 2,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """Cluster vectors around ``k`` centroids that start as vectors picked by a hash of ``seed`` and their id.

    Components become whole numbers: ``floor(scale * x)``.  Each of ``rounds``
    rounds assigns every vector to its nearest centroid (of equally near ones
    the smallest number) and moves each centroid to the rounded-down mean of
    its vectors; one without vectors stays.  Returns one row per vector: the
    id, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (its sum over the cluster and over all; null where it exceeds a
    long) and ``centroid_sha256``, a digest of the centroid's components.

    Vectors take no part if they are null, have another number of components,
    a null or non-finite one, or one whose squares a long can't hold (beyond
    2**27 once scaled).  With fewer vectors than ``k`` there are as many
    centroids.  Repeated rows count as often as they occur and may become equal
    centroids, of which the first takes all.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    scaled = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall(F.col(vector_col), lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    usable = vectors.where((F.size(vector_col) == width) & fits).select(F.col(id_col).alias("id"), scaled.alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = usable.where("id is not null").orderBy(order, "vector").limit(k).select("vector").collect()
    kind = usable.schema["id"].dataType.simpleString()
    labelled = f"id {kind}, cluster int, distance long"
    if not first:
        return _described(spark.createDataFrame([], labelled), [], id_col)
    centroids = np.array([r.vector for r in first], np.int64)
    pivots = choose_pivots(centroids)
    with staging(spark) as stage:
        stored = stage(usable.mapInArrow(_with_pivots(width, pivots), f"id {kind}, vector binary, to_pivots binary"))
        for _ in range(rounds):
            sums = stored.mapInArrow(_sums(width, centroids, pivots), "cluster long, component long, total long, n long")
            centroids = centroids.copy()
            for number, component, total, n in sums.groupBy("cluster", "component").agg(F.sum("total"), F.sum("n")).collect():
                if n:
                    centroids[number, component] = total // n
        labels = stage(stored.mapInArrow(_labels(width, centroids, pivots), labelled))
        digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
        return materialize(_described(labels, digests, id_col))


def _described(labels: DataFrame, digests: list[str], id_col: str) -> DataFrame:
    """Add each cluster's figures; there are as many clusters as centroids, so their table is broadcast."""
    spark = labels.sparkSession
    sums = labels.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect() if digests else []
    whole = sum(int(r.total) for r in sums)

    def fitting(total: int) -> int | None:
        return total if total < 1 << 63 else None

    clusters = spark.createDataFrame(
        [(r.cluster, fitting(int(r.total)), fitting(whole), digests[r.cluster]) for r in sums],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return labels.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
