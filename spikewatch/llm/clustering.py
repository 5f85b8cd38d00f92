"""Clustering vectors around centroids, in exact integer arithmetic.

Each round assigns every vector to its nearest centroid and moves the centroids to
the floor of their vectors' mean. The nearest centroid is found by a threshold
algorithm: every dimension has a list of the centroids sorted by their value there.
From a vector's own value, each list is walked outward, nearest centroid first, and
every centroid met gets its exact distance. A centroid not met yet is at least as far
away in every dimension as the walk has come there; so the walk ends once the sum of
these squared distances strictly exceeds the best exact one.

Vectors are written once as integers. A round reads them and shuffles no more than one
row per task, centroid and dimension.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.llm.tables import written

DIMENSIONS = 64
CLUSTERS = 8
ROUNDS = 10
#: Components are counted in units of one part in so many.
SCALE = 1024

#: Vector-centroid pairs looked at together.
_PAIRS = 1 << 16


def largest_component(dimensions: int) -> int:
    """The size up to which integer components have squared distances that fit 64 bits."""
    return math.isqrt(2**62 // dimensions) // 2


def whole_points(vectors: pa.Array, dimensions: int, scale: int = SCALE) -> tuple[np.ndarray, np.ndarray]:
    """``(which, points)``: the rows with ``dimensions`` finite components, and these as integers ``floor(scale * x)``."""
    right = pc.fill_null(pc.equal(pc.list_value_length(vectors), dimensions), False)
    values = vectors.filter(right).flatten().cast(pa.float64())
    points = values.to_numpy(zero_copy_only=False).reshape(-1, dimensions)  # a null becomes NaN
    finite = np.isfinite(points).all(axis=1)
    limit = largest_component(dimensions)
    with np.errstate(over="ignore"):
        points = np.clip(np.floor(points[finite] * scale), -limit, limit).astype(np.int32)
    return np.flatnonzero(right.to_numpy(zero_copy_only=False))[finite], points


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(cluster, distance)``: the nearest centroid of every point (ties: the first), and the squared distance."""
    k, dimensions = centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable")
    values = np.take_along_axis(centroids, order, axis=0)
    best, cluster = np.full(len(points), np.iinfo(np.int64).max), np.full(len(points), k)
    for first in range(0, len(points), max(1, _PAIRS // k)):
        active = np.arange(first, min(len(points), first + max(1, _PAIRS // k)))
        x = points[active].astype(np.int64)
        above = np.stack([np.searchsorted(values[:, d], x[:, d]) for d in range(dimensions)], axis=1)
        below = above - 1
        met = np.zeros((len(active), k), bool)
        columns = np.arange(dimensions)
        for _ in range(k):
            up = np.where(above < k, values[np.minimum(above, k - 1), columns] - x, np.iinfo(np.int64).max)
            down = np.where(below >= 0, x - values[np.maximum(below, 0), columns], np.iinfo(np.int64).max)
            upward = up < down
            found = np.zeros_like(met)
            found[np.arange(len(active))[:, None], order[np.where(upward, above, below), columns]] = True
            row, number = np.nonzero(found & ~met)
            apart = x[row] - centroids[number]
            exact = np.full(met.shape, np.iinfo(np.int64).max)
            exact[row, number] = np.einsum("ij,ij->i", apart, apart)
            closest = exact.argmin(axis=1)
            distance = exact[np.arange(len(active)), closest]
            better = (distance < best[active]) | ((distance == best[active]) & (closest < cluster[active]))
            best[active[better]], cluster[active[better]] = distance[better], closest[better]
            met |= found
            frontier = np.minimum(up, down)
            go_on = np.einsum("ij,ij->i", frontier, frontier) <= best[active]
            active, x, met = active[go_on], x[go_on], met[go_on]
            above, below = (above + upward)[go_on], (below - ~upward)[go_on]
            if not len(active):
                break
    return cluster, best


def _points(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("point").to_pylist()), np.int32).reshape(-1, dimensions)


def _summing(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task: the sum of each cluster's points in every dimension, and behind the last one their number."""
    k, dimensions = centroids.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, dimensions + 1), np.int64)
        for batch in batches:
            points = _points(batch, dimensions)
            cluster, _ = nearest(points, centroids)
            for c in np.unique(cluster):
                total[c, :-1] += points[cluster == c].sum(axis=0, dtype=np.int64)
            total[:, -1] += np.bincount(cluster, minlength=k)
        c, d = np.divmod(np.arange(total.size), dimensions + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c.astype(np.int32)), pa.array(d.astype(np.int32)), pa.array(total.reshape(-1))],
            names=["cluster", "dimension", "total"],
        )

    return summed


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round; those without vectors stay."""
    sums = points.mapInArrow(_summing(centroids), "cluster int, dimension int, total long")
    total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    for r in sums.groupBy("cluster", "dimension").agg(F.sum("total").alias("total")).collect():
        total[r["cluster"], r["dimension"]] = r["total"]
    n = total[:, -1:]
    return np.where(n > 0, total[:, :-1] // np.maximum(n, 1), centroids)


def cluster_vectors(
    vectors: DataFrame, first: str, dimensions: int = DIMENSIONS, clusters: int = CLUSTERS, rounds: int = ROUNDS
) -> DataFrame:
    """Every vector's cluster after ``rounds`` rounds: ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``.

    ``vectors`` has ``vec_id`` and ``embedding``; those without exactly ``dimensions``
    components, or with a null, NaN or infinite one, are left out. Components count as
    integers (see :data:`SCALE`), those beyond :func:`largest_component` as that.
    The centroids start as the vectors with the smallest values of the SQL expression
    ``first`` (ties: by the vector itself); with fewer vectors there are fewer clusters.
    Repeated rows count as often as they occur; null ids stay null; other columns are
    ignored; an empty table gives no rows.
    """
    spark = vectors.sparkSession

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            which, points = whole_points(batch.column("embedding"), dimensions)
            data = pa.array([p.tobytes() for p in points], pa.binary())
            chosen = batch.select(["vec_id", "first"]).take(pa.array(which))
            yield pa.RecordBatch.from_arrays([*chosen.columns, data], names=["vec_id", "first", "point"])

    named = vectors.select(F.col("vec_id").cast("long"), F.expr(first).cast("string").alias("first"), "embedding")
    kept = written(named.mapInArrow(keep, "vec_id long, first string, point binary"), "points")
    start = kept.orderBy("first", "point").select("point").limit(clusters).collect()
    if not start:
        return spark.createDataFrame([], f"{_ASSIGNED}, {_CLUSTER}")
    centroids = np.stack([np.frombuffer(r["point"], np.int32) for r in start]).astype(np.int64)
    points = kept.select("vec_id", "point")
    for _ in range(rounds):
        before, centroids = centroids, _moved(points, centroids)
        if (before == centroids).all():  # and so in all further rounds
            break

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(_points(batch, dimensions), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                names=["vec_id", "cluster", "distance"],
            )

    assigned = written(points.mapInArrow(assign, _ASSIGNED), "assigned")
    inertia = {r["cluster"]: r["n"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = [(c, n, sum(inertia.values()), digests[c]) for c, n in inertia.items()]
    # One row per cluster.
    return assigned.join(F.broadcast(spark.createDataFrame(about, f"cluster int, {_CLUSTER}")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


_ASSIGNED = "vec_id long, cluster int, distance long"
_CLUSTER = "cluster_inertia long, inertia long, centroid_sha256 string"
