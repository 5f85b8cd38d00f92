"""Clustering against a plain version that compares every vector with every centroid."""

import hashlib
import math
import random

import numpy as np
import pytest

from spikewatch.llm import clustering as K

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string"


def brute(rows, dimensions, clusters, rounds):
    kept = []
    for vec_id, vector, *_ in rows:
        if vector is not None and len(vector) == dimensions and all(x is not None and math.isfinite(x) for x in vector):
            kept.append((vec_id, [math.floor(1024 * float(np.float32(x))) for x in vector]))
    order = sorted(kept, key=lambda p: hashlib.sha256(f"3:{p[0]}".encode()).hexdigest())
    centroids = [p for _, p in order[:clusters]]

    def closest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, p in kept:
            groups.setdefault(closest(p)[1], []).append(p)
        for i, members in groups.items():
            centroids[i] = [sum(column) // len(members) for column in zip(*members)]
    found = [(vec_id, *closest(p)[::-1]) for vec_id, p in kept]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    total = sum(d for *_, d in found)
    return sorted((v, c, d, sum(e for _, o, e in found if o == c), total, digests[c]) for v, c, d in found)


def test_equals_comparing_all(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(i % 5, 0.7) for _ in range(6)], 0, "x") for i in range(300)]
    rows += [(i, rows[i][1], 0, None) for i in range(40)]  # stored twice
    rows += [(1000 + i, [0.5] * 6, 0, None) for i in range(30)]  # equal vectors
    rows += [(2000, None, 0, None), (2001, [], 0, None), (2002, [1.0] * 5, 0, None), (2003, [1.0] * 7, 0, None)]
    rows += [(2004, [1.0, None, 0.0, 0.0, 0.0, 0.0], 0, None), (2005, [math.nan] + [0.0] * 5, 0, None), (2006, [math.inf] + [0.0] * 5, 0, None)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = K.cluster_vectors(df, "sha2(concat('3:', vec_id), 256)", dimensions=6, clusters=7, rounds=4)
    assert sorted(map(tuple, got.collect())) == brute(rows, 6, 7, 4)


@pytest.mark.parametrize("k", [1, 2, 9, 40])
def test_nearest_centroid_is_exact(k):
    rng = np.random.default_rng(k)
    points = rng.integers(-3, 4, (500, 5)).astype(np.int32)  # many ties
    centroids = rng.integers(-3, 4, (k, 5)).astype(np.int64)
    all_distances = ((points[:, None, :] - centroids[None]) ** 2).sum(axis=2)
    cluster, distance = K.nearest(points, centroids)
    assert (cluster == all_distances.argmin(axis=1)).all()
    assert (distance == all_distances.min(axis=1)).all()


def test_few_and_no_vectors(spark):
    first = "sha2(concat('3:', vec_id), 256)"
    empty = spark.createDataFrame([], SCHEMA)
    assert K.cluster_vectors(empty, first).count() == 0
    two = spark.createDataFrame([(1, [1.0, 2.0], 0, ""), (None, [-1e38, 3e38], 0, "")], SCHEMA)
    got = {r.vec_id: r for r in K.cluster_vectors(two, first, dimensions=2).collect()}
    assert set(got) == {1, None} and {r.distance for r in got.values()} == {0}
    assert got[1].cluster != got[None].cluster
