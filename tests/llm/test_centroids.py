"""Clustering against a plain computation in NumPy, and on odd vectors."""

import hashlib

import numpy as np

from sparkstudy.llm import centroids


def _plain(vectors, k, rounds):
    ids, whole = list(vectors), np.floor(64 * np.array(list(vectors.values()), float)).astype(np.int64)
    centers = whole[sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())[:k]]
    for step in range(rounds + 1):
        distance = ((whole[:, None] - centers[None]) ** 2).sum(axis=2)
        nearest = distance.argmin(axis=1)
        if step < rounds:
            centers = np.array([whole[nearest == c].sum(axis=0) // (nearest == c).sum() if (nearest == c).any() else centers[c] for c in range(len(centers))])
    return {i: (int(c), int(d)) for i, c, d in zip(ids, nearest, distance.min(axis=1))}


def test_matches_plain_computation_with_ties_and_odd_rows(spark):
    rng = np.random.default_rng(8)
    vectors = {i: (rng.integers(-3, 3, 8) / 64 * (1 if i % 9 else 1000)).tolist() for i in range(400)}  # small whole numbers give many ties
    odd = [(900, None), (901, [1.0]), (902, [float("nan")] * 8), (903, [None] * 8), (904, [float("inf")] * 8), (905, [1e300] * 8)]
    table = spark.createDataFrame([(i, v, 5) for i, v in [*vectors.items(), *odd]], "vec_id long, embedding array<double>, cluster int")
    got = {r.vec_id: r for r in centroids.cluster_vectors(table, k=12, dimensions=8).collect()}
    assert got.pop(905).cluster is None  # too large for whole distances: kept, but without a cluster
    want = _plain(vectors, 12, 3)
    assert {i: (r.cluster, r.distance) for i, r in got.items()} == want
    assert {r.inertia for r in got.values()} == {sum(d for _, d in want.values())}


def test_search_rejects_no_nearest_centroid():
    rng = np.random.default_rng(2)
    for size in (3, 1000, 2**26):
        centers, points = rng.integers(-size, size, (50, 64)), rng.integers(-size, size, (500, 64))
        number, distance = centroids.NearestCentroid(centers).search(points)
        every = ((points[:, None] - centers[None]) ** 2).sum(axis=2)
        assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_fewer_vectors_than_clusters_and_none(spark):
    schema = "vec_id long, embedding array<float>"
    few = centroids.cluster_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, [5.0, 5.0])], schema), dimensions=2).collect()
    assert {r.distance for r in few} == {0} and len({r.cluster for r in few}) == 2
    assert centroids.cluster_vectors(spark.createDataFrame([], schema)).collect() == []
