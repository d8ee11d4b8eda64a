"""Clusters of vectors around centroids, in whole numbers, so every run and every split of the work gives the same result.

The nearest centroid is found by an equal-average equal-variance search. Centroids
are sorted by the sum of their components. A vector starts at the centroid whose sum
is next to its own and looks outward on both sides. Two inequalities reject
centroids without measuring them: with S the sum of n components and V the norm of
their deviations from the mean, the squared distance of x and c is at least
(S_x - S_c)^2 / n, and at least that plus (V_x - V_c)^2.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkstudy.session import materialize

#: Largest size of a scaled component; squared distances of up to 64 such components fit in 64 bits.
LARGEST = 2**27
#: Vectors that are searched at once.
ROWS = 4096


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """(vec_id, parts): floor(scale * x) of every component x, for vectors of the given length without null or non-finite components.

    Where a component is larger than ``LARGEST``, ``parts`` is null."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.lit(float(scale)) * x.cast("double"))
    kept = vectors.filter((F.size("embedding") == dimensions) & usable).select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("scaled"))
    small = F.forall("scaled", lambda x: F.abs(x) <= LARGEST)
    return kept.select("vec_id", F.when(small, F.transform("scaled", lambda x: F.floor(x).cast("int"))).alias("parts"))


class NearestCentroid:
    """Searches the nearest of a few centroids; at equal distance the one with the smaller number."""

    def __init__(self, centroids: np.ndarray):
        sums = centroids.sum(axis=1)
        self.number = np.lexsort((np.arange(len(centroids)), sums))
        self.centroids, self.sums = centroids[self.number], sums[self.number]
        self.deviation = self._deviation(self.centroids, self.sums)

    @staticmethod
    def _deviation(vectors: np.ndarray, sums: np.ndarray) -> np.ndarray:
        return np.linalg.norm(vectors - (sums / vectors.shape[1])[:, None], axis=1)

    def search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each vector's nearest centroid, and their squared distance."""
        sums = vectors.sum(axis=1)
        deviation = self._deviation(vectors, sums)
        start = np.searchsorted(self.sums, sums)
        best, number = np.full(len(vectors), np.iinfo(np.int64).max), np.full(len(vectors), len(self.number))
        for side, step in ((start, 1), (start - 1, -1)):
            at, rows = side.copy(), np.arange(len(vectors))
            while True:
                inside = (at[rows] >= 0) & (at[rows] < len(self.sums))
                rows = rows[inside]
                mean_part = (sums[rows] - self.sums[at[rows]]).astype(float) ** 2 / vectors.shape[1]
                # The bounds are real numbers, so they may reject only what is farther by more than their rounding.
                near = mean_part * (1 - 1e-9) <= best[rows]
                rows, mean_part = rows[near], mean_part[near]
                if not len(rows):
                    break
                bound = mean_part + (deviation[rows] - self.deviation[at[rows]]) ** 2
                self._measure(vectors, rows[bound * (1 - 1e-9) - 0.5 <= best[rows]], at, best, number)
                at[rows] += step
        return number, best

    def _measure(self, vectors: np.ndarray, rows: np.ndarray, at: np.ndarray, best: np.ndarray, number: np.ndarray) -> None:
        distance = ((vectors[rows] - self.centroids[at[rows]]) ** 2).sum(axis=1)
        found = self.number[at[rows]]
        better = (distance < best[rows]) | (distance == best[rows]) & (found < number[rows])
        best[rows[better]], number[rows[better]] = distance[better], found[better]


def _blocks(batch: pa.RecordBatch, dimensions: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for at in range(0, batch.num_rows, ROWS):
        part = batch.slice(at, ROWS)
        yield part, part.column("parts").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dimensions)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the rounded down mean of its vectors; those without vectors stay.

    Tasks send one sum for each centroid and component, so the driver gets as many
    numbers as the centroids have."""
    k, dimensions = centroids.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest, sums, counts = NearestCentroid(centroids), np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            for _, block in _blocks(batch, dimensions):
                number, _ = nearest.search(block)
                counts += np.bincount(number, minlength=k)
                np.add.at(sums, number, block)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, dimensions)), pa.array(np.tile(np.arange(dimensions), len(used))),
             pa.array(sums[used].ravel()), pa.array(np.repeat(counts[used], dimensions))], names=["cluster", "component", "total", "n"])

    parts = vectors.mapInArrow(summed, "cluster long, component long, total long, n long")
    means = parts.groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas()
    moved = centroids.copy()
    moved[means["cluster"], means["component"]] = means["total"] // means["n"]
    return moved


def _assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = NearestCentroid(centroids).search
        for batch in batches:
            for part, block in _blocks(batch, centroids.shape[1]):
                number, distance = search(block)
                yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(number.astype(np.int32)), pa.array(distance)],
                                                 names=["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(nearest, "vec_id long, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1, dimensions: int = 64, scale: int = 64) -> DataFrame:
    """The cluster of every vector after ``rounds`` moves of ``k`` centroids.

    ``vectors`` has vec_id and embedding; other columns are ignored. Components are
    used as floor(scale * x). The first centroids are the vectors with the smallest
    SHA-256 of seed and vec_id. Distances are squared; ties go to the smaller cluster.

    Returns vec_id, cluster, distance, cluster_inertia and inertia (distances summed
    over the cluster and over all vectors) and centroid_sha256, a digest of the
    cluster's final centroid. Null vectors, vectors of another length and those with
    null or non-finite components are left out. A vector with a component too large for
    whole 64-bit distances is returned without a cluster and moves no centroid. A sum of
    distances beyond 64 bits is null. With fewer than ``k`` vectors each starts a
    cluster; repeated rows are repeated in the result; an empty table gives no rows.

    The driver and every task hold the centroids: ``k`` times ``dimensions`` numbers."""
    spark = vectors.sparkSession
    stored = materialize(whole_vectors(vectors, dimensions, scale), "whole-vectors")
    measured = stored.filter(F.col("parts").isNotNull())
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = measured.orderBy(draw, "parts").limit(k).toPandas()["parts"]
    centroids = np.array(first.to_list(), np.int64).reshape(-1, dimensions)
    if len(centroids):
        for _ in range(rounds):
            centroids = _moved(measured, centroids)
        assigned = materialize(_assigned(measured, centroids), "clustered")
    else:
        assigned = measured.select("vec_id", F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("long").alias("distance"))
    inertia = {row["cluster"]: row["inertia"] for row in assigned.groupBy("cluster").agg(F.try_sum("distance").alias("inertia")).collect()}
    total = sum(inertia.values()) if None not in inertia.values() else None
    total = total if total is not None and total < 2**63 else None
    clusters = spark.createDataFrame(
        [(i, inertia.get(i), total, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    unmeasured = stored.filter(F.col("parts").isNull()).select("vec_id", F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("long").alias("distance"))
    # One row for each centroid, so small enough to send to every task.
    return assigned.union(unmeasured).join(F.broadcast(clusters), "cluster", "left").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
