"""Exact nearest neighbours by inner product, searched in blocks of 8-bit tiles.

A tile is the product of a block of queries and a block of candidates, both
rounded to 8-bit integers. The norms of the rounding errors bound how far a
tile's value can be from the true inner product. Pairs that could still be among
a query's best are computed again from the original vectors in double precision
and go into the query's heap.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkstudy.session import run_folder

#: Queries sent to the executors at once, and the queries and candidates in a tile.
QUERY_BLOCK, TILE_QUERIES, TILE = 1 << 15, 4096, 1024


def usable_vectors(vectors: DataFrame, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """(vec_id, vector as doubles) of the rows whose vector is neither null nor zero and holds finite numbers only."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.filter(F.col(key).isNotNull() & F.col(column).isNotNull() & finite & F.exists(column, lambda x: x != 0))
    return kept.select(F.col(key).cast("long").alias("vec_id"), F.col(column).cast("array<double>").alias("vector"))


class Rounded:
    """Vectors as whole numbers from -127 to 127 times a scale, with the norms that bound the error.

    Norms are taken of vectors divided by their largest number, so very large and very small numbers neither overflow nor vanish."""

    def __init__(self, vectors: np.ndarray):
        top = np.abs(vectors).max(axis=1)
        unit = vectors / top[:, None]
        whole = np.rint(unit * 127)
        self.scale = top / 127
        # Products of 8-bit numbers summed in single precision are exact up to 1,040 dimensions; `slack` covers longer sums.
        self.whole = whole.astype(np.int8).astype(np.float32)
        self.norm = np.linalg.norm(unit, axis=1) * top
        self.error = np.linalg.norm(unit - whole / 127, axis=1) * top
        self.slack = 1e-6 * vectors.shape[1]


class Queries:
    """Up to TILE_QUERIES queries with the best candidates found so far.

    A query is divided by a power of two that brings its largest number near 1. This
    changes neither the order of its candidates nor any digit of a score."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, k: int):
        _, self.power = np.frexp(np.abs(vectors).max(axis=1))
        self.vectors, self.ids, self.k = np.ldexp(vectors, -self.power[:, None]), ids, k
        self.rounded, self.heaps = Rounded(self.vectors), [[] for _ in ids]

    def search(self, ids: np.ndarray, vectors: np.ndarray, c: Rounded) -> None:
        """Takes a tile's candidates into the heaps of the queries that they are near to."""
        q, k, heaps = self.rounded, self.k, self.heaps
        near = (q.whole @ c.whole.T) * q.scale[:, None] * c.scale
        span = q.norm[:, None] * (c.error + c.slack * c.norm) + q.error[:, None] * (c.norm + c.error)
        near[self.ids[:, None] == ids] = -np.inf
        worst = np.array([h[0][0] if len(h) == k else -np.inf for h in heaps])
        if near.shape[1] > k:
            worst = np.maximum(worst, np.partition(near - span, -k, axis=1)[:, -k])
        rows, cols = np.nonzero((near + span >= worst[:, None]) & (near > -np.inf))
        for at in range(0, len(rows), 1 << 16):
            r, s = rows[at:at + (1 << 16)], cols[at:at + (1 << 16)]
            scores = (self.vectors[r] * vectors[s]).sum(axis=1)
            for i, score, vec_id in zip(r.tolist(), scores.tolist(), ids[s].tolist()):
                if len(heaps[i]) < k:
                    heapq.heappush(heaps[i], (score, -vec_id))
                elif (score, -vec_id) > heaps[i][0]:
                    heapq.heapreplace(heaps[i], (score, -vec_id))

    def found(self) -> pd.DataFrame:
        rows = [(q, -i, s) for q, h in zip(self.ids.tolist(), self.heaps) for s, i in h]
        frame = pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})
        return frame.assign(score=np.ldexp(frame["score"], np.repeat(self.power, [len(h) for h in self.heaps])))


def nearest_neighbours(queries: DataFrame, candidates: DataFrame, k: int = 20, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query.

    Both tables have vec_id and embedding. Returns query_id, rank (from 1), vec_id
    and score, nearest first, ties to the smaller vec_id. Rows with a null, zero or
    non-finite vector take no part; vectors of another length than the query's are
    no candidates, nor are rows with the query's own vec_id. A vec_id given twice
    among the queries is one query. Queries are taken in blocks of about
    ``query_block``, each searched against all candidates, and each block's result
    is written before the next begins."""
    spark = candidates.sparkSession
    queries, candidates = usable_vectors(queries).dropDuplicates(["vec_id"]), usable_vectors(candidates)
    blocks = max(1, -(-queries.count() // query_block))
    path = run_folder(spark, "neighbours")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    for b in range(blocks):
        block = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).orderBy("vec_id").toPandas()
        found = candidates.mapInPandas(_searcher(block, k), "query_id long, vec_id long, score double")
        best = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        best.select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(path)
    return spark.read.parquet(path)


def _searcher(block: pd.DataFrame, k: int):
    """Searches one block of queries against the candidates of a partition."""
    by_length = {n: (np.stack(g["vector"].to_list()), g["vec_id"].to_numpy()) for n, g in block.groupby(block["vector"].map(len))}

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = {n: [Queries(v[at:at + TILE_QUERIES], ids[at:at + TILE_QUERIES], k) for at in range(0, len(ids), TILE_QUERIES)]
                 for n, (v, ids) in by_length.items()}
        for frame in frames:
            lengths = frame["vector"].map(len)
            for n, queries in parts.items():
                same = frame[lengths == n]
                for at in range(0, len(same), TILE):
                    ids, vectors = same["vec_id"].to_numpy()[at:at + TILE], np.stack(same["vector"].iloc[at:at + TILE].to_list())
                    rounded = Rounded(vectors)
                    for part in queries:
                        part.search(ids, vectors, rounded)
        for queries in parts.values():
            yield from (part.found() for part in queries)

    return run
