"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkstudy.session import materialize


def _with_least(edges: DataFrame) -> DataFrame:
    """Adds to every edge (a, b) the least node among a and its neighbours.

    The minimum is combined before the shuffle and joined back, so the join can
    split a node with very many neighbours over several tasks."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), F.least("a", "m").alias("m"))
    return edges.join(least, edges.a == least.k).select("a", "b", "m")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connects every neighbour above a node with the least node it can see."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _with_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connects a node and its neighbours below it with the least of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    linked = _with_least(down)
    return linked.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); the component is its least node.

    Alternates large-star and small-star steps until each node points straight
    at its root. Every round is written to the shared folder, which keeps the
    plan short and lets a lost executor resume from the last round. Loops and
    repeated edges are harmless; an empty edge table gives no rows."""
    edges = materialize(edges.select("a", "b").filter("a <> b").distinct(), "edges")
    before = None
    while True:
        edges = materialize(_small_star(_large_star(edges)).filter("a <> b").distinct(), "edges")
        after = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
