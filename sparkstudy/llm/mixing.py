"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the mix in proportion to its weight, but no more
than ``max_epochs`` times its words; what a capped source cannot use goes to the
others by weight. Each document is then taken as often as its source's target
asks: whole passes over the source, and one more pass that ends where the target
is met. That last pass goes through the source in a seeded hash order, so the
result is the same on every run and does not depend on partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkstudy.session import materialize

#: A word is a run without ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Hash ranges in which each source's words are summed to find where its last pass ends.
RANGES = 4096


def cyclic_weights(source: Column, weights: Sequence[float] = (3, 1, 2)) -> Column:
    """Weights dealt in turn to the sources in code point order, null last. For the table with one row per source."""
    place = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
    return F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights))) + 1)


def water_fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Adds ``target`` to a table with one row per source (source_size, weight).

    The targets sum to ``share`` of all sizes, or to all caps if that is less. Sources
    are capped in the order of cap over weight; the level at the first source that
    stays below its cap holds for all later ones. Levels fall from there on, so it is
    the largest of those that fit."""
    cap, ratio = F.col("source_size") * max_epochs, F.col("source_size") * max_epochs / F.col("weight")
    order = Window.orderBy(ratio, F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy()) * share
    levels = sources.withColumn("level", (total - capped) / weight_left)
    level = F.max(F.when(F.col("level") <= ratio, F.col("level"))).over(Window.partitionBy())
    return levels.withColumn("target", F.least(cap, F.coalesce(level * F.col("weight"), cap))).drop("level")


def plan_mix(docs: DataFrame, weight: Column | None = None, share: float = 1.5, max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """One row per source: source_size, target, passes, and where the last pass ends (end_hash, end_part).

    ``weight`` is an expression over a table with one row per source (source,
    source_size); by default weights 3, 1, 2 are dealt in turn."""
    words = materialize(_measured(docs, seed).select("source", "size", "hash", _range("hash").alias("range")), "sizes")
    ranges = materialize(words.groupBy("source", "range").agg(F.sum("size").alias("size")), "ranges")
    sources = ranges.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", cyclic_weights(F.col("source")) if weight is None else weight)
    passes = F.coalesce(F.floor(F.try_divide(F.round("target"), "source_size")), F.lit(0))
    plan = water_fill(sources, share, max_epochs).withColumn("passes", passes)
    plan = materialize(plan.withColumn("rest", F.round("target").cast("long") - F.col("passes") * F.col("source_size")), "targets")

    def ending(table: DataFrame, by: str) -> DataFrame:
        """The row of each source in which ``rest`` more words, in the order of ``by``, come to their end."""
        so_far = F.sum("size").over(Window.partitionBy("source").orderBy(by).rowsBetween(Window.unboundedPreceding, 0))
        return table.withColumn("before", so_far - F.col("size")).filter("before < rest and rest <= before + size")

    last = ending(_by_source(ranges, plan.select("source", "rest")), "range")
    last = last.select(F.col("source").alias("s"), F.col("range").alias("r"), (F.col("rest") - F.col("before")).alias("rest"))
    inside = words.join(last, words.source.eqNullSafe(last.s) & (words.range == last.r))
    inside = inside.groupBy("source", "rest", "hash").agg(F.sum("size").alias("size"))
    ends = ending(inside, "hash").select("source", F.col("hash").alias("end_hash"), ((F.col("rest") - F.col("before")) / F.col("size")).alias("end_part"))
    return materialize(_by_source(plan.drop("rest", "weight"), ends, "left"), "mix")


def _range(column: str) -> Column:
    return F.shiftrightunsigned(column, 64 - RANGES.bit_length() + 1)


def _measured(docs: DataFrame, seed: int) -> DataFrame:
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.withColumns({"size": size, "hash": F.xxhash64(F.lit(seed), "doc_id")})


def _by_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Joins on the source; a null source matches a null source."""
    right = right.withColumnRenamed("source", "other_source")
    return left.join(right, left.source.eqNullSafe(right.other_source), how).drop("other_source")


def with_taken_words(docs: DataFrame, plan: DataFrame, seed: int = 17) -> DataFrame:
    """Adds size, source_size, target, passes and taken: the words of each document that the mix takes, repeats counted.

    ``docs`` has doc_id, text and source. A null or empty text has no words and takes
    none; documents without a source are a source of their own."""
    place, end = _range("hash"), _range("end_hash")
    earlier = (place < end) | ((place == end) & (F.col("hash") < F.col("end_hash")))
    extra = F.when(earlier, F.col("size")).when(F.col("hash") == F.col("end_hash"), F.round(F.col("size") * F.col("end_part")).cast("long"))
    joined = _by_source(_measured(docs, seed), plan)
    return joined.withColumn("taken", F.col("passes") * F.col("size") + F.coalesce(extra, F.lit(0))).drop("hash", "end_hash", "end_part")


def mix(docs: DataFrame, plan: DataFrame, seed: int = 17) -> DataFrame:
    """The mixed corpus: each document as often as the plan takes it, with the columns of ``docs``.

    The document in which a source's last pass ends is cut there, its words joined
    by single spaces. Documents without words are not part of a mix of words and go."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("doc")
    taken = with_taken_words(docs.select(others, "doc_id", "text", "source"), plan, seed)
    rest = F.col("taken") - F.col("passes") * F.col("size")
    copies = taken.withColumn("rest", rest).select(
        "doc", "text", "size", "passes", "rest",
        F.posexplode(F.expr("array_repeat(0, cast(if(size = 0, 0, passes + int(rest > 0)) as int))")).alias("copy", "_"))
    cut = (F.col("copy") == F.col("passes")) & (F.col("rest") < F.col("size"))
    words = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), 0), 1, F.col("rest").cast("int")), " ")
    text = F.when(cut, words).otherwise(F.col("text")).alias("text")
    return copies.select(*[text if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])
