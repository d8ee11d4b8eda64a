"""Ranks, exact quantiles, global row numbers and first-row-per-key.

Spark has no cheap global order: a window without ``partitionBy`` runs in a
single task. The helpers here keep every step distributed:

* values are first collapsed to one row per distinct value with its count
  (partial aggregation before the shuffle), so heavy ties cost nothing;
* positions within a group come from ranges of the order: exact counts per
  range, a prefix sum over the small table of ranges, and a window inside
  each range only;
* global row numbers use deterministic blocks of the order, block offsets
  from a small count table, and a window inside each block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkstudy.session import materialize

# Distinct values that one window task orders; more are dealt into ranges of about this size.
VALUES_PER_RANGE = 1 << 20


def present(col: Column | str) -> Column:
    """True for a value that is neither NULL nor NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c)


def keyed_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on group keys with NULL equal to NULL, keeping one copy of the keys.

    With no keys the right side must be a single row (a whole-table
    statistic): a proven size bound, so it is broadcast."""
    keys = list(keys)
    if not keys:
        return (left.withColumn("_seg", F.lit(0))
                .join(F.broadcast(right.withColumn("_seg", F.lit(0))), on="_seg", how=how).drop("_seg"))
    renamed = right.select(*[F.col(f"`{c}`").alias(f"_rk_{c}") if c in keys else F.col(f"`{c}`")
                             for c in right.columns])
    cond = None
    for k in keys:
        term = F.col(f"`{k}`").eqNullSafe(F.col(f"_rk_{k}"))
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_rk_{k}" for k in keys])


def value_counts(df: DataFrame, value: str, keys: Sequence[str] = (), count_col: str = "n") -> DataFrame:
    """One row per distinct (keys, value) with its row count; NULL/NaN values are skipped."""
    return (df.where(present(value))
              .groupBy(*keys, value)
              .agg(F.count(F.lit(1)).alias(count_col)))


def cumulative_counts(counts: DataFrame, value: str, keys: Sequence[str] = (), count_col: str = "n",
                      tiebreak: Sequence[str] = (), range_size: int = VALUES_PER_RANGE) -> DataFrame:
    """Adds ``below`` (rows ordered before this one in the same group) and
    ``group_n`` (rows in the group) to a table of distinct (keys, value, n).
    Rows sharing a value are ordered by ``tiebreak`` columns, which must then
    make the order unique.

    ``counts`` should be a written table, as it is read repeatedly. If it has more than
    ``range_size`` rows, they are sorted into ranges of keys and value first, and the ranges
    are written: their offsets and the sums inside them must agree on which row is where."""
    keys = list(keys)
    earlier = lambda *by: Window.partitionBy(*by).orderBy(value, *tiebreak).rowsBetween(Window.unboundedPreceding, -1)
    ranges = -(-counts.count() // range_size)
    if ranges <= 1:
        return (counts.withColumn("below", F.coalesce(F.sum(count_col).over(earlier(*keys)), F.lit(0)).cast("long"))
                      .withColumn("group_n", F.sum(count_col).over(Window.partitionBy(*keys)).cast("long")))
    dealt = materialize(counts.repartitionByRange(ranges, *keys, value, *tiebreak).withColumn("_range", F.spark_partition_id()), "ranges")
    # One row per group and range it reaches into.
    sums = dealt.groupBy(*keys, "_range").agg(F.sum(count_col).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*keys, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
                          F.sum("_n").over(Window.partitionBy(*keys)).cast("long").alias("group_n"))
    within = dealt.withColumn("_within", F.coalesce(F.sum(count_col).over(earlier(*keys, "_range")), F.lit(0)))
    return (keyed_join(within, offsets, keys + ["_range"])
            .withColumn("below", (F.col("_offset") + F.col("_within")).cast("long"))
            .drop("_range", "_offset", "_within"))


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Deals rows that are about to grow over as many tasks as a shuffle has. The number is
    given, as the planner would otherwise gather them in few tasks while they are small."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def positions(df: DataFrame, value: str, keys: Sequence[str] = (), reuse: bool = False) -> DataFrame:
    """Distinct present values per group with ``n``, ``below`` and ``group_n``.

    The per-value counts are written once to the shared folder, since they are
    counted and then read again, which would otherwise re-scan the source. With ``reuse`` the finished table is
    written too, for callers that read it more than once (medians and then
    deviations, order statistics and then position sums)."""
    counts = materialize(value_counts(df, value, keys), "value-counts")
    pos = cumulative_counts(counts, value, keys)
    return materialize(pos, "positions") if reuse else pos


def average_rank(df: DataFrame, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """Mean rank of each distinct value within its group (ties share their mean rank)."""
    return (positions(df, value, keys)
            .withColumn("avg_rank", F.col("below") + (F.col("n") + F.lit(1)) / F.lit(2.0)))


def quantile_exprs(value: str, probs: dict[str, float]) -> list[Column]:
    """Aggregates over a :func:`positions` table giving exact quantiles, linear
    interpolation at position q*(n-1) of the sorted values (numpy's default)."""
    out = []
    for name, q in probs.items():
        h = (F.col("group_n") - 1).cast("double") * F.lit(float(q))
        lo = F.floor(h)
        hi = F.ceil(h)
        x_lo = F.max(F.when(F.col("below") <= lo, F.col(value)))
        x_hi = F.max(F.when(F.col("below") <= hi, F.col(value)))
        frac = F.first(h - lo, ignorenulls=True)
        out.append((x_lo + frac * (x_hi - x_lo)).cast("double").alias(name))
    return out


def order_statistic_expr(value: str, position: Column, name: str) -> Column:
    """Aggregate over a :func:`positions` table: the value at a 0-based position."""
    return F.max(F.when(F.col("below") <= position, F.col(value))).alias(name)


def exact_quantiles(df: DataFrame, value: str, probs: dict[str, float], keys: Sequence[str] = ()) -> DataFrame:
    """Exact interpolated quantiles per group, without holding a group in one task."""
    pos = positions(df, value, keys)
    return pos.groupBy(*keys).agg(F.first("group_n").alias("n"), *quantile_exprs(value, probs))


def expand_positions(pos: DataFrame, chunk: int = 1 << 20) -> DataFrame:
    """One row per position ``i`` (1-based) from a :func:`positions` table, so tied
    values each get their own position. Long runs of one value are cut into
    chunks first, so a value held by a large share of rows spreads over tasks."""
    chunks = (pos.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / chunk))))
                 .withColumn("_start", F.col("below") + F.col("_chunk") * chunk + 1)
                 .withColumn("_end", F.least(F.col("below") + F.col("n"), F.col("_start") + chunk - 1)))
    return (spread(chunks, *pos.columns, "_start")
                  .withColumn("i", F.explode(F.sequence(F.col("_start"), F.col("_end"))))
                  .drop("_chunk", "_start", "_end"))


def dense_row_index(df: DataFrame, order_cols: Sequence[str], split_col: str, out: str = "row_index",
                    block_size: int = 1 << 20) -> DataFrame:
    """Numbers rows 0..n-1 by ``order_cols`` (which must be unique), with no gaps.

    Rows fall into contiguous blocks of the order: the order columns before
    ``split_col`` plus ``floor(split_col / block_size)``, so no block is larger
    than ``block_size`` values of ``split_col`` however skewed the leading
    columns are. Rows are counted per block; a running sum over the small
    block table gives each block's offset; a window inside each block numbers
    its rows. Every step is deterministic, so a recomputed task gives the same
    numbers."""
    order_cols = list(order_cols)
    idx = order_cols.index(split_col)
    block_cols = order_cols[:idx] + ["_block"]
    blocked = df.withColumn("_block", F.floor(F.col(split_col) / F.lit(block_size)))
    # One row per block; the running sum below is a window over that small table.
    offsets = (blocked.groupBy(*block_cols).agg(F.count(F.lit(1)).alias("_cnt"))
               .withColumn("_offset", F.coalesce(
                   F.sum("_cnt").over(Window.orderBy(*block_cols).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
               .drop("_cnt"))
    within = Window.partitionBy(*block_cols).orderBy(*order_cols[idx:])
    return (blocked.join(offsets, on=block_cols, how="inner")
                   .withColumn(out, (F.col("_offset") + F.row_number().over(within) - 1).cast("long"))
                   .drop("_block", "_offset"))


def first_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """The row with the smallest ``order_cols`` per key; NULL keys compare equal.

    Done as a ``min_by`` aggregate, so it is combined map-side before the
    shuffle and a heavily repeated key never gathers its rows in one task.
    """
    cols = df.columns
    picked = (df.groupBy(*keys)
                .agg(F.min_by(F.struct(*cols), F.struct(*order_cols)).alias("_first")))
    return picked.select("_first.*")


def round_robin_tags(df: DataFrame, index_col: str, tags: Sequence[str], out: str = "tag") -> DataFrame:
    """Row i gets ``tags[i mod len(tags)]``."""
    arr = F.array(*[F.lit(t) for t in tags])
    return df.withColumn(out, F.element_at(arr, (F.pmod(F.col(index_col), F.lit(len(tags))) + 1).cast("int")))
