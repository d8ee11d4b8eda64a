"""Column profiles, frequency tables, breakdowns and missingness.

Each profile is a single pass of aggregates over the table (wide tables are
unpivoted to (column, value) first, so one grouped aggregate covers every
column). Exact medians and quartiles come from :mod:`ordering`'s distributed
positions, never from collecting a column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from sparkstudy.operators.ordering import keyed_join, positions, present, quantile_exprs


def _is_floating(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (DoubleType, FloatType))


def non_missing(df: DataFrame, c: str, nan_is_missing: bool = True) -> Column:
    """Count of values that are not NULL (and not NaN for floating columns)."""
    col = F.col(c)
    if nan_is_missing and _is_floating(df, c):
        return F.count_if(present(col))
    return F.count(col)


def null_profile(df: DataFrame, columns: Sequence[str] | None = None, nan_is_missing: bool = True) -> DataFrame:
    """One row per column in table order: type name, row count and non-missing count.
    A single aggregate over the table, then a tiny unpivot."""
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")] + [non_missing(df, c, nan_is_missing).alias(f"_nn{i}")
                                                 for i, c in enumerate(columns)]
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"),
                        F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                        F.col(f"_nn{i}").alias("n_non_null"))
               for i, c in enumerate(columns)]
    return (wide.select(F.col("_rows").alias("n_rows"), F.explode(F.array(*entries)).alias("_e"))
                .select("_e.position", "_e.column_name", "_e.data_type", "n_rows", "_e.n_non_null"))


def unpivot_numeric(df: DataFrame, columns: Sequence[str], name_col: str = "column_name",
                    value_col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Long (keep..., column, value) table of present numeric values as doubles."""
    cols = [F.col(c).cast("double").alias(c) for c in columns]
    long = df.select(*keep, *cols).unpivot(list(keep), list(columns), name_col, value_col)
    return long.where(present(value_col))


def describe(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column
    (and per ``keys`` group). NULL and NaN are skipped; std is NULL below 2 values."""
    keys = list(keys)
    long = unpivot_numeric(df, columns, keep=keys)
    group = keys + ["column_name"]
    moments = long.groupBy(*group).agg(F.count("value").alias("count"), F.avg("value").alias("mean"),
                                       F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
                                       F.max("value").alias("max"))
    quart = positions(long, "value", group).groupBy(*group).agg(
        *quantile_exprs("value", {"p25": 0.25, "p50": 0.5, "p75": 0.75}))
    return (keyed_join(moments, quart, group)
                   .select(*group, "count", "mean", "std", "min", "p25", "p50", "p75", "max"))


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """mean, median, mode (smallest on ties), sample std, min, max and range per column."""
    long = unpivot_numeric(df, columns)
    pos = positions(long, "value", ["column_name"])
    stats = pos.groupBy("column_name").agg(
        *quantile_exprs("value", {"median": 0.5}),
        F.min_by("value", F.struct((-F.col("n")).alias("neg_n"), F.col("value"))).alias("mode"))
    moments = long.groupBy("column_name").agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
                                              F.min("value").alias("min"), F.max("value").alias("max"))
    return (moments.join(stats, on="column_name")
                   .select("column_name", "mean", "median", "mode", "std", "min", "max",
                           (F.col("max") - F.col("min")).alias("range")))


def frequency_table(df: DataFrame, columns: Sequence[str], decimals: int = 3) -> DataFrame:
    """Per column and distinct non-NULL value: count, percent of the column's
    non-NULL total (rounded half to even) and rank (count descending, then value)."""
    long = (df.select(*[F.col(c).cast("string").alias(c) for c in columns])
              .unpivot([], list(columns), "column_name", "value")
              .where(F.col("value").isNotNull()))
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_col = Window.partitionBy("column_name")
    rank_w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value"))
    # Windows run over the small distinct-value table, one column per partition.
    return (counts.withColumn("pct", F.bround(F.lit(100.0) * F.col("n") / F.sum("n").over(per_col), decimals))
                  .withColumn("rank", F.row_number().over(rank_w).cast("int")))


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sorted distinct non-NULL values as text, whether NULL occurs, and the
    number of distinct values with NULL counted as one."""
    long = (df.select(*[F.col(c).cast("string").alias(c) for c in columns])
              .unpivot([], list(columns), "column_name", "value"))
    distinct = long.groupBy("column_name", "value").agg(F.lit(1).alias("_one"))
    out = distinct.groupBy("column_name").agg(
        F.sort_array(F.collect_list("value")).alias("values"),
        F.max(F.col("value").isNull().cast("int")).cast("boolean").alias("has_null"))
    return out.select("column_name", (F.size("values") + F.col("has_null").cast("int")).cast("long").alias("n_distinct"),
                      "has_null", "values")


def nullity_correlation(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Pearson correlation between is-missing indicators of column pairs (a before b
    in table order), leaving out columns never or always missing. One aggregate
    of single and pairwise missing counts; the pairs table is built from it."""
    columns = list(columns or df.columns)

    def missing(c: str) -> Column:
        col = F.col(c)
        return (col.isNull() | F.isnan(col)) if _is_floating(df, c) else col.isNull()

    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.count_if(missing(c)).alias(f"_m{i}") for i, c in enumerate(columns)]
    pair_idx = [(i, j) for i in range(len(columns)) for j in range(i + 1, len(columns))]
    aggs += [F.count_if(missing(columns[i]) & missing(columns[j])).alias(f"_m{i}_{j}") for i, j in pair_idx]
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(columns[i]).alias("column_a"), F.lit(columns[j]).alias("column_b"),
                        F.col(f"_m{i}").alias("na"), F.col(f"_m{j}").alias("nb"), F.col(f"_m{i}_{j}").alias("nab"),
                        F.lit(i).alias("pa"), F.lit(j).alias("pb"))
               for i, j in pair_idx]
    pairs = wide.select(F.col("_n").cast("double").alias("n"), F.explode(F.array(*entries)).alias("_e")).select("n", "_e.*")
    def varies(c: str) -> Column:
        return (F.col(c) > 0) & (F.col(c) < F.col("n"))

    na, nb, nab, n = (F.col(c).cast("double") for c in ("na", "nb", "nab", "n"))
    corr = (n * nab - na * nb) / F.sqrt(na * (n - na) * nb * (n - nb))
    return (pairs.where(varies("na") & varies("nb"))
                 .select("column_a", "column_b", corr.alias("correlation"), "pa", "pb"))


def group_count(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Count of present values of ``value`` per key group; NULL keys are left out."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*keys).agg(non_missing(df, value).alias("n"))


def crosstab(df: DataFrame, row_key: str, col_key: str, levels: Sequence[str], value: str,
             names: Sequence[str] | None = None) -> DataFrame:
    """Counts of present ``value`` per (row_key, level), one column per level;
    a combination without rows is NULL, not 0. One conditional aggregate per
    level in a single pass; every non-NULL row key gets a row."""
    names = list(names or levels)
    ok = present(value) if _is_floating(df, value) else F.col(value).isNotNull()
    aggs = [F.nullif(F.count(F.when((F.col(col_key) == F.lit(lv)) & ok, F.lit(1))), F.lit(0)).alias(nm)
            for lv, nm in zip(levels, names)]
    return df.where(F.col(row_key).isNotNull()).groupBy(row_key).agg(*aggs)
