"""Hypothesis tests as distributed aggregations.

Every test reduces its input to a few numbers per group in one or two
aggregations (partial aggregation happens map-side, so a group holding a large
share of rows costs no more than any other), then finishes with column
arithmetic and a p-value UDF over the handful of result rows. All tests take
optional ``by`` keys, so one job tests many segments.

Undefined tests (too few rows, zero variance) give NULL statistic, p-value and
verdict rather than raising.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkstudy.functions import normal
from sparkstudy.functions.pvalues import (f_pvalue, normal_upper_tail, t_pvalue, t_pvalue_by, tukey_pvalue,
                                          tukey_quantile, verdict)
from sparkstudy.operators.ordering import (expand_positions, keyed_join, order_statistic_expr, positions, present,
                                           quantile_exprs)
from sparkstudy.session import materialize

ALPHA = 0.05


def _segment_join(left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner") -> DataFrame:
    """Join two per-segment tables on the segment keys (NULL equal to NULL);
    with no keys the right side is one row and is broadcast."""
    return keyed_join(left, right, by, how)


def _pair_join(left: DataFrame, right: DataFrame, by: Sequence[str]) -> DataFrame:
    """Every group with every group of the same segment, from per-group tables
    (one row per group), joined on the segment keys."""
    if by:
        return keyed_join(left, right, by)
    return left.withColumn("_seg", F.lit(0)).join(right.withColumn("_seg", F.lit(0)), on="_seg").drop("_seg")


# --- two-sample and one-sample t-tests ---------------------------------------

def two_group_moments(df: DataFrame, value: str, group_col: str, group1: str, group2: str,
                      by: Sequence[str] = ()) -> DataFrame:
    """Count, mean and sample variance of both groups per segment, in one aggregate."""
    g, v = F.col(group_col), F.col(value).cast("double")
    in1, in2 = g == F.lit(group1), g == F.lit(group2)
    return (df.where(present(value) & g.isin(group1, group2))
              .groupBy(*by)
              .agg(F.count(F.when(in1, v)).alias("n1"), F.count(F.when(in2, v)).alias("n2"),
                   F.avg(F.when(in1, v)).alias("mean1"), F.avg(F.when(in2, v)).alias("mean2"),
                   F.var_samp(F.when(in1, v)).alias("_v1"), F.var_samp(F.when(in2, v)).alias("_v2")))


def welch_columns(n1: Column, n2: Column, mean1: Column, mean2: Column, v1: Column, v2: Column):
    """Welch's t statistic and Welch-Satterthwaite df; NULL if a group has
    fewer than 2 rows or both variances are 0."""
    a = v1 / n1
    b = v2 / n2
    ok = (n1 >= 2) & (n2 >= 2) & ~((v1 == 0) & (v2 == 0))
    stat = F.when(ok, (mean1 - mean2) / F.sqrt(a + b))
    df = F.when(ok, (a + b) * (a + b) / (a * a / (n1 - 1) + b * b / (n2 - 1)))
    return stat, df


def pooled_columns(n1: Column, n2: Column, mean1: Column, mean2: Column, v1: Column, v2: Column):
    """Student's pooled-variance t statistic and df n1+n2-2; NULL when a group is empty, df < 1 or the pooled variance is 0."""
    dof = n1 + n2 - 2
    ss = F.when(n1 > 1, (n1 - 1) * v1).otherwise(F.lit(0.0)) + F.when(n2 > 1, (n2 - 1) * v2).otherwise(F.lit(0.0))
    sp2 = F.try_divide(ss, dof)
    ok = (n1 >= 1) & (n2 >= 1) & (dof >= 1) & (sp2 != 0)
    stat = F.when(ok, (mean1 - mean2) / F.sqrt(sp2 * (F.lit(1.0) / n1 + F.lit(1.0) / n2)))
    return stat, F.when(ok, dof.cast("double"))


def two_sample_ttest(df: DataFrame, value: str, group_col: str, group1: str, group2: str,
                     by: Sequence[str] = (), equal_var: bool = False,
                     alternative: str = "two-sided", alpha: float = ALPHA) -> DataFrame:
    """Welch's (default) or Student's pooled two-sample t-test of ``group1``
    against ``group2`` per segment. One row per segment that has rows of either group."""
    m = two_group_moments(df, value, group_col, group1, group2, by)
    cols = [F.col(c) for c in ("n1", "n2", "mean1", "mean2", "_v1", "_v2")]
    stat, dof = (pooled_columns if equal_var else welch_columns)(*cols)
    out = (m.withColumn("statistic", stat).withColumn("df", dof)
            .withColumn("p_value", t_pvalue(F.col("statistic"), F.col("df"), alternative))
            .withColumn("reject", verdict(F.col("p_value"), alpha)))
    return out.select(*by, F.lit(group1).alias("group1"), F.lit(group2).alias("group2"),
                      "n1", "n2", "mean1", "mean2", "statistic", "df", "p_value", "reject")


def welch_alternatives(df: DataFrame, value: str, group_col: str, group1: str, group2: str,
                       alpha: float = ALPHA) -> DataFrame:
    """Welch's test with all three alternatives from one aggregate: one row each."""
    m = two_group_moments(df, value, group_col, group1, group2)
    stat, dof = welch_columns(*[F.col(c) for c in ("n1", "n2", "mean1", "mean2", "_v1", "_v2")])
    alts = F.explode(F.array(*[F.lit(a) for a in ("two-sided", "less", "greater")]))
    out = (m.withColumn("statistic", stat).withColumn("df", dof)
            .withColumn("alternative", alts)
            .withColumn("p_value", t_pvalue_by(F.col("statistic"), F.col("df"), F.col("alternative")))
            .withColumn("reject", verdict(F.col("p_value"), alpha)))
    return out.select("alternative", "n1", "n2", "mean1", "mean2", "statistic", "df", "p_value", "reject")


def one_sample_vs_mean(df: DataFrame, value: str, group_col: str, against: str = "overall",
                       alpha: float = ALPHA, mu_decimals: int | None = None) -> DataFrame:
    """One-sample t-test of each group's mean against ``mu``: the mean of all
    rows (``against='overall'``) or of all rows outside the group (``'rest'``,
    rows with a NULL group counted among the others). Both come from one
    aggregate over the groups table: no second pass over the rows."""
    rows = df.where(present(value))
    v = F.col(value).cast("double")
    groups = rows.groupBy(group_col).agg(F.count(v).alias("n"), F.sum(v).alias("_sum"),
                                         F.avg(v).alias("mean"), F.var_samp(v).alias("_var"))
    totals = groups.agg(F.sum("n").alias("_total_n"), F.sum("_sum").alias("_total_sum"))
    g = _segment_join(groups, totals, ())
    if against == "overall":
        mu = F.col("_total_sum") / F.col("_total_n")
    elif against == "rest":
        rest_n = F.col("_total_n") - F.col("n")
        mu = F.when(rest_n > 0, (F.col("_total_sum") - F.col("_sum")) / rest_n)
    else:
        raise ValueError("against must be 'overall' or 'rest'")
    if mu_decimals is not None:
        mu = F.bround(mu, mu_decimals)
    ok = (F.col("n") >= 2) & (F.col("_var") != 0) & F.col("mu").isNotNull()
    out = (g.where(F.col(group_col).isNotNull())
            .withColumn("mu", mu)
            .withColumn("statistic", F.when(ok, (F.col("mean") - F.col("mu")) / F.sqrt(F.col("_var") / F.col("n"))))
            .withColumn("df", F.when(F.col("mu").isNotNull(), (F.col("n") - 1).cast("double")))
            .withColumn("p_value", t_pvalue(F.col("statistic"), F.col("df")))
            .withColumn("reject", verdict(F.col("p_value"), alpha)))
    return out.select(group_col, "n", "mean", "mu", "statistic", "df", "p_value", "reject")


# --- Levene (Brown-Forsythe) ---------------------------------------------------

def levene(df: DataFrame, value: str, group_col: str, groups: Sequence[str] | None = None,
           by: Sequence[str] = (), alpha: float = ALPHA) -> DataFrame:
    """Median-centred Levene test of equal variances across the groups of ``group_col``
    (all non-NULL groups, or only ``groups``), per segment.

    Works on distinct values with counts: group medians come from exact
    positions, absolute deviations are weighted by counts, and a second small
    pass gives the within-group spread of the deviations."""
    by = list(by)
    rows = df.where(F.col(group_col).isNotNull() & present(value))
    if groups is not None:
        rows = rows.where(F.col(group_col).isin(*groups))
    keys = by + [group_col]
    pos = positions(rows, value, keys, reuse=True)
    medians = pos.groupBy(*keys).agg(*quantile_exprs(value, {"_median": 0.5}))
    dev = (keyed_join(pos, medians, keys)
              .withColumn("_z", F.abs(F.col(value).cast("double") - F.col("_median"))))
    gstats = dev.groupBy(*keys).agg(F.sum("n").alias("_ni"),
                                    (F.sum(F.col("n") * F.col("_z")) / F.sum("n")).alias("_zbar_i"))
    spread = (keyed_join(dev, gstats, keys)
                 .groupBy(*keys)
                 .agg(F.sum(F.col("n") * F.pow(F.col("_z") - F.col("_zbar_i"), 2)).alias("_ss_i")))
    g = keyed_join(gstats, spread, keys)
    seg = g.groupBy(*by).agg(F.count(F.lit(1)).cast("int").alias("k"), F.sum("_ni").alias("n"),
                             (F.sum(F.col("_ni") * F.col("_zbar_i")) / F.sum("_ni")).alias("_zbar"),
                             F.sum("_ss_i").alias("_within"))
    between = (_segment_join(g, seg.select(*by, "_zbar"), by)
               .groupBy(*by).agg(F.sum(F.col("_ni") * F.pow(F.col("_zbar_i") - F.col("_zbar"), 2)).alias("_between")))
    out = _segment_join(seg, between, by)
    k, n = F.col("k"), F.col("n")
    ok = (k >= 2) & (n > k) & (F.col("_within") != 0)
    out = (out.withColumn("statistic", F.when(ok, ((n - k) / (k - 1)) * F.col("_between") / F.col("_within")))
              .withColumn("df1", (k - 1).cast("double"))
              .withColumn("df2", (n - k).cast("double"))
              .withColumn("p_value", f_pvalue(F.col("statistic"), F.col("df1"), F.col("df2")))
              .withColumn("reject", verdict(F.col("p_value"), alpha)))
    return out.select(*by, "k", n.cast("long").alias("n"), "statistic", "df1", "df2", "p_value", "reject")


# --- Tukey HSD ------------------------------------------------------------------

def group_moments(df: DataFrame, value: str, group_col: str, by: Sequence[str] = ()) -> DataFrame:
    v = F.col(value).cast("double")
    return (df.where(F.col(group_col).isNotNull() & present(value))
              .groupBy(*by, group_col)
              .agg(F.count(v).alias("n"), F.avg(v).alias("mean"), F.var_samp(v).alias("_var")))


def _spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition a small per-segment table over the task slots (at most
    256 partitions), so that the Python p-value work of many segments runs in
    parallel instead of in the single task an aggregate's output lands in."""
    keys = list(keys)
    if not keys:
        return df
    n = max(1, min(df.sparkSession.sparkContext.defaultParallelism, 256))
    return df.repartition(n, *keys)


def _tukey_frame(moments: DataFrame, group_col: str, by: Sequence[str]) -> DataFrame:
    """Groups with k, N, MSE and the 5% critical studentized range per segment."""
    by = list(by)
    ss = F.when(F.col("n") > 1, (F.col("n") - 1) * F.col("_var")).otherwise(F.lit(0.0))
    seg = (moments.groupBy(*by)
                  .agg(F.count(F.lit(1)).alias("k"), F.sum("n").alias("_total_n"), F.sum(ss).alias("_ssw"))
                  .withColumn("df_error", (F.col("_total_n") - F.col("k")).cast("double"))
                  .withColumn("mse", F.when(F.col("df_error") >= 1, F.col("_ssw") / F.col("df_error"))))
    seg = _spread(seg, by).withColumn("q_crit", tukey_quantile(1 - ALPHA, F.col("k"), F.col("df_error")))
    return _segment_join(moments, seg, by)


def tukey_hsd(df: DataFrame, value: str, group_col: str, by: Sequence[str] = (),
              alpha: float = ALPHA, min_group_rows: int = 1) -> DataFrame:
    """All pairs of groups, group1 < group2 in text order: meandiff = mean2 - mean1,
    simultaneous interval from the studentized range, adjusted p-value. Without any
    variance within groups, unequal means have p-value 0 and equal means 1.

    The pairs come from joining the small per-group moments table with itself
    on the segment keys; every group of the segment enters MSE and k."""
    by = list(by)
    moments = group_moments(df, value, group_col, by)
    if min_group_rows > 1:
        moments = moments.where(F.col("n") >= min_group_rows)
    if alpha != ALPHA:
        raise ValueError("only alpha = 0.05 critical values are tabulated per segment")
    # One row per group, read twice for the pairs: written once so the source
    # is scanned and the critical value computed a single time.
    frame = materialize(_tukey_frame(moments, group_col, by), "tukey-groups")
    left = frame.select(*by, F.col(group_col).alias("group1"), F.col("n").alias("n1"), F.col("mean").alias("mean1"),
                        "k", "df_error", "mse", "q_crit")
    right = frame.select(*by, F.col(group_col).alias("group2"), F.col("n").alias("n2"), F.col("mean").alias("mean2"))
    # Pairs of groups of one segment: the moments table has one row per group.
    pairs = _pair_join(left, right, by).where(F.col("group1") < F.col("group2"))
    se = F.sqrt(F.col("mse") / 2 * (F.lit(1.0) / F.col("n1") + F.lit(1.0) / F.col("n2")))
    out = (_spread(pairs.where(F.col("mse").isNotNull()), by + ["group1"])
                .withColumn("meandiff", F.col("mean2") - F.col("mean1"))
                .withColumn("_se", se)
                .withColumn("p_adj", tukey_pvalue(F.try_divide(F.abs("meandiff"), "_se"), F.col("k"), F.col("df_error")))
                .withColumn("p_adj", F.when(F.col("_se") > 0, F.col("p_adj")).otherwise((F.col("meandiff") == 0).cast("double")))
                .withColumn("lower", F.col("meandiff") - F.col("q_crit") * F.col("_se"))
                .withColumn("upper", F.col("meandiff") + F.col("q_crit") * F.col("_se"))
                .withColumn("reject", verdict(F.col("p_adj"), alpha)))
    return out.select(*by, "group1", "group2", "meandiff", "p_adj", "lower", "upper", "reject")


def tukey_intervals(df: DataFrame, value: str, group_col: str, focus: str, by: Sequence[str] = ()) -> DataFrame:
    """One simultaneous interval per group (Hochberg and Tamhane's construction
    from pairwise standard errors), flagging groups whose interval is disjoint
    from the ``focus`` group's."""
    by = list(by)
    # One row per group, read by every step below: written once.
    frame = materialize(_tukey_frame(group_moments(df, value, group_col, by), group_col, by), "tukey-groups")
    a = frame.select(*by, F.col(group_col).alias("_gi"), F.col("n").alias("_ni"))
    b = frame.select(*by, F.col(group_col).alias("_gj"), F.col("n").alias("_nj"), "mse")
    pairs = _pair_join(a, b, by)
    pairs = (pairs.where(F.col("_gi") != F.col("_gj"))
                  .withColumn("_d", F.sqrt(F.col("mse") / F.col("_ni") + F.col("mse") / F.col("_nj"))))
    per_group = pairs.groupBy(*by, F.col("_gi").alias(group_col)).agg(F.sum("_d").alias("_row_sum"))
    # Each unordered pair appears twice among the ordered pairs.
    totals = pairs.groupBy(*by).agg((F.sum("_d") / 2).alias("_pair_sum"))
    g = _segment_join(keyed_join(frame, per_group, by + [group_col], how="left"), totals, by, how="left")
    k = F.col("k")
    half = (F.col("q_crit") / F.lit(math.sqrt(2.0))) * F.when(
        k > 2, ((k - 1) * F.col("_row_sum") - F.col("_pair_sum")) / ((k - 1) * (k - 2))
    ).when(k == 2, F.col("_row_sum") / 2)
    g = (g.withColumn("half_width", half)
          .withColumn("lower", F.col("mean") - F.col("half_width"))
          .withColumn("upper", F.col("mean") + F.col("half_width")))
    focus_iv = g.where(F.col(group_col) == F.lit(focus)).select(
        *by, F.col("lower").alias("_f_lower"), F.col("upper").alias("_f_upper"))
    g = _segment_join(g, focus_iv, by, how="left")
    differs = (F.when((F.col(group_col) == F.lit(focus)) | F.col("_f_lower").isNull(), F.lit(None).cast("boolean"))
               .otherwise((F.col("upper") < F.col("_f_lower")) | (F.col("lower") > F.col("_f_upper"))))
    return g.select(*by, group_col, "n", "mean", "half_width", "lower", "upper", differs.alias("differs"))


# --- z-scores and outlier trimming ------------------------------------------------

def group_zscore(df: DataFrame, value: str, group_col: str, out: str = "z") -> DataFrame:
    """Absolute z-score within the group using the population standard deviation
    (divisor n); NULL when that deviation is 0. The per-group statistics are written
    first, so the planner knows their size: a small table goes to the rows, which then
    stay where they are even if one group holds most of them."""
    rows = df.where(F.col(group_col).isNotNull() & present(value))
    stats = materialize(rows.groupBy(group_col).agg(F.avg(F.col(value).cast("double")).alias("_mu"),
                                                    F.stddev_pop(F.col(value).cast("double")).alias("_sd")), "group-moments")
    return (rows.join(stats, on=group_col)
                .withColumn(out, F.when(F.col("_sd") > 0, F.abs(F.col(value) - F.col("_mu")) / F.col("_sd")))
                .drop("_mu", "_sd"))


def trim_outliers(df: DataFrame, value: str, group_col: str, limit: float = 3.0) -> DataFrame:
    """Rows whose within-group |z| is strictly below ``limit``, computed once."""
    return group_zscore(df, value, group_col, "_z").where(F.col("_z") < limit).drop("_z")


# --- normality ---------------------------------------------------------------------

# Royston (1995, AS R94) polynomial coefficients, lowest power first:
# corrections of the two extreme Shapiro-Wilk weights, in powers of 1/sqrt(n).
SW_C1 = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
SW_C2 = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
# Normalising transformation of W: gamma, mean and log-sd for 4 <= n <= 11 (powers of n) ...
SW_GAMMA = (-2.273, 0.459)
SW_C3 = (0.5440, -0.39978, 0.025054, -6.714e-4)
SW_C4 = (1.3822, -0.77857, 0.062767, -0.0020322)
# ... and mean and log-sd for n >= 12 (powers of ln n).
SW_C5 = (-1.5861, -0.31082, -0.083751, 0.0038915)
SW_C6 = (-0.4803, -0.082676, 0.0030302)


def _poly_low_first(coefs, x: Column) -> Column:
    acc = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def shapiro_wilk(df: DataFrame, value: str, keys: Sequence[str] = (), alpha: float = ALPHA) -> DataFrame:
    """Shapiro-Wilk W with Royston's weights and p-value, per group (n >= 3).

    The weight of the i-th smallest value follows from i and n, so the sum of
    weight times order statistic is an aggregate over positions: distinct
    values carry their rank range, expanded to one row per position in chunks
    (heavy ties spread over tasks), then summed per group.
    """
    keys = list(keys)
    rows = df.where(present(value))
    pos = positions(rows, value, keys, reuse=True)
    n_d = F.col("group_n").cast("double")
    m_i = normal.ndtri((F.col("i").cast("double") - 0.375) / (n_d + 0.25))
    sums = (expand_positions(pos)
            .withColumn("_m", m_i)
            .groupBy(*keys)
            .agg(F.sum(F.col("_m") * F.col(value)).alias("_a"), F.sum(F.col("_m") * F.col("_m")).alias("_mm")))
    n_col = F.col("group_n")
    ends = pos.groupBy(*keys).agg(
        F.first("group_n").alias("group_n"),
        order_statistic_expr(value, F.lit(0), "_x1"), order_statistic_expr(value, F.lit(1), "_x2"),
        order_statistic_expr(value, n_col - 2, "_xn1"), order_statistic_expr(value, n_col - 1, "_xn"))
    moments = rows.groupBy(*keys).agg((F.var_pop(F.col(value).cast("double")) * F.count(value)).alias("_ssx"))
    g = keyed_join(keyed_join(ends, sums, keys), moments, keys)
    n = F.col("_nd")
    col = F.col
    # Each step is a named column, so later expressions refer to it instead of
    # copying its expression tree.
    # Below three values the test is undefined: a NULL _mm makes every later
    # step NULL instead of dividing by the zero sum of a lone middle score.
    g = (g.withColumn("_mm", F.when(F.col("group_n") >= 3, F.col("_mm")))
          .withColumn("_nd", F.col("group_n").cast("double"))
          .withColumn("_m1", normal.ndtri((F.lit(1.0) - 0.375) / (n + 0.25)))
          .withColumn("_m2", normal.ndtri((F.lit(2.0) - 0.375) / (n + 0.25)))
          .withColumn("_rsn", F.lit(1.0) / F.sqrt(n))
          .withColumn("_a1", _poly_low_first(SW_C1, col("_rsn")) - col("_m1") / F.sqrt(col("_mm")))
          .withColumn("_a2", _poly_low_first(SW_C2, col("_rsn")) - col("_m2") / F.sqrt(col("_mm")))
          .withColumn("_fac", F.when(n > 5, F.sqrt((col("_mm") - 2 * col("_m1") * col("_m1") - 2 * col("_m2") * col("_m2"))
                                                  / (F.lit(1.0) - 2 * col("_a1") * col("_a1") - 2 * col("_a2") * col("_a2"))))
                               .otherwise(F.sqrt((col("_mm") - 2 * col("_m1") * col("_m1"))
                                                 / (F.lit(1.0) - 2 * col("_a1") * col("_a1")))))
          .withColumn("_lin", F.when(n == 3, F.lit(math.sqrt(0.5)) * (col("_xn") - col("_x1")))
                               .otherwise(col("_a") / col("_fac")
                                          + (col("_a1") + col("_m1") / col("_fac")) * (col("_xn") - col("_x1"))
                                          + F.when(n > 5, (col("_a2") + col("_m2") / col("_fac")) * (col("_xn1") - col("_x2")))
                                          .otherwise(F.lit(0.0))))
          .withColumn("statistic", F.when((n >= 3) & (col("_ssx") > 0),
                                          F.least(col("_lin") * col("_lin") / col("_ssx"), F.lit(1.0))))
          .withColumn("_y", F.log(F.lit(1.0) - col("statistic")))
          .withColumn("_gamma", _poly_low_first(SW_GAMMA, n))
          .withColumn("_ln_n", F.log(n)))
    w, y, gamma = col("statistic"), col("_y"), col("_gamma")
    # p-value: exact for n = 3, Royston's normal approximation otherwise.
    p3 = F.greatest(F.lit(6.0 / math.pi) * (F.asin(F.sqrt(w)) - F.lit(math.pi / 3.0)), F.lit(0.0))
    small_z = (-F.log(gamma - y) - _poly_low_first(SW_C3, n)) / F.exp(_poly_low_first(SW_C4, n))
    big_z = (y - _poly_low_first(SW_C5, col("_ln_n"))) / F.exp(_poly_low_first(SW_C6, col("_ln_n")))
    g = (g.withColumn("_z", F.when(n <= 11, F.when(y < gamma, small_z)).otherwise(big_z))
          .withColumn("_p_tail", normal_upper_tail(col("_z"))))
    p = (F.when(w.isNull(), F.lit(None).cast("double"))
         .when(n == 3, p3)
         .when(w >= 1.0, F.lit(1.0))
         .when((n <= 11) & (y >= gamma), F.lit(1e-99))
         .otherwise(col("_p_tail")))
    out = (g.withColumn("p_value", p)
            .withColumn("reject", verdict(F.col("p_value"), alpha)))
    return out.select(*keys, F.lit("shapiro_wilk").alias("test"), F.col("group_n").alias("n"), "statistic",
                      "p_value", (F.col("group_n") > 5000).alias("approximate"), "reject")


def dagostino_k2(df: DataFrame, value: str, keys: Sequence[str] = (), alpha: float = ALPHA) -> DataFrame:
    """D'Agostino-Pearson K^2 = Z(skewness)^2 + Z(kurtosis)^2 (D'Agostino, Belanger
    and D'Agostino 1990), p = exp(-K^2/2), for n >= 8. Built from Spark's
    central-moment aggregates and closed-form transforms: no UDF."""
    keys = list(keys)
    v = F.col(value).cast("double")
    m = (df.where(present(value)).groupBy(*keys)
           .agg(F.count(v).alias("n"), F.skewness(v).alias("_g1"), F.kurtosis(v).alias("_g2")))
    n = F.col("n").cast("double")
    b1 = F.col("_g1")
    b2 = F.col("_g2") + 3.0
    y = b1 * F.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = F.sqrt(2 * (beta2 - 1)) - 1
    delta = F.lit(1.0) / F.sqrt(0.5 * F.log(w2))
    alpha_s = F.sqrt(2.0 / (w2 - 1))
    z_skew = delta * F.asinh(y / alpha_s)
    e = 3.0 * (n - 1) / (n + 1)
    varb2 = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    x = (b2 - e) / F.sqrt(varb2)
    sqrtbeta1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * F.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / sqrtbeta1 * (2.0 / sqrtbeta1 + F.sqrt(1 + 4.0 / (sqrtbeta1 * sqrtbeta1)))
    term1 = 1 - 2 / (9.0 * a)
    denom = 1 + x * F.sqrt(2 / (a - 4.0))
    term2 = F.signum(denom) * F.pow((1 - 2.0 / a) / F.abs(denom), F.lit(1.0 / 3.0))
    z_kurt = F.when(denom != 0, (term1 - term2) / F.sqrt(2 / (9.0 * a)))
    k2 = z_skew * z_skew + z_kurt * z_kurt
    defined = (F.col("n") >= 8) & b1.isNotNull() & F.col("_g2").isNotNull()
    out = (m.withColumn("statistic", F.when(defined, k2))
            .withColumn("p_value", F.exp(-F.col("statistic") / 2))
            .withColumn("reject", verdict(F.col("p_value"), alpha)))
    return out.select(*keys, F.lit("dagostino_k2").alias("test"), "n", "statistic", "p_value",
                      F.lit(False).alias("approximate"), "reject")


def normality_report(df: DataFrame, value: str, keys: Sequence[str] = (), alpha: float = ALPHA) -> DataFrame:
    """Shapiro-Wilk and D'Agostino-Pearson tests per group, one row per test."""
    return shapiro_wilk(df, value, keys, alpha).unionByName(dagostino_k2(df, value, keys, alpha))


def long_values(df: DataFrame, features: Sequence[str], name_col: str = "feature", value_col: str = "value",
                keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot numeric features to (keep..., feature, value) as doubles, so one
    aggregation handles every feature; NaN and NULL values are dropped."""
    cols = [F.col(c).cast("double").alias(c) for c in features]
    long = df.select(*keep, *cols).unpivot(list(keep), list(features), name_col, value_col)
    return long.where(present(value_col))
