import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkstudy.operators import inference


def _two_groups(spark):
    rows = [("a", float(v)) for v in [1, 2, 3, 4, 5]] + [("b", float(v)) for v in [2, 4, 6, 8, 10]]
    # An unrelated group, a NULL group and a NaN value must not change the result.
    rows += [("c", 100.0), (None, 5.0), ("a", float("nan")), ("b", None)]
    return spark.createDataFrame(rows, "g string, x double")


def test_welch_known_answer(spark):
    row = inference.two_sample_ttest(_two_groups(spark), "x", "g", "a", "b").collect()[0]
    assert (row.n1, row.n2) == (5, 5)
    assert row.statistic == pytest.approx(-1.897367, abs=1e-6)
    assert row.df == pytest.approx(5.882353, abs=1e-6)
    assert 0.05 < row.p_value < 0.2 and row.reject is False


def test_pooled_known_answer(spark):
    row = inference.two_sample_ttest(_two_groups(spark), "x", "g", "a", "b", equal_var=True).collect()[0]
    assert row.statistic == pytest.approx(-1.897367, abs=1e-6)
    assert row.df == 8


def test_welch_undefined_is_null(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", 2.0), ("b", 2.0), ("c", 1.0)], "g string, x double")
    row = inference.two_sample_ttest(df, "x", "g", "a", "b").collect()[0]
    assert row.statistic is None and row.p_value is None and row.reject is None
    row = inference.two_sample_ttest(df, "x", "g", "a", "c").collect()[0]
    assert row.n2 == 1 and row.statistic is None


def test_levene_known_answer(spark):
    row = inference.levene(_two_groups(spark), "x", "g", groups=["a", "b"]).collect()[0]
    assert row.k == 2 and row.n == 10
    assert row.statistic == pytest.approx(2.057143, abs=1e-6)
    assert (row.df1, row.df2) == (1.0, 8.0)


def test_levene_two_groups_is_t_squared_on_deviations(spark):
    rng = np.random.default_rng(3)
    a = rng.normal(0, 1, 40).round(2)
    b = rng.normal(0, 2, 31).round(2)
    df = spark.createDataFrame([("a", float(v)) for v in a] + [("b", float(v)) for v in b], "g string, x double")
    lev = inference.levene(df, "x", "g").collect()[0]
    za, zb = np.abs(a - np.median(a)), np.abs(b - np.median(b))
    sp2 = ((len(za) - 1) * za.var(ddof=1) + (len(zb) - 1) * zb.var(ddof=1)) / (len(za) + len(zb) - 2)
    t = (za.mean() - zb.mean()) / math.sqrt(sp2 * (1 / len(za) + 1 / len(zb)))
    assert lev.statistic == pytest.approx(t * t, rel=1e-9)


def test_zscore_uses_population_std(spark):
    rows = [("g", 0.0)] * 9 + [("g", 2.0), ("g", 11.0), ("flat", 4.0), ("flat", 4.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    z = {(r.g, r.x): r.z for r in inference.group_zscore(df, "x", "g").collect()}
    assert z[("g", 11.0)] == pytest.approx(3.109926, abs=1e-6)
    assert z[("flat", 4.0)] is None
    kept = inference.trim_outliers(df, "x", "g").collect()
    assert sorted(r.x for r in kept) == [0.0] * 9 + [2.0]


def _shapiro_brute(x):
    """Royston's algorithm written directly over the sorted sample."""
    from sparkstudy.functions.special import ndtri
    x = np.sort(np.asarray(x, float))
    n = len(x)
    m = ndtri((np.arange(1, n + 1) - 0.375) / (n + 0.25))
    mm = float(np.sum(m * m))
    u = 1 / math.sqrt(n)
    def poly(c):
        return sum(ci * u ** i for i, ci in enumerate(c))

    a = m / math.sqrt(mm)
    a1 = poly(inference.SW_C1) - m[0] / math.sqrt(mm)
    if n > 5:
        a2 = poly(inference.SW_C2) - m[1] / math.sqrt(mm)
        fac = math.sqrt((mm - 2 * m[0] ** 2 - 2 * m[1] ** 2) / (1 - 2 * a1 ** 2 - 2 * a2 ** 2))
        a = m / fac
        a[1], a[-2] = -a2, a2
    else:
        fac = math.sqrt((mm - 2 * m[0] ** 2) / (1 - 2 * a1 ** 2))
        a = m / fac
    a[0], a[-1] = -a1, a1
    return float(np.dot(a, x) ** 2 / np.sum((x - x.mean()) ** 2))


@pytest.mark.parametrize("n", [4, 5, 9, 30, 257])
def test_shapiro_wilk_matches_direct_computation(spark, n):
    rng = np.random.default_rng(n)
    x = rng.gamma(2.0, 1.0, n).round(1)  # rounded, so ties occur
    df = spark.createDataFrame([(float(v),) for v in x], "x double")
    row = inference.shapiro_wilk(df, "x").collect()[0]
    assert row.n == n
    assert row.statistic == pytest.approx(_shapiro_brute(x), rel=1e-9)
    assert 0.0 <= row.p_value <= 1.0


def test_shapiro_wilk_n3_and_constant(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 4.0), ("c", 5.0), ("c", 5.0), ("c", 5.0)], "g string, x double")
    rows = {r.g: r for r in inference.shapiro_wilk(df, "x", ["g"]).collect()}
    x = np.array([1.0, 2.0, 4.0])
    w = (math.sqrt(0.5) * (x[2] - x[0])) ** 2 / np.sum((x - x.mean()) ** 2)
    assert rows["a"].statistic == pytest.approx(w, rel=1e-12)
    assert rows["a"].p_value == pytest.approx(6 / math.pi * (math.asin(math.sqrt(w)) - math.pi / 3), rel=1e-9)
    assert rows["c"].statistic is None and rows["c"].p_value is None


def test_dagostino_matches_direct_computation(spark):
    rng = np.random.default_rng(7)
    x = rng.exponential(1.0, 200)
    row = inference.dagostino_k2(spark.createDataFrame([(float(v),) for v in x], "x double"), "x").collect()[0]
    n = len(x)
    d = x - x.mean()
    m2, m3, m4 = (d ** 2).mean(), (d ** 3).mean(), (d ** 4).mean()
    b1, b2 = m3 / m2 ** 1.5, m4 / m2 ** 2
    y = b1 * math.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2.0) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1 + math.sqrt(2 * (beta2 - 1))
    zs = 1 / math.sqrt(0.5 * math.log(w2)) * math.asinh(y / math.sqrt(2 / (w2 - 1)))
    e = 3.0 * (n - 1) / (n + 1)
    var = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    xk = (b2 - e) / math.sqrt(var)
    sb = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / sb * (2.0 / sb + math.sqrt(1 + 4.0 / sb ** 2))
    den = 1 + xk * math.sqrt(2 / (a - 4.0))
    zk = ((1 - 2 / (9 * a)) - math.copysign(abs((1 - 2 / a) / den) ** (1 / 3), den)) / math.sqrt(2 / (9 * a))
    assert row.statistic == pytest.approx(zs ** 2 + zk ** 2, rel=1e-9)
    assert row.p_value == pytest.approx(math.exp(-(zs ** 2 + zk ** 2) / 2), rel=1e-9)


def test_tukey_two_groups_equals_pooled_t(spark):
    df = _two_groups(spark).where(F.col("g").isin("a", "b"))
    hsd = inference.tukey_hsd(df, "x", "g").collect()[0]
    pooled = inference.two_sample_ttest(df, "x", "g", "a", "b", equal_var=True).collect()[0]
    assert hsd.meandiff == pytest.approx(3.0)
    assert hsd.p_adj == pytest.approx(pooled.p_value, rel=1e-6)


def test_tukey_pairs_use_all_groups(spark):
    rng = np.random.default_rng(11)
    frames = [pd.DataFrame({"g": g, "x": rng.normal(mu, 1, 25).round(2)}) for g, mu in [("p", 0), ("q", 0.5), ("r", 1.5)]]
    pdf = pd.concat(frames)
    out = {(r.group1, r.group2): r for r in inference.tukey_hsd(spark.createDataFrame(pdf), "x", "g").collect()}
    assert set(out) == {("p", "q"), ("p", "r"), ("q", "r")}
    grp = pdf.groupby("g")["x"]
    mse = float(((grp.count() - 1) * grp.var()).sum() / (len(pdf) - 3))
    se = math.sqrt(mse / 2 * (1 / 25 + 1 / 25))
    from sparkstudy.functions.special import qtukey
    q = qtukey(0.95, 3, len(pdf) - 3)
    md = grp.mean()["r"] - grp.mean()["p"]
    assert out[("p", "r")].meandiff == pytest.approx(md)
    assert out[("p", "r")].lower == pytest.approx(md - q * se, rel=1e-6)


def test_shapiro_small_groups_are_null_not_errors(spark):
    rows = [("a", 1.0), ("b", 1.0), ("b", 2.0), ("c", 1.0), ("c", 2.0), ("c", 4.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: r for r in inference.shapiro_wilk(df, "x", ["g"]).collect()}
    assert got["a"].statistic is None and got["a"].p_value is None and got["a"].reject is None
    assert got["b"].statistic is None
    assert got["c"].statistic is not None and 0 < got["c"].statistic <= 1
