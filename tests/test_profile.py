import math

import numpy as np
import pytest

from sparkstudy.operators import profile


def test_describe_known_answer(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 1), (3.0, 1), (10.0, 1), (float("nan"), None)], "x double, y int")
    rows = {r.column_name: r for r in profile.describe(df, ["x", "y"]).collect()}
    x = rows["x"]
    assert (x["count"], x.min, x.p25, x.p50, x.p75, x.max) == (4, 1.0, 1.75, 2.5, 4.75, 10.0)
    assert x.std == pytest.approx(4.082483, abs=1e-6)
    assert rows["y"].std == 0.0


def test_describe_single_value_has_null_std(spark):
    df = spark.createDataFrame([(3.0,)], "x double")
    assert profile.describe(df, ["x"]).collect()[0].std is None


def test_numeric_profile_mode_takes_smallest_on_ties(spark):
    df = spark.createDataFrame([(3.0,), (3.0,), (1.0,), (1.0,), (2.0,)], "x double")
    r = profile.numeric_profile(df, ["x"]).collect()[0]
    assert r.mode == 1.0 and r.median == 2.0 and r.range == 2.0


def test_frequency_table_percent_and_rank(spark):
    vals = ["b"] * 3 + ["a"] * 3 + ["SALES"] + [None]
    df = spark.createDataFrame([(v,) for v in vals], "d string")
    rows = {r.value: r for r in profile.frequency_table(df, ["d"]).collect()}
    assert set(rows) == {"a", "b", "SALES"}
    assert rows["a"].rank == 1 and rows["b"].rank == 2 and rows["SALES"].rank == 3
    assert rows["a"].pct == 42.857 and rows["SALES"].pct == 14.286


def test_null_profile_counts_nan_as_missing(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), ""), (None, None)], "x double, s string")
    rows = {r.column_name: r for r in profile.null_profile(df).collect()}
    assert rows["x"].n_non_null == 1 and rows["s"].n_non_null == 2 and rows["x"].n_rows == 3
    assert rows["x"].data_type == "double"


def test_crosstab_absent_cell_is_null(spark):
    rows = [("it", "low", 0.5), ("it", "low", 0.4), ("hr", "high", 0.1), ("hr", "low", float("nan")), (None, "low", 0.2)]
    df = spark.createDataFrame(rows, "dept string, salary string, sat double")
    got = {r.dept: r for r in profile.crosstab(df, "dept", "salary", ["high", "low"], "sat").collect()}
    assert set(got) == {"it", "hr"}
    assert got["it"].high is None and got["it"].low == 2
    assert got["hr"].high == 1 and got["hr"].low is None


def test_nullity_correlation_matches_numpy(spark):
    rng = np.random.default_rng(2)
    a = rng.random(200) < 0.3
    b = a ^ (rng.random(200) < 0.2)
    rows = [(None if x else 1.0, None if y else "v", 1) for x, y in zip(a, b)]
    df = spark.createDataFrame(rows, "a double, b string, always int")
    got = profile.nullity_correlation(df).collect()
    assert len(got) == 1
    assert got[0].correlation == pytest.approx(np.corrcoef(a, b)[0, 1], rel=1e-12)
    assert not math.isnan(got[0].correlation)
