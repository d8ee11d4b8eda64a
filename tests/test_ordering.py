import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkstudy.operators import ordering


def test_average_rank_known_answer(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (2.0,), (3.0,), (None,), (float("nan"),)], "x double")
    ranks = {r.x: (r.n, r.avg_rank) for r in ordering.average_rank(df, "x").collect()}
    assert ranks == {1.0: (1, 1.0), 2.0: (2, 2.5), 3.0: (1, 4.0)}


@pytest.mark.parametrize("range_size", [1000, 50, 7])
def test_cumulative_counts_match_pandas_ranks(spark, range_size):
    rng = np.random.default_rng(range_size)
    pdf = pd.DataFrame({"g": rng.choice(["a", "b", None], 600), "x": rng.integers(0, 40, 600).astype(float)})
    counts = ordering.value_counts(spark.createDataFrame(pdf), "x", ["g"])
    got = ordering.cumulative_counts(counts, "x", ["g"], range_size=range_size).toPandas()
    for g, part in pdf.groupby("g", dropna=False):
        ranks = part["x"].rank(method="average")
        expected = dict(zip(part["x"], ranks))
        sub = got[got["g"].isna()] if pd.isna(g) else got[got["g"] == g]
        assert len(sub) == part["x"].nunique()
        for r in sub.itertuples():
            assert r.below + (r.n + 1) / 2 == pytest.approx(expected[r.x])
            assert r.group_n == len(part)


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"g": rng.choice(["p", "q"], 301), "x": rng.normal(0, 1, 301).round(1)})
    got = {r.g: r for r in ordering.exact_quantiles(spark.createDataFrame(pdf), "x",
                                                     {"q1": 0.25, "med": 0.5, "p975": 0.975}, ["g"]).collect()}
    for g, part in pdf.groupby("g"):
        assert got[g].q1 == pytest.approx(np.percentile(part["x"], 25))
        assert got[g].med == pytest.approx(np.percentile(part["x"], 50))
        assert got[g].p975 == pytest.approx(np.percentile(part["x"], 97.5))
        assert got[g].n == len(part)


def test_quartiles_known_answer(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    r = ordering.exact_quantiles(df, "x", {"p25": 0.25, "p50": 0.5, "p75": 0.75}).collect()[0]
    assert (r.p25, r.p50, r.p75) == (1.75, 2.5, 4.75)


def test_expand_positions_gives_each_tie_its_own_position(spark):
    df = spark.createDataFrame([(v,) for v in [5.0, 5.0, 5.0, 1.0, 9.0]], "x double")
    pos = ordering.positions(df, "x")
    rows = sorted((r.i, r.x) for r in ordering.expand_positions(pos, chunk=2).collect())
    assert rows == [(1, 1.0), (2, 5.0), (3, 5.0), (4, 5.0), (5, 9.0)]


def test_dense_row_index_spans_blocks(spark):
    rows = [(y, f, s, p) for y in (2014, 2013) for f in (2, 1) for s in range(1, 40) for p in (1, 2) if (s + p) % 3]
    df = spark.createDataFrame(rows, "year int, file_id long, row_seq long, pos int").repartition(5)
    out = ordering.dense_row_index(df, ["year", "file_id", "row_seq", "pos"], split_col="row_seq", block_size=8)
    got = sorted((r.row_index, (r.year, r.file_id, r.row_seq, r.pos)) for r in out.collect())
    assert [i for i, _ in got] == list(range(len(rows)))
    assert [k for _, k in got] == sorted(rows)


def test_first_per_key_keeps_earliest_and_null_keys_are_equal(spark):
    rows = [("ann", "1", 2015, 1), ("ann", "1", 2013, 7), (None, "2", 2014, 1), (None, "2", 2012, 3),
            ("ann", None, 2016, 1), ("ann", None, 2011, 2)]
    df = spark.createDataFrame(rows, "name string, phone string, year int, seq int")
    got = ordering.first_per_key(df, ["name", "phone"], ["year", "seq"]).collect()
    assert sorted((tuple(r) for r in got), key=repr) == sorted([("ann", "1", 2013, 7), (None, "2", 2012, 3), ("ann", None, 2011, 2)],
                                                   key=repr)


def test_round_robin_sizes(spark):
    df = spark.range(10).withColumnRenamed("id", "i")
    tags = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]
    out = ordering.round_robin_tags(df, "i", tags).groupBy("tag").count().collect()
    sizes = {r.tag: r["count"] for r in out}
    assert [sizes[t] for t in tags] == [2, 2, 2, 1, 1, 1, 1]


def test_row_index_with_one_file_holding_a_third_of_lines(spark):
    # One hot (year, file) with 30 of 90 lines, cut into blocks of 4 line numbers.
    rows = [(2015, 1, s) for s in range(30)] + [(2014, f, s) for f in range(2, 8) for s in range(5)] + \
           [(2016, f, s) for f in range(8, 38) for s in range(1)]
    df = spark.createDataFrame(rows, "year int, file_id int, row_seq int")
    out = ordering.dense_row_index(df, ["year", "file_id", "row_seq"], split_col="row_seq", block_size=4)
    got = sorted((r.row_index, (r.year, r.file_id, r.row_seq)) for r in out.collect())
    assert [i for i, _ in got] == list(range(len(rows)))
    assert [k for _, k in got] == sorted(rows)


def test_first_per_key_with_a_hot_key(spark):
    # A third of the rows share one (name, phone); the earliest by order wins.
    rows = [("hot", "1", 2015 - (i % 5), i) for i in range(30)] + [(f"n{i}", str(i), 2014, i) for i in range(60)]
    df = spark.createDataFrame(rows, "name string, phone string, year int, seq int")
    got = {(r.name, r.phone): (r.year, r.seq) for r in ordering.first_per_key(df, ["name", "phone"], ["year", "seq"]).collect()}
    assert len(got) == 61
    assert got[("hot", "1")] == (2011, 4)
