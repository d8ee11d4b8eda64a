"""The approximate jobs against exact answers computed by brute force on the
same tables: distinct numbers per year within 5% (2% below 1,000 numbers),
and quartiles that are real scores within 1% rank error."""

import os

import pytest
from pyspark.sql import functions as F

from sparkstudy.plans import games, leads


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


def test_distinct_numbers_within_stated_error(spark, tables_dir):
    exact = {r.year: r.n for r in leads.contact_explode(spark, tables_dir)
             .where(F.col("formatted_phone").isNotNull())
             .groupBy("year").agg(F.count_distinct("formatted_phone").alias("n")).collect()}
    got = {r.year: r.approx_phones for r in leads.contact_distinct_approx(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for year, n in exact.items():
        bound = 0.02 if n < 1000 else 0.05
        assert abs(got[year] - n) <= bound * n, (year, got[year], n)


def test_quartiles_are_scores_within_one_percent_rank(spark, tables_dir):
    rows = (games.scored(spark, tables_dir).where(F.col("Platform").isNotNull())
            .select("Platform", F.col(games.SCORE).cast("double").alias("s")).toPandas())
    by_platform = {p: g["s"].to_numpy() for p, g in rows.groupby("Platform")}
    got = games.critic_score_quantiles_approx(spark, tables_dir).collect()
    assert {r.Platform for r in got} == set(by_platform)
    for r in got:
        values = by_platform[r.Platform]
        assert r.n == len(values)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert v in set(values.tolist())
            assert (values < v).mean() <= q + 0.01
            assert (values <= v).mean() >= q - 0.01
