"""User against critic score rank correlation per platform, checked against a
brute-force pandas computation (average ranks, Pearson on ranks) over the
same valid releases."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkstudy.plans import games


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


def _brute(frame):
    both = frame.dropna()
    if len(both) < 2:
        return len(both), None
    rx = both["x"].rank(method="average").to_numpy()
    ry = both["y"].rank(method="average").to_numpy()
    if rx.std() == 0 or ry.std() == 0:
        return len(both), None
    return len(both), float(np.corrcoef(rx, ry)[0, 1])


def test_matches_brute_force(spark, tables_dir):
    checked = games.validate_titles(games.titles(spark, tables_dir))
    rows = (games.clean_titles(checked.where(F.col("failed_rule").isNull()))
            .where(F.col("Platform").isNotNull())
            .select("Platform", F.col(games.SCORE).alias("x"), F.col("user_score").alias("y")).toPandas())
    expected = {p: _brute(g[["x", "y"]]) for p, g in rows.groupby("Platform")}
    got = {r.Platform: (r.n, r.rho) for r in games.user_critic_score_spearman(spark, tables_dir).collect()}
    with_pairs = {p: v for p, v in expected.items() if v[0] > 0}
    assert set(got) == set(with_pairs)
    for p, (n, rho) in with_pairs.items():
        assert got[p][0] == n
        if rho is None:
            assert got[p][1] is None
        else:
            assert math.isclose(got[p][1], rho, abs_tol=1e-9)
