"""The review-score study on small made-up tables."""

import numpy as np
import pandas as pd
import pytest

from sparkstudy.plans import games


def tables(spark, folder, rows):
    full = [(i, genre, platform, score) for i, (genre, platform, score) in enumerate(rows)]
    spark.createDataFrame(full, "title_id long, Genre string, Platform string, Critic_Score double").write.parquet(f"{folder}/game_titles.parquet")
    return str(folder)


def test_study_answers_its_three_questions(spark, tmp_path):
    rng = np.random.default_rng(3)
    genres, platforms = ["Sports", "Shooter", "Strategy", "Puzzle", None], ["PC", "PS4", "DS"]
    rows = [(genres[rng.integers(5)], platforms[rng.integers(3)], round(float(rng.normal(7, 1)), 1)) for _ in range(400)]
    rows += [("Shooter", "PC", 1.0), ("Strategy", "PS4", None), ("Sports", "PC", float("nan"))]
    got = games.score_study(spark, tables(spark, tmp_path, rows), str(tmp_path / "out")).toPandas()
    found = got.set_index(["question", "test", "pass", "group1", "group2"])
    assert found.index.is_unique and len(found) == 2 + 2 + 2 + 3 + 1
    x = pd.DataFrame(rows, columns=["genre", "platform", "x"]).dropna(subset="x")
    sports, rest = x.x[x.genre == "Sports"], x.x[x.genre != "Sports"]
    row = found.loc[("sports", "one_sample", "all", "Sports", "rest")]
    assert (row.n1, row.n2) == (len(sports), len(rest)) and row.mean2 == pytest.approx(rest.mean())
    assert row.statistic == pytest.approx((sports.mean() - rest.mean()) / (sports.std() / len(sports) ** 0.5))
    assert found.loc[("sports", "one_sample", "all", "Sports", "overall")].mean2 == pytest.approx(x.x.mean())
    for question, column, pair in (("platforms", "platform", ("PC", "PS4")), ("genres", "genre", ("Shooter", "Strategy"))):
        a, b = (x.x[x[column] == g] for g in pair)
        kept = [g[abs(g - g.mean()) / g.std(ddof=0) < 3] for g in (a, b)]
        for name, (one, two) in {"all": (a, b), "trimmed": kept}.items():
            row = got[(got.question == question) & (got["pass"] == name) & got.test.isin(["pooled", "welch"])].iloc[0]
            va, vb, n, m = one.var(), two.var(), len(one), len(two)
            error = (va / n + vb / m) if row.test == "welch" else ((n - 1) * va + (m - 1) * vb) / (n + m - 2) * (1 / n + 1 / m)
            assert (row.n1, row.n2) == (n, m) and row.statistic == pytest.approx((one.mean() - two.mean()) / error ** 0.5)
    assert found.loc[("genres", "tukey", "all", "Shooter", "Strategy")].mean1 == pytest.approx(x.x[x.genre == "Shooter"].mean())
    sizes = {r.group_value: r.enough for r in spark.read.parquet(str(tmp_path / "out/sizes")).collect()}
    assert sizes == dict.fromkeys(["Sports", "Shooter", "Strategy", "PC", "PS4"], True)


def test_study_without_scores_has_undefined_tests(spark, tmp_path):
    got = games.score_study(spark, tables(spark, tmp_path, [("Puzzle", "PC", 7.0), ("Sports", "PC", None)])).collect()
    assert {(r.question, r.test, r["pass"], r.n1, r.n2, r.p_value) for r in got} == {
        ("platforms", "welch", p, n, 0, None) for p, n in (("all", 1), ("trimmed", 0))} | {("genres", "welch", p, 0, 0, None) for p in ("all", "trimmed")}
