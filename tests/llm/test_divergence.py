"""Source divergence against its SQL, and on odd rows and blocks of several sizes."""

import os

import duckdb
import numpy as np
import pytest

from sparkstudy.llm import divergence, queries


def _sql(documents):
    con = duckdb.connect()
    con.register("documents", documents)
    return sorted(con.execute(queries.SOURCE_DIVERGENCE_SQL).fetchall())


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_matches_sql_on_tables(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    documents = duckdb.sql(f"SELECT * FROM read_parquet('{folder}/documents.parquet')").arrow()
    assert sorted(tuple(r) for r in queries.source_divergence(spark, folder).collect()) == _sql(documents)


def test_odd_rows_and_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_CELLS", 40)
    monkeypatch.setattr(divergence, "BAND", 8)
    monkeypatch.setattr(divergence, "COUNTS_HELD", 20)
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(f"w{'abcdefghijkl'[w % 12]}{'xyzé'[w // 12 % 4]}" for w in rng.geometric(0.05, 30)), f"s{rng.geometric(0.1)}", "en") for i in range(300)]
    rows += [(900, None, None, None), (901, "", "s1", "de"), (902, "only twice", "s1", "fr"), (903, "Only TWICE", "s2", "fr"), (904, "İ É a-b 1x", None, "en")] * 2
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, source string, lang string, value int, term string")
    got = sorted(tuple(r) for r in divergence.source_divergence(table).collect())
    assert got == _sql(table.toArrow())
    assert {r[4] for r in got if r[0] == "de"} == set()  # one source has no other to be compared with


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "text string, source string, lang string")).collect() == []
