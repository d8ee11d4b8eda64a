"""CSV files written and read again, with every kind of text that could break a cell. All texts are made up for the test."""

import pytest

from sparkstudy.sources.tables import read_csv, write_csv

SCHEMA = "id long, text string, amount double, n int"
TEXTS = ["a,b", '"', '""', 'say "hi", twice', "\\", "\\\"", "ends with \\", "two\nlines", "two\r\nlines", "\r", " padded ", "\t", "NA", "null", "tbd", "é№𝄞", "#no comment", "'", "", None]


def test_texts_and_numbers_survive(spark, tmp_path):
    amounts = [0.1 + 0.2, 1e-300, -1.7976931348623157e308, float("nan"), None]
    rows = [(i, t, amounts[i % 5], i if i % 3 else None) for i, t in enumerate(TEXTS)]
    write_csv(spark.createDataFrame(rows, SCHEMA).repartition(3), f"{tmp_path}/t")
    got = sorted(tuple(r) for r in read_csv(spark, f"{tmp_path}/t", SCHEMA).collect())
    assert got == [(i, t or None, None if a != a else a, n) for i, t, a, n in rows]


def test_types_are_inferred_but_phones_stay_text(spark, tmp_path):
    write_csv(spark.createDataFrame([("0770", "+7900", 5)], "code string, phone string, n int"), f"{tmp_path}/t")
    table = read_csv(spark, f"{tmp_path}/t", string_columns=["code", "phone"])
    assert table.dtypes == [("code", "string"), ("phone", "string"), ("n", "int")]
    assert [tuple(r) for r in table.collect()] == [("0770", "+7900", 5)]


def test_another_header_is_an_error(spark, tmp_path):
    write_csv(spark.createDataFrame([(1, "x")], "id long, name string"), f"{tmp_path}/t")
    with pytest.raises(Exception, match="header"):
        read_csv(spark, f"{tmp_path}/t", "id long, title string").collect()
