"""Person matching against a union-find over the same lines."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sparkstudy.operators import contacts
from sparkstudy.operators.components import connected_components
from sparkstudy.plans import leads

SCHEMA = "row_id long, name string, phone string, email string"


def _union_find(rows):
    """{row_id: (person_id, n_lines)} from (row_id, name, numbers, email)."""
    parent = {r[0]: r[0] for r in rows}

    def root(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    seen = {}
    for row_id, name, numbers, email in rows:
        for key in [(name, n) for n in numbers] + ([(name, "@" + email)] if email else []) if name else []:
            a, b = root(row_id), root(seen.setdefault(key, row_id))
            parent[max(a, b)] = min(a, b)
    roots = [root(r[0]) for r in rows]
    sizes = Counter(roots)
    return {r[0]: (p, sizes[p]) for r, p in zip(rows, roots)}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_persons_match_union_find(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    lines = leads._leads(spark, folder)
    pieces = contacts.pieces(lines, leads._plan(spark, folder)).where("status = 'possible'")
    found = pieces.groupBy("row_id").agg(F.collect_set(F.concat(F.lit("+"), "calling_code", "national")).alias("numbers"))
    clean = lambda t: (t or "").strip().lower()
    rows = [(r.row_id, "" if clean(r.name) == "guest" else clean(r.name), r.numbers or [], clean(r.email))
            for r in lines.join(found, "row_id", "left").orderBy("row_id").collect()]
    got = {r.row_id: (r.person_id, r.n_lines) for r in leads.contact_person_match(spark, folder).collect()}
    assert got == _union_find(rows)


def test_chains_join_and_shared_numbers_do_not(spark):
    # Names, numbers and addresses are made up for the test.
    rows = [(5, "Ann Lee", "+7 900 111-11-11", None), (3, " ann lee ", "+7 (900) 111 11 11; +7 900 222-22-22", None), (9, "ANN LEE", "+7 900 222-22-22", "a@x.org"),
            (1, "Ann Lee", None, " A@X.org"), (2, "Bo", "+7 900 111-11-11", None), (4, "Guest", "+7 900 111-11-11", None), (6, None, "+7 900 111-11-11", None),
            (7, "Ann Lee", "n/a", " "), (8, "guest", "+7 900 111-11-11", None)]
    plan = spark.createDataFrame([("7", [10])], "calling_code string, lengths array<int>")
    got = {r.row_id: (r.person_id, r.n_lines) for r in contacts.match_persons(spark.createDataFrame(rows, SCHEMA), plan).collect()}
    assert got == {1: (1, 4), 3: (1, 4), 5: (1, 4), 9: (1, 4), **{i: (i, 1) for i in (2, 4, 6, 7, 8)}}
    assert contacts.match_persons(spark.createDataFrame([], SCHEMA), plan).collect() == []


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 700)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain + star + [(7, 7)], "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 500 for i in range(500, 700)}}
