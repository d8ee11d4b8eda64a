"""Reviews across lead files, staff risks and adjusted means, against direct computation. All names and numbers are made up for the test."""

import os
import re

import numpy as np
import pandas as pd
import pytest

from sparkstudy.operators import contacts
from sparkstudy.plans import games, lead_reviews, leads, staff


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_unlisted_spellings_have_their_nearest_term(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    plain = lambda t: re.sub(r"\s+", " ", t.strip()).lower()
    terms = sorted(r.term for r in spark.read.parquet(f"{folder}/audience_terms.parquet").collect() if r.list_name == "nationality")
    lines = {r.nationality: r.n for r in leads.nationality_frequency(spark, folder).collect() if r.nationality is not None and r.nationality not in terms}
    got = lead_reviews.audience_term_review(spark, folder).collect()
    assert {r.nationality: r.n_lines for r in got} == lines
    for r in got:
        assert (r.distance, r.nearest_term) == min((edits(plain(r.nationality), plain(t)), t) for t in terms)
        assert r.n_lines >= r.n_with_number >= r.n_listed_place


def test_returning_people_match_a_count_by_person(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    lines = leads.lead_file_ingest(spark, folder)
    plan = spark.read.parquet(f"{folder}/numbering_plan.parquet")
    known = contacts.person_marks(lines, plan, "year").where("name is not null and size(reach) > 0").select("row_id", "year")
    seen = known.join(contacts.match_persons(lines, plan), "row_id").toPandas().groupby("person_id")["year"].agg(set)
    years = sorted(set().union(*seen))
    expected = {}
    for first in years[:-1]:
        people = [s for s in seen if min(s) == first]
        expected |= {(first, y): (len(people), sum(y in s for s in people)) for y in years if y > first and people}
    got = lead_reviews.contact_return_by_year(spark, folder).collect()
    assert {(r.first_year, r.year): (r.n_people, r.n_returned) for r in got} == expected
    assert all(r.pct_returned == pytest.approx(100 * r.n_returned / r.n_people) for r in got)


def test_returning_people_are_counted_from_one_reading_of_the_phone_cells(spark, tmp_path, monkeypatch):
    files = [(1, 2015, ["name", "phone", "email"]), (2, 2016, ["name", "phone", "email"]), (3, 2017, ["name", "phone", "email"]), (4, None, ["name", "phone", "email"])]
    ann, bo, cy = ["Ann", "+7 900 111-11-11", None], ["Bo", None, "b@x.org"], ["Cy", "+7 900 333-33-33", None]
    # A line that comes twice, a row_id shared by lines of two years, lines without row_id, year, name, number or cells.
    rows = [(1, 1, 1, ann), (1, 1, 1, ann), (2, 1, 2, bo), (3, 3, 1, ann), (4, 2, 1, cy), (4, 3, 2, cy), (None, 2, 2, bo), (5, 4, 1, bo),
            (6, 2, 3, [None, "+7 900 111-11-11", None]), (7, 2, 4, ["Ann", "n/a", " "]), (8, 2, 5, None), (9, None, 1, ann)]
    for name, data, schema in [("lead_files", files, "file_id long, year int, headers array<string>"), ("lead_rows", rows, "row_id long, file_id long, row_seq long, cells array<string>"),
                               ("numbering_plan", [("7", [10])], "calling_code string, lengths array<int>")]:
        spark.createDataFrame(data, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    read, classified = [], contacts.classified
    monkeypatch.setattr(contacts, "classified", lambda *a: read.append(a) or classified(*a))
    got = {(r.first_year, r.year): (r.n_people, r.n_returned) for r in lead_reviews.contact_return_by_year(spark, str(tmp_path)).collect()}
    assert got == {(2015, 2016): (2, 0), (2015, 2017): (2, 1), (2016, 2017): (1, 1)}
    assert len(read) == 1


def test_a_wave_sent_again_reaches_no_number_twice(spark, tmp_path):
    columns = "formatted_phone string, wave int, year int, file_id long, row_seq long, row_id long, phone_pos int, name string, nationality string, phone_country string"
    line = lambda phone, wave, i: (phone, wave, 2015, 1, i, i, 1, "Ada", None, "X")
    first = [line(f"+{i}", 2016, i) for i in range(10)]
    send = lambda rows, wave: lead_reviews.send_wave(spark.createDataFrame(rows, columns), str(tmp_path / "lists"), wave)
    send(first, 2016)
    send(first + [line("+50", 2016, 50)], 2016)
    send(first + [line("+3", 2017, 60), line("+60", 2017, 61)], 2017)
    sent = spark.read.parquet(str(tmp_path / "lists")).toPandas()
    assert sent["formatted_phone"].is_unique and sent.groupby("wave").size().to_dict() == {2016: 11, 2017: 1}
    sizes = sent[sent.wave == 2016].groupby("tag").size()
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 1


def test_staff_risks_tell_leavers_from_stayers(spark, data_dir):
    got = staff.attrition_risk_list(spark, os.path.join(data_dir, "sf0.01")).toPandas()
    ranks, leavers = got["probability"].rank(), got["left"] == 1
    n, m = leavers.sum(), (~leavers).sum()
    assert (ranks[leavers].sum() - n * (n + 1) / 2) / (n * m) >= 0.95
    assert ((got["probability"] - got["left"]) ** 2).mean() <= 0.06
    stayers = got[~leavers]
    assert (stayers["risk_rank"] == stayers["probability"].rank(method="min", ascending=False)).all() and got[leavers]["risk_rank"].isna().all()


def test_adjusted_means_hold_the_other_factor_equal():
    rng = np.random.default_rng(8)
    rows = pd.DataFrame({"g": rng.choice(list("abc"), 300), "p": rng.choice(list("xyz"), 300, p=[0.6, 0.3, 0.1])})
    rows["s"] = rows["g"].map({"a": 5.0, "b": 6.0, "c": 8.0}) + rows["p"].map({"x": 0.0, "y": 1.0, "z": -2.0})
    apart = pd.DataFrame({"g": ["q", "q", "r"], "p": ["u", "v", "v"], "s": [1.0, 2.0, 4.0]})
    cells = pd.concat([rows, apart]).groupby(["g", "p"])["s"].agg(n="count", total="sum").reset_index()
    got = {v: (n, a) for _, v, n, _, a in games.additive_means(cells, ["g", "p"])}
    assert got["b"][1] - got["a"][1] == pytest.approx(1) and got["z"][1] - got["x"][1] == pytest.approx(-2)
    for part, own in (("abc", rows), ("xyz", rows), ("qr", apart), ("uv", apart)):
        assert sum(got[v][0] * got[v][1] for v in part) / len(own) == pytest.approx(own["s"].mean())
    assert games.additive_means(cells.head(0), ["g", "p"]) == []
