"""Deliveries merged one by one into the master table, one of them again in the middle. All names and numbers are made up for the test."""

import os
from datetime import datetime, timedelta

from sparkstudy.operators import contacts
from sparkstudy.plans import leads

LINES = "row_id long, file_id long, row_seq long, year int, name string, phone string"


def test_a_repeated_delivery_changes_nothing(spark, tmp_path):
    files = spark.createDataFrame([(1, "2015-01-01", 0), (2, "2016-01-01", 1), (3, "2017-01-01", 2)], "file_id long, received_at string, batch int")
    lines = spark.createDataFrame([(10, 1, 1, 2014, "Ada", "1"), (20, 2, 1, 2015, "Ada", "1"), (21, 2, 2, 2015, None, "2"),
                                   (30, 3, 1, 2013, "Ada", "1"), (31, 3, 2, 2013, "Bo", None)], LINES)
    state = contacts.master_state(lines, files)

    def merge(*batches):
        for b in batches:
            contacts.merge_batch(state.where(f"batch = {b}"), str(tmp_path / "log"), b)
        return {(r.name, r.phone): (r.row_id, r.year, r.first_received_at, r.last_received_at, r.n_files)
                for r in contacts.master_table(contacts.merge_log(spark, str(tmp_path / "log"), state.schema)).collect()}

    assert merge() == {}
    two = merge(0, 1)
    assert two == {("Ada", "1"): (10, 2014, "2015-01-01", "2016-01-01", 2), (None, "2"): (21, 2015, "2016-01-01", "2016-01-01", 1)}
    assert merge(0) == two
    assert merge(2)[("Ada", "1")] == (30, 2013, "2015-01-01", "2017-01-01", 3)


def test_many_deliveries_share_merges(spark, tmp_path):
    days = [datetime(2015, 1, 1) + timedelta(days=i) for i in range(150)]
    files = [(i, f"f{i}", 2015, ["Name", "Phone", "Email", "Nationality"], day) for i, day in enumerate(days)]
    rows = [(1000 + i, i, 1, ["Ada", f"+1 {i % 2}", None, None]) for i in range(150)]
    spark.createDataFrame(files, "file_id long, file_name string, year int, headers array<string>, received_at timestamp_ntz").write.parquet(str(tmp_path / "lead_files.parquet"))
    spark.createDataFrame(rows, "row_id long, file_id long, row_seq long, cells array<string>").write.parquet(str(tmp_path / "lead_rows.parquet"))
    master = leads.contact_master_upsert(spark, str(tmp_path), str(tmp_path / "out"))
    found = {r.phone: (r.row_id, r.first_received_at, r.last_received_at, r.n_files) for r in master.collect()}
    assert found == {"+1 0": (1000, days[0], days[148], 75), "+1 1": (1001, days[1], days[149], 75)}
    assert 1 < len(os.listdir(tmp_path / "out" / "merge_log")) <= leads.MERGES
