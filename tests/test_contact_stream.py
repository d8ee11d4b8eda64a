"""The contact stream keeps lines whose file is listed only later. All names and numbers are made up for the test."""

import os

from sparkstudy.streaming import leads
from sparkstudy.streaming.leads import LINE_SCHEMA, contact_table, start_contact_stream

FILES = "file_id long, year int, headers array<string>"


def test_lines_wait_for_their_file(spark, tmp_path):
    inbox, table, checkpoint = (str(tmp_path / n) for n in ("inbox", "contacts", "checkpoint"))
    listed = [(1, 2015, ["Name", "Phone"]), (3, 2012, ["Comment"])]

    def files():
        return spark.createDataFrame(listed, FILES)

    def deliver(*lines):
        spark.createDataFrame(list(lines), LINE_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
        start_contact_stream(spark, inbox, files, table, checkpoint).awaitTermination()
        return {(r.name, r.phone): (r.row_id, r.year, r.n_lines) for r in contact_table(spark, table, files()).collect()}

    found = deliver((10, 1, 1, ["Ada", "+1 1"]), (11, 1, 2, ["Ada", "+1 1"]), (20, 2, 1, ["+1 1", "Ada"]), (30, 3, 1, ["x"]))
    assert found == {("Ada", "+1 1"): (10, 2015, 2)}
    listed.append((2, 2013, ["Mobile", "Client name"]))
    found = deliver((21, 2, 2, ["+1 2", None]), (12, 1, 3, ["Bo", None]))
    assert found == {("Ada", "+1 1"): (20, 2013, 3), (None, "+1 2"): (21, 2013, 1)}


def test_snapshots_replace_older_batches(spark, tmp_path):
    inbox, table, checkpoint = (str(tmp_path / n) for n in ("inbox", "contacts", "checkpoint"))
    listed = [(1, 2015, ["Name", "Phone"])]

    def files():
        return spark.createDataFrame(listed, FILES)

    def deliver(*lines):
        spark.createDataFrame(list(lines), LINE_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
        start_contact_stream(spark, inbox, files, table, checkpoint, compact_every=2).awaitTermination()

    def contacts():
        return {(r.name, r.phone): (r.row_id, r.year, r.n_lines) for r in contact_table(spark, table, files()).collect()}

    for i in range(5):
        deliver((i, 1, i, ["Ada", "+1 1"]), (100 + i, 2, i, ["Bo", "+1 2"]))
        if i == 1:
            # What a compaction that was stopped in the middle leaves: rows, but no mark of a finished write.
            unfinished = f"{table}/snapshots/1/0000"
            leads.contact_additions(spark.createDataFrame([(9, 1, 9, ["Cy", "+1 3"])], LINE_SCHEMA), files()).write.parquet(unfinished)
            os.remove(f"{unfinished}/_SUCCESS")
    assert contacts() == {("Ada", "+1 1"): (0, 2015, 5)}
    assert len(leads._changes(spark, table).inputFiles()) < 5 * 2
    assert {p.split("/")[-4] for p in leads._changes(spark, table).inputFiles() if "/batches/" in p} == {"2"}
    listed.append((2, 2013, ["Name", "Phone"]))
    assert contacts() == {("Ada", "+1 1"): (0, 2015, 5), ("Bo", "+1 2"): (100, 2013, 5)}


def test_small_files_share_a_batch(spark, tmp_path):
    files = lambda: spark.createDataFrame([(1, 2015, ["Name", "Phone"])], FILES)
    inbox = str(tmp_path / "inbox")
    spark.createDataFrame([(i, 1, i, ["Ada", f"+1 {i % 7}"]) for i in range(60)], LINE_SCHEMA).repartition(30).write.parquet(inbox)

    def batches(limit):
        table = str(tmp_path / f"contacts-{limit}")
        start_contact_stream(spark, inbox, files, table, str(tmp_path / f"checkpoint-{limit}"), max_bytes_per_trigger=limit).awaitTermination()
        found = sorted((r.phone, r.row_id, r.n_lines) for r in contact_table(spark, table, files()).collect())
        assert found == [(f"+1 {i}", i, len(range(i, 60, 7))) for i in range(7)]
        return len(os.listdir(f"{table}/batches/0"))

    assert batches(64 << 20) == 1 < batches(12_000)
