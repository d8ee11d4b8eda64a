"""Incremental lead ingest with Structured Streaming.

Lead lines are read as a stream of Parquet files. Each micro-batch reads the
file table afresh, maps its lines onto the canonical columns and writes what it
adds to the contact table: per raw (name, phone) pair the first line and the
number of lines. Lines whose file is not listed yet are written beside them and
wait there. The contact table merges the additions of all batches with the
waiting lines whose file has been listed since, so no line is lost or counted
twice, whatever the order of arrival.

Every so many batches, all changes so far are merged into a snapshot. Reading the
table takes the last snapshot and the batches after it, however long the stream has
run. Snapshots and batches are folders that are used once Spark has marked them as
finished; what a stopped run left unfinished is passed over and written anew.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkstudy.operators.contacts import LINE_ORDER
from sparkstudy.sources.leads import canonical_leads

LINE_SCHEMA = "row_id bigint, file_id bigint, row_seq bigint, cells array<string>"
CHANGES_SCHEMA = f"""name string, phone string, first_key struct<year: int, file_id: bigint, row_seq: bigint>,
    first struct<email: string, nationality: string, year: int, row_id: bigint>, n_lines bigint,
    waiting struct<{LINE_SCHEMA.replace(" ", ": ").replace(",:", ",")}>"""


def contact_additions(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per raw (name, phone) with a phone: the first line by (year, file_id,
    row_seq) and the number of lines. Additions of several batches can be merged
    in any order, so a late file of an earlier year replaces the line kept so far."""
    leads = canonical_leads(files, lines).where(F.col("phone").isNotNull())
    order = F.struct(*LINE_ORDER)
    return (leads.groupBy("name", "phone")
                 .agg(F.min(order).alias("first_key"),
                      F.min_by(F.struct("email", "nationality", "year", "row_id"), order).alias("first"),
                      F.count(F.lit(1)).alias("n_lines")))


def start_contact_stream(spark: SparkSession, lines_dir: str, read_files: Callable[[], DataFrame], table_dir: str,
                         checkpoint_dir: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None, compact_every: int = 100,
                         max_bytes_per_trigger: int | None = None) -> StreamingQuery:
    """Start (or resume, when ``checkpoint_dir`` holds a previous run) the
    contact stream over the Parquet files arriving in ``lines_dir``.

    ``read_files`` returns the file table as it is now; every batch calls it. After
    ``compact_every`` batches the table gets a new snapshot; keep the number for a table's life.
    A batch is limited by files or by bytes, not both. With bytes, the number of
    batches follows the amount of data, however many small files it comes in."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    lines = reader.parquet(lines_dir).select("row_id", "file_id", "row_seq", "cells")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        files = read_files()
        period, place = divmod(batch_id, compact_every)
        if period and not place:
            compact(spark, table_dir, files, period)
        # Additions and waiting lines go out in one write: a replayed batch has either both or neither.
        changes = contact_additions(batch, files).unionByName(_unlisted(batch, files), allowMissingColumns=True)
        changes.write.mode("errorifexists").parquet(f"{table_dir}/batches/{period}/{batch_id}/{uuid.uuid4().hex}")

    writer = lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _unlisted(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The lines whose file is not listed yet, as waiting lines."""
    return lines.join(files.select("file_id"), "file_id", "left_anti").select(F.struct("row_id", "file_id", "row_seq", "cells").alias("waiting"))


def _folders(spark: SparkSession, folder: str) -> list[str]:
    """The names of the folders in a folder; none if it does not exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in store.listStatus(path) if f.isDirectory()] if store.exists(path) else []


def _finished(spark: SparkSession, folder: str) -> list[str]:
    """One finished write among those in a folder, or none. A batch or snapshot written twice has two, with the same content."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    store = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    return [f"{folder}/{w}" for w in sorted(_folders(spark, folder)) if store.exists(path(f"{folder}/{w}/_SUCCESS"))][:1]


def _changes(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame:
    """The last snapshot and all batches after it, up to the period ``before``."""
    periods = lambda kind: sorted(p for p in map(int, _folders(spark, f"{table_dir}/{kind}")) if before is None or p < before)
    start, paths = 0, []
    for period in reversed(periods("snapshots")):
        paths = _finished(spark, f"{table_dir}/snapshots/{period}")
        if paths:
            start = period
            break
    for period in periods("batches"):
        if period >= start:
            folder = f"{table_dir}/batches/{period}"
            paths += [w for batch in _folders(spark, folder) for w in _finished(spark, f"{folder}/{batch}")]
    return spark.read.schema(CHANGES_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], CHANGES_SCHEMA)


def _merged(changes: DataFrame, files: DataFrame) -> DataFrame:
    """One addition per raw (name, phone), with the waiting lines of files that ``files`` lists by now."""
    late = contact_additions(changes.where(F.col("waiting").isNotNull()).select("waiting.*"), files)
    added = changes.where(F.col("waiting").isNull()).select(*late.columns).union(late)
    return added.groupBy("name", "phone").agg(F.min("first_key").alias("first_key"), F.min_by("first", "first_key").alias("first"),
                                              F.sum("n_lines").alias("n_lines"))


def compact(spark: SparkSession, table_dir: str, files: DataFrame, period: int) -> None:
    """Writes a snapshot of all changes before a period. Lines whose file is still not listed go on waiting in it."""
    changes = _changes(spark, table_dir, before=period)
    waiting = changes.where(F.col("waiting").isNotNull()).select("waiting.*")
    snapshot = _merged(changes, files).unionByName(_unlisted(waiting, files), allowMissingColumns=True)
    snapshot.write.mode("errorifexists").parquet(f"{table_dir}/snapshots/{period}/{uuid.uuid4().hex}")


def contact_table(spark: SparkSession, table_dir: str, files: DataFrame) -> DataFrame:
    """The current contact table, from the last snapshot, the batches after it and the
    waiting lines of files that ``files`` lists by now."""
    merged = _merged(_changes(spark, table_dir), files)
    return merged.select("name", "phone", "first.email", "first.nationality", "first.year", "first.row_id", "n_lines")
