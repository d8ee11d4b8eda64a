"""Contact-list preparation: deduplicate leads, clean and locate their phone
numbers, select the campaign audience and deal it into balanced send groups.

Every step is a narrow projection or a single aggregate: deduplication is a
``min_by`` aggregate (combined map-side, so a number shared by a tenth of all
lines costs no more than any other), phone cleaning runs as array
expressions against small reference lookups, and send-group numbering uses
deterministic blocks of the line order with block offsets.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sparkstudy.functions import phones
from sparkstudy.operators.components import connected_components
from sparkstudy.operators.ordering import dense_row_index, first_per_key, round_robin_tags
from sparkstudy.session import materialize

LINE_ORDER = ["year", "file_id", "row_seq"]
# Weekday send groups in dealing order.
SEND_TAGS = ["cntrl_monday", "cntrl_tuesday", "cntrl_wednesday", "cntrl_thursday", "cntrl_friday",
             "cntrl_saturday", "cntrl_sunday"]
CONTACT_COLUMNS = ["row_id", "phone_pos", "name", "nationality", "year", "formatted_phone", "phone_country"]


def first_lines(leads: DataFrame) -> DataFrame:
    """The earliest line, by (year, file_id, row_seq), per exact raw (name, phone)
    pair; NULL equals NULL and no text is trimmed or folded."""
    return first_per_key(leads, ["name", "phone"], LINE_ORDER)


def kept_lines(leads: DataFrame) -> DataFrame:
    """:func:`first_lines`, then lines without a phone dropped."""
    return first_lines(leads).where(F.col("phone").isNotNull())


def classified(lines: DataFrame, plan: DataFrame) -> DataFrame:
    """Lines with their phone cell as an array of classified pieces in ``pieces``."""
    return lines.withColumn("pieces", phones.classified_pieces(F.col("phone"), *phones.plan_map(plan)))


def pieces(lines: DataFrame, plan: DataFrame, keep: Sequence[str] = ("row_id",)) -> DataFrame:
    """One row per phone piece: keep..., pos, piece, status, calling_code, national."""
    return (classified(lines.where(F.col("phone").isNotNull()), plan)
            .select(*keep, F.explode("pieces").alias("_p"))
            .select(*keep, "_p.pos", "_p.piece", "_p.status", "_p.calling_code", "_p.national"))


def possible_numbers(lines: DataFrame, plan: DataFrame, locations: DataFrame,
                     keep: Sequence[str] = ("row_id",)) -> DataFrame:
    """One row per possible piece: keep..., pos, formatted_phone, location."""
    p = (pieces(lines, plan, keep).where(F.col("status") == "possible")
         .withColumn("_digits", F.concat("calling_code", "national"))
         .withColumn("formatted_phone", phones.format_e164(F.col("calling_code"), F.col("national"))))
    return phones.with_location(p, "_digits", locations, "location").drop("_digits")


def explode_contacts(lines: DataFrame, plan: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per possible number of each line (phone_pos, formatted_phone,
    phone_country), repeating name, nationality and year; a line without a
    possible number keeps one row with those three NULL. The line order
    columns file_id and row_seq are carried for later numbering."""
    base = (classified(lines, plan)
            .withColumn("_possible", F.filter("pieces", lambda x: x["status"] == "possible"))
            .select("row_id", "file_id", "row_seq", "name", "nationality", "year",
                    F.explode_outer("_possible").alias("_p"))
            .select("row_id", "file_id", "row_seq", "name", "nationality", "year",
                    F.col("_p.pos").alias("phone_pos"),
                    F.concat("_p.calling_code", "_p.national").alias("_digits")))
    out = base.withColumn("formatted_phone", F.when(F.col("_digits").isNotNull(), F.concat(F.lit("+"), "_digits")))
    return phones.with_location(out, "_digits", locations, "phone_country").drop("_digits")


def with_audience(contacts: DataFrame, terms: DataFrame, location_list: str = "location",
                  nationality_list: str = "nationality") -> DataFrame:
    """Adds ``in_audience``: whether the contact's phone place is on the location list or
    its raw nationality on the nationality list; exact text, NULL matches nothing.
    Passing the same list name twice tests both columns against one list."""
    loc_terms = terms.where(F.col("list_name") == location_list).select("term").distinct()
    nat_terms = terms.where(F.col("list_name") == nationality_list).select("term").distinct()
    flagged = (contacts
               .join(loc_terms.withColumn("_loc_hit", F.lit(True)),
                     contacts["phone_country"] == loc_terms["term"], "left").drop("term")
               .join(nat_terms.withColumn("_nat_hit", F.lit(True)),
                     F.col("nationality") == nat_terms["term"], "left").drop("term"))
    hit = F.coalesce("_loc_hit", F.lit(False)) | F.coalesce("_nat_hit", F.lit(False))
    return flagged.withColumn("in_audience", hit).drop("_loc_hit", "_nat_hit")


def select_audience(contacts: DataFrame, terms: DataFrame, location_list: str = "location",
                    nationality_list: str = "nationality") -> DataFrame:
    """The contacts that :func:`with_audience` marks."""
    return with_audience(contacts, terms, location_list, nationality_list).where("in_audience").drop("in_audience")


def assign_send_groups(audience: DataFrame, tags: Sequence[str] = SEND_TAGS) -> DataFrame:
    """Rows with a number, numbered 0..n-1 by (year, file_id, row_seq, phone_pos)
    and dealt round-robin into the tags; no padding rows."""
    # Numbering reads its input twice (block counts, then rows); writing the
    # audience once keeps ingest, dedup and cleaning from running twice.
    rows = materialize(audience.where(F.col("formatted_phone").isNotNull()), "audience")
    numbered = dense_row_index(rows, LINE_ORDER + ["phone_pos"], split_col="row_seq", out="row_index")
    return round_robin_tags(numbered, "row_index", tags)


def dedup_formatted(audience: DataFrame) -> DataFrame:
    """One audience row per (name, formatted_phone), the first by line order and
    phone position, so one number spelled two ways is sent once."""
    rows = audience.where(F.col("formatted_phone").isNotNull())
    return first_per_key(rows, ["name", "formatted_phone"], LINE_ORDER + ["phone_pos"])


def group_balance(tagged: DataFrame, decimals: int = 3) -> DataFrame:
    """Rows per tag and their percent of all rows (rounded half to even)."""
    counts = tagged.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    # The total is a window over the counts (one row per tag), so the tagged
    # rows are read once.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("tag", "n", F.bround(F.lit(100.0) * F.col("n") / total, decimals).alias("pct"))


# --- persons ----------------------------------------------------------------------------

def folded(text: str) -> Column:
    """A text without surrounding white space and in lower case; NULL if nothing is left."""
    bare = F.lower(F.regexp_replace(text, phones.EDGE_SPACE_PATTERN, ""))
    return F.when(bare != "", bare)


def person_name(text: str = "name") -> Column:
    """The folded name; NULL for the placeholder 'guest', which names nobody."""
    name = folded(text)
    return F.when(name != "guest", name)


def number_list(pieces: str = "pieces") -> Column:
    """The distinct possible numbers among classified pieces, in canonical form."""
    possible = F.filter(pieces, lambda p: p["status"] == "possible")
    return F.array_distinct(F.transform(possible, lambda p: phones.format_e164(p["calling_code"], p["national"])))


def person_marks(lines: DataFrame, plan: DataFrame, *keep: str) -> DataFrame:
    """What a line tells of its person: row_id, the other columns to ``keep``, name, and ``reach``, its possible numbers and email."""
    reach = F.concat(F.transform(F.coalesce(number_list(), F.array().cast("array<string>")), lambda n: F.concat(F.lit("number "), n)),
                     F.array_compact(F.array(F.concat(F.lit("email "), folded("email")))))
    return classified(lines, plan).select("row_id", *keep, person_name().alias("name"), reach.alias("reach"))


def match_persons(lines: DataFrame, plan: DataFrame, marks: DataFrame | None = None) -> DataFrame:
    """The person behind every line: (row_id, person_id, n_lines).

    Two lines are one person if they have the same name and share a possible number
    or an email, directly or through other lines. ``person_id`` is the smallest
    row_id of the person's lines. A line without a name is a person of its own.

    Reading phone cells costs more than all else here. A caller that has stored the
    :func:`person_marks` of its lines passes them as ``marks``; the result then has
    the lines of ``marks``, with the other columns kept there.

    The graph links numbers and emails, not lines: a name's number is one node however
    many lines repeat it, and a number that other names use too is another node there."""
    if marks is None:
        marks = materialize(person_marks(lines, plan), "person-marks")
    points = marks.where(F.col("name").isNotNull()).select("row_id", "name", F.explode("reach").alias("point"))
    # A node is known by its first line. Two nodes with the same first line are linked by it anyway.
    nodes = points.groupBy("name", "point").agg(F.min("row_id").alias("node"))
    placed = materialize(points.join(nodes, ["name", "point"]).select("row_id", "node"), "placed")
    least = placed.groupBy("row_id").agg(F.min("node").alias("a"), F.max("node").alias("last"), F.collect_set("node").alias("nodes"))
    links = least.where(F.col("a") < F.col("last")).select("a", F.explode("nodes").alias("b"))
    roots = connected_components(links).withColumnRenamed("node", "a")
    persons = least.select("row_id", "a").join(roots, "a", "left").select("row_id", F.coalesce("component", "a").alias("person_id"))
    kept = [c for c in marks.columns if c not in ("row_id", "name", "reach")]
    matched = materialize(marks.select("row_id", *kept).join(persons, "row_id", "left").select(
        "row_id", F.coalesce("person_id", "row_id").alias("person_id"), *kept), "persons")
    # A left join, as the planner leaves the count out where nobody asks for it.
    sizes = matched.groupBy("person_id").agg(F.count("*").alias("n_lines"))
    return matched.where(F.col("person_id").isNotNull()).join(sizes, "person_id", "left").select("row_id", "person_id", "n_lines", *kept)


# --- master contact table ---------------------------------------------------------------

MASTER_STATE_COLUMNS = ["name", "phone", "file_id", "batch", "first_key", "first_line", "received_at"]


def master_state(leads: DataFrame, files: DataFrame) -> DataFrame:
    """Merge rows of lead lines: one row per (name, phone, file) with the file's
    earliest line for the pair, the file's arrival time and its arrival batch.
    ``files`` carries ``file_id``, ``received_at`` and ``batch``.

    Keeping merge rows at (pair, file) grain makes merging idempotent: a batch
    merged twice adds identical rows, which the master view collapses."""
    arrivals = files.select("file_id", "received_at", "batch")
    lines = leads.where(F.col("phone").isNotNull()).join(arrivals, on="file_id", how="inner")
    return (lines.groupBy("name", "phone", "file_id", "batch")
                 .agg(F.min(F.struct(*LINE_ORDER)).alias("first_key"),
                      F.min_by(F.struct("row_id", "year"), F.struct(*LINE_ORDER)).alias("first_line"),
                      F.min("received_at").alias("received_at"))
                 .select(*MASTER_STATE_COLUMNS))


def merge_batch(batch_rows: DataFrame, log_dir: str, batch: int) -> None:
    """Merge one delivery into the master's log; see :func:`merge_batches`."""
    merge_batches(batch_rows.where(F.col("batch") == batch), log_dir)


def merge_batches(rows: DataFrame, log_dir: str) -> None:
    """Merge one or more deliveries into the master's log, as a new folder of its own.

    The cost is that of the deliveries, not of the master; nothing in the log is
    rewritten. A delivery merged again gets another folder, and the log uses one of them."""
    rows.select(*MASTER_STATE_COLUMNS).write.mode("errorifexists").parquet(f"{log_dir}/merge=m{uuid.uuid4().hex[:12]}")


def merge_log(spark: SparkSession, log_dir: str, schema: StructType) -> DataFrame:
    """The merged deliveries, each once; ``schema`` is that of :func:`master_state`."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(log_dir)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    log = spark.read.schema(StructType([*schema.fields, StructField("merge", StringType())])).parquet(log_dir)
    # One name for each delivery: as many rows as deliveries.
    merges = log.groupBy("batch").agg(F.max("merge").alias("merge"))
    return log.join(merges, ["batch", "merge"], "left_semi").drop("merge")


def master_table(log: DataFrame) -> DataFrame:
    """The master contact table from the merge log: one row per raw (name,
    phone) with the earliest line's row_id and year, first and last arrival,
    and the number of distinct files. Two aggregates, both combined map-side."""
    per_file = log.groupBy("name", "phone", "file_id").agg(
        F.min("first_key").alias("first_key"), F.min_by("first_line", "first_key").alias("first_line"),
        F.min("received_at").alias("received_at"))
    agg = per_file.groupBy("name", "phone").agg(
        F.min_by("first_line", "first_key").alias("_first"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("n_files"))
    return agg.select("name", "phone", F.col("_first.row_id").alias("row_id"), F.col("_first.year").alias("year"),
                      "first_received_at", "last_received_at", "n_files")
