"""Jobs over a property agency's lead files: ingest with drifting headers,
deduplication, phone cleaning, audience selection and send groups.

Each job is a function of ``(spark, tables_dir)`` reading ``lead_files``,
``lead_rows`` and the lookups ``numbering_plan``, ``prefix_locations`` and
``audience_terms``. Jobs that write put their output in a fresh folder under
the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkstudy.operators import contacts, profile
from sparkstudy.session import materialize, run_folder
from sparkstudy.sources import export, leads as lead_source
from sparkstudy.sources.tables import read_table


def _leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lead_source.canonical_leads(read_table(spark, tables_dir, "lead_files"),
                                       read_table(spark, tables_dir, "lead_rows"))


def _plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "numbering_plan")


def _locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "prefix_locations")


def _terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "audience_terms")


# --- ingest ------------------------------------------------------------------------

def lead_header_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which raw header feeds each canonical column, per file, and whether it loads."""
    return lead_source.header_report(read_table(spark, tables_dir, "lead_files"))


def ingest_lead_files(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> dict[str, DataFrame]:
    """Load the file set into one canonical lead table and list rejected files;
    both are written under ``output_dir`` and returned as read back."""
    files = read_table(spark, tables_dir, "lead_files")
    out = output_dir or run_folder(spark, "lead-ingest")
    rejected = export.write_table(lead_source.rejected_files(files), f"{out}/rejected_files")
    table = export.write_table(lead_source.canonical_leads(files, read_table(spark, tables_dir, "lead_rows")),
                               f"{out}/leads")
    return {"leads": table, "rejected": rejected}


def lead_file_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The canonical lead table (row_id, file_id, row_seq, year, name, phone,
    email, nationality), written and read back."""
    return ingest_lead_files(spark, tables_dir)["leads"].select(*lead_source.LEAD_COLUMNS)


def lead_dedup_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest line per raw (name, phone) pair, lines without a phone dropped."""
    return contacts.kept_lines(_leads(spark, tables_dir)).select(*lead_source.LEAD_COLUMNS)


# SQL statements of the lead jobs, over views named like the tables. They are
# built from shared common table expressions, one per stage of the chain.
_MAPPING_CTE = """
mp AS (
  SELECT file_id, file_name, year, headers,
         coalesce(list_position(list_transform(headers, lambda h: contains(lower(h), 'name')), true), 0) AS np,
         coalesce(list_position(list_transform(headers, lambda h: contains(lower(h), 'phone') OR contains(lower(h), 'mobile')), true), 0) AS pp,
         coalesce(list_position(list_transform(headers, lambda h: contains(lower(h), 'email')), true), 0) AS ep,
         coalesce(list_position(list_transform(headers, lambda h: contains(lower(h), 'nat')), true), 0) AS tp
  FROM lead_files)"""

_LEADS_CTES = _MAPPING_CTE + """,
leads AS (
  SELECT r.row_id, r.file_id, r.row_seq, m.year,
         r.cells[m.np] AS name, r.cells[m.pp] AS phone,
         CASE WHEN m.ep > 0 THEN r.cells[m.ep] END AS email,
         CASE WHEN m.tp > 0 THEN r.cells[m.tp] END AS nationality
  FROM lead_rows r JOIN mp m ON r.file_id = m.file_id
  WHERE m.np > 0 AND m.pp > 0),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY name, phone ORDER BY year, file_id, row_seq) AS rn FROM leads),
firsts AS (SELECT row_id, file_id, row_seq, year, name, phone, email, nationality FROM ranked WHERE rn = 1),
kept AS (SELECT * FROM firsts WHERE phone IS NOT NULL)"""

_PIECES_CTES = r"""
pieces AS (
  SELECT row_id, file_id, row_seq, year, name, nationality,
         CAST(generate_subscripts(arr, 1) AS INTEGER) AS pos, unnest(arr) AS piece
  FROM (SELECT *, regexp_split_to_array(phone, '[,;] ') AS arr FROM src)),
parsed AS (
  SELECT *, regexp_replace(piece, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g') AS t FROM pieces),
digits AS (
  SELECT *, coalesce(regexp_full_match(t, '\+[0-9][0-9 .()\-]*'), false) AS parsable,
         regexp_replace(t, '[^0-9]', '', 'g') AS d FROM parsed),
coded AS (
  SELECT g.*, c.calling_code AS code, c.lengths
  FROM digits g LEFT JOIN numbering_plan c ON starts_with(g.d, c.calling_code)),
validated AS (
  SELECT *, CASE WHEN NOT parsable THEN 'unparsable'
                 WHEN code IS NOT NULL AND list_contains(lengths, length(d) - length(code)) THEN 'possible'
                 ELSE 'impossible' END AS status
  FROM coded),
possible AS (
  SELECT *, code AS calling_code, substr(d, length(code) + 1) AS national, '+' || d AS formatted_phone
  FROM validated WHERE status = 'possible'),
located AS (
  SELECT p.*, coalesce((SELECT l.location FROM prefix_locations l WHERE starts_with(p.d, l.prefix)
                        ORDER BY length(l.prefix) DESC LIMIT 1), 'unknown') AS location
  FROM possible p)"""

_TAGS_SQL_LIST = ("['cntrl_monday', 'cntrl_tuesday', 'cntrl_wednesday', 'cntrl_thursday', 'cntrl_friday', "
                  "'cntrl_saturday', 'cntrl_sunday']")

_CAMPAIGN_CTES = _LEADS_CTES + ",\nsrc AS (SELECT * FROM kept)," + _PIECES_CTES + """,
exploded AS (
  SELECT k.row_id, lp.pos AS phone_pos, k.name, k.nationality, k.year, lp.formatted_phone,
         lp.location AS phone_country, k.file_id, k.row_seq
  FROM kept k LEFT JOIN (SELECT row_id, pos, formatted_phone, location FROM located) lp ON k.row_id = lp.row_id),
audience AS (
  SELECT * FROM exploded
  WHERE phone_country IN (SELECT term FROM audience_terms WHERE list_name = 'location')
     OR nationality IN (SELECT term FROM audience_terms WHERE list_name = 'nationality')),
numbered AS (
  SELECT *, row_number() OVER (ORDER BY year, file_id, row_seq, phone_pos) - 1 AS row_index
  FROM audience WHERE formatted_phone IS NOT NULL),
tagged AS (SELECT *, """ + _TAGS_SQL_LIST + """[(row_index % 7) + 1] AS tag FROM numbered)"""

_CONTACT_COLS = "row_id, phone_pos, name, nationality, year, formatted_phone, phone_country"
_KEPT_SRC = ",\nsrc AS (SELECT * FROM kept),"

LEAD_HEADER_MAPPING_SQL = "WITH" + _MAPPING_CTE + """
SELECT file_id, file_name, CASE WHEN np > 0 THEN headers[np] END AS name_header,
       CASE WHEN pp > 0 THEN headers[pp] END AS phone_header, CASE WHEN ep > 0 THEN headers[ep] END AS email_header,
       CASE WHEN tp > 0 THEN headers[tp] END AS nationality_header, np > 0 AND pp > 0 AS accepted
FROM mp"""

LEAD_FILE_INGEST_SQL = "WITH" + _LEADS_CTES + """
SELECT row_id, file_id, row_seq, year, name, phone, email, nationality FROM leads"""

LEAD_DEDUP_FIRST_SQL = "WITH" + _LEADS_CTES + """
SELECT row_id, file_id, row_seq, year, name, phone, email, nationality FROM kept"""

LEAD_NULL_PROFILE_SQL = "WITH" + _LEADS_CTES + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{stage}' AS stage, '{c}' AS column_name, '{t}' AS data_type, count(*) AS n_rows, "
    f"count({c}) AS n_non_null FROM {table}"
    for stage, table in [("ingested", "leads"), ("deduped", "kept")]
    for c, t in [("row_id", "bigint"), ("file_id", "bigint"), ("row_seq", "bigint"), ("year", "int"),
                 ("name", "string"), ("phone", "string"), ("email", "string"), ("nationality", "string")])

PHONE_SPLIT_SQL = "WITH" + _LEADS_CTES + _KEPT_SRC + _PIECES_CTES + """
SELECT row_id, pos, piece FROM pieces"""

PHONE_VALIDATE_SQL = "WITH" + _LEADS_CTES + _KEPT_SRC + _PIECES_CTES + """
SELECT row_id, pos, piece, status, CASE WHEN status = 'possible' THEN code END AS calling_code,
       CASE WHEN status = 'possible' THEN substr(d, length(code) + 1) END AS national
FROM validated"""

PHONE_FORMAT_E164_SQL = "WITH" + _LEADS_CTES + _KEPT_SRC + _PIECES_CTES + """
SELECT row_id, pos, formatted_phone FROM possible"""

PHONE_LOCATE_SQL = "WITH" + _LEADS_CTES + _KEPT_SRC + _PIECES_CTES + """
SELECT row_id, pos, location FROM located"""

CONTACT_EXPLODE_SQL = "WITH" + _CAMPAIGN_CTES + f"\nSELECT {_CONTACT_COLS} FROM exploded"

AUDIENCE_SELECT_SQL = "WITH" + _CAMPAIGN_CTES + f"\nSELECT {_CONTACT_COLS} FROM audience"

SEND_GROUP_ASSIGN_SQL = "WITH" + _CAMPAIGN_CTES + "\nSELECT row_id, phone_pos, row_index, tag FROM tagged"

CONTACT_CAMPAIGN_SQL = "WITH" + _CAMPAIGN_CTES + f"\nSELECT {_CONTACT_COLS}, tag FROM tagged"

SEND_LIST_EXPORT_SQL = "WITH" + _CAMPAIGN_CTES + """,
tags AS (SELECT unnest(""" + _TAGS_SQL_LIST + """) AS tag),
counts AS (SELECT tag, count(*) AS n_rows, count(DISTINCT formatted_phone) AS n_phones FROM tagged GROUP BY tag)
SELECT t.tag, coalesce(c.n_rows, 0) AS n_rows, coalesce(c.n_phones, 0) AS n_phones
FROM tags t LEFT JOIN counts c ON t.tag = c.tag"""

SEND_GROUP_BALANCE_SQL = "WITH" + _CAMPAIGN_CTES + """
SELECT tag, count(*) AS n, round_even(100.0 * count(*) / sum(count(*)) OVER (), 3) AS pct FROM tagged GROUP BY tag"""

CONTACT_DEDUP_FORMATTED_SQL = "WITH" + _CAMPAIGN_CTES + """,
firsts_fp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name, formatted_phone
                                              ORDER BY year, file_id, row_seq, phone_pos) AS rn2
                 FROM audience WHERE formatted_phone IS NOT NULL) WHERE rn2 = 1),
renumbered AS (
  SELECT *, row_number() OVER (ORDER BY year, file_id, row_seq, phone_pos) - 1 AS ri FROM firsts_fp)
SELECT row_id, phone_pos, name, nationality, year, formatted_phone, phone_country,
       """ + _TAGS_SQL_LIST + """[(ri % 7) + 1] AS tag
FROM renumbered"""

NATIONALITY_FREQUENCY_SQL = "WITH" + _LEADS_CTES + """
SELECT nationality, count(*) AS n,
       CASE WHEN nationality IS NOT NULL
            THEN round_even(100.0 * count(*) / (SELECT count(nationality) FROM kept), 3) END AS pct
FROM kept GROUP BY nationality"""

PHONE_LOCATION_FREQUENCY_SQL = "WITH" + _CAMPAIGN_CTES + """
SELECT phone_country, count(*) AS n_numbers, count(DISTINCT row_id) AS n_contacts,
       count(DISTINCT formatted_phone) AS n_distinct_phones
FROM exploded WHERE formatted_phone IS NOT NULL GROUP BY phone_country"""

LEAD_QUALITY_BY_FILE_SQL = "WITH" + _LEADS_CTES + ",\nsrc AS (SELECT * FROM leads WHERE phone IS NOT NULL)," + _PIECES_CTES + """,
per_file AS (SELECT file_id, count(*) AS n_lines, count(*) FILTER (WHERE phone IS NULL) AS n_null_phone,
                    count(*) FILTER (WHERE rn > 1) AS n_repeats FROM ranked GROUP BY file_id),
piece_counts AS (SELECT file_id, count(*) AS n_pieces, count(*) FILTER (WHERE status = 'possible') AS n_possible,
                        count(*) FILTER (WHERE status = 'impossible') AS n_impossible,
                        count(*) FILTER (WHERE status = 'unparsable') AS n_unparsable
                 FROM validated GROUP BY file_id)
SELECT m.file_id, m.file_name, m.year, coalesce(f.n_lines, 0) AS n_lines, coalesce(f.n_null_phone, 0) AS n_null_phone,
       coalesce(f.n_repeats, 0) AS n_repeats, coalesce(p.n_pieces, 0) AS n_pieces,
       coalesce(p.n_possible, 0) AS n_possible, coalesce(p.n_impossible, 0) AS n_impossible,
       coalesce(p.n_unparsable, 0) AS n_unparsable
FROM mp m LEFT JOIN per_file f ON m.file_id = f.file_id LEFT JOIN piece_counts p ON m.file_id = p.file_id
WHERE m.np > 0 AND m.pp > 0"""

LEAD_YIELD_BY_YEAR_SQL = "WITH" + _CAMPAIGN_CTES + """,
l AS (SELECT year, count(*) AS n_lines FROM leads GROUP BY year),
d AS (SELECT year, count(*) AS n_deduped, count(phone) AS n_with_phone FROM firsts GROUP BY year),
nb AS (SELECT year, count(*) AS n_numbers FROM possible GROUP BY year),
a AS (SELECT year, count(*) AS n_audience FROM tagged GROUP BY year)
SELECT l.year, l.n_lines, coalesce(d.n_deduped, 0) AS n_deduped, coalesce(d.n_with_phone, 0) AS n_with_phone,
       coalesce(nb.n_numbers, 0) AS n_numbers, coalesce(a.n_audience, 0) AS n_audience
FROM l LEFT JOIN d ON l.year = d.year LEFT JOIN nb ON l.year = nb.year LEFT JOIN a ON l.year = a.year"""


def lead_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and non-NULL count of every lead column after ingest and after dedup."""
    leads = _leads(spark, tables_dir).select(*lead_source.LEAD_COLUMNS)
    ingested = profile.null_profile(leads).withColumn("stage", F.lit("ingested"))
    deduped = profile.null_profile(contacts.kept_lines(leads)).withColumn("stage", F.lit("deduped"))
    return ingested.unionByName(deduped).select("stage", "column_name", "data_type", "n_rows", "n_non_null")


# --- phone cleaning --------------------------------------------------------------------

def phone_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The separate numbers of each kept line's phone cell."""
    kept = contacts.kept_lines(_leads(spark, tables_dir))
    return (kept.select("row_id", F.posexplode(F.split("phone", "[,;] ", -1)).alias("_pos", "piece"))
                .select("row_id", (F.col("_pos") + 1).cast("int").alias("pos"), "piece"))


def phone_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece classified as possible, impossible or unparsable."""
    kept = contacts.kept_lines(_leads(spark, tables_dir))
    return contacts.pieces(kept, _plan(spark, tables_dir)).select(
        "row_id", "pos", "piece", "status", "calling_code", "national")


def phone_format_e164(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every possible number as '+', calling code, national digits."""
    kept = contacts.kept_lines(_leads(spark, tables_dir))
    p = contacts.pieces(kept, _plan(spark, tables_dir)).where(F.col("status") == "possible")
    return p.select("row_id", "pos", F.concat(F.lit("+"), "calling_code", "national").alias("formatted_phone"))


def phone_locate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most specific place of every possible number (longest prefix), else 'unknown'."""
    kept = contacts.kept_lines(_leads(spark, tables_dir))
    return contacts.possible_numbers(kept, _plan(spark, tables_dir), _locations(spark, tables_dir)).select(
        "row_id", "pos", "location")


def _contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = contacts.kept_lines(_leads(spark, tables_dir))
    return contacts.explode_contacts(kept, _plan(spark, tables_dir), _locations(spark, tables_dir))


def contact_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per possible number of each kept line, or one empty row for a line without."""
    return _contacts(spark, tables_dir).select(*contacts.CONTACT_COLUMNS)


def audience_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts whose phone place or nationality is on the allow-lists."""
    return contacts.select_audience(_contacts(spark, tables_dir), _terms(spark, tables_dir)).select(
        *contacts.CONTACT_COLUMNS)


def _audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contacts.select_audience(_contacts(spark, tables_dir), _terms(spark, tables_dir))


def send_group_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audience rows numbered in file order and dealt into the seven weekday groups."""
    return contacts.assign_send_groups(_audience(spark, tables_dir)).select("row_id", "phone_pos", "row_index", "tag")


def campaign_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The campaign: tagged audience rows with one formatted number each."""
    return contacts.assign_send_groups(_audience(spark, tables_dir)).select(*contacts.CONTACT_COLUMNS, "tag")


def contact_campaign(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Raw lead files to seven balanced send lists: ingest (rejected files listed),
    dedup, clean, select, tag, then one output folder per tag. Returns the
    campaign rows as written."""
    out = output_dir or run_folder(spark, "contact-campaign")
    files = read_table(spark, tables_dir, "lead_files")
    export.write_table(lead_source.rejected_files(files), f"{out}/rejected_files")
    rows = campaign_rows(spark, tables_dir)
    export.write_partitioned(rows, f"{out}/send_lists", "tag")
    written = export.read_partitioned(spark, f"{out}/send_lists", rows.schema)
    return written.select(*contacts.CONTACT_COLUMNS, "tag")


def send_list_export(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write one folder per send group in one pass, then report from the written
    output the rows and distinct numbers per tag (all seven tags, zeros included)."""
    out = output_dir or run_folder(spark, "send-lists")
    rows = campaign_rows(spark, tables_dir).select("name", "nationality", "year", "formatted_phone",
                                                  "phone_country", "tag")
    export.write_partitioned(rows, out, "tag")
    written = export.read_partitioned(spark, out, rows.schema)
    counts = written.groupBy("tag").agg(F.count(F.lit(1)).alias("n_rows"),
                                        F.count_distinct("formatted_phone").alias("n_phones"))
    tags = spark.createDataFrame([(t,) for t in contacts.SEND_TAGS], "tag string")
    return (tags.join(counts, on="tag", how="left")
                .select("tag", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                        F.coalesce("n_phones", F.lit(0)).cast("long").alias("n_phones")))


def send_group_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per send group and their share of all campaign rows."""
    return contacts.group_balance(campaign_rows(spark, tables_dir))


def contact_dedup_formatted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The campaign with one row per (name, formatted number), re-tagged."""
    kept = contacts.dedup_formatted(_audience(spark, tables_dir))
    return contacts.assign_send_groups(kept).select(*contacts.CONTACT_COLUMNS, "tag")


# --- allow-list inputs and audits -------------------------------------------------------------

def nationality_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw nationality spelling among kept lines with its count and percent."""
    kept = contacts.kept_lines(_leads(spark, tables_dir))
    counts = kept.groupBy("nationality").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum(F.when(F.col("nationality").isNotNull(), F.col("n"))).alias("_nn"))
    return (counts.withColumn("_one", F.lit(1))
            .join(F.broadcast(total.withColumn("_one", F.lit(1))), on="_one")
            .select("nationality", "n",
                    F.when(F.col("nationality").isNotNull(),
                           F.bround(F.lit(100.0) * F.col("n") / F.col("_nn"), 3)).alias("pct")))


def phone_location_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers, contacts and distinct numbers per phone place."""
    rows = _contacts(spark, tables_dir).where(F.col("formatted_phone").isNotNull())
    return rows.groupBy("phone_country").agg(F.count(F.lit(1)).alias("n_numbers"),
                                             F.count_distinct("row_id").alias("n_contacts"),
                                             F.count_distinct("formatted_phone").alias("n_distinct_phones"))


def lead_phone_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers given under at least two names, such as agency or family numbers: one
    row per number and name with the lines, files and years that hold them.

    All lines count, repeats included. Names are compared without surrounding white
    space and letter case; missing ones and the placeholder 'guest' are left out."""
    lines = contacts.classified(_leads(spark, tables_dir), _plan(spark, tables_dir)).select(
        "file_id", "year", contacts.person_name().alias("name"), contacts.number_list().alias("numbers"))
    given = lines.where(F.col("name").isNotNull()).select("file_id", "year", "name", F.explode("numbers").alias("formatted_phone"))
    # Counted per file first, so a number that very many lines share is combined before each shuffle.
    per_file = given.groupBy("formatted_phone", "name", "file_id", "year").agg(F.count("*").alias("n"))
    uses = materialize(per_file.groupBy("formatted_phone", "name").agg(
        F.sum("n").alias("n_lines"), F.count("*").alias("n_files"), F.array_sort(F.collect_set("year")).alias("years")), "phone-uses")
    names = uses.groupBy("formatted_phone").agg(F.count("*").alias("n_names")).where(F.col("n_names") > 1)
    return uses.join(names, "formatted_phone").select("formatted_phone", "name", "n_names", "n_lines", "n_files", "years")


LEAD_PHONE_REUSE_SQL = "WITH" + _LEADS_CTES + ", src AS (SELECT * FROM leads)," + _PIECES_CTES + r"""
, folded AS (
  SELECT row_id, lower(regexp_replace(name, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g')) AS name, file_id, year FROM leads),
uses AS (
  SELECT formatted_phone, f.name, count(DISTINCT f.row_id) AS n_lines, count(DISTINCT f.file_id) AS n_files, list_sort(list(DISTINCT f.year)) AS years
  FROM folded f JOIN possible p ON f.row_id = p.row_id WHERE f.name NOT IN ('', 'guest') GROUP BY formatted_phone, f.name),
named AS (SELECT *, count(*) OVER (PARTITION BY formatted_phone) AS n_names FROM uses)
SELECT formatted_phone, name, n_names, n_lines, n_files, years FROM named WHERE n_names > 1"""


def contact_person_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person behind every lead line, recognised across years although the
    number, its spelling or the email changes: row_id, person_id, n_lines."""
    return contacts.match_persons(_leads(spark, tables_dir), _plan(spark, tables_dir))


def contact_distinct_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct numbers per year (HyperLogLog sketch, near exact up to a thousand, 0.8% standard error)."""
    rows = _contacts(spark, tables_dir).where(F.col("formatted_phone").isNotNull())
    return rows.groupBy("year").agg(F.hll_sketch_estimate(F.hll_sketch_agg("formatted_phone", 14)).alias("approx_phones"))


def lead_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted file: lines, missing phones, repeated contacts and phone pieces by status."""
    files = read_table(spark, tables_dir, "lead_files")
    leads = lead_source.canonical_leads(files, read_table(spark, tables_dir, "lead_rows"))
    firsts = contacts.first_lines(leads).groupBy("file_id").agg(F.count(F.lit(1)).alias("_n_first"))
    # Line counts and piece counts in one aggregate: each line's pieces are
    # counted inside its own array, so the lines are not exploded and re-read.
    lines = contacts.classified(leads, _plan(spark, tables_dir))
    has_phone = F.col("phone").isNotNull()

    def n_pieces(status: str | None = None):
        arr = F.col("pieces") if status is None else F.filter("pieces", lambda x: x["status"] == F.lit(status))
        return F.sum(F.when(has_phone, F.size(arr)).otherwise(F.lit(0)))

    per_file = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(~has_phone).alias("n_null_phone"),
        n_pieces().alias("n_pieces"), n_pieces("possible").alias("n_possible"),
        n_pieces("impossible").alias("n_impossible"), n_pieces("unparsable").alias("n_unparsable"))
    accepted = lead_source.header_mapping(files).where(F.col("accepted")).select("file_id", "file_name", "year")
    out = accepted.join(per_file, "file_id", "left").join(firsts, "file_id", "left")

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    return out.select("file_id", "file_name", "year", z("n_lines"), z("n_null_phone"),
                      (F.coalesce("n_lines", F.lit(0)) - F.coalesce("_n_first", F.lit(0))).cast("long").alias("n_repeats"),
                      z("n_pieces"), z("n_possible"), z("n_impossible"), z("n_unparsable"))


def lead_yield_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, how many leads survive each stage of the campaign."""
    leads = _leads(spark, tables_dir)
    lines = leads.groupBy("year").agg(F.count(F.lit(1)).alias("n_lines"))
    # Deduplicated lines, lines with a phone and possible numbers in one
    # aggregate: numbers are counted inside each line's piece array.
    firsts = contacts.classified(contacts.first_lines(leads), _plan(spark, tables_dir))
    has_phone = F.col("phone").isNotNull()
    possible = F.size(F.filter("pieces", lambda x: x["status"] == F.lit("possible")))
    deduped = firsts.groupBy("year").agg(F.count(F.lit(1)).alias("n_deduped"),
                                         F.count_if(has_phone).alias("n_with_phone"),
                                         F.sum(F.when(has_phone, possible).otherwise(F.lit(0))).alias("n_numbers"))
    audience = campaign_rows(spark, tables_dir).groupBy("year").agg(F.count(F.lit(1)).alias("n_audience"))
    out = lines.join(deduped, "year", "left").join(audience, "year", "left")
    return out.select("year", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                for c in ("n_lines", "n_deduped", "n_with_phone", "n_numbers", "n_audience")])


# --- master contact table ---------------------------------------------------------------------

# Merges into the master table in one run, at most.
MERGES = 64


def contact_master_upsert(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge the lead files into a master contact table keyed by raw (name, phone).

    Files with one received_at are one delivery. Deliveries are merged in turn, in
    arrival order, into the master's log; of more than ``MERGES``, neighbours share a
    merge, so that thousands of small deliveries don't cost a job each. Merging a
    delivery again, wherever in the order, leaves the master as it is. Returns the
    master table as written."""
    out = output_dir or run_folder(spark, "contact-master")
    files = read_table(spark, tables_dir, "lead_files")
    # One row per delivered file: the arrival-order window runs over file metadata only.
    batches = files.withColumn("batch", F.dense_rank().over(Window.orderBy("received_at")) - 1)
    leads = lead_source.canonical_leads(files, read_table(spark, tables_dir, "lead_rows"))
    n_batches = (batches.agg(F.max("batch")).first()[0] or 0) + 1
    together = -(-n_batches // MERGES)
    state = contacts.master_state(leads, batches).withColumn("turn", F.floor(F.col("batch") / together).cast("int"))
    # The lines are sorted by merge once, so each merge reads no other delivery's lines.
    export.write_partitioned(state, f"{out}/deliveries", "turn")
    deliveries = export.read_partitioned(spark, f"{out}/deliveries", state.schema)
    for turn in range(-(-n_batches // together)):
        contacts.merge_batches(deliveries.where(F.col("turn") == turn), f"{out}/merge_log")
    log = contacts.merge_log(spark, f"{out}/merge_log", deliveries.drop("turn").schema)
    return export.write_table(contacts.master_table(log), f"{out}/master")


CONTACT_MASTER_UPSERT_SQL = "WITH" + _LEADS_CTES + """,
agg AS (
  SELECT l.name, l.phone, min(f.received_at) AS first_received_at, max(f.received_at) AS last_received_at,
         count(DISTINCT l.file_id) AS n_files
  FROM leads l JOIN lead_files f ON l.file_id = f.file_id WHERE l.phone IS NOT NULL GROUP BY l.name, l.phone)
SELECT k.name, k.phone, k.row_id, k.year, a.first_received_at, a.last_received_at, a.n_files
FROM kept k JOIN agg a ON k.name IS NOT DISTINCT FROM a.name AND k.phone = a.phone"""

# Stages of the lead jobs, for SQL of other jobs over the raw tables: canonical, first and
# kept lines, and the phone pieces of the lines in ``src``.
LEAD_LINES_CTES, PIECES_CTES = _LEADS_CTES, _PIECES_CTES
