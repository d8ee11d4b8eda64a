"""Jobs that look across lead files and years: files that repeat one another, people
who come back, numbers lost to their spelling, nationality spellings missing from
the allow-list, and campaign waves that reach every number once.

Each job is a function of ``(spark, tables_dir)`` over the tables of the lead jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstudy.functions import phones
from sparkstudy.operators import contacts
from sparkstudy.operators.ordering import dense_row_index, round_robin_tags
from sparkstudy.plans.leads import LEAD_LINES_CTES, PIECES_CTES
from sparkstudy.session import materialize, run_folder
from sparkstudy.sources.leads import canonical_leads
from sparkstudy.sources.tables import read_table


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


# --- files that repeat one another ----------------------------------------------------------

def lead_file_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of lead files of which the smaller shares at least half its different lines with the other.

    A file's lines are compared by name, phone, email and nationality. Two files are compared only
    if they meet on one of the smaller file's rarest lines: the rarest half and one more, of which
    any such pair shares at least one. So a line that nearly all files have brings no pairs about."""
    files, rows = _tables(spark, tables_dir, "lead_files", "lead_rows")
    # Missing cells are left out of the text, so they equal one another and nothing else.
    line = F.unhex(F.md5(F.to_json(F.struct("name", "phone", "email", "nationality"))))
    contents = materialize(canonical_leads(files, rows).select("file_id", line.alias("line")).distinct(), "contents")
    sizes = contents.groupBy("file_id").agg(F.count("*").alias("size"))
    several = contents.groupBy("line").agg(F.count("*").alias("n_files")).where("n_files > 1")
    shared = materialize(contents.join(several, "line").join(sizes, "file_id"), "shared-lines")
    # One row per file and number of files that have a line.
    levels = shared.groupBy("file_id", "size", "n_files").agg(F.count("*").alias("n"))
    up_to = F.expr("sum(n) over (partition by file_id order by n_files desc)")
    # The commonest ceil(size / 2) - 1 lines need not be looked at; a level that reaches beyond them is.
    levels = levels.withColumn("_up_to", up_to).where(F.col("_up_to") > F.ceil(F.col("size") / 2) - 1)
    rare = shared.join(levels.select("file_id", "n_files"), ["file_id", "n_files"], "left_semi")
    one = rare.select("line", F.struct("size", "file_id").alias("small"))
    other = shared.select("line", F.struct("size", "file_id").alias("large"))
    pairs = materialize(one.join(other, "line").where("small < large").select("small", "large").distinct(), "file-pairs")
    lines = shared.select("line", "file_id")
    both = (pairs.join(lines, F.col("small.file_id") == lines.file_id).drop("file_id")
            .join(lines.withColumnRenamed("line", "_line"), (F.col("large.file_id") == F.col("file_id")) & (F.col("line") == F.col("_line"))))
    counted = both.groupBy("small", "large").agg(F.count("*").alias("n_shared")).where(F.col("n_shared") * 2 >= F.col("small.size"))
    arrivals = files.select("file_id", "received_at")
    for side in ("small", "large"):
        counted = counted.join(arrivals.select(F.col("file_id").alias("_id"), F.col("received_at").alias(f"_{side}_at")), F.col(f"{side}.file_id") == F.col("_id")).drop("_id")
    end = lambda side: F.struct(F.col(f"_{side}_at").alias("at"), F.col(f"{side}.file_id").alias("file_id"), F.col(f"{side}.size").alias("size"))
    ordered = counted.select(F.least(end("small"), end("large")).alias("a"), F.greatest(end("small"), end("large")).alias("b"), "n_shared", "small.size")
    return ordered.select(F.col("a.file_id").alias("earlier_file_id"), F.col("b.file_id").alias("later_file_id"), F.col("a.size").alias("n_earlier"),
                          F.col("b.size").alias("n_later"), "n_shared", (F.col("n_shared") / F.col("size")).alias("share"))


LEAD_FILE_OVERLAP_SQL = "WITH" + LEAD_LINES_CTES + """,
contents AS (SELECT DISTINCT file_id, name, phone, email, nationality FROM leads),
sizes AS (SELECT c.file_id, f.received_at, count(*) AS n FROM contents c JOIN lead_files f ON c.file_id = f.file_id GROUP BY ALL),
pairs AS (
  SELECT a.file_id AS a, b.file_id AS b, count(*) AS n_shared
  FROM contents a JOIN contents b ON a.file_id <> b.file_id AND a.name IS NOT DISTINCT FROM b.name AND a.phone IS NOT DISTINCT FROM b.phone
    AND a.email IS NOT DISTINCT FROM b.email AND a.nationality IS NOT DISTINCT FROM b.nationality GROUP BY ALL)
SELECT a AS earlier_file_id, b AS later_file_id, x.n AS n_earlier, y.n AS n_later, n_shared, n_shared / least(x.n, y.n) AS share
FROM pairs JOIN sizes x ON a = x.file_id JOIN sizes y ON b = y.file_id
WHERE (x.received_at, a) < (y.received_at, b) AND n_shared * 2 >= least(x.n, y.n)"""


# --- people who come back ---------------------------------------------------------------------

def contact_return_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the people first seen in a year, how many appear again in each later year.

    People are matched across files; lines without a name, and those with neither a
    possible number nor an email, cannot be matched and are left out."""
    files, rows, plan = _tables(spark, tables_dir, "lead_files", "lead_rows", "numbering_plan")
    leads = canonical_leads(files, rows)
    marks = materialize(contacts.person_marks(leads, plan, "year"), "person-marks")
    known = marks.where(F.col("name").isNotNull() & (F.size("reach") > 0))
    seen = contacts.match_persons(leads, plan, known).groupBy("person_id").agg(F.collect_set("year").alias("years"))
    each = seen.select(F.array_min("years").alias("first_year"), F.explode("years").alias("year"))
    # One row per pair of years from here on.
    cohorts = materialize(each.groupBy("first_year", "year").agg(F.count("*").alias("n")), "cohorts")
    people = cohorts.where("first_year = year").select("first_year", F.col("n").alias("n_people"))
    grid = people.join(cohorts.select("year").distinct(), F.col("year") > F.col("first_year"))
    returned = F.coalesce("n", F.lit(0)).cast("long")
    return grid.join(cohorts, ["first_year", "year"], "left").select(
        "first_year", "year", "n_people", returned.alias("n_returned"), (100.0 * returned / F.col("n_people")).alias("pct_returned"))


# --- numbers lost to their spelling --------------------------------------------------------------

def respelled(cell: str) -> Column:
    """A phone cell with its numbers in international form: cut at every comma, semicolon and slash,
    without a trailing '.0', '00' read as '+' and a local 8 as Russia's 7. Other text is left out."""
    parts = F.transform(F.split(cell, "[,;/]"), lambda p: F.regexp_replace(F.regexp_replace(p, phones.EDGE_SPACE_PATTERN, ""), r"\.0$", ""))
    parts = F.filter(parts, lambda p: p.rlike(r"^\+?[0-9 .()\-]*$"))

    def international(part: Column) -> Column:
        digits = F.regexp_replace(part, "[^0-9]", "")
        local = F.when(digits.startswith("00"), F.substr(digits, F.lit(3))).when(
            (F.length(digits) == 11) & digits.startswith("8"), F.concat(F.lit("7"), F.substr(digits, F.lit(2)))).otherwise(digits)
        return F.concat(F.lit("+"), F.when(part.startswith("+"), digits).otherwise(local))

    return F.array_join(F.transform(parts, international), ", ")


def lead_phone_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers that the campaign loses because of how they are written, one row per line and number,
    with their place, whether the contact is in the audience and whether no line gives the number readably."""
    files, rows, plan, places, terms = _tables(spark, tables_dir, "lead_files", "lead_rows", "numbering_plan", "prefix_locations", "audience_terms")
    kept = contacts.classified(contacts.kept_lines(canonical_leads(files, rows)), plan).withColumn("given", contacts.number_list())
    lines = materialize(contacts.classified(kept.drop("pieces").withColumn("phone", respelled("phone")), plan).select(
        "row_id", "name", "nationality", "given", contacts.number_list().alias("read")), "phone-cells")
    found = lines.select("row_id", "name", "nationality", F.explode(F.array_except("read", "given")).alias("formatted_phone"))
    given = lines.select(F.explode("given").alias("formatted_phone")).distinct().withColumn("_given", F.lit(True))
    found = found.join(given, "formatted_phone", "left").withColumn("_digits", F.substr("formatted_phone", F.lit(2)))
    placed = contacts.with_audience(phones.with_location(found, "_digits", places, "phone_country"), terms)
    return placed.select("row_id", "formatted_phone", "name", "nationality", "phone_country", "in_audience", F.col("_given").isNull().alias("is_new"))


LEAD_PHONE_RECOVERY_SQL = "WITH" + LEAD_LINES_CTES + ",\nsrc AS (SELECT * FROM kept)," + PIECES_CTES + r""",
cut AS (SELECT row_id, name, nationality, regexp_replace(regexp_replace(unnest(regexp_split_to_array(phone, '[,;/]')),
                 '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g'), '\.0$', '') AS part FROM kept),
bare AS (SELECT *, regexp_replace(part, '[^0-9]', '', 'g') AS n FROM cut WHERE regexp_full_match(part, '\+?[0-9 .()\-]*')),
read AS (SELECT DISTINCT row_id, name, nationality, CASE WHEN part LIKE '+%' THEN n WHEN n LIKE '00%' THEN substr(n, 3)
                 WHEN length(n) = 11 AND n LIKE '8%' THEN '7' || substr(n, 2) ELSE n END AS d FROM bare),
valid AS (SELECT r.* FROM read r JOIN numbering_plan c ON starts_with(r.d, c.calling_code) AND list_contains(c.lengths, length(r.d) - length(c.calling_code))),
lost AS (SELECT row_id, '+' || d AS formatted_phone, name, nationality, coalesce((SELECT l.location FROM prefix_locations l WHERE starts_with(v.d, l.prefix)
                 ORDER BY length(l.prefix) DESC LIMIT 1), 'unknown') AS phone_country
         FROM valid v WHERE (row_id, '+' || d) NOT IN (SELECT (row_id, formatted_phone) FROM possible))
SELECT *, phone_country IN (SELECT term FROM audience_terms WHERE list_name = 'location')
          OR coalesce(nationality IN (SELECT term FROM audience_terms WHERE list_name = 'nationality'), false) AS in_audience,
       formatted_phone NOT IN (SELECT formatted_phone FROM possible) AS is_new FROM lost"""


# --- spellings missing from the allow-list ------------------------------------------------------------

def plain(text: Column) -> Column:
    """A text in lower case, without surrounding white space and with one space for each run inside."""
    return F.lower(F.regexp_replace(F.regexp_replace(text, phones.EDGE_SPACE_PATTERN, ""), r"(?U)\s+", " "))


def audience_term_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nationality spellings that the allow-list lacks: how many lines have them, with a possible number
    and with one in a listed place, and the listed spelling nearest to them by edit distance."""
    files, rows, plan, places, terms = _tables(spark, tables_dir, "lead_files", "lead_rows", "numbering_plan", "prefix_locations", "audience_terms")
    of = lambda name: terms.where(F.col("list_name") == name).select("term").distinct()
    kept = contacts.kept_lines(canonical_leads(files, rows)).where(F.col("nationality").isNotNull())
    unlisted = kept.join(of("nationality"), F.col("nationality") == F.col("term"), "left_anti")
    numbers = contacts.explode_contacts(unlisted, plan, places).join(of("location"), F.col("phone_country") == F.col("term"), "left")
    lines = numbers.groupBy("row_id", "nationality").agg(F.count("formatted_phone").alias("numbers"), F.count("term").alias("listed"))
    spellings = lines.groupBy("nationality").agg(F.count("*").alias("n_lines"), F.count_if(F.col("numbers") > 0).alias("n_with_number"),
                                                 F.count_if(F.col("listed") > 0).alias("n_listed_place"))
    # The hand-made list goes to every spelling in one row.
    listed = of("nationality").agg(F.collect_list("term").alias("terms"))
    nearest = F.array_min(F.transform("terms", lambda t: F.struct(F.levenshtein(plain(F.col("nationality")), plain(t)).alias("distance"), t.alias("term"))))
    review = spellings.withColumn("_one", F.lit(1)).join(F.broadcast(listed.withColumn("_one", F.lit(1))), "_one").withColumn("nearest", nearest)
    return review.select("nationality", "n_lines", "n_with_number", "n_listed_place", F.col("nearest.term").alias("nearest_term"), "nearest.distance")


# --- waves -----------------------------------------------------------------------------------------

WAVE_ORDER = ["year", "file_id", "row_seq", "row_id", "phone_pos"]


def wave_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first audience line of every number in each wave, the calendar year in which its file arrived."""
    files, rows, plan, places, terms = _tables(spark, tables_dir, "lead_files", "lead_rows", "numbering_plan", "prefix_locations", "audience_terms")
    numbers = contacts.explode_contacts(canonical_leads(files, rows), plan, places).where(F.col("formatted_phone").isNotNull())
    audience = contacts.select_audience(numbers, terms).join(files.select("file_id", F.year("received_at").alias("wave")), "file_id")
    line = F.struct(*WAVE_ORDER, "name", "nationality", "phone_country")
    return audience.groupBy("formatted_phone", "wave").agg(F.min_by(line, F.struct(*WAVE_ORDER)).alias("line")).select("formatted_phone", "wave", "line.*")


def send_wave(candidates: DataFrame, lists_dir: str, wave: int) -> None:
    """Adds one wave to the send lists, without the numbers that any list already has.

    The lists themselves are the record of what was sent. Sending a wave again adds only numbers
    that came in since, dealt on from where its groups stood."""
    spark = candidates.sparkSession
    columns = [*candidates.columns, "tag"]
    schema = candidates.withColumn("tag", F.lit("")).schema
    spark.createDataFrame([], schema).write.mode("append").partitionBy("wave", "tag").parquet(lists_dir)
    sent = spark.read.schema(schema).parquet(lists_dir)
    new = materialize(candidates.where(F.col("wave") == wave).join(sent, "formatted_phone", "left_anti"), "wave")
    numbered = dense_row_index(new, WAVE_ORDER, split_col="row_seq").withColumn("row_index", F.col("row_index") + sent.where(F.col("wave") == wave).count())
    tagged = round_robin_tags(numbered, "row_index", contacts.SEND_TAGS).select(*columns)
    tagged.write.mode("append").partitionBy("wave", "tag").parquet(lists_dir)


def campaign_waves(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The campaign in yearly waves, in order of arrival: each number is in the first wave that has it and in no
    other, however it is written. Writes one send list per wave and tag and returns all of them."""
    out = output_dir or run_folder(spark, "campaign-waves")
    candidates = materialize(wave_candidates(spark, tables_dir), "wave-candidates")
    for row in candidates.select("wave").distinct().orderBy("wave").collect():
        send_wave(candidates, out, row.wave)
    schema = candidates.withColumn("tag", F.lit("")).schema
    lists = spark.read.schema(schema).parquet(out) if not candidates.isEmpty() else spark.createDataFrame([], schema)
    return lists.select("formatted_phone", "wave", "row_id", "phone_pos", "name", "nationality", "year", "phone_country", "tag")


CAMPAIGN_WAVES_SQL = "WITH" + LEAD_LINES_CTES + ",\nsrc AS (SELECT * FROM leads WHERE phone IS NOT NULL)," + PIECES_CTES + """,
candidates AS (SELECT l.*, year(f.received_at) AS wave FROM located l JOIN lead_files f ON l.file_id = f.file_id
               WHERE location IN (SELECT term FROM audience_terms WHERE list_name = 'location')
                  OR nationality IN (SELECT term FROM audience_terms WHERE list_name = 'nationality')),
chosen AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY formatted_phone ORDER BY wave, year, file_id, row_seq, row_id, pos) AS nr FROM candidates) WHERE nr = 1),
dealt AS (SELECT *, row_number() OVER (PARTITION BY wave ORDER BY year, file_id, row_seq, row_id, pos) - 1 AS i FROM chosen)
SELECT formatted_phone, CAST(wave AS INTEGER) AS wave, row_id, pos AS phone_pos, name, nationality, year, location AS phone_country,
       ['cntrl_monday', 'cntrl_tuesday', 'cntrl_wednesday', 'cntrl_thursday', 'cntrl_friday', 'cntrl_saturday', 'cntrl_sunday'][(i % 7) + 1] AS tag FROM dealt"""
