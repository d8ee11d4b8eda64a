"""Removes lines that repeat an earlier line of the corpus, up to one edited character.

Lines one edit apart agree outside a short stretch, and inside it they agree
once a character is taken out: at the same position of both for a replaced
character, of the longer one for an inserted character. So each line emits hashed
keys for its deletion variants, and lines that meet on a key are one edit apart.
No pairs are formed and none need to be tried. Only lines that share a half, and
then a stretch's surroundings, with another line get that far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkstudy.session import materialize

#: Size of the table of bits that stands for a set of hashes.
BITS = 2**27
#: Hashes of the beginning and the end of a line, which two lines one edit apart cannot both differ in. Lines of
#: 2q and 2q + 1 characters are cut at q; a line of 2q characters is also cut at q - 1, to meet those of 2q - 1.
HALVES = """flatten(transform(if(length(line) % 2 = 0, array(length(line) div 2, length(line) div 2 - 1), array(length(line) div 2)), q -> array(
    xxhash64('start', q, left(line, cast(q as int))), xxhash64('end', q, right(line, cast(q as int))))))"""
#: Pieces of 64 characters from the first character on, and from the second on, as a longer line has them after an insertion.
PIECES = {"pieces": "regexp_extract_all(line, '(?s).{1,64}', 0)", "shifted": "regexp_extract_all(substr(line, 2), '(?s).{1,64}', 0)"}
#: For every piece, the combined hash of all pieces before it; the last value covers all.
BEFORE = """aggregate(transform({0}, (piece, i) -> xxhash64(i, piece)), array(0L), (sums, h) -> concat(sums, array(element_at(sums, -1) ^ h)))"""
#: What surrounds each stretch of 64 characters, and the stretch: as one of two equally long lines or the shorter one, then as the longer one.
STRETCHES = """concat(
    transform(pieces, (piece, i) -> named_struct('around', xxhash64(length(line), i, before[i] ^ before[i + 1] ^ element_at(before, -1)), 'inner', piece)),
    transform(shifted, (piece, i) -> named_struct('around', xxhash64(length(line) - 1, i, before[i] ^ before_shifted[i + 1] ^ element_at(before_shifted, -1)),
                                                  'inner', concat(pieces[i], coalesce(left(get(pieces, i + 1), 1), '')))))"""
#: Part that a line plays where it meets others: whole, as one of two equally long lines, or as the longer one.
WHOLE, REPLACED, LONGER = 0, 1, 2
#: A stretch whole, and without each of its characters.
VARIANTS = f"""concat(array(named_struct('key', xxhash64(around, 0, inner), 'role', {WHOLE})),
    flatten(transform(sequence(1, length(inner)), i -> array(
        named_struct('key', xxhash64(around, i, concat(left(inner, i - 1), substr(inner, i + 1))), 'role', {REPLACED}),
        named_struct('key', xxhash64(around, 0, concat(left(inner, i - 1), substr(inner, i + 1))), 'role', {LONGER})))))"""

#: Characters before the first piece in which two lines differ, and whether the lines are equal but for one edit in that piece.
APART = """64 * (array_position(zip_with(regexp_extract_all(line, '(?s).{1,64}', 0), regexp_extract_all(earlier, '(?s).{1,64}', 0),
    (one, two) -> one <=> two), false) - 1)"""
REST = "cast(greatest(least(length(line), length(earlier)) - apart - 64, 0) as int)"
ONE_EDIT = f"""right(line, {REST}) = right(earlier, {REST}) and levenshtein(
    substr(line, cast(apart as int) + 1, cast(length(line) - apart - {REST} as int)),
    substr(earlier, cast(apart as int) + 1, cast(length(earlier) - apart - {REST} as int)), 1) >= 0"""


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line that is not blank. Rows with the same doc_id and text are one document."""
    document = F.struct("doc_id", F.xxhash64("text").alias("content"))
    lines = docs.select(document.alias("doc"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    return lines.filter(F.trim("line") != "").withColumn("id", F.unhex(F.md5("line")))


def only_in(rows: DataFrame, column: str, members: DataFrame) -> DataFrame:
    """The rows whose ``column``, a 64-bit hash, is in the one column of ``members``.

    A table of bits, at most 16 MB whatever the number of members, first drops nearly
    all other rows where they are, so that few rows have to move for the exact join."""
    slot = lambda c: (F.col(c).bitwiseAND(F.lit(BITS - 1)))
    bits = members.select(slot(column).alias("slot")).groupBy(F.expr("slot div 32768").alias("part")).agg(
        F.bitmap_construct_agg(F.expr("slot % 32768")).alias("bits"))
    place = slot(column) % 32768
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.pmod(F.floor(byte / F.pow(F.lit(2), place % 8)), F.lit(2)) == 1
    near = rows.join(F.broadcast(bits), (F.floor(slot(column) / 32768) == F.col("part")) & is_set, "left_semi")
    return near.join(members, column, "left_semi")


def near_repeats(lines: DataFrame) -> DataFrame:
    """The ids of lines that are one edit away from a line that first occurs earlier."""
    halves = lines.select(F.xxhash64("line").alias("mark"), F.explode(F.expr(HALVES)).alias("half"))
    shared = materialize(halves.groupBy("half").agg((F.min("mark") < F.max("mark")).alias("several")).filter("several").select("half"), "shared")
    likely = materialize(only_in(halves, "half", shared).select("mark").distinct(), "likely")
    texts = (only_in(lines.withColumn("mark", F.xxhash64("line")), "mark", likely)
             .groupBy("id").agg(F.min(F.struct("doc", "place")).alias("first"), F.any_value("line").alias("line")))
    # After a sort these numbers rise with the order of first occurrence. They are written, so every use sees the same.
    texts = materialize(texts.orderBy("first").select("id", "line", F.monotonically_increasing_id().alias("nr")), "texts")
    cut = texts.select("nr", "line", *[F.expr(e).alias(c) for c, e in PIECES.items()])
    # Written, as the optimizer would otherwise work out the sums again for every piece of a line.
    cut = materialize(cut.select("*", F.expr(BEFORE.format("pieces")).alias("before"), F.expr(BEFORE.format("shifted")).alias("before_shifted")), "pieces")
    stretches = materialize(cut.select("nr", F.explode(F.expr(STRETCHES)).alias("s")).select("nr", "s.*"), "stretches")
    several = F.min("nr") < F.max("nr")
    met = materialize(stretches.groupBy("around").agg(several.alias("several")).filter("several").select("around"), "met")
    variants = stretches.join(met, "around", "left_semi").select("nr", F.explode(F.expr(VARIANTS)).alias("v")).select("nr", "v.*")
    role = F.col("role")
    # Two longer lines that meet on a shorter one are two edits apart, so each of them looks at the whole line only.
    earliest = [F.min(F.when(role == r, F.col("nr"))).alias(f"first_{r}") for r in (WHOLE, REPLACED, LONGER)]
    groups = materialize(variants.groupBy("key").agg(several.alias("several"), *earliest).filter("several").drop("several"), "groups")
    partner = F.when(role == WHOLE, F.col(f"first_{LONGER}")).when(role == LONGER, F.col(f"first_{WHOLE}")).otherwise(F.col(f"first_{REPLACED}"))
    later = variants.join(groups, "key").withColumn("partner", partner).filter("partner < nr")
    found = later.groupBy("nr").agg(F.min("partner").alias("partner"))
    named = found.join(texts, "nr").join(texts.select(F.col("nr").alias("partner"), F.col("line").alias("earlier")), "partner")
    return named.withColumn("apart", F.expr(APART)).filter(F.expr(ONE_EDIT)).select("id")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Keeps a line only where the corpus has it first, in the order of doc_id and place in the text.

    A line goes if an earlier one equals it or is one inserted, deleted or replaced
    character away, whether or not that one is itself kept. Returns one row per
    input row: doc_id, text without those lines, n_lines and n_dropped. Blank lines
    stay; a null text stays null with no lines; case and spaces matter. A text may
    become empty. Rows that repeat a doc_id and text count as one document and keep
    the same lines. An empty table gives no rows."""
    docs = docs.select("doc_id", "text")
    lines = _lines(docs)
    marks = materialize(lines.select("doc", "place", "id"), "lines")
    # Only lines that occur again or come close to an earlier one can go; without a first occurrence to keep, all go.
    again = marks.groupBy("id").agg(F.min(F.struct("doc", "place")).alias("first"), F.count("*").alias("n")).filter("n > 1").select("id", "first")
    near = near_repeats(lines).select("id", F.lit(None).cast(again.schema["first"].dataType).alias("first"))
    judged = materialize(again.union(near), "repeated")
    gone = marks.join(judged, "id").filter(F.col("first").isNull() | (F.struct("doc", "place") != F.col("first")))
    drops = gone.groupBy("doc").agg(F.collect_set("place").alias("places")).select(
        F.col("doc.doc_id").alias("id"), F.col("doc.content").alias("content"), "places")
    same = docs.doc_id.eqNullSafe(drops.id) & (F.xxhash64(docs.text) == drops.content)
    joined = docs.join(drops.hint("shuffle_hash"), same, "left").withColumn("lines", F.split("text", "\n"))
    kept = F.expr("array_join(transform(array_except(sequence(0, size(lines) - 1), places), i -> lines[i]), '\n')")
    return joined.select("doc_id", F.when(F.col("places").isNull(), F.col("text")).otherwise(kept).alias("text"),
                         F.when(F.col("text").isNull(), 0).otherwise(F.size("lines")).alias("n_lines"),
                         F.coalesce(F.size("places"), F.lit(0)).alias("n_dropped"))
