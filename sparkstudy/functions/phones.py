"""Phone cell cleaning as Column expressions: split, validate, format, locate.

Validation and place lookup are driven by two caller-supplied tables:
``numbering_plan(calling_code, lengths)`` and ``prefix_locations(prefix,
location)``. Both are reference data that is small by nature: calling codes
have at most three digits (ITU-T E.164), so a plan has fewer than 1,000 codes.
Such tables are turned into literal maps inside the expressions, which keeps
the whole cleaning step a narrow projection without any shuffle; a location
table too large for that is matched with a join instead
(:func:`locate_by_join`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Separators between numbers in one cell: a comma or semicolon followed by one space.
SPLIT_PATTERN = "[,;] "
# A parsable piece: '+', a digit, then only digits, spaces, hyphens, dots and parentheses.
PARSABLE_PATTERN = r"^\+[0-9][0-9 .()\-]*$"
# Surrounding white space (Unicode-aware) ignored before parsing.
EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+$"


def split_pieces(cell: Column) -> Column:
    """Array of the numbers in a cell, split at ', ' and '; ' only; empty pieces
    (also a trailing one) are kept, other text is left as it is."""
    return F.split(cell, SPLIT_PATTERN, -1)


def plan_map(plan: DataFrame) -> tuple[Column, list[int]]:
    """The numbering plan as a literal map ``calling_code -> lengths``, and the
    lengths of its codes. The plan is a table of the world's calling codes."""
    rows = plan.select("calling_code", "lengths").collect()
    if not rows:
        return F.create_map().cast("map<string,array<int>>"), []
    kv = []
    for r in rows:
        kv += [F.lit(r.calling_code), F.array(*[F.lit(int(x)) for x in r.lengths]).cast("array<int>")]
    return F.create_map(*kv), sorted({len(r.calling_code) for r in rows})


def classified_pieces(cell: Column, codes: Column, code_lengths: Sequence[int]) -> Column:
    """Array of structs (pos, piece, status, calling_code, national), one per piece
    of the cell; status is 'possible', 'impossible' or 'unparsable'.

    Built as a chain of array transforms, each step reading fields computed by
    the previous one, so the regular expressions run once per piece."""
    step1 = F.transform(split_pieces(cell), lambda p, i: F.struct(
        (i + 1).cast("int").alias("pos"), p.alias("piece"),
        F.regexp_replace(p, EDGE_SPACE_PATTERN, "").alias("t")))
    step2 = F.transform(step1, lambda x: F.struct(
        x["pos"].alias("pos"), x["piece"].alias("piece"),
        F.coalesce(x["t"].rlike(PARSABLE_PATTERN), F.lit(False)).alias("parsable"),
        F.regexp_replace(x["t"], "[^0-9]", "").alias("d")))
    step3 = F.transform(step2, lambda x: F.struct(
        x["pos"].alias("pos"), x["piece"].alias("piece"), x["parsable"].alias("parsable"), x["d"].alias("d"),
        F.coalesce(F.lit(None).cast("string"), *[
            F.when(F.try_element_at(codes, F.substring(x["d"], 1, n)).isNotNull(), F.substring(x["d"], 1, n))
            for n in code_lengths]).alias("code")))

    def finish(x: Column) -> Column:
        code, d = x["code"], x["d"]
        possible = x["parsable"] & code.isNotNull() & F.coalesce(
            F.array_contains(F.try_element_at(codes, code), F.length(d) - F.length(code)), F.lit(False))
        status = (F.when(~x["parsable"], F.lit("unparsable")).when(possible, F.lit("possible"))
                  .otherwise(F.lit("impossible")))
        return F.struct(x["pos"].alias("pos"), x["piece"].alias("piece"), status.alias("status"),
                        F.when(possible, code).alias("calling_code"),
                        F.when(possible, F.right(d, F.length(d) - F.length(code))).alias("national"))

    return F.transform(step3, finish)


def format_e164(calling_code: Column, national: Column) -> Column:
    """'+', calling code, national digits."""
    return F.concat(F.lit("+"), calling_code, national)


def with_location(df: DataFrame, digits: str, locations: DataFrame, out: str, unknown: str = "unknown") -> DataFrame:
    """Adds the place of the longest prefix of ``digits`` in the location table; NULL for a NULL number.

    One hash join for each length that prefixes have, so the cost does not depend
    on how many places the table holds. Prefixes are unique."""
    lengths = sorted((r.n for r in locations.select(F.length("prefix").alias("n")).distinct().collect()), reverse=True)
    keep, found = df.columns, df
    for n in lengths:
        places = locations.where(F.length("prefix") == n).select(F.col("prefix").alias(f"_prefix{n}"), F.col("location").alias(f"_place{n}"))
        found = found.join(places, F.substring(F.col(digits), 1, n) == F.col(f"_prefix{n}"), "left")
    place = F.coalesce(*[F.col(f"_place{n}") for n in lengths], F.lit(unknown))
    return found.select(*keep, F.when(F.col(digits).isNotNull(), place).alias(out))
