"""Lead file sets: files whose header rows differ in names, order and width.

A file set arrives as two tables: ``lead_files`` (one row per delivered file,
with its header row as an array) and ``lead_rows`` (one row per data line,
cells in the order of that file's headers). Header mapping is computed once
per file on the small files table; the lines are then projected with a
per-row array lookup, so a single scan serves every header layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Canonical lead columns and the lower-case substrings that identify their
# header; the first header (in file order) containing any of them wins.
HEADER_PATTERNS = {
    "name": ("name",),
    "phone": ("phone", "mobile"),
    "email": ("email",),
    "nationality": ("nat",),
}
LEAD_COLUMNS = ["row_id", "file_id", "row_seq", "year", "name", "phone", "email", "nationality"]


def _first_match_position(headers: Column, patterns: tuple[str, ...]) -> Column:
    """1-based position of the first header containing one of ``patterns``
    (case-insensitive substring), 0 when none does."""
    def matches(h: Column) -> Column:
        cond = F.lit(False)
        for p in patterns:
            cond = cond | F.lower(h).contains(p)
        return F.coalesce(cond, F.lit(False))

    return F.array_position(F.transform(headers, matches), True).cast("int")


def header_mapping(files: DataFrame) -> DataFrame:
    """Per file: the position and original text of the header feeding each
    canonical column, and whether the file can be loaded (name and phone found)."""
    out = files
    for target, patterns in HEADER_PATTERNS.items():
        pos = _first_match_position(F.col("headers"), patterns)
        out = (out.withColumn(f"{target}_pos", pos)
                  .withColumn(f"{target}_header",
                              F.when(F.col(f"{target}_pos") > 0, F.try_element_at("headers", F.col(f"{target}_pos")))))
    return out.withColumn("accepted", (F.col("name_pos") > 0) & (F.col("phone_pos") > 0))


def header_report(files: DataFrame) -> DataFrame:
    """The mapping as a report: one row per file, files with the same name separately."""
    return header_mapping(files).select("file_id", "file_name", "name_header", "phone_header", "email_header",
                                        "nationality_header", "accepted")


def rejected_files(files: DataFrame) -> DataFrame:
    """Files that cannot be loaded because no header names a name or a phone column."""
    return header_report(files).where(~F.col("accepted"))


def canonical_leads(files: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per line of every accepted file, cells mapped to the canonical
    columns exactly as read (no trimming or case change); a missing header or
    cell gives NULL.

    The per-file mapping is one row per file, orders of magnitude smaller
    than the lines; the join leaves the broadcast decision to the planner's
    size estimate, and falls back to a shuffle join when the file table is big."""
    mapping = (header_mapping(files).where(F.col("accepted"))
               .select("file_id", "year", *[f"{t}_pos" for t in HEADER_PATTERNS]))
    joined = rows.join(mapping, on="file_id", how="inner")

    def cell(target: str) -> Column:
        pos = F.col(f"{target}_pos")
        return F.when(pos > 0, F.try_element_at("cells", pos))

    return joined.select("row_id", "file_id", "row_seq", "year", *[cell(t).alias(t) for t in HEADER_PATTERNS])
