"""Reading tables by name, and tables as headed CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``tables_dir/name.parquet`` as a DataFrame; projections and filters
    applied later are pushed into the scan by the optimizer."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


# Quotes inside a cell are doubled, a backslash is an ordinary character, and a cell may hold line breaks.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "multiLine": True, "encoding": "UTF-8",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str) -> None:
    """``df`` as a new folder of headed CSV files, every cell quoted; NULL, NaN and the empty string become empty cells.

    A file with line breaks inside cells is read by one task, so the folder keeps one
    file for each partition of ``df``."""
    cells = [F.when(F.isnan(c), None).otherwise(F.col(c)).alias(c) if t in ("double", "float") else F.col(c) for c, t in df.dtypes]
    options = {k: v for k, v in CSV_FORMAT.items() if k != "multiLine"}
    df.select(*cells).write.mode("errorifexists").options(**options, quoteAll=True, emptyValue="", nullValue="").csv(path)


def read_csv(spark: SparkSession, path: str, schema: str | None = None, string_columns: Sequence[str] = ()) -> DataFrame:
    """A headed CSV file or folder; an empty cell is NULL, all other text stays as it is.

    With ``schema`` nothing is inferred: a header that differs from it or a record that
    does not fit is an error. Without it types are inferred, except that
    ``string_columns`` (phone numbers, codes) stay text, so that ``+7 900...`` or
    ``0770...`` keep their form."""
    reader = spark.read.options(**CSV_FORMAT, mode="FAILFAST")
    if schema is None:
        inferred = reader.option("inferSchema", True).csv(path).dtypes
        schema = ", ".join(f"`{c}` {'string' if c in string_columns else t}" for c, t in inferred)
    table = reader.option("enforceSchema", False).schema(schema).csv(path)
    return table.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if t == "string" else F.col(c) for c, t in table.dtypes])
