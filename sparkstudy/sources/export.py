"""Writing results: whole tables and one folder per group value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (a new folder) and return the written table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_partitioned(df: DataFrame, path: str, column: str) -> None:
    """One sub-folder per value of ``column`` (``column=value``), written in a
    single pass: each task writes the groups it holds, nothing is filtered per group."""
    df.write.mode("errorifexists").partitionBy(column).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A partitioned folder read back with the schema it was written with, also if no group had rows."""
    return spark.read.schema(schema).parquet(path)
