"""A training corpus from raw documents: filtered, deduplicated, decontaminated, mixed and sharded.

``run(spark, sf_dir)`` applies the stages to the documents table of a folder of
tables. Each stage is written before the next one reads it, so a lost executor
costs at most the stage it was working on.

Every stage takes nulls in any column, repeated rows and an empty table, which gives
an empty corpus, and all but the last return the columns they were given. A null or
empty text is never toxic and holds no benchmark passage; such documents are near
duplicates of one another, and have no words to be mixed by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstudy.llm import decontaminate, mixing, queries, sharding, simhash, toxicity
from sparkstudy.session import run_folder

#: Exponent that turns a source's words into its weight: larger sources stay larger, but less so.
TEMPERATURE = 0.8


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose nearest labelled examples are mostly toxic."""
    model = queries.toxicity_model(docs, queries.table(spark, sf_dir, "labels"))
    scored = toxicity.with_toxicity(docs.select(F.struct("*").alias("doc"), "text"), model)
    return scored.filter(F.col("score") < queries.TOXIC_FROM).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each near-duplicate group."""
    return simhash.keep_first(docs, shingle_words=queries.SHINGLE_WORDS, radius=queries.RADIUS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark passage."""
    return decontaminate.keep_clean(docs, queries.table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents so that small sources weigh more: one and a half times the words, no source more than twice."""
    plan = mixing.plan_mix(docs, weight=F.pow(F.greatest("source_size", F.lit(1)), F.lit(TEMPERATURE)), share=1.5, max_epochs=2.0)
    return mixing.mix(docs, plan).withColumn("n_chars", F.length("text").cast("long"))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the shard of each document; shards hold nearly the same number of bytes."""
    owner = sharding.assign_slots(sharding.slot_bytes(docs, sharding.byte_size()), queries.SHARDS)
    return sharding.with_shard(docs, sharding.store_map(spark, run_folder(spark, "shard-map"), owner, version=1))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sharded corpus made from the documents table in ``sf_dir``."""
    docs = queries.table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
