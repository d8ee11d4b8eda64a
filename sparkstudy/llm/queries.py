"""The corpus operators applied to a folder of tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstudy.llm import centroids, decontaminate, divergence, licenses, lines, mixing, neighbours, private, sharding, simhash, tokens, toxicity
from sparkstudy.session import run_folder

#: Words in a shingle and bits that near duplicates may differ in.
SHINGLE_WORDS, RADIUS = 4, 4
#: From this score on, a text counts as toxic.
TOXIC_FROM = 0.7
SHARDS = 16
#: Longest document, in tokens, that fits a training sequence.
TOKEN_LIMIT = 2048


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id of its near-duplicate group."""
    return simhash.near_duplicates(table(spark, sf_dir, "documents"), SHINGLE_WORDS, RADIUS)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, among all others."""
    vectors = table(spark, sf_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document go into a mix of one and a half times the corpus."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    taken = mixing.with_taken_words(docs, mixing.plan_mix(docs, share=1.5, max_epochs=2.0))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source")


def held_out() -> Column:
    """Whether a document's label is kept back to measure the toxicity model."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The toxicity model learnt from the labels that are not held out."""
    return toxicity.fit_toxicity(docs, labels.filter(~held_out()))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity score, its verdict and the labelled examples behind it."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = toxicity.with_toxicity(docs, toxicity_model(docs, table(spark, sf_dir, "labels")))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "evidence")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shard, with shards of near equal bytes, and its position there."""
    docs = table(spark, sf_dir, "documents").select(
        "doc_id", sharding.byte_size().alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    sizes = sharding.slot_bytes(docs, F.col("size"), content="text_crc32")
    slot_map = sharding.store_map(spark, run_folder(spark, "shard-map"), sharding.assign_slots(sizes, SHARDS), version=1)
    placed = sharding.with_position(docs, slot_map, content="text_crc32")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def token_counts(spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document's token count and whether it is too long for a training sequence.

    ``tokenizer_path`` defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR
    names. The cache starts empty and lasts for this run."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = tokens.count_tokens(table(spark, sf_dir, "documents"), path, run_folder(spark, "token-counts"), drops_space=True)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def first_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that the corpus has earlier."""
    return lines.drop_repeated_lines(table(spark, sf_dir, "documents"))


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that every document's lines and whole text are under."""
    return licenses.scan_licenses(table(spark, sf_dir, "documents"), licenses.known_licenses(spark))


def private_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of those found by their form alone."""
    found = private.find_private(table(spark, sf_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*private.KINDS))
    return found.select("doc_id", *[count(k) for k in private.KINDS], F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the benchmark items it contains, and whether it has any."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    found = decontaminate.with_benchmark_hits(docs, table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "hits").withColumn("contaminated", F.size("hits") > 0)


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far each source's words are from those of its language's other sources, and which terms it favours."""
    return divergence.source_divergence(table(spark, sf_dir, "documents"))


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector's cluster after three moves of 16 centroids."""
    return centroids.cluster_vectors(table(spark, sf_dir, "embeddings"), k=16, rounds=3)


#: ``source_divergence`` as plain SQL over the documents table.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents),
words AS (SELECT id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS lang_n FROM words GROUP BY lang, term HAVING count(DISTINCT id) >= 3),
langs AS (SELECT lang, count(*) AS terms, sum(lang_n) AS words FROM kept GROUP BY lang),
cells AS (SELECT lang, source, term, count(*) AS n FROM words JOIN kept USING (lang, term) GROUP BY lang, source, term),
sources AS (
  SELECT s.lang, s.source, coalesce(sum(n), 0) AS words
  FROM (SELECT DISTINCT lang, source FROM docs) s LEFT JOIN cells c ON s.lang = c.lang AND s.source = c.source GROUP BY s.lang, s.source),
shares AS (
  SELECT s.lang, s.source, k.term, coalesce(n, 0) AS n,
         1 + 1000000000 * (coalesce(n, 0) + 1)::HUGEINT // (s.words + l.terms) AS p,
         1 + 1000000000 * (lang_n + 1)::HUGEINT // (l.words + l.terms) AS q
  FROM sources s JOIN kept k ON s.lang = k.lang JOIN langs l ON s.lang = l.lang
  LEFT JOIN cells c ON s.lang = c.lang AND s.source = c.source AND k.term = c.term),
distances AS (
  SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
  FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN distances d ON a.lang = d.lang AND a.source = d.source AND b.source = d.item
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q),
ranked AS (
  SELECT lang, source, part, item, value::BIGINT AS value,
         row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank FROM found)
SELECT * FROM ranked WHERE part = 'pair' OR rank <= 200"""
