"""The corpus pipeline and all corpus jobs on small made-up tables, empty ones included."""

import os
import random

import pytest

import corpus_pipeline
from sparkstudy.llm import queries, toxicity

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
TABLES = {"documents": DOCUMENTS, "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string",
          "embeddings": "vec_id long, embedding array<float>"}
RNG = random.Random(6)
VOCABULARY = ["".join(RNG.choices("abcdefghij", k=6)) for _ in range(2000)]


def folder_of(spark, folder, **rows):
    for name, schema in TABLES.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def prose(n):
    return " ".join(RNG.choices(VOCABULARY, k=n))


def test_pipeline_drops_what_it_should_and_keeps_the_rest(spark, tmp_path):
    # "vile" and "scum" stand for abuse in the made-up toxic texts.
    texts = {i: prose(60) for i in range(60)} | {i: prose(30) + " vile scum " * 5 + prose(20) for i in range(100, 140)}
    passage = prose(40)
    texts |= {200: texts[0], 201: prose(50) + " " + passage + " " + prose(50), 202: None, 203: "", 204: "vile scum " * 6 + prose(30)}
    docs = [(i, t, "en" if i % 2 else None, f"s{i % 3}", len(t or "")) for i, t in texts.items()] + [(5, texts[5], None, "s2", 0)]
    labels = [(i, 1, int(i >= 100)) for i in texts if i < 200]
    folder = folder_of(spark, tmp_path, documents=docs, labels=labels, benchmark=[(1, passage)])
    kept = {r.doc_id for r in corpus_pipeline.drop_toxic(spark, queries.table(spark, folder, "documents"), folder).collect()}
    assert kept == {*range(60), 200, 201, 202, 203}
    out = corpus_pipeline.run(spark, folder)
    found = out.toPandas()
    # Documents without words carry none into the mix, so it holds them or not; every other clean one takes part.
    assert {*range(60)} - set(found["doc_id"]) == set() and not set(found["doc_id"]) & {200, 201, 204, *range(100, 140)}
    assert found["shard"].between(0, queries.SHARDS - 1).all() and found["n_chars"].sum() > 0
    assert out.columns[:5] == [c.split()[0] for c in DOCUMENTS.split(", ")]


JOBS = [queries.near_duplicate_groups, queries.benchmark_leaks, queries.first_lines, queries.nearest_vectors, queries.source_mix,
        queries.toxicity_scores, queries.private_spans, queries.license_findings, queries.document_shards, queries.token_counts,
        queries.source_divergence, queries.vector_clusters, corpus_pipeline.run]


@pytest.mark.parametrize("job", JOBS, ids=[f"{j.__module__}.{j.__name__}" for j in JOBS])
def test_empty_tables_give_no_rows(spark, tmp_path, job):
    if job is queries.token_counts and "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    assert job(spark, folder_of(spark, tmp_path)).count() == 0


def test_scores_replace_columns_of_the_same_name(spark, tmp_path):
    folder = folder_of(spark, tmp_path, documents=[(i, prose(20), "en", "s", 1) for i in range(6)], labels=[(i, 1, i % 2) for i in range(6)])
    docs = queries.table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, queries.table(spark, folder, "labels"))
    twice = toxicity.with_toxicity(toxicity.with_toxicity(docs, model), model)
    assert twice.columns == [*docs.columns, "score", "evidence"] and twice.count() == 6
