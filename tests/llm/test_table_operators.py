"""Neighbours, mixing, sharding and the operators' handling of odd rows."""

import numpy as np
import pytest

from sparkstudy.llm import mixing, neighbours, sharding


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = {i: rng.standard_normal(16).astype(np.float32).tolist() for i in range(300)}
    for i in range(100, 160):
        vectors[i] = vectors[100]  # many copies of one vector: ties go to the smaller id
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(table.filter("vec_id % 20 = 0"), table, k=7, query_block=6).collect()
    ids, m = np.array(sorted(vectors)), np.array([vectors[i] for i in sorted(vectors)], dtype=float)
    for q in range(0, 300, 20):
        scores = (m * m[q]).sum(axis=1)
        order = [int(i) for i in ids[np.lexsort((ids, -scores))] if i != q][:7]
        assert [r.vec_id for r in sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])] == order
    assert len(got) == 15 * 7


@pytest.mark.parametrize("size", [1e-30, 1e-22, 1.0, 1e20, 1e30])
def test_neighbours_of_very_large_and_very_small_vectors(spark, size):
    rng = np.random.default_rng(5)
    m = rng.standard_normal((120, 8)) * size * 10.0 ** rng.integers(-3, 4, (120, 1))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(m)], "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table.filter("vec_id % 20 = 0"), table, k=5).collect()
    for q in range(0, 120, 20):
        scores = (m * m[q]).sum(axis=1)
        order = [int(i) for i in np.lexsort((np.arange(120), -scores)) if i != q][:5]
        rows = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r.vec_id for r in rows] == order and [r.score for r in rows] == scores[order].tolist()
    assert len(got) == 6 * 5 and nearest_of_none(spark) == 0


def nearest_of_none(spark) -> int:
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    return neighbours.nearest_neighbours(none, none).count()


def test_mix_meets_its_targets(spark, docs_of):
    rows = [(i, "w " * (i % 17), f"s{i % 3}" if i % 7 else None) for i in range(400)] + [(1000, "w " * 5000, "s0"), (1001, None, "s1"), (1002, "", "zero")]
    docs = docs_of(*rows)
    plan = mixing.plan_mix(docs)
    taken = mixing.with_taken_words(docs.select("doc_id", "text", "source"), plan).toPandas()
    sums = taken.groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "size": "sum"})
    assert (abs(sums["taken"] - sums["target"]) <= 1).all()
    assert (taken["taken"] <= 2 * taken["size"]).all()
    assert sums["target"].sum() == pytest.approx(1.5 * sums["size"].sum())
    mixed = mixing.mix(docs, plan)
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == taken["taken"].sum()


def test_capped_share_goes_to_the_others(spark):
    sources = spark.createDataFrame([("a", 10, 3.0), ("b", 100, 1.0), ("c", 100, 1.0)], "source string, source_size long, weight double")
    targets = {r.source: r.target for r in mixing.water_fill(sources, 1.0, 2.0).collect()}
    assert targets == {"a": 20.0, "b": 95.0, "c": 95.0}


def test_shards_are_even_and_positions_gapless(spark, docs_of, tmp_path):
    docs = docs_of(*[(i, "x" * (i * 37 % 500)) for i in range(3000)], (None, None), *[(None, f"{i} " * 50) for i in range(1500)]).withColumn("size", sharding.byte_size())
    docs = docs.selectExpr("doc_id", "size", "crc32(cast(coalesce(text, '') as binary)) as text_crc32")
    sizes = sharding.slot_bytes(docs, docs["size"], content="text_crc32")
    owner = sharding.assign_slots(sizes, 4)
    placed = sharding.with_position(docs, sharding.store_map(spark, str(tmp_path), owner, 1), content="text_crc32").toPandas()
    loads = placed.groupby("shard")["size"].sum()
    assert len(placed) == 4501 and loads.max() - loads.min() <= 0.01 * loads.mean()
    assert all(sorted(g["position"]) == list(range(len(g))) for _, g in placed.groupby("shard"))
    grown = sharding.rebalance(owner, sizes, 5)
    moved = {s for s in owner if grown[s] != owner[s]}
    assert {grown[s] for s in moved} == {4}  # a new shard only takes slots, from all others
    sharding.store_map(spark, str(tmp_path), grown, 2)
    assert {r.slot: r.shard for r in sharding.read_map(spark, str(tmp_path), 1).collect()} == owner
