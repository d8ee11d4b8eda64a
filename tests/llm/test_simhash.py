import random

import xxhash

from sparkstudy.llm import simhash


def plain_fingerprint(text):
    words = [w for w in (text or "").lower().split()]
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(fps, radius):
    """Smallest id reachable over pairs within the radius, by trying all pairs."""
    root = {i: i for i in fps}
    changed = True
    while changed:
        changed = False
        for i in fps:
            for j in fps:
                if (fps[i] ^ fps[j]).bit_count() <= radius and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_masks_hide_every_difference_within_the_radius():
    masks, rng = simhash.covering_masks(4), random.Random(1)
    assert len(masks) == 31
    for _ in range(2000):
        flipped = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(flipped & m == 0 for m in masks)


def test_fingerprints_and_groups_match_brute_force(docs_of):
    rng, words = random.Random(3), [f"w{i}" for i in range(300)]
    rows = [(0, None), (1, ""), (2, "  \n"), (3, "One two"), (4, "one TWO"), (5, "é ü"), (6, "long " * 70_000)]
    for i in range(40):  # made-up texts with copies that differ in a few words
        text = rng.choices(words, k=200)
        rows.append((10 + 5 * i, " ".join(text)))
        for c in range(1, 4):
            text[rng.randrange(200)] = "changed"
            rows.append((10 + 5 * i + c, " ".join(text)))
    got = {r.doc_id: r for r in simhash.near_duplicates(docs_of(*rows)).collect()}
    fps = {i: plain_fingerprint(t) for i, t in rows}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{f:016x}" for i, f in fps.items()}
    assert {i: r.component_id for i, r in got.items()} == plain_groups(fps, 4)


def test_overfull_buckets_lose_no_link(spark):
    rng = random.Random(5)
    fps = {rng.getrandbits(63)}
    while len(fps) < 60:  # a chain of fingerprints, each near another one
        fps.add(rng.choice(sorted(fps)) ^ sum(1 << b for b in rng.sample(range(63), rng.choice((3, 4, 6)))))
    table = spark.createDataFrame([(f,) for f in fps], "fp long")
    for radius in (3, 4):
        expected = plain_groups({f: f for f in fps}, radius)
        for limit in (4096, 5):
            links = simhash.near_links(table, radius, bucket_limit=limit)
            found = {r.node: r.component for r in simhash.connected_components(links).collect()}
            assert {f: found.get(f, f) for f in fps} == expected


def test_keep_first_keeps_one_of_each_group(docs_of):
    docs = docs_of((5, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f"), (9, "other words are in this text"), (None, "a b c d e f"))
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 2, 9]
    assert simhash.keep_first(docs.limit(0)).count() == 0
