"""Near-duplicate documents by SimHash fingerprints and covering bit masks.

A fingerprint has a bit for each majority bit among the hashes of a document's
word shingles. To find every pair of fingerprints that differ in at most
``radius`` bits, each bit position gets a vector of ``radius + 1`` bits, and
each non-zero vector v of that length gives a mask: the positions whose vector
has an odd inner product with v. For up to ``radius`` differing positions some
v is orthogonal to all their vectors, so that mask hides every difference and
the two fingerprints meet in its table. No pair within the radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from sparkstudy.operators.components import connected_components
from sparkstudy.session import materialize

BITS = 64
#: Fingerprints of one bucket that are compared with one another; fuller buckets are linked by shared neighbours.
BUCKET_LIMIT = 4096
#: Shingle hashes whose bits are counted at once, to bound memory on very long texts.
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = 4, seed: int = 42) -> int:
    """The unsigned 64-bit SimHash of a UTF-8 text; 0 for a text without words.

    Words are runs without ASCII white space, A-Z lower-cased. Shingles count as
    often as they occur; a shorter text is one shingle."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1].tolist(), ends[width - 1:].tolist()
    ones = np.zeros(BITS, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), HASHES_AT_ONCE):
        part = slice(at, at + HASHES_AT_ONCE)
        hashes = np.array([digest(joined[s:e], seed) for s, e in zip(starts[part], ends[part])], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(starts)).tobytes(), "big")


def with_fingerprint(docs: DataFrame, shingle_words: int = 4, text: str = "text") -> DataFrame:
    """Adds ``fp``, the fingerprint as a signed 64-bit integer."""

    @F.pandas_udf(LongType())
    def simhash(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(found.view(np.int64))

    return docs.withColumn("fp", simhash(F.col(text).cast("binary")))


def covering_masks(radius: int) -> list[int]:
    """Masks such that any ``radius`` bit positions are all hidden by at least one."""
    span = (1 << (radius + 1)) - 1
    vectors = [i % span + 1 for i in range(BITS)]
    return [sum(1 << i for i, m in enumerate(vectors) if (m & v).bit_count() % 2) for v in range(1, span + 1)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))  # of a negative number, it would count the bits of its absolute value


def _spanning_links(fps: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect what chains of near fingerprints connect, one fewer than each group has members."""
    links, rest = [], fps
    while len(rest) > 1:
        root, edge, rest = rest[0], rest[:1], rest[1:]
        while len(edge) and len(rest):
            near = np.zeros(len(rest), dtype=bool)
            for x in edge:
                near |= _distance(rest, x) <= radius
            edge, rest = rest[near], rest[~near]
            links += [(root, x) for x in edge]
    return links


def _links_in_buckets(radius: int):
    """Links within the buckets of a partition sorted by bucket."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for frame in frames:
            bucket, fp = frame["bucket"].to_numpy(), frame["fp"].to_numpy()
            if kept is not None:
                bucket, fp = np.concatenate((kept[0], bucket)), np.concatenate((kept[1], fp))
            whole = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0  # the last bucket may go on
            kept = bucket[whole:], fp[whole:]
            yield _links(bucket[:whole], fp[:whole], radius)
        if kept is not None:
            yield _links(*kept, radius)

    return run


def _links(bucket: np.ndarray, fp: np.ndarray, radius: int) -> pd.DataFrame:
    starts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1]))) if len(bucket) else np.array([], int)
    sizes = np.diff(np.concatenate((starts, [len(bucket)])))
    two = starts[sizes == 2]
    two = two[_distance(fp[two], fp[two + 1]) <= radius] if len(two) else two
    more = [x for s, n in zip(starts[sizes > 2], sizes[sizes > 2]) for x in _spanning_links(fp[s:s + n], radius)]
    more = np.array(more, dtype=np.int64).reshape(-1, 2)
    return pd.DataFrame({"a": np.concatenate((fp[two], more[:, 0])), "b": np.concatenate((fp[two + 1], more[:, 1]))})


def _links_by_shared_neighbour(fps: DataFrame, radius: int) -> DataFrame:
    """Links among fingerprints of overfull buckets without comparing them.

    Two fingerprints differ in at most ``radius`` bits exactly if flipping at most
    half as many bits in each can give one value. Each value is reached by a
    bounded number of fingerprints, so no group grows with the data."""
    near, far = radius // 2, radius - radius // 2
    flips = [np.array([sum(1 << i for i in c) for n in range(most + 1) for c in combinations(range(BITS), n)],
                      dtype=np.uint64).view(np.int64) for most in (near, far)]

    def variants(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for fp in frame["fp"].to_numpy():
                yield pd.DataFrame({"value": fp ^ flips[1], "fp": fp, "close": np.isin(flips[1], flips[0])})

    reached = fps.select("fp").mapInPandas(variants, "value long, fp long, close boolean")
    # For an odd radius the outer ring of one side meets the inner ball of the other.
    hubs = reached.filter("close").groupBy("value").agg(F.min("fp").alias("hub"))
    return reached.join(hubs, "value").select(F.col("hub").alias("a"), F.col("fp").alias("b")).filter("a <> b").distinct()


def near_links(fps: DataFrame, radius: int = 4, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links (a, b) whose chains connect all distinct fingerprints ``fp`` within ``radius`` bits of each other."""
    masks = [F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(_signed(m)))) for i, m in enumerate(covering_masks(radius))]
    keyed = fps.select("fp", F.explode(F.array(*masks)).alias("bucket"))
    full = materialize(keyed.groupBy("bucket").count().filter(F.col("count") > bucket_limit).select("bucket"), "full")
    sparse = keyed.join(full, "bucket", "left_anti").repartition("bucket").sortWithinPartitions("bucket")
    links = sparse.select("bucket", "fp").mapInPandas(_links_in_buckets(radius), "a long, b long")
    if full.isEmpty():
        return links
    crowded = keyed.join(full, "bucket", "left_semi").select("fp").distinct()
    return links.union(_links_by_shared_neighbour(crowded, radius))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4,
                    bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Groups documents whose fingerprints chain together within ``radius`` bits.

    Returns one row per input row: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id of its group. Null and empty texts share the
    fingerprint zero and are linked like any other. Rows without a doc_id join
    their group but never name it. No rows in, no rows out; other columns are
    ignored."""
    marked = materialize(with_fingerprint(docs.select("doc_id", "text"), shingle_words).select("doc_id", "fp"), "fingerprints")
    fps = materialize(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct")
    groups = materialize(connected_components(near_links(fps, radius, bucket_limit)), "groups")
    grouped = fps.join(groups, fps.fp == groups.node, "left").select("fp", "first_id", F.coalesce("component", "fp").alias("component"))
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(names, "component").select("fp", "component_id")
    return marked.join(named, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, **options) -> DataFrame:
    """Keeps one document of each near-duplicate group: the one with the smallest doc_id.

    Rows that repeat a doc_id count as one document. Rows without a doc_id are kept
    as they are, since nothing names them."""
    first = near_duplicates(docs.filter("doc_id is not null"), **options).filter("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.union(docs.filter("doc_id is null")).select(*docs.columns)
