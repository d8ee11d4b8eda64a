"""Finds benchmark passages in documents by an inverted index of the passages' words.

A passage counts as found where the longest common subsequence covers enough of
it, or for a paraphrase when it covers less but the passage's answer is there as
well. Either needs a least weight of the passage's words nearby, so only stretches
of text that reach it are compared word by word, and no passage is missed. Words
weigh more the rarer they are in the documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkstudy.session import materialize

BETWEEN_WORDS = re.compile(r"[^\w\s]+")
#: Words of a benchmark passage at most, and of the document blocks; passages are compared with NEAR neighbouring blocks.
PASSAGE, STRIDE, NEAR = 64, 32, 4
#: Benchmark passages searched for at once.
PASSAGES_AT_ONCE = 2048
#: Least share of a passage in common order; the same for a paraphrase that has the answer.
COPIED, PARAPHRASED = 0.7, 0.45
#: Words in more than this share of documents tell no passages apart; only passages of little else use them.
COMMON = 0.1
#: The rarest words of a passage, which stand for its answer where the benchmark gives none.
ANSWER_WORDS = 3
HITS = "array<struct<item_id: bigint, share: double>>"


def words_of(text: str | None) -> list[str]:
    return BETWEEN_WORDS.sub(" ", (text or "").lower()).split()


def benchmark_passages(benchmark: DataFrame) -> DataFrame:
    """(item_id, part, words, answer): texts in passages of up to PASSAGE words; the answer is null unless the table has one."""
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for item, text, given in zip(frame["item_id"], frame["text"], frame["answer"]):
                words = words_of(text)
                pieces = max(1, -(-len(words) // PASSAGE))
                rows += [(item, i, [str(w) for w in p], given) for i, p in enumerate(np.array_split(np.array(words, dtype=object), pieces)) if len(p)]
            yield pd.DataFrame(rows, columns=["item_id", "part", "words", "answer"])

    kept = benchmark.filter("item_id is not null").select(F.col("item_id").cast("long"), "text", answer.alias("answer"))
    return kept.mapInPandas(cut, "item_id long, part int, words array<string>, answer string")


def document_frequencies(docs: DataFrame, column: dict[str, int]) -> np.ndarray:
    """In how many documents each of the given words occurs, and last the number of documents."""

    def tally(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, known = np.zeros(len(column) + 1, dtype=np.int64), frozenset(column)
        for frame in frames:
            for text in frame["text"]:
                counts[[column[w] for w in known.intersection(words_of(text))]] += 1
            counts[-1] += len(frame)
        yield pd.DataFrame({"term": np.arange(len(counts)), "n": counts})

    total = np.zeros(len(column) + 1)
    for r in docs.select("text").mapInPandas(tally, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        total[r.term] = r.n
    return total


def telling_words(passages: pd.Series, column: dict[str, int], freq: np.ndarray) -> dict[str, int]:
    """The words that have a weight, each with its place among them."""
    common = {w for w, k in column.items() if freq[k] > COMMON * max(freq[-1], 10)}
    needed = {w for words in passages if len(set(words) - common) < ANSWER_WORDS for w in words}
    return {w: i for i, w in enumerate(w for w in column if w not in common or w in needed)}


def common_subsequence(a: list, b: list) -> int:
    """Length of the longest common subsequence, with a machine word's bits for the places in ``a``."""
    places: dict = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for y in b:
        hit = row & places.get(y, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


@dataclass
class PassageIndex:
    """column: word to its place; weight by place; owners: the passages with each word, from starts[place] on; least: weight that a match has."""

    column: dict[str, int]
    weight: np.ndarray
    starts: np.ndarray
    owners: np.ndarray
    least: np.ndarray
    items: list[int]
    words: list[list[str]]
    answers: list[set[str]]

    @classmethod
    def build(cls, passages: pd.DataFrame, column: dict[str, int], idf: np.ndarray) -> PassageIndex:
        weight = idf ** 2
        words = [list(w) for w in passages["words"]]
        answers = [set(words_of(a)) if a else set(sorted(set(w) & column.keys(), key=lambda x: (-idf[column[x]], x))[:ANSWER_WORDS])
                   for w, a in zip(words, passages["answer"])]
        least = []
        for own, answer in zip(words, answers):
            # The lightest words that can make up the share, and for a paraphrase at least its answer.
            light = np.sort([weight[column[w]] if w in column else 0.0 for w in own])
            copied, paraphrased = (light[:ceil(share * len(own) - 1e-9)].sum() for share in (COPIED, PARAPHRASED))
            least.append(min(copied, max(paraphrased, sum(weight[column[w]] for w in answer & set(own) & column.keys()))))
        pairs = np.array(sorted((column[w], p) for p, own in enumerate(words) for w in set(own) & column.keys())).reshape(-1, 2)
        return cls(column, weight, np.searchsorted(pairs[:, 0], np.arange(len(column) + 1)), pairs[:, 1],
                   np.array(least) * (1 - 1e-9) - 1e-9, passages["item_id"].tolist(), words, answers)

    def nearby(self, part: list[str]) -> np.ndarray:
        """The weight of each passage's words in the NEAR blocks from each block on."""
        columns = np.fromiter(map(self.column.get, part, repeat(-1)), dtype=np.int64, count=len(part))
        known = np.flatnonzero(columns >= 0)
        terms = columns[known]
        n = self.starts[terms + 1] - self.starts[terms]
        owner = self.owners[np.repeat(self.starts[terms] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        count = -(-len(part) // STRIDE)
        blocks = np.bincount(np.repeat(known // STRIDE, n) * len(self.items) + owner, np.repeat(self.weight[terms], n),
                             (count + NEAR - 1) * len(self.items)).reshape(-1, len(self.items))
        return sum(blocks[i:i + count] for i in range(NEAR))

    def search(self, text: str | None) -> list[tuple[int, float]]:
        """(item, share of the passage found) for each benchmark item in a text."""
        words = words_of(text)
        found: dict[int, float] = {}
        for at in range(0, len(words), STRIDE * 4096):  # bounds memory on very long texts; parts overlap by what is compared at once
            part, last = words[at:at + STRIDE * (4096 + NEAR)], -1
            for b, p in zip(*(x.tolist() for x in np.nonzero(self.nearby(part) >= self.least))):
                if b != last:
                    near, last = part[b * STRIDE:(b + NEAR) * STRIDE], b
                    present = set(near)
                own = self.words[p]
                needed = PARAPHRASED if self.answers[p] <= present else COPIED
                # No subsequence is longer than the words in common.
                if sum(map(present.__contains__, own)) / len(own) >= needed and (share := common_subsequence(own, near) / len(own)) >= needed:
                    found[self.items[p]] = max(share, found.get(self.items[p], 0.0))
        return sorted(found.items())


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Adds hits (item_id, share of the passage) to every row; clean documents have none.

    ``benchmark`` has item_id and text, and may have answer. Null and empty texts are
    clean, and benchmark items without words or item_id match nothing. A column that is
    already called hits is replaced; an empty table gives no rows. The benchmark is
    searched for in sets of passages of bounded size, each against all documents."""
    passages = materialize(benchmark_passages(benchmark), "passages")
    sets = max(1, -(-passages.count() // PASSAGES_AT_ONCE))
    found = docs.withColumn("hits", F.array().cast(HITS))
    for k in range(sets):
        own = passages.filter(F.pmod(F.xxhash64("item_id", "part"), F.lit(sets)) == k)
        rows = own.orderBy("item_id", "part").toPandas()
        if not len(rows):
            continue
        column = {w: i for i, w in enumerate(sorted({w for words in rows["words"] for w in words}))}
        freq = document_frequencies(docs, column)
        idf = np.log((1 + freq[-1]) / (1 + freq[:-1])) + 0.01
        told = telling_words(rows["words"], column, freq)
        idf, column = idf[[column[w] for w in told]], told
        index = PassageIndex.build(rows, column, idf)
        found = found.withColumn("hits", F.concat("hits", _searcher(index)("text")))
    return found


def keep_clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark passage, with their own columns."""
    found = with_benchmark_hits(docs.select(F.struct("*").alias("doc"), "text"), benchmark)
    return found.filter(F.size("hits") == 0).select("doc.*")


def _searcher(index: PassageIndex):
    @F.pandas_udf(HITS)
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"item_id": i, "share": s} for i, s in index.search(t)] for t in texts])

    return search
