"""Toxicity scores from the nearest labelled examples.

The model keeps a TF-IDF vector of every word of each labelled example, clean ones
included, in which words that set toxic texts apart weigh more. A text's score is
the vote of its nearest examples by exact cosine. Most words are rare, and an
inverted index gives their part of the cosine for all examples at once. The part of
the common words is a matrix in blocks of examples, and a block is read only if it
could still hold one of the nearest.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled rows that a model is fitted on, at most; chosen by a hash of doc_id.
MAX_EXAMPLES = 20_000
#: How many times its TF-IDF weight a word gains if only toxic texts hold it.
TELLING = 20.0
#: Examples that share a block, share of the examples that hold a common word, and texts that are compared at once.
BLOCK, COMMON, BATCH = 512, 0.125, 128
#: Examples whose words enter the index at once, to bound memory beside the index itself.
INDEXED_AT_ONCE = 1024
#: More than the rounding error of a cosine, which is kept to six digits.
SLACK = 1e-6
#: Nearest examples that vote, and the weight of the share of toxic examples beside them.
NEIGHBOURS, PRIOR_WEIGHT = 15, 0.5
#: In UTF-8, the ASCII characters that no word holds become spaces; all other bytes stay.
BETWEEN_WORDS = bytes(c if c >= 128 or re.match(r"\w", chr(c)) else 32 for c in range(256))
#: The other characters that no word holds.
OTHER_MARK = re.compile(r"[^\w\x00-\x7f]")
SCORED = "score double, doc_id array<bigint>, similarity array<double>, toxic array<int>"


def words_of(text: str | None) -> list[str]:
    """The runs of letters, digits and underscores in a text, in lower case.

    Most marks between words are ASCII. A byte table and split() find these words in half the time that a pattern takes."""
    text = (text or "").lower().encode().translate(BETWEEN_WORDS).decode()
    return (text if text.isascii() else OTHER_MARK.sub(" ", text)).split()


class Vocabulary:
    """Different words, each with its place among them as its column.

    They are kept and sent as one Arrow array. The table to look them up, which is
    much larger, is made by each process that needs it; the driver does not."""

    def __init__(self, words: pa.Array):
        self.words = words

    def __len__(self) -> int:
        return len(self.words)

    def __reduce__(self) -> tuple:
        return Vocabulary, (self.words,)

    @cached_property
    def get(self) -> Callable[[str, int], int]:
        return dict(zip(self.words.to_pylist(), range(len(self.words)))).get


def count_terms(text: str | None, terms: Vocabulary | dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """The columns of a text's known words, ascending, and how often each occurs."""
    words = Counter(words_of(text))
    columns = np.fromiter(map(terms.get, words, repeat(-1)), np.int32, len(words))
    order = np.argsort(columns)[np.count_nonzero(columns < 0):]
    return columns[order], np.fromiter(words.values(), np.int32, len(words))[order]


@dataclass
class ToxicityModel:
    """terms: word to column; gain: weight by column; rate, rest_rate: share of toxic examples, and of those without words.

    postings: row and weight of the examples that hold each rare word, from starts on. place: a common word's
    column in common, the examples' weights of these words; most: the largest length of such a row in each block."""

    terms: Vocabulary | dict[str, int]
    gain: np.ndarray
    doc_ids: np.ndarray
    toxic: np.ndarray
    starts: np.ndarray
    postings: np.ndarray
    place: np.ndarray
    common: np.ndarray
    most: np.ndarray
    rate: float
    rest_rate: float

    @classmethod
    def build(cls, terms: Vocabulary | dict[str, int], gain: np.ndarray, examples: pa.Table) -> ToxicityModel:
        """examples: doc_id, toxic, and the terms of each labelled text with their weights in its unit vector."""
        doc_ids, toxic = examples["doc_id"].to_numpy(), examples["toxic"].to_numpy()
        parts = examples.select(["terms", "weights"]).to_batches(max_chunksize=INDEXED_AT_ONCE)
        sizes = np.concatenate([np.zeros(0, int), *[p["terms"].value_lengths().to_numpy(zero_copy_only=False) for p in parts]])
        held = np.zeros(len(terms), dtype=np.int64)
        for part in parts:
            held += np.bincount(part["terms"].flatten().to_numpy(), minlength=len(terms))
        near, rest = sizes > 0, toxic[sizes == 0]
        blocks = max(1, -(-near.sum() // BLOCK))
        frequent = np.flatnonzero(held > COMMON * near.sum())
        place = np.full(len(terms), -1, dtype=np.int32)
        place[frequent] = np.arange(len(frequent))
        common = np.zeros((blocks * BLOCK, len(frequent)), dtype=np.float32)
        held[frequent] = 0
        starts = np.concatenate([[0], np.cumsum(held)])
        postings = np.empty((starts[-1], 2), dtype=np.float32)
        free, rows = starts[:-1].copy(), np.cumsum(near) - 1
        for first, part in zip(np.cumsum([0, *map(len, parts)]), parts):
            term, weight = part["terms"].flatten().to_numpy(), part["weights"].flatten().to_numpy()
            row = np.repeat(rows[first:first + len(part)], sizes[first:first + len(part)])
            dense = place[term] >= 0
            common[row[dense], place[term[dense]]] = weight[dense]
            order = np.flatnonzero(~dense)
            order = order[np.argsort(term[order], kind="stable")]
            term = term[order]
            at = free[term] + np.arange(len(term)) - np.searchsorted(term, term)
            postings[at, 0], postings[at, 1] = row[order], weight[order]
            free += np.bincount(term, minlength=len(terms))
        return cls(terms, gain, doc_ids[near], toxic[near], starts, postings, place,
                   common.reshape(blocks, BLOCK, -1), np.sqrt((common ** 2).sum(axis=1)).reshape(blocks, BLOCK).max(axis=1),
                   float(toxic.mean()) if len(toxic) else 0.0, float(rest.sum() + 0.01) / (len(rest) + 1))

    def nearest(self, found: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text's terms and counts, the rows and cosines of the nearest examples, nearest first, ties to the earlier row."""
        size = len(self.most) * BLOCK
        scores = np.zeros((len(found), size), dtype=np.float32)
        queries = np.zeros((len(found), self.common.shape[2]), dtype=np.float32)
        for i, (terms, counts) in enumerate(found):
            weights, place = unit_vector(terms, counts, self.gain), self.place[terms]
            rare = place < 0
            queries[i, place[~rare]] = weights[~rare]
            if rare.any():
                starts, ends = self.starts[terms[rare]], self.starts[terms[rare] + 1]
                held = np.concatenate([self.postings[s:e] for s, e in zip(starts.tolist(), ends.tolist())])
                scores[i] = np.bincount(held[:, 0].astype(int), held[:, 1] * np.repeat(weights[rare], ends - starts), minlength=size)
        # Common words only add to a score, so the last of the nearest has at least what rare words give the k-th best block.
        k = min(NEIGHBOURS, len(self.doc_ids))
        tops, worst = _floor(scores, k)
        bound = tops + np.sqrt((queries ** 2).sum(axis=1))[:, None] * self.most
        for b, block in enumerate(self.common):
            able = np.flatnonzero(bound[:, b] + SLACK >= worst)
            scores[able, b * BLOCK:(b + 1) * BLOCK] += queries[able] @ block.T
        # The whole scores raise that bound, so that few examples are left to be sorted.
        return [_best(s, w, k) for s, w in zip(scores, _floor(scores, k)[1])]

    def score(self, texts: list[str]) -> Iterator[tuple[float, np.ndarray, np.ndarray, np.ndarray]]:
        """Each text's score, and doc_id, similarity and label of the examples that voted.

        A vote weighs s / (1.01 - s) at a cosine of s, so that a copy of an example outvotes texts that merely
        resemble it. A text without any known word gets the share of toxic examples among those without words."""
        for start in range(0, len(texts), BATCH):
            for rows, near in self.nearest([count_terms(t, self.terms) for t in texts[start:start + BATCH]]):
                votes, toxic = near / (1.01 - np.minimum(near, 1)), self.toxic[rows]
                score = (votes @ toxic + PRIOR_WEIGHT * self.rate) / (votes.sum() + PRIOR_WEIGHT) if len(rows) else self.rest_rate
                yield float(score), self.doc_ids[rows], near, toxic


def _floor(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The best score in each block, and what the k-th best score of a text is at least: that of the k-th best block."""
    tops = scores.reshape(len(scores), -1, BLOCK).max(axis=2)
    return tops, np.partition(tops, -k, axis=1)[:, -k] - SLACK if 0 < k <= tops.shape[1] else np.zeros(len(scores))


def _best(scores: np.ndarray, worst: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows of the k largest scores above zero, of which none is below worst."""
    rows = np.flatnonzero(scores >= max(worst, SLACK))
    near = scores[rows].astype(float).round(6)
    if len(rows) > k:
        rows, near = rows[near >= (least := np.partition(near, -k)[-k])], near[near >= least]
    order = np.argsort(-near, kind="stable")[:k]
    return rows[order], near[order]


def unit_vector(terms: np.ndarray, counts: np.ndarray, gain: np.ndarray) -> np.ndarray:
    weights = (1 + np.log(counts)) * gain[terms]
    return weights / np.sqrt((weights ** 2).sum())


def _origin(text: str) -> int:
    """The least hash among a text's three-word runs, which a copy with a few other words mostly shares."""
    words = text.lower().encode().split()
    return min(xxhash.xxh64_intdigest(b" ".join(words[i:i + 3])) for i in range(max(1, len(words) - 2))) >> 1


def _describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        texts = frame.pop("text").fillna("")
        yield frame.assign(origin=[_origin(t) for t in texts], words=[list(set(words_of(t))) for t in texts])


def telling_terms(examples: DataFrame) -> DataFrame:
    """Every word of the examples, with the least share of toxic texts among those that hold it.

    examples: toxic, origin, words. The share is the lower end of a 95% interval, so a word
    needs several texts to tell. Copies of one text share their origin and count once."""
    n, p, z2 = F.col("n"), F.col("toxic") / F.col("n"), 4.0
    lower = (p + z2 / 2 / n - F.sqrt(z2 * (p * (1 - p) / n + z2 / 4 / n / n))) / (1 + z2 / n)
    return (examples.select("origin", "toxic", F.explode("words").alias("word")).distinct()
            .groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).select("word", lower.alias("share")))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ToxicityModel:
    """Fits the model on the texts of ``docs`` that ``labels`` (doc_id, toxic) marks 0 or 1.

    At most ``max_examples`` labelled rows are used, with all their words; document
    frequencies cover all of ``docs``. Rows without a label or doc_id are left out; a
    doc_id labelled twice counts as toxic if either label says so. Without any toxic
    example, no text scores as toxic."""
    marked = labels.filter("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    # A bounded table of two numbers a row: small enough to send to every executor at any input size.
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    telling = telling_terms(examples.mapInPandas(_describe, "doc_id long, toxic int, origin long, words array<string>")).toArrow().sort_by("word")
    terms, share = Vocabulary(telling["word"].combine_chunks()), telling["share"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(terms)
    def tally(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms, counts, n = shared.value, np.zeros(len(shared.value) + 1, dtype=np.int64), 0
        for frame in frames:
            n += len(frame)
            for text in frame["text"]:
                words = set(words_of(text))
                columns = np.fromiter(map(terms.get, words, repeat(-1)), np.int32, len(words))
                counts[columns[columns >= 0]] += 1
        counts[-1] = n
        yield pd.DataFrame({"term": np.flatnonzero(counts), "n": counts[counts > 0]})

    freq = np.zeros(len(terms) + 1, dtype=np.int64)
    found = docs.select("text").mapInPandas(tally, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    freq[found["term"].to_numpy()] = found["n"].to_numpy()

    rate = chosen.agg(F.avg("toxic")).first()[0] or 0.0
    excess = (share - rate).clip(0) / max(1 - rate, 1e-9)
    gain = (np.log((1 + freq[-1]) / (1 + freq[:-1])) + 1) * (1 + TELLING * excess)

    def weigh(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [count_terms(t, shared.value) for t in frame["text"]]
            yield frame[["doc_id", "toxic"]].assign(terms=[t for t, _ in found], weights=[unit_vector(t, n, gain) for t, n in found])

    rows = examples.mapInPandas(weigh, "doc_id long, toxic int, terms array<int>, weights array<float>").orderBy("doc_id").toArrow()
    return ToxicityModel.build(terms, gain, rows)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Adds score (0 to 1) and evidence, the labelled examples that voted, to every row.

    Null and empty texts hold no term and score as texts without terms do. Columns that are
    already called score or evidence are replaced; an empty table gives no rows."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(SCORED)
    def score(texts: pd.Series) -> pd.DataFrame:
        different = texts.fillna("").unique().tolist()
        seen = dict(zip(different, shared.value.score(different)))
        return pd.DataFrame([seen[t] for t in texts.fillna("")], columns=["score", "doc_id", "similarity", "toxic"])

    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("score", "evidence")]
    return docs.select(*others, score("text").alias("_found")).select(
        *others, "_found.score", F.arrays_zip("_found.doc_id", "_found.similarity", "_found.toxic").alias("evidence"))
