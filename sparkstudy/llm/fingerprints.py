"""I-Match fingerprints: a text is known by its telling terms, not by every word.

Terms that very many or very few documents have are left out; the rest are the
lexicon. A text's distinct lexicon terms, sorted, are hashed once for each of
several random subsets of the lexicon. An edit changes the hashes of the subsets
that hold a changed term, and the other hashes stay.

A subset serves texts that have a few terms in it. So each of the ``SUBSETS`` random
draws is nested: every step keeps about a quarter of the terms. A fingerprint holds
the hashes at two neighbouring steps that fit its number of terms.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkstudy.llm.words import distinct, letter_runs_of

#: Random draws from the lexicon, hexadecimal digits of a hash, and the digits of a subset without terms.
SUBSETS, DIGITS = 24, 4
NO_TERMS = "-" * DIGITS
#: Every hash as it is written, and last a subset without terms.
WRITTEN = np.array([f"{h:0{DIGITS}x}" for h in range(16**DIGITS)] + [NO_TERMS], f"S{DIGITS}")
#: Counts of terms that a task holds before it sums them up and passes them on.
TERMS_HELD = 250_000


def lexicon(docs: DataFrame, rarest: float = 0.001, commonest: float = 0.1) -> list[bytes]:
    """The terms that between ``rarest`` and ``commonest`` of all documents have, sorted.

    They are at most the mean number of distinct terms in a document divided by
    ``rarest``, however many documents there are, so the driver and every task can hold them."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []

        def summed() -> Iterator[pa.RecordBatch]:
            if held:
                counts = pa.concat_tables(held).group_by("term", use_threads=False).aggregate([("docs", "sum")])
                held.clear()
                yield from counts.select(["term", "docs_sum"]).rename_columns(["term", "docs"]).to_batches()

        for batch in batches:
            for texts, owner, runs in letter_runs_of(batch.column("text")):
                words = runs.dictionary_encode()
                # A word counts once for each text that has it.
                pairs = distinct(words.indices.to_numpy().astype(np.int64) * texts + owner)
                docs_with = np.bincount(pairs // texts, minlength=len(words.dictionary))
                held.append(pa.table({"term": words.dictionary.cast(pa.binary()), "docs": pa.array(docs_with, pa.int64())}))
                if sum(map(len, held)) > TERMS_HELD:
                    yield from summed()
        yield from summed()

    size = docs.count()
    texts = docs.select(F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    terms = texts.mapInArrow(counted, "term binary, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))
    kept = terms.filter(F.col("docs").between(rarest * size, commonest * size)).select("term").toPandas()["term"]
    return sorted(map(bytes, kept))


class Fingerprinter:
    """Fingerprints texts by a lexicon. Equal texts have equal fingerprints."""

    def __init__(self, terms: list[bytes]):
        self.terms = pa.array(terms, pa.large_binary())
        codes = np.array([int.from_bytes(hashlib.blake2b(t, digest_size=8).digest()) for t in terms], np.uint64)
        #: A hash of each term, and how many steps of each draw keep the term.
        self.codes = [code.tobytes() for code in codes]
        self.steps = np.empty((len(terms), SUBSETS), np.int8)
        for k, draw in enumerate(np.random.default_rng(1).integers(0, 2**63, SUBSETS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)):
            mixed = (codes ^ codes >> np.uint64(29)) * draw
            mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
            chance = (mixed >> np.uint64(11)).astype(np.float64) / 2.0**53
            self.steps[:, k] = np.minimum(-np.log2(np.maximum(chance, 2.0**-40)) // 2, 15)

    def fingerprint(self, text: bytes) -> str:
        """``=`` and a digest of the text if it has no lexicon terms, else the step and the hashes at this step and the next."""
        return self.fingerprints(pa.array([text], pa.binary()))[0]

    def fingerprints(self, texts: pa.Array) -> list[str]:
        """The fingerprint of each text."""
        marks: list[str] = []
        for count, owner, runs in letter_runs_of(texts):
            place = pc.index_in(runs, value_set=self.terms).fill_null(-1).to_numpy().astype(np.int64)
            owner, place = np.divmod(distinct((owner * len(self.codes) + place)[place >= 0]), max(1, len(self.codes)))
            known = np.bincount(owner, minlength=count).tolist()
            first = np.array([n.bit_length() // 2 for n in known])
            # The subsets that hold a term: few of them, as the step grows with the number of terms.
            row, draw = np.nonzero(self.steps[place] >= first[owner][:, None])
            later = self.steps[place[row], draw] > first[owner[row]]
            cell = owner[row] * 2 * SUBSETS + draw
            cells, terms = np.concatenate([cell, cell[later] + SUBSETS]), np.concatenate([place[row], place[row[later]]])
            hashes = [0] * (count * 2 * SUBSETS)
            for k, term in zip(cells.tolist(), terms.tolist()):
                hashes[k] = crc32(self.codes[term], hashes[k])
            written = np.full(len(hashes), len(WRITTEN) - 1)
            written[cells] = np.array(hashes)[cells] & 0xFFFF
            found, width = WRITTEN[written].tobytes().decode(), 2 * SUBSETS * DIGITS
            for i, n in enumerate(known):
                marks.append(f"{first[i]:x}{found[i * width:(i + 1) * width]}" if n
                             else "=" + hashlib.blake2b(texts[len(marks)].as_py(), digest_size=8).hexdigest())
        return marks


def likeness(one: str, two: str) -> float:
    """Share of equal hashes among the subsets in which either text has a term, at the steps that both fingerprints hold.

    1 for equal fingerprints; 0 where no step is shared, as one text then has several times the terms of the other."""
    if one == two:
        return 1.0
    if "=" in (one[0], two[0]):
        return 0.0
    apart = int(one[0], 16) - int(two[0], 16)
    if abs(apart) > 1:
        return 0.0
    width = SUBSETS * DIGITS
    one, two = (one[1:], two[1:]) if not apart else (one[1:1 + width], two[1 + width:]) if apart > 0 else (one[1 + width:], two[1:1 + width])
    pairs = [(one[i:i + DIGITS], two[i:i + DIGITS]) for i in range(0, len(one), DIGITS)]
    used = [a == b for a, b in pairs if a != NO_TERMS or b != NO_TERMS]
    return sum(used) / len(used) if used else 0.0


def likeness_of(one: str, two: str) -> Column:
    """The ``likeness`` of two columns of fingerprints, worked out by Spark itself."""
    ones, twos = F.col(one), F.col(two)
    apart = F.conv(F.substring(ones, 1, 1), 16, 10).cast("int") - F.conv(F.substring(twos, 1, 1), 16, 10).cast("int")
    width = SUBSETS * DIGITS

    def hashes(mark: Column, ahead: Column) -> Column:
        shared = F.when(apart == 0, F.substring(mark, 2, 2 * width)).when(ahead, F.substring(mark, 2, width)).otherwise(F.substring(mark, 2 + width, width))
        return F.regexp_extract_all(shared, F.lit(f"(.{{{DIGITS}}})"))

    # Null where neither text has a term, else whether the hashes are equal: their mean, nulls aside, is the likeness.
    same = F.zip_with(hashes(ones, apart > 0), hashes(twos, apart < 0), lambda a, b: F.when((a != NO_TERMS) | (b != NO_TERMS), (a == b).cast("int")))
    counted = F.aggregate(same, F.struct(F.lit(0).alias("equal"), F.lit(0).alias("used")),
                          lambda sums, x: F.struct((sums["equal"] + F.coalesce(x, F.lit(0))).alias("equal"), (sums["used"] + x.isNotNull().cast("int")).alias("used")),
                          lambda sums: F.when(sums["used"] > 0, sums["equal"] / sums["used"]).otherwise(0.0))
    return (F.when(ones == twos, 1.0).when(ones.startswith("=") | twos.startswith("="), 0.0)
            .when(F.abs(apart) > 1, 0.0).otherwise(counted))


def with_fingerprints(docs: DataFrame, terms: list[bytes], column: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each whole text; a null text counts as empty.

    ``terms`` comes from ``lexicon``. The new column replaces one of the same name."""

    @F.arrow_udf("string")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        printer = Fingerprinter(terms)
        for texts in batches:
            yield pa.array(printer.fingerprints(texts), pa.string())

    return docs.withColumn(column, fingerprint(F.coalesce("text", F.lit("")).cast("binary")))
