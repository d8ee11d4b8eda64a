"""How far the word use of each source is from that of the other sources of its language.

The counts form a matrix of sources by terms. It is cut into blocks of terms, and
each block becomes a quadtree that stores only quadrants with a count. Two sources
are compared by walking their rows of the tree together: where both have an empty
quadrant, every term has the same price, so the whole quadrant is priced at once.

All arithmetic is in whole numbers. A source's share of a term is in billionths,
with one added to every count, so a term that a source lacks has a share too.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkstudy.llm.words import letter_runs
from sparkstudy.session import materialize

#: Counts that a task holds before it passes them on, and filled cells of a block of the matrix.
COUNTS_HELD, BLOCK_CELLS = 500_000, 250_000
#: Sources whose rows one task compares with all others, and side of a leaf of the tree.
BAND, LEAF = 512, 4


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, summed within the task."""
    counts, docs, held = defaultdict(Counter), defaultdict(Counter), 0

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in counts.items():
            size = len(terms)
            within = docs[lang, source]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * size, pa.string()), pa.array([source] * size, pa.string()), pa.array(list(terms), pa.binary()),
                 pa.array(list(terms.values()), pa.int64()), pa.array([within[t] for t in terms], pa.int64())],
                names=["lang", "source", "term", "n", "docs"])

    for batch in batches:
        langs, sources = batch.column("lang").to_pylist(), batch.column("source").to_pylist()
        for lang, source, text in zip(langs, sources, batch.column("text")):
            terms = letter_runs(text.as_py())
            group = counts[lang, source]
            held -= len(group)
            group.update(terms)
            held += len(group)
            docs[lang, source].update(set(terms))
            if held > COUNTS_HELD:
                yield from rows()
                counts.clear()
                docs.clear()
                held = 0
    yield from rows()


def term_counts(docs: DataFrame, min_docs: int = 3) -> DataFrame:
    """Occurrences ``n`` of each term by lang and source, for terms in at least ``min_docs`` documents of the language.

    ``lang_n`` is the term's count in the whole language, and ``place`` numbers the
    sources that have it, so place 1 stands once for each term."""
    named = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")],
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found = named.mapInArrow(_counted, "lang string, source string, term binary, n long, docs long")
    cells = found.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    placed = cells.select("lang", "source", F.col("term").cast("string").alias("term"), "n", F.sum("docs").over(term).alias("lang_docs"),
                          F.sum("n").over(term).alias("lang_n"), F.row_number().over(term.orderBy("source")).alias("place"))
    return placed.filter(F.col("lang_docs") >= min_docs).drop("lang_docs")


def _share(n: str, total: str) -> Column:
    """1 + the whole billionths that n + 1 is of the total plus one for each term; the product needs more than 64 bits."""
    return F.expr(f"1 + cast(1000000000 as decimal(10, 0)) * ({n} + 1) div ({total} + terms)")


def _source_table(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Every lang and source with its number, its words, its language's words and terms, and its share of a term it lacks."""
    every = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    words = counts.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    langs = counts.filter("place = 1").groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_words"))
    table = every.join(words, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0, ["words", "terms", "lang_words"])
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    return table.withColumn("row", number).withColumn("lacking", F.when(F.col("terms") > 0, _share("0", "words")))


class QuadTree:
    """A block of the matrix: shares by source and term, with the quadrants that hold a count."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, shares: np.ndarray, lacking: np.ndarray):
        self.bands = -(-len(lacking) // LEAF)
        #: A row band's shares where it has no counts; sources that only fill up the last band get share 1.
        empty = np.ones((self.bands, LEAF), np.int64)
        empty.reshape(-1)[:len(lacking)] = lacking
        self.width = int(columns.max()) + 1
        self.depth = int(max(self.bands - 1, (self.width - 1) // LEAF)).bit_length()
        #: The filled quadrants of each level, as sorted codes; level 0 holds the leaves.
        self.filled = [np.unique(self.code(rows // LEAF >> level, columns // LEAF >> level)) for level in range(self.depth + 1)]
        at = np.searchsorted(self.filled[0], self.code(rows // LEAF, columns // LEAF))
        #: The leaves' shares, followed by one empty leaf for each row band.
        self.leaves = np.repeat(np.concatenate([empty[self.filled[0] >> 32], empty])[:, :, None], LEAF, axis=2)
        self.leaves[at, rows % LEAF, columns % LEAF] = shares

    @staticmethod
    def code(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        return rows.astype(np.int64) << 32 | columns

    def find(self, level: int, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the quadrants are among the filled ones, and whether they are there."""
        codes, filled = self.code(rows, columns), self.filled[level]
        at = np.minimum(np.searchsorted(filled, codes), len(filled) - 1)
        return at, filled[at] == codes

    def leaf_pairs(self, first: int, last: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row band, other row band, column band) of all leaves that are filled for at least one of the two.

        The first row band lies in ``first`` to ``last``. A pair of empty quadrants is
        left as soon as it is met, at whatever level."""
        one = two = columns = np.zeros(1, np.int64)
        for level in range(self.depth, -1, -1):
            here = (one >= first >> level) & (one <= last >> level) & (two <= self.bands - 1 >> level)
            one, two, columns = one[here], two[here], columns[here]
            some = self.find(level, one, columns)[1] | self.find(level, two, columns)[1]
            one, two, columns = one[some], two[some], columns[some]
            if level:
                part = np.arange(8)
                one, two, columns = ((2 * v[:, None] + (part >> bit & 1)).ravel() for bit, v in enumerate((one, two, columns)))
        return one, two, columns

    def leaf(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        at, filled = self.find(0, rows, columns)
        return self.leaves[np.where(filled, at, len(self.filled[0]) + rows)]

    def compare(self, first: int, last: int) -> np.ndarray:
        """Distances of the sources in row bands ``first`` to ``last`` (rows) from all sources (columns), summed over the terms."""
        one, two, columns = self.leaf_pairs(first, last)
        shape = (last - first + 1, self.bands)
        pair = (one - first) * self.bands + two
        order = np.argsort(pair, kind="stable")
        total = np.zeros((shape[0] * shape[1], LEAF, LEAF), np.int64)
        for at in range(0, len(order), 1 << 15):
            part = order[at:at + (1 << 15)]
            p, q = self.leaf(one[part], columns[part])[:, :, None], self.leaf(two[part], columns[part])[:, None]
            starts = np.flatnonzero(np.diff(pair[part], prepend=-1))
            total[pair[part][starts]] += np.add.reduceat(((p - q) ** 2 // q).sum(axis=3), starts)
        # All other terms are lacking in both sources and have one price. This also takes back the filling of the last column band.
        p, q = self.leaves[-self.bands:, :, 0][first:last + 1, None, :, None], self.leaves[-self.bands:, :, 0][None, :, None, :]
        visited = np.bincount(pair, minlength=len(total)).reshape(*shape, 1, 1)
        total = total.reshape(*shape, LEAF, LEAF) + (p - q) ** 2 // q * (self.width - LEAF * visited)
        return total.transpose(0, 2, 1, 3).reshape(shape[0] * LEAF, shape[1] * LEAF)


def _compare_block(key: tuple, cells: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Distances within one block of terms, from one band of sources to all."""
    if cells.empty:
        return pd.DataFrame({"lang": [], "row": [], "other": [], "value": []}, dtype=object)
    lang, _, band = key
    lacking = sources.sort_values("number")["lacking"].to_numpy()
    rows, terms = cells["row"].to_numpy(), pd.factorize(cells["term"])[0]
    # Terms that the same sources have lie side by side, which leaves larger quadrants empty.
    holders = pd.Series(rows).groupby(terms).agg(["min", "max"])
    place = np.empty(len(holders), np.int64)
    place[np.lexsort((holders["max"], holders["min"]))] = np.arange(len(holders))
    tree = QuadTree(rows, place[terms], cells["share"].to_numpy(), lacking)
    first = band * BAND
    size = min(BAND, len(lacking) - first)
    found = tree.compare(first // LEAF, (first + size - 1) // LEAF)[:size, :len(lacking)]
    return pd.DataFrame({"lang": np.full(found.size, lang, object), "row": np.repeat(np.arange(first, first + size), len(lacking)),
                         "other": np.tile(np.arange(len(lacking)), size), "value": found.ravel()})


def _distances(counts: DataFrame, sources: DataFrame) -> DataFrame:
    """(lang, row, other, value): summed distance of each source from each of its language, itself included."""
    blocks = max(1, -(-counts.count() // BLOCK_CELLS))
    bands = F.explode(F.sequence(F.lit(0), F.expr(f"cast((sources - 1) div {BAND} as int)"))).alias("band")
    sized = sources.withColumn("sources", F.count("*").over(Window.partitionBy("lang")))
    cells = counts.join(sized, ["lang", "source"]).select(
        "lang", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int").alias("block"), bands, "row", "term", _share("n", "words").alias("share"))
    rows = sized.filter("terms > 0").select("lang", F.col("row").alias("number"), "lacking", "sources", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    rows = rows.select("lang", "block", bands, "number", "lacking")
    key = ["lang", "block", "band"]
    compared = cells.groupBy(*key).cogroup(rows.groupBy(*key)).applyInPandas(_compare_block, "lang string, row int, other int, value long")
    return compared.groupBy("lang", "row", "other").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """What sets each source of a language apart: (lang, source, part, item, value, rank).

    ``docs`` has text, lang and source; nulls count as empty, and other columns are
    ignored. The distance of share p from share q is floor((p - q)^2 / q). Part 'pair'
    ranks all other sources of the language by their distance, summed over its terms;
    it is 0 in a language without terms. Part 'term' gives the ``top_terms`` terms that
    the source uses more than its language does, by their distance from the language's
    share. Larger values come first, then items in UTF-8 order. An empty table gives
    no rows. Each lang has at most one row for each pair of its sources."""
    counts = materialize(term_counts(docs, min_docs), "term-counts")
    sources = materialize(_source_table(docs, counts), "term-sources")
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")

    shares = counts.join(sources, ["lang", "source"]).withColumn("p", _share("n", "words")).withColumn("q", _share("lang_n", "lang_words"))
    telling = shares.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                            F.expr("(p - q) * (p - q) div q").alias("value"))
    telling = telling.select("*", ranked).filter(F.col("rank") <= top_terms)

    other = sources.select("lang", F.col("source").alias("item"), F.col("row").alias("other"))
    pairs = sources.select("lang", "source", "row").join(other, "lang").filter("row <> other")
    pairs = pairs.join(_distances(counts, sources), ["lang", "row", "other"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    return pairs.select("*", ranked).union(telling)
