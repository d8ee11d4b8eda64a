"""Token counts with a cache keyed by content and tokenizer digests.

Each text is reduced to a digest. Counts known for that digest and that version
of the tokenizer come from the cache; of the other texts, one per digest is
encoded, and its count is appended to the cache.
"""

from __future__ import annotations

import hashlib
import re
import sys
import types
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkstudy.session import materialize

CACHE_COLUMNS = "tokenizer string, digest binary, n_tokens long"
#: Counts of single words that a Python worker remembers before it starts afresh.
WORDS_KEPT = 300_000


def content_digest(drops_space: bool, text: str = "text") -> Column:
    """Digest of a text; null counts as empty.

    For a tokenizer that drops white space, texts that differ only in runs of spaces
    and line ends have equal counts and so share a digest."""
    content = F.coalesce(text, F.lit(""))
    return F.unhex(F.sha2(F.trim(F.regexp_replace(content, r"[ \n]+", " ")) if drops_space else content, 256))


#: Letters that stay single letters when a text is composed and lower-cased, then ASCII punctuation, which is a piece of its own.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-į]+)([!-/:-@\[-`{-~]*)")


def byte_letters() -> dict[int, str]:
    """The character by which byte-level tokenizers write each byte: itself where it is visible in Latin-1, else the next one from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class TokenCounter:
    """Counts tokens; for a tokenizer that drops white space, as the sum over words, most of which it has met before."""

    def __init__(self, definition: bytes, drops_space: bool):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.drops_space = drops_space
        self.letters = byte_letters()
        self.known: dict[str, int] = {}

    @classmethod
    def of_worker(cls, definition: bytes, version: str, drops_space: bool) -> TokenCounter:
        """The Python worker's counter for this tokenizer, which later tasks find again.

        A task brings its own copy of this module, so the counters are kept in a module that the worker owns."""
        kept = vars(sys.modules.setdefault("token_counters", types.ModuleType("token_counters")))
        name = f"{version} {drops_space}"
        if name not in kept:
            kept[name] = cls(definition, drops_space)
        return kept[name]

    def encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def count_word(self, word: str) -> int:
        plain = PLAIN_WORD.fullmatch(word)
        if not plain:
            return self.encoded(word)
        letters, marks = plain.groups()
        if marks and marks not in self.known:
            self.known[marks] = self.encoded(marks)
        piece = letters.lower()
        if not piece.isascii():
            piece = piece.encode().decode("latin-1").translate(self.letters)
        return len(self.model.tokenize(piece)) + (self.known[marks] if marks else 0)

    def count(self, text: str) -> int:
        if not self.drops_space:
            return self.encoded(text)
        words = text.replace("\n", " ").split(" ")
        missing = {w for w in words if w not in self.known}
        if missing:
            if len(self.known) > WORDS_KEPT:
                self.known.clear()
                missing = set(words)
            self.known.update([(w, self.count_word(w)) for w in missing])
        return sum(map(self.known.__getitem__, words))


def read_cache(docs: DataFrame, cache_path: str) -> DataFrame:
    """The stored counts; none if nothing has been stored there yet."""
    spark = docs.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(cache_path)
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.read.schema(CACHE_COLUMNS).parquet(cache_path)
    return spark.createDataFrame([], CACHE_COLUMNS)


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, drops_space: bool = False) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every row's whole text; a null text counts as empty.

    ``tokenizer_path`` names a tokenizers file that the driver reads and sends to the
    executors. ``cache_path`` is a folder that all executors share; new counts are
    appended to it. Set ``drops_space`` for a byte-level tokenizer that lower-cases,
    drops white space and splits letters from punctuation: it makes counting several
    times faster. Special strings inside texts are handled as the tokenizer handles
    them; none are added. An empty table gives no rows."""
    with open(tokenizer_path, "rb") as f:
        definition = f.read()
    version = hashlib.sha256(definition).hexdigest()
    docs = docs.select("doc_id", "text")
    keyed = materialize(docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                                    content_digest(drops_space).alias("digest")), "digests")
    stored = read_cache(docs, cache_path).filter(F.col("tokenizer") == version).select("digest", "n_tokens")
    missing = keyed.join(stored, "digest", "left_anti").groupBy("digest").agg(F.min("doc_id").alias("first_id"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter.of_worker(definition, version, drops_space)
        for batch in batches:
            counts = [counter.count(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(counts, pa.int64())], names=["digest", "n_tokens"])

    # The narrow side is hashed, so that the texts cross the network once and are not sorted.
    chosen = docs.join(missing.hint("shuffle_hash"), docs.doc_id.eqNullSafe(missing.first_id))
    chosen = chosen.filter(F.col("digest") == content_digest(drops_space)).select("digest", "text")
    counted = chosen.mapInArrow(encode, "digest binary, n_tokens long").dropDuplicates(["digest"])
    counted.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache_path)
    known = read_cache(docs, cache_path).filter(F.col("tokenizer") == version).dropDuplicates(["digest"])
    return keyed.join(known, "digest").select("doc_id", "n_bytes", "n_tokens")
