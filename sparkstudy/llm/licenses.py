"""Licence texts and notices in documents, found by the digest of their canonical form.

The canonical form leaves out what copies of a licence differ in: case,
punctuation, spacing, copyright lines and spellings that mean the same. A
document, or a line or paragraph of one, has a licence notice if the digest of its
entire canonical text is a known one. The terms of a licence are found anywhere in
a document: where their first words stand, the digest of as many characters as the
terms have is compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that licence texts use for one another, with the one that stands for both.
EQUIVALENT = {
    "licence": "license", "licenced": "licensed", "licences": "licenses", "sublicence": "sublicense",
    "acknowledgement": "acknowledgment", "favour": "favor", "organisation": "organization", "whilst": "while",
    "noncommercial": "non commercial", "copyright owner": "copyright holder", "copyright holders": "copyright holder", "https": "http", "v": "version", "ver": "version",
}
#: Terms of licences: SPDX identifier, first words, and length and digest of the rest, all in canonical form.
TERMS = (
    ("MIT", "permission is hereby granted free of charge", 944,
     "f2cf12937072c886a15a0de72476af080d37d0bb20250636c05f08926c5c10ed"),
    ("ISC", "permission to use copy modify and or distribute", 632,
     "cad6997abbb1b5c111192a096a8eb00b526be22ac82130ee0b58b2cea009a085"),
    ("BSD-2-Clause", "redistribution and use in source and binary forms", 1147,
     "145b59bbcf5ab0d086caf357a6aee783a9bad4332a073f13ac1cbe3ec94ccb42"),
    ("BSD-2-Clause", "redistribution and use in source and binary forms", 1143,
     "ae36e7906d310a2db5e60d6d3c293bca6b454ec287aa75864615f2bfa636b6c3"),
    ("BSD-3-Clause", "redistribution and use in source and binary forms", 1336,
     "a6228524b21ec7b0732f232ea5363b9413b9e695957d85e939a26f8478f70cad"),
    ("BSD-3-Clause", "redistribution and use in source and binary forms", 1330,
     "44ce9e3e5a3b65805a61ced21d14f8ed89ce339d945aed5aef9d6cb3bd90ccd3"),
    ("Apache-2.0", "license shall mean the terms and conditions for use reproduction and distribution", 8648,
     "d4438dee7ab7cc51d4c7d73684d499a15249b37b76702f3e9cb41c42dc3caae3"),
    ("GPL-2.0-only", "the licenses for most software are designed to take away your freedom", 14185,
     "0ba205987d04ca27347f2fe62c93de19f1008a88a95a214517286a2fc45a904d"),
    ("GPL-2.0-only", "the licenses for most software are designed to take away your freedom", 14158,
     "75f46036c302c1f0ee4783ff2affc73d5d0b543ea1c02174acc51435bc3b0dc3"),
    ("GPL-3.0-only", "the gnu general public license is a free copyleft license for", 30729,
     "546a7cd4c79156a97209b220b3b52e3a49b6b580c8d5ee61d154de03d363eba1"),
    ("LGPL-3.0-only", "this version of the gnu lesser general public license incorporates", 6864,
     "67468cdf7e3df24e0f3b47d212cc3f2385f799a97e34170b8ef58e16695ac33f"),
    ("MPL-2.0", "1 definitions 1 1 contributor means", 13591,
     "4b59acec4902a870c0bfd4bf7767ab8122a6a86b6c65ff7aaaa7cb131aa01c17"),
    ("CC0-1.0", "the laws of most jurisdictions throughout the world automatically confer", 6095,
     "1bc3a37e85db17e1a4da69c96addaed7f197af8b1314d24ad0ee527b666d5395"),
    ("CC-BY-SA-4.0", "by exercising the licensed rights defined below you accept", 13625,
     "d0f72b11fdc261fb138e508679937d23f594f169d13b1b468769a27a0b2ba307"),
)
#: SPDX identifiers with the names that notices give them.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"), "MIT": ("MIT License", "MIT"),
    "GPL-3.0-only": ("GNU General Public License, version 3", "GNU GPL v3", "GPL-3.0-only"),
    "GPL-2.0-only": ("GNU General Public License, version 2", "GNU GPL v2", "GPL-2.0-only"),
    "LGPL-3.0-only": ("GNU Lesser General Public License, version 3", "LGPL-3.0-only"),
    "BSD-3-Clause": ("BSD 3-Clause License", "BSD-3-Clause"), "BSD-2-Clause": ("BSD 2-Clause License", "BSD-2-Clause"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "MPL-2.0"), "ISC": ("ISC License", "ISC"),
    "CC-BY-4.0": ("CC BY 4.0", "CC-BY-4.0"), "CC-BY-SA-4.0": ("CC BY-SA 4.0", "CC-BY-SA-4.0"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "CC-BY-NC-4.0"), "CC0-1.0": ("CC0 1.0", "CC0-1.0"),
    "AGPL-3.0-only": ("GNU Affero General Public License, version 3", "GNU AGPL v3", "AGPL-3.0-only"),
    "EPL-2.0": ("Eclipse Public License 2.0", "EPL-2.0"), "BSL-1.0": ("Boost Software License 1.0", "BSL-1.0"),
    "Zlib": ("zlib License", "Zlib"), "Unlicense": ("Unlicense",),
}
#: Sentences that consist of a licence's name and these words.
NOTICES = ("Licensed under the {}.", "Licensed under {}.", "Released under the {}.", "Released under {}.",
           "This work is licensed under the {}.", "This work is licensed under {}.", "SPDX-License-Identifier: {}", "License: {}")
#: Up to so many known digests go to every executor whole (about 40 MB); more are joined by shuffling.
BROADCAST_ROWS = 200_000


def canonical(text: Column) -> Column:
    """A text without copyright lines, in lower case, words and numbers only, in one spelling."""
    bare = F.regexp_replace(F.lower(text), r"(?m)^[^\p{L}\n]*(copyright\b[^\p{L}\n]*[0-9(©]|©|\(c\)[^\n]*\b[12][0-9]{3}\b)[^\n]*$", " ")
    words = F.concat(F.lit(" "), F.regexp_replace(bare, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    words = F.regexp_replace(words, r" (v|ver)([0-9])", " version $2")
    for spelling, common in EQUIVALENT.items():
        words = F.replace(words, F.lit(f" {spelling} "), F.lit(f" {common} "))
    return F.trim(F.regexp_replace(words, " +", " "))


def known_licenses(spark: SparkSession, more: dict[str, list[str]] | None = None) -> DataFrame:
    """(license, digest) of the built-in notices, and of ``more``, entire texts by licence."""
    texts = [(k, n.format(name)) for k, names in NAMES.items() for name in names for n in NOTICES]
    # A choice of two licences is a notice of both.
    texts += [(k, n.format(f"{a} {word} {b}")) for a in NAMES for b in NAMES if a != b for word in ("OR", "AND") for n in NOTICES for k in (a, b)]
    texts += [(k, t) for k, ts in (more or {}).items() for t in ts]
    table = spark.createDataFrame(texts, "license string, text string")
    return table.select("license", F.sha2(canonical(F.col("text")), 256).alias("digest")).distinct()


def _terms_after(text: Column, opening: str) -> Column:
    """The licences whose terms start with ``opening`` in a canonical text, each as often as it does."""
    known = [(name, n, digest) for name, own, n, digest in TERMS if own == opening]
    name = lambda rest: F.coalesce(*[F.when(F.sha2(F.substring(rest, 1, n), 256) == digest, F.lit(name)) for name, n, digest in known])
    pieces = F.split(text, opening)
    found = F.filter(F.transform(F.slice(pieces, 2, F.size(pieces)), name), lambda x: x.isNotNull())
    return F.when(F.contains(text, F.lit(opening)), found).otherwise(F.array().cast("array<string>"))


def _parts() -> Column:
    """A text's lines, its paragraphs of several lines and the text as a whole, each with the paragraph it is in."""
    part = lambda text, at, level: F.struct(text.alias("text"), at.cast("int").alias("at"), F.lit(level).alias("level"))
    paragraphs = F.split("text", r"\n\s*\n")
    lines = F.flatten(F.transform(paragraphs, lambda p, i: F.transform(F.split(p, "\n"), lambda line: part(line, i, "line"))))
    wrapped = F.filter(F.transform(paragraphs, lambda p, i: part(p, i, "paragraph")), lambda p: F.contains(F.trim(p["text"]), F.lit("\n")) & (p["text"] != F.col("text")))
    whole = F.array(part(F.col("text"), F.lit(-1), "whole"))
    return F.when(F.contains("text", F.lit("\n")), F.concat(lines, wrapped, whole)).otherwise(whole)


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """doc_id, the licences found (sorted, each once) and n_matches, for every row.

    Each line, each paragraph and each whole text is looked up, and the terms of licences anywhere in
    the text. n_matches counts places: a notice counts once, though its line, its paragraph and its text
    may have the same canonical form. Null and empty texts, and texts under no known licence, have an
    empty list; an empty table gives no rows. Rows that repeat a doc_id share their findings."""
    forms = docs.select("doc_id", F.explode(_parts()).alias("p")).select("doc_id", "p.at", "p.level", canonical(F.col("p.text")).alias("form"))
    terms = F.when(F.col("level") == "whole", F.concat(*[_terms_after(F.col("form"), o) for o in sorted({t[1] for t in TERMS})]))
    looked_up = forms.select("doc_id", "at", "level", F.sha2("form", 256).alias("digest"), terms.alias("terms"))
    by_digest = known.groupBy("digest").agg(F.collect_set("license").alias("named"))
    by_digest = F.broadcast(by_digest) if known.count() <= BROADCAST_ROWS else by_digest
    matched = looked_up.join(by_digest, "digest", "left").filter(F.col("named").isNotNull() | (F.size("terms") > 0))
    count = lambda level: F.count_if((F.col("level") == level) & F.col("named").isNotNull()).alias(level)
    places = matched.groupBy("doc_id", "digest", "at").agg(
        F.first("named").alias("named"), F.first("terms", ignorenulls=True).alias("terms"), count("line"), count("paragraph"), count("whole"))
    notices = places.groupBy("doc_id", "digest").agg(
        F.first("named").alias("named"), F.first("terms", ignorenulls=True).alias("terms"),
        F.greatest(F.sum(F.greatest("line", "paragraph")), F.max("whole")).alias("n"))
    none = F.array().cast("array<string>")
    found = notices.groupBy(F.col("doc_id").alias("id")).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.concat(F.coalesce("named", none), F.coalesce("terms", none)))))).alias("found"),
        F.sum(F.col("n") + F.size(F.coalesce("terms", none))).alias("n"))
    joined = docs.select("doc_id").join(found, F.col("doc_id").eqNullSafe(F.col("id")), "left")
    return joined.select("doc_id", F.coalesce("found", none).alias("licenses"), F.coalesce("n", F.lit(0)).alias("n_matches"))
