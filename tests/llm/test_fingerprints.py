"""Fingerprints of equal, edited and unrelated texts."""

import random
from zlib import crc32

import pyarrow as pa

from sparkstudy.llm import fingerprints
from sparkstudy.llm.words import letter_runs, letter_runs_of


def _texts(count, words=200):
    """Made-up texts whose words follow no language."""
    draw = random.Random(6)
    vocabulary = ["".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(4000)]
    return [" ".join(draw.choices(vocabulary, k=words)) for _ in range(count)]


def test_edits_keep_likeness_and_other_texts_have_none(spark):
    texts = _texts(400)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    terms = fingerprints.lexicon(docs)
    assert terms == sorted(terms) and len(terms) > 1000
    known = fingerprints.Fingerprinter(terms)
    marks = [known.fingerprint(t.encode()) for t in texts]
    edited = [known.fingerprint((a[:len(a) * 3 // 4] + b[:len(a) // 4]).encode()) for a, b in zip(texts, texts[1:])]
    near = [fingerprints.likeness(a, b) for a, b in zip(marks, edited)]
    far = [fingerprints.likeness(a, b) for a, b in zip(marks, marks[1:])]
    assert sum(near) / len(near) > 0.4 and sum(far) / len(far) < 0.1
    assert sum(n > f for n, f in zip(near, far)) > 0.98 * len(far)
    shuffled = texts[0].split()[::-1]
    assert known.fingerprint(" ".join(shuffled + shuffled).upper().encode()) == marks[0]  # order, repeats and case don't matter


def test_odd_texts(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "1 2 3", "x"), (4, "1 2 3", "x"), (None, "word " * 200_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    marked = fingerprints.with_fingerprints(docs, fingerprints.lexicon(docs))
    found = {r.doc_id: r.fingerprint for r in marked.collect()}
    assert marked.columns == docs.columns
    assert found[1] == found[2] != found[3] == found[4]
    assert marked.select(fingerprints.likeness_of("fingerprint", "fingerprint").alias("same")).distinct().collect() == [(1.0,)]
    assert fingerprints.lexicon(docs.limit(0)) == []


def test_likeness_across_steps():
    one = "1" + "aaaa" * 48
    assert fingerprints.likeness(one, "2" + "aaaa" * 24 + "bbbb" * 24) == 1.0  # step 2 is the second of one and the first of the other
    assert fingerprints.likeness(one, "3" + "aaaa" * 48) == 0.0
    assert fingerprints.likeness(one, "=12") == 0.0


def test_likeness_of_columns_equals_that_of_two_texts(spark):
    draw = random.Random(3)
    texts = _texts(30, 300) + _texts(30, 60) + _texts(30, 15) + ["", "1", "1"]
    known = fingerprints.Fingerprinter(sorted({w for t in texts for w in letter_runs(t.encode())}))
    marks = [known.fingerprint(t.encode()) for t in texts]
    # Made-up edits: the first words of each text, so that many pairs lie one step apart.
    marks += [known.fingerprint(t[:len(t) * draw.randrange(3, 9) // 10].encode()) for t in texts]
    pairs = [(a, b) for i, a in enumerate(marks) for b in (marks[i - len(texts)], marks[i - 1], a)]
    got = spark.createDataFrame(pairs, "a string, b string").select("a", "b", fingerprints.likeness_of("a", "b").alias("near")).collect()
    expected = {(a, b): fingerprints.likeness(a, b) for a, b in pairs}
    assert {(r.a, r.b): r.near for r in got} == expected and len(set(expected.values())) > 10


def test_texts_taken_together_equal_each_by_itself(monkeypatch):
    monkeypatch.setattr("sparkstudy.llm.words.TOGETHER", 5000)  # so that these few texts are read in several parts
    texts = [t.encode() for t in _texts(40)] + [b"", b"  ", "Été x".encode(), b"a", b"", b"no such words"]
    terms = sorted({w for t in texts[:40:2] for w in letter_runs(t)})
    known = fingerprints.Fingerprinter(terms)

    def plain(text):
        places = [i for i, t in enumerate(terms) if t in set(letter_runs(text))]
        first = len(places).bit_length() // 2
        kept = [[b"".join(known.codes[i] for i in places if known.steps[i, k] >= step) for k in range(fingerprints.SUBSETS)] for step in (first, first + 1)]
        return f"{first:x}" + "".join(f"{crc32(m) & 0xFFFF:04x}" if m else "----" for step in kept for m in step)

    marks = known.fingerprints(pa.array(texts))
    assert marks[:40] == [plain(t) for t in texts[:40]] and [m[0] for m in marks[40:]] == ["="] * 6
    read = [(owner.tolist(), runs.to_pylist()) for _, owner, runs in letter_runs_of(pa.array(texts))]
    assert len(read) > 5 and [w for _, runs in read for w in runs] == [w for t in texts for w in letter_runs(t)]
