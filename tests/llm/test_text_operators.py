"""Decontamination, line dedup, licences, private data, tokens and toxicity on small made-up rows."""

import os
import pickle
import random
import re
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkstudy.llm import decontaminate, licenses, lines, private, tokens, toxicity

RNG = random.Random(11)
VOCABULARY = ["".join(RNG.choices("abcdefghij", k=6)) for _ in range(3000)]


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""


def prose(n, rng=RNG):
    return " ".join(rng.choices(VOCABULARY, k=n))


def test_benchmark_passages_are_found_and_clean_texts_left(spark, docs_of):
    items = [prose(n) for n in (15, 30, 60, 150)]
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, ""), (None, "x")], "item_id long, text string")
    changed = items[1].split()
    changed[4], changed[20] = "other", "words"
    rows = [(i, prose(90) + " " + t + " " + prose(70)) for i, t in enumerate(items)]
    rows += [(10, prose(40) + "\n" + " ".join(changed).upper() + "!"), (11, prose(400)), (12, None), (13, ""), (14, prose(9000) + " " + items[0])]
    found = decontaminate.with_benchmark_hits(docs_of(*rows), benchmark)
    hits = {r.doc_id: {h.item_id for h in r.hits} for r in found.collect()}
    assert hits == {0: {0}, 1: {1}, 2: {2}, 3: {3}, 10: {1}, 11: set(), 12: set(), 13: set(), 14: {0}}
    assert decontaminate.keep_clean(docs_of(*rows), benchmark.limit(0)).count() == len(rows)


def test_no_copy_is_missed_among_many_passages(docs_of, spark):
    rng = random.Random(3)
    weights = [1 / (i + 5) for i in range(len(VOCABULARY))]  # a few words are frequent, as in real texts
    natural = lambda n: rng.choices(VOCABULARY, weights, k=n)
    passages = [natural(rng.randrange(15, 60)) for _ in range(2000)]
    rows = []
    for i, passage in enumerate(passages):
        copy = list(passage)
        for k in rng.sample(range(len(copy)), len(copy) // 4 if i % 2 else 0):
            copy[k] = "changed"
        rows.append((i, " ".join(natural(rng.randrange(60, 140)) + copy + natural(100))))
    benchmark = spark.createDataFrame([(i, " ".join(p)) for i, p in enumerate(passages)], "item_id long, text string")
    found = decontaminate.with_benchmark_hits(docs_of(*rows), benchmark).select("doc_id", "hits.item_id").collect()
    assert [r.doc_id for r in found if r.doc_id not in r.item_id] == []


def test_edited_copy_is_found_anywhere_in_a_very_long_text():
    passage = [f"word{i}" for i in range(60)]
    column = {w: i for i, w in enumerate(passage)}
    index = decontaminate.PassageIndex.build(pd.DataFrame({"item_id": [5], "words": [passage], "answer": [None]}), column, np.ones(60))
    edited = ["changed" if i % 4 == 1 else w for i, w in enumerate(passage)]
    for before in range(131_072 - 60, 131_072 + 40, 7):
        assert index.search(" ".join(["x"] * before + edited + ["x"] * 200)) == [(5, 0.75)]


def test_common_subsequence_matches_dynamic_programme():
    for _ in range(50):
        a, b = RNG.choices("abcd", k=RNG.randrange(1, 70)), RNG.choices("abcd", k=RNG.randrange(90))
        row = [0] * (len(b) + 1)
        for x in a:
            last = 0
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], last + 1 if x == y else max(row[j], row[j - 1])
        assert decontaminate.common_subsequence(a, b) == row[-1]


def edits_within_one(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + 1:] == b[i + 1:] or a[i:] == b[i + 1:] or a[i + 1:] == b[i:]


def test_line_dedup_matches_brute_force(docs_of):
    pool = [prose(n) for n in (1, 2, 12, 40)] + ["x", "xy", "é", "same"]
    rows = [(99, None), (98, ""), (97, "\n \n")]
    for i in range(40):
        text = []
        for _ in range(4):
            line, at = RNG.choice(pool), RNG.randrange(3)
            k = RNG.randrange(len(line) + 1)
            text.append([line, line[:k] + line[k + 1:], line[:k] + RNG.choice("qz") + line[k + RNG.randrange(2):]][at])
        rows.append((i, "\n".join(text)))
    seen, expected = [], {99: None}
    for i, text in sorted(r for r in rows if r[1] is not None):
        kept = []
        for line in text.split("\n"):
            if not line.strip(" ") or not any(edits_within_one(line, s) for s in seen):
                kept.append(line)
            if line.strip(" "):
                seen.append(line)
        expected[i] = "\n".join(kept)
    assert {r.doc_id: r.text for r in lines.drop_repeated_lines(docs_of(*rows)).collect()} == expected


def test_members_are_kept_and_others_dropped(spark):
    rows = spark.range(20_000).select(F.xxhash64("id").alias("h"), "id")
    kept = lines.only_in(rows, "h", rows.filter("id % 7 = 3").select("h"))
    assert sorted(r.id for r in kept.collect()) == list(range(3, 20_000, 7))


def test_edits_are_found_at_every_place_of_a_long_line(docs_of):
    rng = random.Random(9)
    rows = []
    for size in (63, 64, 65, 127, 128, 129, 200, 100_000):
        line = "".join(rng.choices("abc é𝄞", k=size - 1)) + "x"
        for at in {0, 1, size // 2 - 1, size // 2, 62, 63, size - 65 if size > 65 else 2, size - 2, size - 1}:
            changed = rng.choice([line[:at] + "Q" + line[at:], line[:at] + "Q" + line[at + 1:], line[:at] + line[at + 1:]])
            rows += [(len(rows), changed)] if rows and rows[-1][1] == line else [(len(rows), line), (len(rows) + 1, changed)]
        rows.append((len(rows), line[:5] + "QQ" + line[5:-9] + "QQ" + line[-9:]))
    got = {r.doc_id: r.n_dropped for r in lines.drop_repeated_lines(docs_of(*rows)).collect()}
    seen = []
    for i, line in rows:
        assert got[i] == any(edits_within_one(line, s) for s in seen), (i, len(line))
        seen.append(line)


def test_licences_are_found_in_any_spelling(spark, docs_of):
    full = "Copyright (c) 2001 Someone\n\n" + MIT.replace("sublicense", "sublicence").upper()
    rows = [(1, full), (2, "text\nLicenced under the Apache Licence, version 2.0\nmore"), (3, "the MIT License is short"), (4, None), (5, "")]
    found = {r.doc_id: r.licenses for r in licenses.scan_licenses(docs_of(*rows), licenses.known_licenses(spark)).collect()}
    assert found == {1: ["MIT"], 2: ["Apache-2.0"], 3: [], 4: [], 5: []}


def test_licence_terms_are_found_anywhere_in_a_text(spark, docs_of):
    changed = MIT.replace("free of charge", "for a fee")
    rows = [(1, "MIT License\n\nCopyright (c) 2001 Someone\n\n" + MIT), (2, "A program.\n" + MIT.replace(" ", "\n") + "\nAn end."), (3, changed),
            (4, "Text.\n\nThis work is licensed under the\nApache License, Version 2.0.\n\nMore."), (5, changed + MIT + MIT)]
    found = {r.doc_id: (r.licenses, r.n_matches) for r in licenses.scan_licenses(docs_of(*rows), licenses.known_licenses(spark)).collect()}
    assert found == {1: (["MIT"], 1), 2: (["MIT"], 1), 3: ([], 0), 4: (["Apache-2.0"], 1), 5: (["MIT"], 2)}


def test_a_notice_counts_once_wherever_it_stands(spark, docs_of):
    notice = "Licensed under the MIT License."
    rows = [(1, notice + "\n"), (2, f"{notice}\n{notice}"), (3, f"Copyright 2001 Someone\n{notice}\n\nText."), (4, "SPDX-License-Identifier: MIT OR Apache-2.0"),
            (5, f"{notice}\n\nLicensed under the\nMIT License.\n\nText."), (6, "Released under the GNU AGPL v3."), (7, "Licensed under the\nMIT License.")]
    found = {r.doc_id: (r.licenses, r.n_matches) for r in licenses.scan_licenses(docs_of(*rows), licenses.known_licenses(spark)).collect()}
    assert found == {1: (["MIT"], 1), 2: (["MIT"], 2), 3: (["MIT"], 1), 4: (["Apache-2.0", "MIT"], 1), 5: (["MIT"], 2), 6: (["AGPL-3.0-only"], 1), 7: (["MIT"], 1)}
    assert licenses.scan_licenses(docs_of(*rows).limit(0), licenses.known_licenses(spark)).count() == 0


def test_long_licences_are_found_with_and_without_title(spark, docs_of):
    folder = "/usr/share/common-licenses"
    names = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0-only", "GPL-3": "GPL-3.0-only", "LGPL-3": "LGPL-3.0-only", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0"}
    if not all(os.path.exists(f"{folder}/{n}") for n in names):
        pytest.skip("the system has no licence texts")
    texts = [open(f"{folder}/{n}").read() for n in names]
    rows = [(i, t) for i, t in enumerate(texts)] + [(10 + i, "\n".join(t.strip().split("\n")[3:])) for i, t in enumerate(texts)]
    found = {r.doc_id: r.licenses for r in licenses.scan_licenses(docs_of(*rows), licenses.known_licenses(spark)).collect()}
    assert found == {k + i: [name] for k in (0, 10) for i, name in enumerate(names.values())}


def test_private_spans_have_exact_positions(docs_of):
    # Every address, number and credential here is made up for the test.
    secret = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    text = f"é mail a.b@c.example.org, x@y.z 1.2.3.4.5 999.1.1.1 card 4111 1111 1111 1111 or 4111111111111112 +1 (017) 555-7713 token = \"{secret}\""
    spans = {r.doc_id: r.spans for r in private.find_private(docs_of((1, text), (2, None), (3, ""), (4, "7" * 50_000 + "a" * 50_000))).collect()}
    assert [(s.kind, s.value) for s in spans[1]] == [
        ("email", "a.b@c.example.org"), ("email", "x@y.z"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (017) 555-7713"), ("secret", secret)]
    assert all(text[s.start:s.end] == s.value for s in spans[1])
    assert not spans[2] and not spans[3]


@pytest.mark.parametrize("others", [0, 60])
def test_short_passwords_are_found_by_what_announces_them(docs_of, others):
    # Every credential here is made up for the test.
    texts = ["login with password: hunter2.", "pwd=sunshine", 'x = {"Passwort": "Kätzchen!"}', "the key: patience and time", "the password is long, hunter3"]
    tokens_too = [(10 + i, f'token = "{RNG.randrange(16**39, 16**40):x}"') for i in range(others)]
    found = {r.doc_id: [(s.kind, s.value, s.start) for s in r.spans] for r in private.find_private(docs_of(*enumerate(texts), *tokens_too)).collect()}
    expected = {0: "hunter2", 1: "sunshine", 2: "Kätzchen!"}
    assert {i: found[i] for i in range(3)} == {i: [("secret", v, texts[i].index(v))] for i, v in expected.items()}
    assert not found[3] and not found[4] and all(len(found[i]) == 1 for i, _ in tokens_too)


def test_reliability_separates_agreeing_labelers():
    weights = private.fit_reliability({(1, 1, 1): 40, (0, 0, 0): 50, (1, 0, 0): 6, (0, 1, 1): 4})
    score = lambda votes: weights[0] + sum(w * v for w, v in zip(weights[1:], votes))
    assert score((1, 1, 1)) > 0 and score((0, 1, 1)) > 0 and score((0, 0, 0)) < 0 and score((1, 0, 0)) < 0


def test_token_counts_equal_the_library(spark, docs_of, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(1, None), (2, ""), (3, " Hello,  world.\n\n<|endoftext|> ΑΣ. it's 5. a.. é. \t3,4,"), (4, "same text"), (5, "same  text"), (6, "word " * 30_000)]
    library = tokenizers.Tokenizer.from_file(path)
    expected = {i: len(library.encode(t or "", add_special_tokens=False)) for i, t in rows}
    cache = str(tmp_path / "cache")
    for _ in range(2):
        got = tokens.count_tokens(docs_of(*rows), path, cache, drops_space=True)
        assert {r.doc_id: r.n_tokens for r in got.collect()} == expected
    assert spark.read.parquet(cache).count() == 4  # the second call found every text in the cache


def test_word_counts_equal_the_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    with open(path, "rb") as f:
        counter = tokens.TokenCounter(f.read(), drops_space=True)
    pieces = ["İ", ".", ",", "'", "'s", "!!", "a", "Straße", "É", "µ", "ª", "į", "İ", "Σ", "\u0301", "\u0958", "8", " ", "\n", "\t", "\u00a0", "<|endoftext|>", "THE", "ŉ", "K", "ﬁ"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(pieces, k=rng.randrange(1, 12))) for _ in range(20_000)]
    assert [t for t in texts if counter.count(t) != len(library.encode(t, add_special_tokens=False))] == []


def test_toxicity_learns_words_from_labels(spark, docs_of):
    rng = random.Random(2)
    rows = [(i, prose(60, rng) + (" grobbel snark" if i % 5 == 0 else "")) for i in range(200)]  # made-up insults
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(150)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    docs = docs_of(*rows, (500, None), (501, ""))
    model = toxicity.fit_toxicity(docs, labels)
    got = {r.doc_id: r for r in toxicity.with_toxicity(docs, model).collect()}
    assert all((got[i].score >= 0.7) == (i % 5 == 0) for i in range(150, 200))
    assert got[500].score == got[501].score < 0.1 and not got[500].evidence
    assert all(e.toxic == 1 for e in got[155].evidence)
    empty = toxicity.fit_toxicity(docs, labels.limit(0))
    assert {r.score for r in toxicity.with_toxicity(docs, empty).select("score").collect()} != {None}


def test_toxicity_finds_a_copy_of_any_example(spark, docs_of):
    rng = random.Random(5)
    texts = {i: prose(60, rng) + (" grobbel snark" if i % 5 == 0 else "") for i in range(150)}  # made-up insults
    rare = " ".join(f"odd{i}word" for i in range(40))  # made up: toxic by its label alone, no word of it occurs elsewhere
    docs = docs_of(*texts.items(), (900, rare), (901, rare + " " + texts[1].split()[0]), (902, texts[1]))
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in texts] + [(900, 1)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.with_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    assert got[901].evidence[0].doc_id == 900 and got[901].score >= 0.7
    assert got[902].evidence[0] == (1, 1.0, 0) and got[902].score < 0.1


@pytest.mark.parametrize("common", [0.0, 0.125, 1.0])
def test_toxicity_neighbours_equal_brute_force(monkeypatch, common):
    monkeypatch.setattr(toxicity, "COMMON", common)
    monkeypatch.setattr(toxicity, "BLOCK", 128)
    rng = np.random.default_rng(4)
    held = (rng.random((3000, 200)) < 1 / np.arange(1, 201)) * rng.integers(1, 5, (3000, 200))
    held[2000:2020] = held[:20]
    gain = rng.uniform(1, 9, 200)
    found = [(np.flatnonzero(h).astype(np.int32), h[h > 0].astype(np.int32)) for h in held]
    examples = pa.table({"doc_id": range(3000), "toxic": [0] * 3000, "terms": [t for t, _ in found], "weights": [toxicity.unit_vector(t, n, gain) for t, n in found]})
    model = toxicity.ToxicityModel.build({str(k): k for k in range(200)}, gain, examples)
    weights = np.where(held > 0, 1 + np.log(np.maximum(held, 1)), 0) * gain
    unit = weights / np.sqrt((weights ** 2).sum(axis=1, keepdims=True))
    for row, (rows, near) in enumerate(model.nearest(found[:100])):
        cosines = unit @ unit[row]
        assert np.allclose(near, np.sort(cosines)[::-1][:toxicity.NEIGHBOURS], atol=2e-6)
        assert np.allclose(near, cosines[rows], atol=2e-6) and len(set(rows)) == toxicity.NEIGHBOURS


def test_toxicity_index_needs_little_more_memory_than_it_holds():
    rng = np.random.default_rng(8)
    words = pa.array([f"w{k}" for k in range(50_000)])
    held = [np.unique(rng.integers(0, len(words), 400, dtype=np.int32)) for _ in range(6000)]
    examples = pa.table({"doc_id": range(6000), "toxic": [0] * 6000, "terms": held, "weights": [np.ones(len(h), np.float32) for h in held]})
    tracemalloc.start()
    try:
        model = toxicity.ToxicityModel.build(toxicity.Vocabulary(words), np.ones(len(words)), examples)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    sent = pickle.dumps(model)
    assert len(model.postings) == sum(map(len, held)) and most < 2.5 * len(sent)
    assert pickle.loads(sent).terms.get("w7", -1) == 7


def test_words_split_on_punctuation():
    assert decontaminate.words_of("A-b, c!!\nD") == re.findall(r"\w+", "a-b, c!!\nd")
