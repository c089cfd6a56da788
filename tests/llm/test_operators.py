"""The text operators against brute-force versions on small made-up rows, odd ones included."""

import math
import os
import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from feedlens.llm.decontaminate import contamination, drop_contaminated, find_passages
from feedlens.llm.license_scan import TEMPLATES, file_licences
from feedlens.llm.line_dedup import drop_repeated_lines
from feedlens.llm.mixing import mix_sources, mixed_documents
from feedlens.llm.near_dedup import drop_near_duplicates, near_duplicates
from feedlens.llm.quality import keep_good, score_quality
from feedlens.llm.repeated_text import drop_repeated_text
from feedlens.llm.token_counts import count_tokens, counter, frequent_lengths
from feedlens.llm.toxicity import Restorer, character_model, score_toxicity
from feedlens.llm.vector_search import top_matches

# The extra columns have names that operators use inside.
DOCS = "doc_id LONG, text STRING, source STRING, id LONG, row STRING, size INT, label INT, name STRING"


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghié", k=rng.randint(1, 7))) for _ in range(300)]

    def line(n: int) -> str:
        return " ".join(rng.choices(words, k=n))

    shared = "\n".join(line(9) for _ in range(5))
    texts: list[str | None] = [line(rng.randint(1, 60)) + "\n" + line(12) for _ in range(30)]
    base = line(80)
    texts += [base, base, base.replace(words[3], "x"), base + " one more", base.upper()]
    texts += [f"{line(20)}\n{shared}\n{line(20)}", f"{shared}\n\n{line(8)}", shared, "ab " * 400, line(4000)]
    return [*texts, None, "", " \n\t ", "<|endoftext|> hi", "a", "日本 ok 🙂"]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", 7, "r", 1, 0, "n") for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("crowded", [64, 0])
def test_near_duplicates(docs, none, texts, monkeypatch, crowded):
    monkeypatch.setattr("feedlens.llm.near_dedup.CROWDED", crowded)
    monkeypatch.setattr("feedlens.llm.near_dedup.FIRST_COMPARED", 8 if crowded else 0)  # leaves all links to the second search
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(t))
        sets[i] = set(zip(*(w[k:] for k in range(4)), strict=False)) if len(w) >= 4 else {tuple(w)} - {()}
    name = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((name[a], name[b]))
            name = {i: low if n == high else n for i, n in name.items()}
    want = {(i, len(sets[i]), name[i], name[i] == i) for i in sets}
    assert set(map(tuple, near_duplicates(docs, width=4).collect())) == want
    assert near_duplicates(none).count() == 0
    assert drop_near_duplicates(docs).columns == docs.columns


def test_texts_from_one_template(spark):
    """Made-up forms that share two thirds of their words: none is similar but the two changed in one word."""
    head, tail = (" ".join(f"{side}{i}" for i in range(100)) for side in "ht")
    rows = [(i, " ".join([head, *(f"x{i}y{j}" for j in range(40)), tail])) for i in range(150)]
    rows += [(900, rows[7][1].replace("h50", "other")), (901, rows[8][1] + " more")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id LONG, text STRING"))
    assert {(r.doc_id, r.component_id) for r in got.where("not kept").collect()} == {(900, 7), (901, 8)}


def test_repeated_text(docs, none, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(b[p : p + 200] for b in data.values() for p in range(len(b) - 199))
    want = {}
    for i, b in data.items():
        gone = bytearray(len(b))
        for p in range(len(b) - 199):
            if seen[b[p : p + 200]] > 1:
                gone[p : p + 200] = b"\1" * 200
        want[i] = (len(b), sum(gone), len(re.findall(b"\1+", gone)), bytes(x for x, g in zip(b, gone, strict=True) if not g))
    assert any(w[1] for w in want.values())
    assert {r[0]: (*r[1:4], bytes(r[4])) for r in drop_repeated_text(docs).collect()} == want
    assert drop_repeated_text(none).count() == 0


def test_repeated_lines(docs, none, texts):
    first, runs = {}, {}
    for i, t in texts.items():
        lines = [(k, x.strip(" ")) for k, x in enumerate((t or "").split("\n")) if x.strip(" ")]
        runs[i] = [lines[k : k + 3] for k in range(len(lines) - 2)]
        for run in runs[i]:
            first.setdefault(tuple(x for _, x in run), (i, run[0][0]))
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in drop_repeated_lines(docs).collect()}
    for i, t in texts.items():
        gone = {k for run in runs[i] if first[tuple(x for _, x in run)] != (i, run[0][0]) for k, _ in run}
        assert got[i] == (t if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if k not in gone), len(gone))
    assert drop_repeated_lines(none).count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 20, 50])
def test_contamination(spark, docs, none, texts, block_bytes):
    items = [(1, texts[3]), (2, texts[39]), (2, texts[39]), (3, "AB"), (4, None), (5, ""), (None, "hi"), (6, texts[30])]
    word, windows, want = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), {}, {}
    for item, text in items:
        w = word.findall(lower(text))
        for k in range(max(len(w) - 12, 1) if w else 0):
            windows.setdefault(tuple(w[k : k + 13]), set()).add(item)
    for i, t in texts.items():
        w, hit, held = word.findall(lower(t)), set(), set()
        for window, names in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    held |= names - {None}
        want[i] = (len(w), len(hit), sorted(held))
    benchmark = spark.createDataFrame(items, "item_id LONG, text STRING")
    got = find_passages(docs, benchmark, block_bytes=block_bytes).collect()
    assert {r["doc_id"]: (r["n_words"], sum(s["end"] - s["start"] for s in r["spans"]), sorted(r["items"])) for r in got} == want
    assert contamination(docs, benchmark.limit(0)).where("n_hit > 0 or contaminated").isEmpty()
    assert drop_contaminated(none, benchmark).columns == docs.columns


def test_mix(docs, none, texts):
    rows = mix_sources(docs).collect()
    assert [r["size"] for r in sorted(rows, key=lambda r: r["doc_id"])] == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts.values()]
    totals = {r["source_size"]: r["target"] for r in rows}
    assert sum(totals.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    for size, target in totals.items():
        assert target <= 2 * size + 1e-6 and abs(sum(r["taken"] for r in rows if r["source_size"] == size) - target) <= 1
    assert all(r["taken"] <= 2 * r["size"] for r in rows) and rows == mix_sources(docs).collect()
    assert all(len(re.findall(r"[^\x20\x09-\x0D]+", r["text"])) == r["taken"] for r in mixed_documents(docs).collect())
    assert mix_sources(none).count() == 0


def test_token_counts(docs, none, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    want = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in texts.items()}
    assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in count_tokens(docs, file).collect()} == want
    assert count_tokens(none, file).count() == 0


def test_token_lookup_of_all_scripts():
    texts = ["今日は、カタカナ。 ok", "ёлка и  ёж\n\n 5 €", "🙂🙂 hi 👩‍👩‍👧 e\u0301 \u00a0x\u3000 y", "हिन्दी में  ", "\u200bא ب\x00\x85z"]
    split = pre_tokenizers.ByteLevel(add_prefix_space=False)
    merges = list(dict.fromkeys(pair for t in [*texts, "hello hello"] for piece, _ in split.pre_tokenize_str(t) for pair in pairwise(piece)))
    vocabulary = dict.fromkeys([*sorted(split.alphabet()), *map("".join, merges)])
    library = Tokenizer(models.BPE({token: i for i, token in enumerate(vocabulary)}, merges))
    library.pre_tokenizer, library.decoder = split, decoders.ByteLevel()
    count = counter(library.to_str(), frequent_lengths(library))
    assert count(texts) == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    assert counter(library.to_str(), {" hello": 1000})(["🙂 hello"])[0] > 1000  # a made-up length shows that the table is used


def test_vector_search(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 4) / 2]) for i in range(60)]  # many ties
    odd = [(60, None), (61, [None, 1.0]), (62, [math.nan, 1.0, 1.0, 1.0]), (63, [math.inf] * 4), (None, [1.0] * 4), (64, []), (65, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id LONG, embedding ARRAY<FLOAT>")
    good = {i: np.floor(256 * np.array([*v, 0, 0, 0, 0][:4])) for i, v in [*rows, (64, []), (65, [1.0])]}
    want = set()
    for q in range(0, 66, 10):
        if q in good:
            best = sorted((-int(good[q] @ v), i) for i, v in good.items() if i != q)[:5]
            want |= {(q, n, i, -s) for n, (s, i) in enumerate(best, 1)}
    got = top_matches(table, F.col("vec_id") % 10 == 0, query_rows=3, slice_rows=20)
    assert set(map(tuple, got.collect())) == want
    assert top_matches(table.limit(0), F.lit(True)).count() == 0


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: shouted ones are of low quality, those with a made-up swear word are toxic."""
    rng = random.Random(8)
    rows = []
    for i in range(400):
        words = ["".join(rng.choices("abcdeklmnort", k=rng.randint(2, 8))) for _ in range(60)]
        bad, toxic = i % 4 == 0, i % 5 == 0
        if toxic:
            for at in rng.sample(range(60), 3):
                words[at] = rng.choice(["grobnik", "zlarf"])
        rows.append((i, " ".join(words).upper() if bad else " ".join(words), int(not bad), int(toxic)))
    return spark.createDataFrame(rows, "doc_id LONG, text STRING, quality INT, toxic INT")


def test_quality(docs, none, labelled):
    labels, learn = labelled.select("doc_id", "quality"), F.col("doc_id") % 2 == 0
    held_out = score_quality(labelled.drop("quality"), labels, learn).join(labels, "doc_id").where("doc_id % 2 = 1")
    assert held_out.where((F.col("score") >= 0.7) != (F.col("quality") == 1)).count() == 0
    assert score_quality(docs, labels.limit(0), learn).where("score = 0.5").count() == docs.count()
    assert keep_good(labelled, labels, learn).count() == 300
    assert score_quality(none, labels, learn).count() == 0


def test_toxicity(spark, docs, labelled):
    labels, learn = labelled.select("doc_id", "toxic"), F.col("doc_id") % 3 != 0
    disguised = spark.createDataFrame([(1000, "so gr0bn1k you"), (1001, "z l a r f again"), (1002, "zlaaaarf!!"), (1003, "clean words"), (1004, None), (1005, "")], "doc_id LONG, text STRING")
    got = {r["doc_id"]: r["score"] for r in score_toxicity(labelled.select("doc_id", "text").unionByName(disguised), labels, learn).collect()}
    assert all((got[r["doc_id"]] >= 0.5) == (r["toxic"] == 1) for r in labels.collect())
    assert [got[i] >= 0.5 for i in range(1000, 1006)] == [True, True, True, False, False, False]
    assert score_toxicity(docs, labels.limit(0), learn).count() == docs.count()
    assert Restorer(character_model(docs)).words(None) == []


@pytest.fixture(scope="module")
def restorer(spark):
    """Knows the letters of a few made-up sentences."""
    text = "you are a moron and they are idiots. idiots are here, you moron. what a fool you are, a moron is a fool. "
    return Restorer(character_model(spark.createDataFrame([(text * 20,)], "text STRING")))


@pytest.mark.parametrize(("text", "words"), [
    ("you are a m o r o n", {"a", "moron"}), ("i d i o t s a r e here", {"idiots", "are"}), ("a m 0 r 0 n i s a f o o l", {"moron", "is", "fool"}),
])
def test_spaced_words(restorer, text, words):
    assert words <= set(restorer.words(text))


def test_spaced_words_by_letters_of_other_texts(spark):
    """The letters come from licence texts, which hold none of the insults."""
    texts = [(t,) for versions in TEMPLATES.values() for t in versions]
    restorer = Restorer(character_model(spark.createDataFrame(texts, "text STRING")))
    assert {"idiots", "are", "here"} <= set(restorer.words("i d i o t s a r e h e r e"))
    assert {"these", "idiots"} <= set(restorer.words("t h e s e i d i 0 t s"))


@pytest.mark.parametrize(("text", "words"), [
    ("you idiot,moron", {"idiot", "moron"}), ("an idiot.Then more", {"idiot", "then"}), ("m0ron/f00l", {"moron", "fool"}), ("id!ot", {"idiot"}),
    ("m" + "o" * 5000 + "ron", {"moron"}), (",".join(["you", "are", "fool"] * 2000 + ["m0ron"]), {"fool", "moron"}),
])
def test_words_without_spaces(restorer, text, words):
    assert words <= set(restorer.words(text))


def test_licences(spark):
    rows = [
        ("a/LICENSE", "Released under the MIT License."), ("a/x.txt", "text"), ("a/b/y.txt", None), ("a/b/z.txt", "z\nLicensed under the Apache License, Version 2.0."),
        ("a/b/c/COPYING", "This work is licensed under the GNU General Public License, version 3."), ("a/b/c/d/w.txt", ""), ("top.txt", "no licence here"), (None, "x"), ("a/x.txt", "text"),
    ]
    got = Counter((r["path"], r["licence"], r["declared_in"]) for r in file_licences(spark.createDataFrame(rows, "path STRING, text STRING")).collect())
    assert got == Counter([
        ("a/LICENSE", "MIT", "a/LICENSE"), ("a/x.txt", "MIT", "a"), ("a/x.txt", "MIT", "a"), ("a/b/y.txt", "MIT", "a"), ("a/b/z.txt", "Apache-2.0", "a/b/z.txt"),
        ("a/b/c/COPYING", "GPL-3.0", "a/b/c/COPYING"), ("a/b/c/d/w.txt", "GPL-3.0", "a/b/c"), ("top.txt", None, None), (None, None, None),
    ])


BSD_FILE = """Copyright (c) 2011, Jane Roe and others
All rights reserved.

Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

    * Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
    * Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
    * Neither the name of Example Works nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
"""
GPL_HEADER = """/* frob.c - turn things round
 * Copyright (C) 2009 Jane Roe
 *
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 */
int main() { return 0; }
"""


def test_real_notices(spark):
    """Notices as files have them, with made-up names of people and works."""
    full = {name: next(t for t in texts if len(t) > 5000) for name, texts in TEMPLATES.items() if "GPL" in name}
    files = {
        "bsd/LICENSE": (BSD_FILE, "BSD-3-Clause"), "bsd/src/a.c": ("int a;", "BSD-3-Clause"),
        "b.py": ("#!/usr/bin/env python\n# SPDX-License-Identifier: Apache-2.0\nimport os\n", "Apache-2.0"), "c.js": ("// SPDX-License-Identifier: MIT\nlet x = 1\n", "MIT"),
        "d.rs": ("// SPDX-License-Identifier: GPL-2.0-or-later\n", "GPL-2.0"), "e.c": (GPL_HEADER, "GPL-2.0"), "f.c": (GPL_HEADER.replace("version 2", "version 3"), "GPL-3.0"),
        "g.js": ("/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n * file, You can obtain one at http://mozilla.org/MPL/2.0/. */\nlet y\n", "MPL-2.0"),
        "h.txt": ("A story.\nThis work is licensed under the GNU General\nPublic License, version 3.\nThe end.", "GPL-3.0"),
        "i.txt": ("She lost her driving licence and went home by train.", None), "j.txt": ("The band kept the copyright of all its songs.", None),
    } | {f"{name}/COPYING": (" ".join(text.split()), name) for name, text in full.items()}
    got = file_licences(spark.createDataFrame([(p, t) for p, (t, _) in files.items()], "path STRING, text STRING")).collect()
    assert {r["path"]: r["licence"] for r in got} == {p: name for p, (_, name) in files.items()}
