"""Documents without ids, repeated rows and columns named like the operators' own, through each step that drops or repeats rows."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedlens.llm.decontaminate import contamination, drop_contaminated
from feedlens.llm.mixing import mix_sources, mixed_documents
from feedlens.llm.near_dedup import drop_near_duplicates

PASSAGE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
OTHER = "zero " + " ".join(f"w{i}" for i in range(30))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (1, PASSAGE), (1, PASSAGE), (None, PASSAGE), (None, PASSAGE), (None, "a clean text"), (None, None), (2, OTHER), (3, OTHER), (4, "a clean text"),
        (5, "a b c d e"), (5, "a b c d e"), (None, "f g h"), (6, ""),
    ]
    rows = [(i, text, None if n % 3 else "web", n, "e", 7, "r") for n, (i, text) in enumerate(rows)]
    return spark.createDataFrame(rows, "doc_id LONG, text STRING, source STRING, gone INT, key STRING, id INT, row STRING")


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, PASSAGE), (2, OTHER), (None, "nothing of this kind"), (3, None)], "item_id LONG, text STRING")


@pytest.mark.parametrize("block_bytes", [1, 1 << 20])
def test_contamination_by_row(docs, benchmark, block_bytes):
    got = contamination(docs, benchmark, block_bytes=block_bytes)
    items = {PASSAGE: (1,), OTHER: (2,)}
    want = Counter((r.doc_id, len((r.text or "").split()), items.get(r.text, ())) for r in docs.collect())
    assert Counter((r.doc_id, r.n_words, tuple(r["items"])) for r in got.collect()) == want
    kept = drop_contaminated(docs, benchmark, block_bytes=block_bytes)
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == Counter(tuple(r) for r in docs.collect() if r.text not in (PASSAGE, OTHER))


def test_near_duplicates_keep_rows_without_id(docs):
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter({None: 5, 1: 2, 2: 1, 4: 1, 5: 2, 6: 1})


def words_by_id(rows) -> Counter:
    taken = Counter()
    for r in rows:
        taken[r.doc_id] += r.taken
    return +taken


@pytest.mark.parametrize("range_rows", [2, 20_000])
def test_mix_takes_what_its_plan_says(docs, monkeypatch, range_rows):
    monkeypatch.setattr("feedlens.llm.mixing.RANGE_ROWS", range_rows)
    named = docs.withColumn("epoch", F.lit("x"))
    plan, rows = mix_sources(named).collect(), mixed_documents(named).collect()
    assert len(plan) == docs.count()
    assert all(len(re.findall(r"\S+", r.text)) == r.taken for r in rows)
    assert words_by_id(plan) == words_by_id(rows)
    for size, target in {(r.source_size, r.target) for r in plan}:
        assert abs(sum(r.taken for r in plan if r.source_size == size) - target) <= 1
