"""The ready-made text jobs and the corpus pipeline over a small folder of made-up tables, odd rows included."""

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

import corpus_pipeline
from feedlens.llm import jobs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BY_SPACE = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"
NEAR, COPY, TESTED, FIRST, LATER, TWICE = range(1000, 1006)


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def rows():
    """Calm texts are good, shouted ones are not, and those with one of two invented swear words are toxic."""
    rng = random.Random(21)

    def words(n: int) -> list[str]:
        return ["".join(rng.choices("abcdeklmnort", k=rng.randint(2, 8))) for _ in range(n)]

    docs, labels = [], []
    for i in range(400):
        text, bad, toxic = words(rng.randint(40, 80)), i % 4 == 0, i % 5 == 0
        for at in rng.sample(range(40), 3 * toxic):
            text[at] = rng.choice(["grobnik", "zlarf"])
        docs.append((i, " ".join(text).upper() if bad else " ".join(text), [None, "b", "a", "c", "ä"][i % 7 % 5]))
        labels.append((i, int(not bad), int(toxic)))
    near, item, lines = words(80), words(20), [" ".join(words(12)) for _ in range(4)]
    docs += [(NEAR, " ".join(near), "a"), (COPY, " ".join([*near, "more"]), "b"), (TESTED, " ".join(words(30) + item + words(30)), "a")]
    docs += [(i, "\n".join([" ".join(words(40)), *lines, " ".join(words(30))]), "b") for i in (FIRST, LATER)]
    docs += [(TWICE, " ".join(words(50)), "c")] * 2 + [(None, " ".join(words(50)), "a"), (1006, None, "a"), (1007, "", None), (1008, " \n", "b"), (1009, "日本 É ok 🙂", "ä")]
    items = [(1, " ".join(item)), (10, " ".join(item).upper()), (2, "É ok"), (3, None), (4, ""), (None, "nothing like it")]
    return {
        "documents": ([(i, t, "en", s, None if t is None else len(t)) for i, t, s in docs], DOCS),
        "labels": ([*labels, (None, 1, 0), (5000, 0, 1)], "doc_id LONG, quality INT, toxic INT"),
        "benchmark": (items, "item_id LONG, text STRING"),
        "embeddings": ([(i, [rng.randint(-3, 3) / 4 for _ in range(3)]) for i in range(120)] + [(150, None), (None, [1.0] * 3)], "vec_id LONG, embedding ARRAY<FLOAT>"),
    }


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    for name, (table, schema) in rows.items():
        spark.createDataFrame(table, schema).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.fixture(scope="module")
def texts(rows):
    return [(r[0], r[1] or "", r[3]) for r in rows["documents"][0]]


@pytest.mark.parametrize(("job", "label", "folds", "fold", "least"), [(jobs.document_quality, 1, 4, 2, 0.7), (jobs.document_toxicity, 2, 5, 0, 0.5)])
def test_classifiers(spark, folder, rows, texts, job, label, folds, fold, least):
    got = job(spark, folder).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, _, _ in texts)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= least) for r in got)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == fold) for r in got if r.doc_id is not None)
    known = {r[0]: r[label] for r in rows["labels"][0] if r[0] is not None}
    held_out = [r.predicted == known[r.doc_id] for r in got if r.held_out and r.doc_id in known]
    assert len(held_out) > 50 and all(held_out)


def test_contamination(spark, folder, rows, texts):
    windows = {}
    for item, text in rows["benchmark"][0]:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        for k in range(max(len(w) - 12, 1) if w else 0):
            windows.setdefault(tuple(w[k : k + 13]), set()).add(item)
    want = Counter()
    for i, text, _ in texts:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        hit, items = set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if found := windows.get(tuple(w[k : k + size])):
                    hit.update(range(k, k + size))
                    items |= found
        want[i, len(w), len(hit), len(items), digest(",".join(sorted(map(str, items))).encode()), bool(hit) and 20 * len(hit) >= len(w)] += 1
    assert Counter(map(tuple, jobs.benchmark_contamination(spark, folder).collect())) == want
    assert sum(w[-1] for w in want) == 2


def test_repeated_passages(spark, folder, texts):
    data = [(i, t.encode()) for i, t, _ in texts]
    seen = Counter(b[p : p + 200] for _, b in data for p in range(len(b) - 199))
    want = Counter()
    for i, b in data:
        gone = bytearray(len(b))
        for p in range(len(b) - 199):
            if seen[b[p : p + 200]] > 1:
                gone[p : p + 200] = b"\1" * 200
        want[i, len(b), sum(gone), len(re.findall(b"\1+", gone)), digest(bytes(x for x, g in zip(b, gone, strict=True) if not g))] += 1
    assert Counter(map(tuple, jobs.repeated_passages(spark, folder).collect())) == want


def test_near_duplicates_and_lines(spark, folder, texts):
    groups = {r.doc_id: r.component_id for r in jobs.document_near_duplicates(spark, folder).collect()}
    assert {i: c for i, c in groups.items() if i != c} == {COPY: NEAR}
    lines = jobs.document_lines(spark, folder).collect()
    assert {r.doc_id: r.n_removed for r in lines if r.n_removed} == {LATER: 4}
    assert len(lines) == len(texts)


def test_nearest_vectors(spark, folder, rows):
    vectors = {i: [int(256 * x) for x in v] for i, v in rows["embeddings"][0] if i is not None and v}
    want = set()
    for q in range(0, 120, 50):
        best = sorted((-sum(x * y for x, y in zip(vectors[q], v, strict=True)), i) for i, v in vectors.items() if i != q)[:5]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert set(map(tuple, jobs.nearest_vectors(spark, folder).collect())) == want


def test_source_mix(spark, folder, texts):
    sizes = Counter()
    for _, text, source in texts:
        sizes[source] += len(BY_SPACE.findall(text))
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), [3, 1, 2, 3, 1], strict=True))
    targets, left = {}, 1.5 * sum(sizes.values())
    while weights:  # sources that reach their limit leave their share to the others
        unit = left / sum(weights.values())
        full = [s for s, w in weights.items() if w * unit > 2 * sizes[s]] or list(weights)
        for s in full:
            targets[s] = min(2 * sizes[s], weights.pop(s) * unit)
        left = 1.5 * sum(sizes.values()) - sum(targets.values())
    got = jobs.source_mix(spark, folder).collect()
    assert Counter((r.doc_id, r.size) for r in got) == Counter((i, len(BY_SPACE.findall(t))) for i, t, _ in texts)
    assert all(0 <= r.taken <= 2 * r.size for r in got)
    assert {r.source_size: r.target for r in got} == pytest.approx({sizes[s]: t for s, t in targets.items()})
    for s, target in targets.items():
        assert abs(sum(r.taken for r in got if r.source_size == sizes[s]) - target) <= 1


def test_tokens(spark, folder, texts, tmp_path):
    merges = [("a", "b"), ("o", "r"), ("Ġ", "a"), ("Ġa", "b"), ("or", "t")]
    vocabulary = [*sorted(pre_tokenizers.ByteLevel.alphabet()), *map("".join, merges)]
    library = Tokenizer(models.BPE({token: i for i, token in enumerate(vocabulary)}, merges))
    library.pre_tokenizer, library.decoder = pre_tokenizers.ByteLevel(add_prefix_space=False), decoders.ByteLevel()
    library.save(str(tmp_path / "byte_bpe_50k.json"))
    want = Counter()
    for i, text, _ in texts:
        n = len(library.encode(text, add_special_tokens=False).ids)
        want[i, len(text.encode()), n, n > 1024] += 1
    assert Counter(map(tuple, jobs.document_tokens(spark, folder, str(tmp_path)).collect())) == want


def test_gap_texts(spark, folder, texts):
    want = Counter()
    for i, text, _ in texts:
        if i is None:
            continue
        h = [int(digest(f"1:{i}".encode())[k : k + 8], 16) for k in range(0, 32, 8)]
        a, b = sorted(x % (len(text) + 1) for x in h[:2])
        out, form, sizes = text, "plain", (None, None)
        if text and h[2] % 100 < 90:
            parts, form, sizes = (text[:a], text[a:b], text[b:]), "spm" if h[3] % 100 < 20 else "psm", (a, b - a)
            out = "<S>{2}<P>{0}<M>{1}".format(*parts) if form == "spm" else "<P>{0}<S>{2}<M>{1}".format(*parts)
        want[i, len(text), form, *sizes, digest(out.encode()), digest(text.encode())] += 1
    assert Counter(map(tuple, jobs.gap_texts(spark, folder).where("doc_id is not null").collect())) == want


def test_pipeline(spark, folder, rows):
    source = docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == source.columns
        left[name] = docs = spark.createDataFrame(docs.collect(), source.schema)
    ids = {name: Counter(r.doc_id for r in found.collect()) for name, found in left.items()}
    good = {r[0] for r in rows["labels"][0] if r[1] and r[0] is not None}
    shouted = set(range(0, 400, 4))
    assert good <= ids["quality"].keys() and not shouted & ids["quality"].keys()
    assert {NEAR, COPY, TESTED, FIRST, LATER, None} <= ids["quality"].keys() and ids["quality"][TWICE] == 2
    assert ids["lines"] == ids["quality"]
    texts = {r.doc_id: r for r in left["lines"].collect()}
    assert len(texts[FIRST].text.split("\n")) == 6 and len(texts[LATER].text.split("\n")) == 2
    assert all(r.n_chars == len(r.text) for r in texts.values() if r.text is not None)
    assert set(ids["lines"]) - set(ids["near duplicates"]) == {COPY}
    assert set(ids["near duplicates"]) - set(ids["decontamination"]) <= {TESTED, 1009} and TESTED not in ids["decontamination"]

    mixed = corpus_pipeline.run(spark, folder)
    clean = {(r.doc_id, r.source) for r in left["decontamination"].collect()}
    assert {(r.doc_id, r.source) for r in mixed.collect()} <= clean
    size = left["decontamination"].select(F.explode(F.regexp_extract_all("text", F.lit(BY_SPACE.pattern), 0))).count()
    assert mixed.agg(F.sum("taken")).first()[0] == pytest.approx(1.5 * size, abs=5)
