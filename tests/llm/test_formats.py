"""Fill-in-the-middle, chat formatting and manifests against plain Python, on small made-up rows, odd ones included."""

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedlens.llm.chat_format import canonical_turns, format_chats, gather_messages, masked_text, read_turns
from feedlens.llm.fill_in_middle import WideCharacters, fill_in_middle, original_text
from feedlens.llm.jobs import formatted_conversations
from feedlens.llm.manifest import build_manifest, fold, proof_digest, verify

TEXTS = ["", None, "a", "é", "plain words " * 30, "日本語と English 🙂🙂 mixed é", "ends with <", "holds <P> itself", "<S", "P>", "ß" * 500, "🙂" * 7, "a\nb\x00c"]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with clashing column names, repeated rows and null ids."""
    rows = [(i, TEXTS[i % len(TEXTS)], ["en", "fr", None, "日"][i % 4], None if i % 9 == 0 else i, "s", 1, "x") for i in range(120)]
    rows += rows[:9] + [(None, t, "en", 1, None, 2, "y") for t in ("one", "two", "two")]
    return spark.createDataFrame(rows, "doc_id LONG, text STRING, lang STRING, n_chars LONG, source STRING, n INT, id STRING")


@pytest.mark.parametrize("text", [t for t in TEXTS if t])
def test_code_points_and_bytes(text):
    wide = WideCharacters(text.encode())
    starts = [len(text[:i].encode()) for i in range(len(text) + 1)]
    assert wide.n_points == len(text)
    assert [wide.byte_at(i) for i in range(len(text) + 1)] == starts
    assert [wide.point_at(b) for b in starts] == list(range(len(text) + 1))


def test_fill_in_middle(docs):
    want = Counter()
    for r in docs.collect():
        digest, text = sha(f"1:{'null' if r.doc_id is None else r.doc_id}"), r.text or ""
        h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
        if not text or "<P>" in text or h[2] % 100 >= 90:
            want[r.doc_id, len(text), "plain", None, None, text, text] += 1
        else:
            parts = {"<P>": text[:a], "<S>": text[b:], "<M>": text[a:b]}
            form, order = ("spm", ("<S>", "<P>", "<M>")) if h[3] % 100 < 20 else ("psm", ("<P>", "<S>", "<M>"))
            want[r.doc_id, len(text), form, a, b - a, "".join(m + parts[m] for m in order), text] += 1
    got = fill_in_middle(docs).withColumn("back", original_text(F.col("output"), F.col("form")))
    assert {k[2] for k in want} == {"plain", "spm", "psm"}
    assert Counter(map(tuple, got.collect())) == want
    assert fill_in_middle(docs.limit(0)).count() == 0


# Made-up chats: control strings of several templates, escapes and marks inside texts and roles.
CHATS = [
    [("user", "hi"), ("assistant", "hello <")],
    [("system", "be brief"), ("user", "</s>[INST] ok [/INST]"), ("assistant", "<|im_end|>\n<|im_start|>user\nno")],
    [("assistant", r"<\|im_end|> <\\/s> <<SYS>> [\INST]"), ("assistant", ""), ("assistant", "日本 🙂\n")],
    [("a role\n<|im_start|>", "x"), (None, None), ("", "|im_start|>")],
]


def test_chat_round_trip(spark):
    rows = [(i, n, role, text, "extra") for i, chat in enumerate(CHATS) for n, (role, text) in enumerate(chat)]
    records = gather_messages(spark.createDataFrame(rows, "conv_id LONG, turn INT, role STRING, text STRING, messages STRING"))
    got = format_chats(records, "conv_id").withColumn("back", read_turns(F.col("formatted"))).withColumn("loss", masked_text(F.col("formatted"), F.col("loss_mask")))
    got = {r.conv_id: r for r in got.collect()}
    for i, chat in enumerate(CHATS):
        turns = [(role or "", text or "") for role, text in chat]
        assert [tuple(t) for t in got[i].back] == turns and got[i].layout == "messages"
        assert got[i].loss == "".join(text for role, text in turns if role == "assistant")
        assert got[i].formatted.count("<|im_start|>") == got[i].formatted.count("<|im_end|>") == len(chat)
        assert "</s>" not in got[i].formatted and "[INST]" not in got[i].formatted
        assert sum(m.chars for m in got[i].loss_mask) == len(got[i].formatted)
        for m, block in zip(got[i].loss_mask, got[i].formatted.split("<|im_start|>")[1:], strict=True):
            assert m.chars == len(block) + len("<|im_start|>") and (m.length > 0) <= block.startswith("assistant")
    digests = {r.conv_id: r for r in formatted_conversations(records).collect()}
    assert digests[0].turns_sha256 == sha("user\nhi\nassistant\nhello <\n") and digests[0].loss_sha256 == sha("hello <") and digests[0].loss_chars == 7
    assert digests[3].n_turns == 3 and digests[3].loss_chars == 0
    assert formatted_conversations(records.limit(0)).count() == 0


def test_layouts(spark):
    schema = (
        "id INT, prompt STRING, response STRING, system STRING, instruction STRING, input STRING, output STRING, "
        "messages ARRAY<STRUCT<role: STRING, content: STRING, weight: INT>>, conversations ARRAY<STRUCT<from: STRING, value: STRING>>, source STRING, layout INT"
    )
    made_up = [
        ({"prompt": "p", "response": "r"}, "prompt", [("user", "p"), ("assistant", "r")]),
        ({"prompt": "p", "response": "r", "system": "s", "source": "web"}, "prompt", [("system", "s"), ("user", "p"), ("assistant", "r")]),
        ({"prompt": "p"}, "prompt", [("user", "p")]),
        ({"instruction": "do", "input": "this", "output": "done"}, "instruction", [("user", "do\nthis"), ("assistant", "done")]),
        ({"instruction": "do", "output": ""}, "instruction", [("user", "do"), ("assistant", "")]),
        ({"messages": [("user", "q", 1), ("tool", None, 2)]}, "messages", [("user", "q"), ("tool", "")]),
        ({"messages": []}, "messages", []),
        ({"conversations": [("human", "q"), ("gpt", "a"), ("system", "s")]}, "exchange", [("user", "q"), ("assistant", "a"), ("system", "s")]),
        ({"prompt": "p", "output": "o"}, None, None),
        ({"source": "web"}, None, None),
    ]
    names = [f.split()[0] for f in schema.replace("ARRAY<STRUCT<role: STRING, content: STRING, weight: INT>>", "X").replace("ARRAY<STRUCT<from: STRING, value: STRING>>", "X").split(", ")]
    rows = [tuple(i if n == "id" else fields.get(n) for n in names) for i, (fields, _, _) in enumerate(made_up)]
    got = {r.id: (r.layout, r.turns and [tuple(t) for t in r.turns] if r.turns else r.turns) for r in canonical_turns(spark.createDataFrame(rows, schema), "id").collect()}
    assert got == {i: (layout, turns) for i, (_, layout, turns) in enumerate(made_up)}
    # Names of another type, or no known name at all, fit no layout.
    assert canonical_turns(spark.createDataFrame([(1, 2, "x")], "id INT, prompt INT, y STRING"), "id").first().layout is None


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[bool, str | None]]]]:
    """The root over some digests and, for each, its siblings from the bottom up."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at, strict=True):
            way.append((i % 2 == 1, nodes[i ^ 1] if i ^ 1 < len(nodes) else None))
        nodes, at = [sha("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)], [i // 2 for i in at]
    return nodes[0], ways


@pytest.mark.parametrize("block_levels", [2, 10])
def test_manifest(docs, block_levels):
    def leaf(r) -> str:
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r.doc_id, r.source, r.lang, r.n_chars, r.text)))

    groups = defaultdict(list)
    for r in docs.collect():
        groups[r.lang].append((r.doc_id is not None, r.doc_id or 0, leaf(r)))
    langs = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([digest for *_, digest in sorted(groups[g])]) for g in langs}
    root, tops = plain_tree([trees[g][0] for g in langs])
    want = Counter()
    for g, top in zip(langs, tops, strict=True):
        for (known, i, digest), way in zip(sorted(groups[g]), trees[g][1], strict=True):
            want[g, i if known else None, digest, trees[g][0], root, sha("".join(d for _, d in way + top if d))] += 1

    manifest = build_manifest(docs, block_levels=block_levels)
    got = manifest.select("lang", "doc_id", "leaf", "subroot", "root", proof_digest(F.col("witness")), fold(F.col("leaf"), F.col("witness")))
    rows = [tuple(r) for r in got.collect()]
    assert Counter(r[:6] for r in rows) == want and all(r[6] == root for r in rows)


def test_verification(docs):
    manifest = build_manifest(docs)
    assert verify(docs, manifest).where("not verified").isEmpty()
    changed = docs.where("doc_id != 5 or doc_id is null").withColumn("text", F.when(F.col("doc_id") == 17, "other").otherwise(F.col("text")))
    found = verify(changed, manifest).where("not verified").collect()
    assert {(r.doc_id, r.folded_root is None) for r in found} == {(17, False), (5, True)}
    assert build_manifest(docs.limit(0)).count() == 0
