"""Benchmark decontamination: find passages of test items in documents through a word index per shard.

Each task numbers the words of its documents, indexes them (`fm_index`),
searches all windows of the test items at once and merges what they cover.
Words that no window holds, and stretches too short for any window, cannot be
part of a match and are left out of the index.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common import byte_classes, mix, powers
from feedlens.llm.fm_index import WordIndex

# Letters a-z, digits and everything beyond ASCII make up words.
_WORDS = byte_classes(bytes(range(0, 48)), bytes(range(58, 65)), bytes(range(91, 97)), bytes(range(123, 128)))
SHARD_WORDS = 1 << 20
# Text of test items that a task holds at a time; it needs up to about 20 times as much memory.
BLOCK_BYTES = 16 << 20
SPANS = "array<struct<start:int,end:int>>"


def split_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORDS).split()


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, `counts` numbers each, end to end."""
    return np.repeat(starts - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum()) if len(starts) else np.empty(0, np.int64)


def _covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of `size` positions lie in any of the stretches [start, end)."""
    edges = np.zeros(size + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, ends, -1)
    return np.cumsum(edges[:-1]) > 0


class Phrases:
    """The distinct windows of a block of test items, as places in one array of word numbers."""

    def __init__(self, items: list[tuple[int | None, bytes | None]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.items = sorted({i for i, _ in items if i is not None})
        item_number = {x: n for n, x in enumerate(self.items)}
        texts = []
        for _, text in items:
            words = split_words(text)
            texts.append(np.fromiter((self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words), np.int32, len(words)))
        self.words = np.concatenate([*texts, np.empty(0, np.int32)])

        sizes = np.array([len(t) for t in texts], np.int64)
        widths = np.minimum(sizes, window)
        counts = np.where(sizes > 0, sizes - widths + 1, 0)
        ends = _ranges(np.cumsum(sizes) - sizes + widths, counts)
        lengths = np.repeat(widths, counts)
        owners = np.repeat(np.array([-1 if i is None else item_number[i] for i, _ in items], np.int64), counts)

        up, down = powers(len(self.words) + 1)
        prefixes = np.zeros(len(self.words) + 1, np.uint64)
        np.cumsum(mix(self.words.astype(np.uint64)) * up[:-1], out=prefixes[1:])
        names = mix((prefixes[ends] - prefixes[ends - lengths]) * down[ends - lengths])
        _, first, phrase = np.unique(names, return_index=True, return_inverse=True)
        self.ends, self.lengths = ends[first], lengths[first]
        held = np.unique((phrase * len(self.items) + owners)[owners >= 0])
        self.holders = held % max(len(self.items), 1)
        self.holder_counts = np.bincount(held // max(len(self.items), 1), minlength=len(first))

        self.used = {}  # by window length, which words occur in windows of that length
        for n in np.unique(self.lengths):
            own = self.ends[self.lengths == n]
            self.used[int(n)] = np.zeros(len(self.vocabulary) + 1, np.bool_)
            self.used[int(n)][self.words[_covered(own - n, own, len(self.words))]] = True

    def stretches(self, words: np.ndarray) -> np.ndarray:
        """Which positions can be part of a match: those in an unbroken run, long enough, of words that windows use."""
        keep = np.zeros(len(words), np.bool_)
        for n, used in self.used.items():
            inside = np.r_[False, used[words], False]
            starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
            long = ends - starts >= n
            keep |= _covered(starts[long], ends[long], len(words))
        return keep


def match_shard(words: np.ndarray, bounds: np.ndarray, phrases: Phrases) -> tuple[list[np.ndarray], list[list[int]]]:
    """For each document of a shard, the word spans that windows cover, merged, and the items whose windows occur.

    `words` holds all documents' word numbers with a zero after each; `bounds` are the documents' starts and the end.
    """
    docs = len(bounds) - 1
    spans, items = [np.empty((0, 2), np.int64)] * docs, [[] for _ in range(docs)]
    kept = np.flatnonzero(phrases.stretches(words))
    if not len(kept):
        return spans, items
    breaks = np.r_[kept[1:] != kept[:-1] + 1, True]
    places = np.cumsum(np.r_[0, breaks[:-1]]) + np.arange(len(kept))
    text, origin = np.zeros(places[-1] + 2, np.int64), np.zeros(places[-1] + 2, np.int64)
    text[places], origin[places] = words[kept], kept
    index = WordIndex(text, len(phrases.vocabulary) + 1)
    found, low, high = index.search(phrases.words, phrases.ends, phrases.lengths)
    at = origin[index.locate(_ranges(low, high - low))]
    phrase = np.repeat(found, high - low)

    covered = np.r_[False, _covered(at, at + phrases.lengths[phrase], len(words)), False]
    starts, ends = np.flatnonzero(covered[1:] & ~covered[:-1]), np.flatnonzero(covered[:-1] & ~covered[1:])
    owner = np.searchsorted(bounds, starts, side="right") - 1
    for doc in np.unique(owner):
        own = owner == doc
        spans[doc] = np.stack([starts[own], ends[own]], axis=1) - bounds[doc]

    met = np.unique((np.searchsorted(bounds, at, side="right") - 1) * len(phrases.ends) + phrase)
    doc, phrase = met // len(phrases.ends), met % len(phrases.ends)
    first = np.r_[0, np.cumsum(phrases.holder_counts)]
    holder = phrases.holders[_ranges(first[phrase], phrases.holder_counts[phrase])]
    for key in np.unique(np.repeat(doc, phrases.holder_counts[phrase]) * max(len(phrases.items), 1) + holder):
        items[key // len(phrases.items)].append(phrases.items[key % len(phrases.items)])
    return spans, items


def _search_block(docs: DataFrame, block: list, window: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = Phrases(shared.value, window)
        get, end = phrases.vocabulary.get, np.zeros(1, np.int64)
        ids, keys, counts, numbers, held = [], [], [], [], 0

        def flush() -> pa.RecordBatch:
            bounds = np.r_[0, np.cumsum(np.array(counts, np.int64) + 1)]
            spans, items = match_shard(np.concatenate(numbers), bounds, phrases)
            total = np.r_[0, np.cumsum([len(s) for s in spans])]
            pairs = np.concatenate(spans).astype(np.int32)
            pairs = pa.StructArray.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], ["start", "end"])
            lists = pa.ListArray.from_arrays(pa.array(total, pa.int32()), pairs)
            return pa.RecordBatch.from_arrays([pa.concat_arrays(ids), pa.concat_arrays(keys), pa.array(counts, pa.int64()), lists, pa.array(items, pa.list_(pa.int64()))], ["id", "key", "n_words", "spans", "items"])

        for batch in batches:
            for i, text in enumerate(batch.column(2)):
                words = split_words(text.as_py())
                ids.append(batch.column(0).slice(i, 1))
                keys.append(batch.column(1).slice(i, 1))
                counts.append(len(words))
                numbers += [np.fromiter(map(get, words, repeat(0)), np.int64, len(words)), end]
                held += len(words) + 1
                if held >= SHARD_WORDS:
                    yield flush()
                    ids, keys, counts, numbers, held = [], [], [], [], 0
        if ids:
            yield flush()

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "key", F.col("text").cast("binary")).mapInArrow(search, f"id {kind}, key long, n_words long, spans {SPANS}, items array<long>")


def _merge_spans(spans: pd.Series) -> pd.Series:
    """Overlapping and touching spans joined, in order."""

    def merge(own) -> list[dict]:
        out: list[dict] = []
        for s in sorted(own, key=lambda s: s["start"]):
            if out and s["start"] <= out[-1]["end"]:
                out[-1]["end"] = max(out[-1]["end"], s["end"])
            else:
                out.append({"start": s["start"], "end": s["end"]})
        return out

    return spans.map(merge)


def _row_key(id_column: str) -> Column:
    """What tells a row from others of the same id, or without one: a hash of its id and text."""
    return F.xxhash64(id_column, "text")


def _find_passages(docs: DataFrame, benchmark: DataFrame, window: int, id_column: str, item_column: str, block_bytes: int) -> DataFrame:
    """(id, key, n_words, spans, items) for each row of `docs`."""
    texts = docs.select(F.col(id_column).alias("id"), _row_key(id_column).alias("key"), "text")
    items = benchmark.select(F.col(item_column).cast("long"), F.col("text").cast("binary")).distinct()
    found, block, held = [], [], 0
    for item, text in items.toLocalIterator():
        block.append((item, bytes(text or b"")))
        held += len(text or b"")
        if held >= block_bytes:
            found.append(_search_block(texts, block, window))
            block, held = [], 0
    if block or not found:
        found.append(_search_block(texts, block, window))
    if len(found) == 1:
        return found[0]
    # Each row has one result per block; rows that agree in id and text have equal ones, and come out as often as they went in.
    merged = reduce(DataFrame.unionAll, found).groupBy("id", "key").agg(
        F.max("n_words").alias("n_words"),
        F.flatten(F.collect_set("spans")).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
        (F.count("*") / len(found)).cast("int").alias("copies"),
    )
    merged = merged.withColumn("spans", F.pandas_udf(_merge_spans, SPANS)("spans"))
    return merged.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("copies", "copy")


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, id_column: str = "doc_id", item_column: str = "item_id", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each document's id with `n_words`, `spans` and `items`.

    `spans` are the merged ranges of word positions [start, end) that windows
    of `window` consecutive words of a test item cover, `items` the ids of the
    items whose windows occur. An item with fewer words is one window. Words
    are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased. Null and empty texts have no words; items without an id mark
    words but are not listed; repeated items count once. Each row of `docs`
    gives one row, repeated rows and null ids included.

    Test items are sent to the tasks in blocks of at most `block_bytes` of
    text (and one item more); each block is one pass over the documents.
    """
    return _find_passages(docs, benchmark, window, id_column, item_column, block_bytes).drop("key").withColumnRenamed("id", id_column)


def _judged(found: DataFrame, least_percent: int) -> DataFrame:
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    found = found.withColumn("n_hit", hit)
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= least_percent * F.col("n_words")))


def contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, least_percent: int = 5, id_column: str = "doc_id", item_column: str = "item_id", block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """`find_passages` with `n_hit`, the words covered, and `contaminated`: at least `least_percent` of the words, and one."""
    return _judged(find_passages(docs, benchmark, window, id_column, item_column, block_bytes), least_percent)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, least_percent: int = 5, id_column: str = "doc_id", item_column: str = "item_id", block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """`docs`, all columns unchanged, without contaminated documents, whether they have an id or not."""
    found = _judged(_find_passages(docs, benchmark, window, id_column, item_column, block_bytes), least_percent)
    gone = found.where("contaminated").select(F.col("id").alias("gone_id"), F.col("key").alias("gone_key")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), _row_key(id_column).alias("key"))
    return rows.join(gone.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("key") == F.col("gone_key")), "left_anti").select("row.*")
