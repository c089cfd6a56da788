"""Near-duplicate detection on word shingles: banded MinHash, odd sketches, then the full sets.

1. Each text's set of word shingles is hashed; texts with equal sets form one
   class, so thousands of exact copies cost as much as one.
2. 128 MinHash samples of a class give 32 band keys (classes that share one
   are candidates) and an odd sketch: the samples folded into a bitmap of
   parities. The population count of two sketches' XOR estimates how many
   samples differ, and the same sketch of the whole set bounds how many
   shingles do; both rule out candidates without their texts.
3. Each class is first compared with the few classes at the ends of its
   buckets with which it shares most of them. Only where that leaves a bucket
   in several components are further pairs compared, all those across
   components, so a large group of near copies costs a few comparisons per
   member and no link is lost.
4. Large buckets may hold texts that share a template and are not similar.
   There only texts that share one of their rarest shingles are compared, which
   similar ones always do.
5. Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.common import byte_classes, byte_column, mix, prefix_hashes, row_chunks, span_hashes, stored, words_in
from feedlens.llm.components import connected_components

SAMPLES, BANDS, SKETCH_BITS = 128, 32, 512
# How many ends of buckets each class is compared with before the search for what that leaves apart.
FIRST_COMPARED = 8
# Buckets with more classes than this outside their largest component are parted by rare shingles before pairs are compared.
CROWDED = 64
_LOWER = np.frombuffer(byte_classes(), np.uint8)
_SPACES = np.zeros(256, np.bool_)
_SPACES[[32, 9, 10, 11, 12, 13]] = True
# The whole set folded the same way: its XOR population count never exceeds the number of shingles that differ.
SET_BITS = 1024
_SKETCH = [f"sketch{i}" for i in range(SKETCH_BITS // 64)]
_PARITY = [f"parity{i}" for i in range(SET_BITS // 64)]


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingles of `width` words as sorted 64-bit hashes.

    A text of fewer words has its whole word sequence as the only shingle;
    a text without words has none.
    """
    data, bounds = byte_column(column)
    for first, last in row_chunks(bounds):
        part = _LOWER[data[bounds[first] : bounds[last]]]
        starts, ends, texts = words_in(part, _SPACES, bounds[first : last + 1] - bounds[first])
        words = span_hashes(prefix_hashes(part), starts, ends)
        steps = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
        shingles = np.zeros(max(len(words) - width + 1, 0), np.uint64)
        for i in range(width):
            shingles += words[i : i + len(shingles)] * steps[i]
        shingles = mix(shingles)
        for a, b in zip(texts[:-1], texts[1:], strict=True):
            if b - a >= width:
                yield np.unique(shingles[a : b - width + 1])
            else:
                yield mix((words[a:b] * steps[: b - a]).sum(keepdims=True, dtype=np.uint64)) if b > a else words[:0]


@lru_cache(maxsize=1)
def _sampling() -> tuple[np.ndarray, np.ndarray]:
    codes = mix(np.arange(1, 2 * SAMPLES + 1, dtype=np.uint64))
    return codes[:SAMPLES, None] | np.uint64(1), codes[SAMPLES:, None]


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each of the `SAMPLES` hash functions."""
    factors, shifts = _sampling()
    lowest = np.full(SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 1024):
        np.minimum(lowest, (shingles[i : i + 1024] * factors + shifts).min(axis=1), out=lowest)
    return lowest


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """One bitmap per row of samples: a bit is set when an odd number of the row's samples fall on it."""
    place = mix(samples + mix(np.arange(SAMPLES, dtype=np.uint64))) % np.uint64(SKETCH_BITS)
    parity = np.zeros((len(samples), SKETCH_BITS), np.uint8)
    np.bitwise_xor.at(parity, (np.arange(len(samples))[:, None], place.astype(np.int64)), 1)
    return np.packbits(parity, axis=1).view(np.int64)


def set_parity(shingles: np.ndarray) -> np.ndarray:
    """The odd sketch of a whole set of shingles."""
    place = (shingles % np.uint64(SET_BITS)).astype(np.int64)
    return np.packbits((np.bincount(place, minlength=SET_BITS) & 1).astype(np.uint8)).view(np.int64)


def largest_distance(similarity: float, deviations: float = 5.0) -> int:
    """The XOR population count that two sketches of sets at `similarity` stay below, but for a chance of `deviations` sigma.

    With m differing samples of each side, 2m positions are toggled at
    random, which leaves n/2 * (1 - exp(-4m/n)) of n bits set.
    """
    differing = SAMPLES * (1 - similarity)
    mean = SKETCH_BITS / 2 * (1 - math.exp(-4 * differing / SKETCH_BITS))
    slope = 2 * math.exp(-4 * differing / SKETCH_BITS)
    spread = math.hypot(slope * math.sqrt(differing * similarity), math.sqrt(mean / 2))
    return math.ceil(mean + deviations * spread)


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """(id, n_shingles, set1, set2, bands, sketch0...) for each (id, text); set1 and set2 together name the set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                rows = batch.slice(at, 2048)
                names = np.zeros((rows.num_rows, 3), np.int64)
                samples = np.zeros((rows.num_rows, SAMPLES), np.uint64)
                parity = np.zeros((rows.num_rows, len(_PARITY)), np.int64)
                for i, shingles in enumerate(shingle_sets(rows.column(1), width)):
                    names[i] = len(shingles), *np.array([shingles.sum(), mix(shingles ^ np.uint64(77)).sum()], np.uint64).view(np.int64)
                    samples[i] = min_hashes(shingles)
                    parity[i] = set_parity(shingles)
                bands = samples.reshape(len(samples), BANDS, -1) * (np.arange(1, SAMPLES // BANDS + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1))
                bands = mix(bands.sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                lists = pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), pa.array(bands.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), *map(pa.array, names.T.copy()), lists, *map(pa.array, odd_sketches(samples).T.copy()), *map(pa.array, parity.T.copy())],
                    ["id", "n_shingles", "set1", "set2", "bands", *_SKETCH, *_PARITY],
                )

    kind = docs.schema["id"].dataType.simpleString()
    columns = ["n_shingles long", "set1 long", "set2 long", "bands array<long>", *(f"{s} long" for s in _SKETCH + _PARITY)]
    return docs.select("id", F.col("text").cast("binary")).mapInArrow(sign, f"id {kind}, " + ", ".join(columns))


def _close(a: str, b: str, least: float) -> Column:
    """Whether two sketched sets can be linked: few enough samples differ, and few enough shingles of the sets themselves."""

    def differing(names: list[str]) -> Column:
        return sum((F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in names), F.lit(0))

    percent = round(least * 100)
    sizes = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    return (differing(_SKETCH) <= largest_distance(least)) & ((100 + percent) * differing(_PARITY) <= (100 - percent) * sizes)


def _similar(width: int, least: float) -> Column:
    """Whether the texts `left` and `right` share at least `least` of all their shingles, on the full sets."""
    percent = round(least * 100)

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        found = np.zeros(len(left), np.bool_)
        pairs = zip(shingle_sets(pa.array(left, pa.large_binary()), width), shingle_sets(pa.array(right, pa.large_binary()), width), strict=True)
        for i, (a, b) in enumerate(pairs):
            both = len(np.intersect1d(a, b, assume_unique=True))
            found[i] = 100 * both >= percent * (len(a) + len(b) - both)
        return pd.Series(found)

    return similar("left", "right")


def _open_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows (id, band, leads) of buckets with several components, with `component` and the bucket's largest one, `main`."""
    grouped = members.join(groups, "id", "left").select("id", "band", "leads", F.coalesce("component", "id").alias("component"))
    sizes = grouped.groupBy("band", "component").agg(F.count("*").alias("n"), F.bool_or("leads").alias("leads"))
    main = sizes.groupBy("band").agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("parts"), F.bool_or("leads").alias("any"))
    return grouped.join(main.where("parts > 1 and any").select("band", "main"), "band")


def _pairs_apart(buckets: DataFrame, packed: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of different components in a bucket, one of which leads there, whose sketches allow a link."""
    rows = buckets.join(packed, "id")
    side = F.struct("id", "component", "sketch", "main", "leads")
    outside, every = rows.where("component != main").select("band", "leads", side.alias("x")), rows.select("band", "leads", side.alias("y"))
    met = outside.where("leads").drop("leads").join(every.drop("leads"), "band").union(outside.where("not leads").drop("leads").join(every.where("leads").drop("leads"), "band"))
    found = met.where((F.col("x.component") != F.col("y.component")) & _close("x.sketch", "y.sketch", least))
    return found.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def _rare_shingles(texts: DataFrame, width: int, least: float) -> DataFrame:
    """The rarest shingles of each text, as buckets (id, band, leads) in which every similar pair meets.

    Order all shingles from the rarest on. Two sets with a similarity of
    t = `least` share so many shingles that they must share one among the first
    (1 - t) of each, and even, for the smaller set, among the first
    (1 - t) / (1 + t): there it `leads`. Nothing is left to chance, and what
    many texts have in common comes last.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                sets = list(shingle_sets(rows.column(1), width))
                sizes = np.array([len(s) for s in sets], np.int64)
                ids = rows.column(0).take(pa.array(np.repeat(np.arange(len(sets)), sizes)))
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.repeat(sizes, sizes)), pa.array(np.concatenate(sets).view(np.int64))], ["id", "size", "band"])

    kind = texts.schema["id"].dataType.simpleString()
    found = stored(texts.select("id", "text").mapInArrow(split, f"id {kind}, size long, band long"), "crowded_shingles")
    shared = found.groupBy("band").agg(F.count("*").alias("texts")).where("texts > 1")
    # Shingles found in one text only come first; they need no rows of their own.
    own = Window.partitionBy("id")
    ranked = found.join(shared, "band").withColumn("shared", F.count("*").over(own))
    place = F.row_number().over(own.orderBy("texts", "band")) + F.col("size") - F.col("shared")
    percent = round(least * 100)
    first = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    leading = F.col("size") - F.ceil(2 * F.col("size") * percent / (100 + percent)) + 1
    return ranked.withColumn("place", place).where(F.col("place") <= first).select("id", "band", (F.col("place") <= leading).alias("leads"))


def near_duplicates(docs: DataFrame, width: int = 5, least: float = 0.8, id_column: str = "doc_id") -> DataFrame:
    """Each document's id with `n_shingles`, `component_id` and `kept`.

    Two documents are linked when the Jaccard similarity of their sets of
    `width`-word shingles is at least `least` (whole per cents); components
    are the groups that links connect, named by their smallest id, and only
    that document is kept. Words are parted by ASCII white space and compared
    with A-Z lower-cased. Documents without words (null, empty or blank text)
    and rows without an id are linked with nothing and kept. Rows with the
    same id count as one document. A link at exactly `least` is missed with a
    chance of about 4 in 10 million; closer ones practically never.
    """
    texts = docs.select(F.col(id_column).alias("id"), "text")
    signed = stored(signatures(texts, width), "signatures")
    name = ["n_shingles", "set1", "set2"]
    classes = stored(signed.where("n_shingles > 0 and id is not null").groupBy(*name).agg(F.min("id").alias("id")), "set_classes")
    heads = signed.join(classes.select("id"), "id", "left_semi").dropDuplicates(["id"])

    banded = heads.select("id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low != high")
    members = stored(banded.join(buckets, "band"), "band_members")
    ends = members.select("id", F.explode(F.array("low", "high")).alias("end")).where("id != end").groupBy("id", "end").agg(F.count("*").alias("shared"))
    closest = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("shared")).alias("order"), "end"))), 1, FIRST_COMPARED)
    ends = ends.groupBy("id").agg(closest.alias("closest")).select("id", F.explode("closest.end").alias("end"))
    first = ends.select(F.least("id", "end").alias("a"), F.greatest("id", "end").alias("b")).distinct()

    packed = heads.select("id", F.struct("n_shingles", *_SKETCH, *_PARITY).alias("sketch"))
    left, right = (packed.select(F.col("id").alias(k), F.col("sketch").alias(f"sketch_{k}")) for k in "ab")
    first = first.join(left, "a").join(right, "b").where(_close("sketch_a", "sketch_b", least)).select("a", "b")
    in_buckets = members.select("id").distinct()
    candidates = stored(texts.join(in_buckets, "id", "left_semi").dropDuplicates(["id"]).select("id", F.col("text").cast("binary").alias("text")), "candidate_texts")

    def confirmed(pairs: DataFrame) -> DataFrame:
        one = candidates.select(F.col("id").alias("a"), F.col("text").alias("left"))
        two = candidates.select(F.col("id").alias("b"), F.col("text").alias("right"))
        return stored(pairs.join(one, "a").join(two, "b").where(_similar(width, least)).select("a", "b"), "links")

    links = confirmed(first)
    groups = connected_components(links)

    # Buckets that still hold several components: compare whatever is outside the largest one with all the rest.
    open_buckets = _open_buckets(members.select("id", "band", F.lit(True).alias("leads")), groups)
    outside = open_buckets.groupBy("band").agg(F.count_if(F.col("component") != F.col("main")).alias("outside"))
    sized = stored(open_buckets.join(outside, "band"), "open_buckets")
    rest = _pairs_apart(sized.where(F.col("outside") <= CROWDED), packed, least)
    # Texts that only share a template fill large buckets without being similar; their rare shingles part them.
    crowded = sized.where(F.col("outside") > CROWDED).select("id").distinct()
    if not crowded.isEmpty():
        rare = _open_buckets(_rare_shingles(candidates.join(crowded, "id", "left_semi"), width, least), groups)
        rest = rest.union(_pairs_apart(stored(rare, "rare_buckets"), packed, least)).distinct()
    more = confirmed(rest)
    if not more.isEmpty():
        groups = connected_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))

    named = classes.join(groups, "id", "left").select(*name, F.coalesce("component", "id").alias("component"))
    result = signed.select("id", *name).join(named, name, "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "id")).otherwise(F.col("id"))
    return result.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, least: float = 0.8, id_column: str = "doc_id") -> DataFrame:
    """`docs`, all columns unchanged, without the documents that `near_duplicates` does not keep."""
    gone = near_duplicates(docs, width, least, id_column).where("not kept").select(F.col(id_column).alias("gone")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"))
    return rows.join(gone.hint("shuffle_hash"), F.col("id") == F.col("gone"), "left_anti").select("row.*")
