"""Cut every passage of a fixed length that occurs more than once, byte for byte, across all documents.

All suffixes are ordered, but only through the passage length, by passes over
ever finer digits; suffixes that are still equal after the last pass are
exactly the repeated passages. The digits are chosen so that most passages
are settled long before each is looked at alone:

1. The most significant digit of the passage at a position is its "anchor",
   the block of `BLOCK` bytes in it with the smallest hash. Equal passages have
   equal anchors at equal offsets, and neighbouring passages share theirs, so
   a hundred positions cost one row. Anchors found once are finished.
2. Runs of neighbouring passages with a common anchor are compared whole.
3. Runs that differ somewhere are cut into pieces of 16 positions. The next
   digit is the bytes that all passages of a piece share: pieces that have
   theirs alone are finished, and only what still differs after that is cut
   into single positions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common import CHUNK_BYTES, mix, prefix_hashes, span_hashes, stored

BLOCK = 48
_PLACE = np.uint64((1 << 24) - 1)
RUN = "name long, anchor_hash long, piece int, content long, anchor int, first int, last int"
RUN_COLUMNS = [c.split()[0] for c in RUN.split(", ")]
RUN_TYPES = [np.int64 if c.endswith("long") else np.int32 for c in RUN.split(", ")]


def _smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` neighbouring values."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    forward = np.minimum.accumulate(padded.reshape(blocks, width), axis=1).ravel()
    backward = np.minimum.accumulate(padded.reshape(blocks, width)[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[: len(values) - width + 1], forward[width - 1 : len(values)])


def anchored_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring passages that share an anchor: its hash, the run's content hash, the anchor's place, first and last start."""
    prefixes = prefix_hashes(data)
    places = np.arange(len(data) - BLOCK + 1)
    hashes = span_hashes(prefixes, places, places + BLOCK)
    anchors = (_smallest_in_windows(hashes & ~_PLACE | places.astype(np.uint64), length - BLOCK + 1) & _PLACE).astype(np.int64)
    last = np.r_[np.flatnonzero(anchors[1:] != anchors[:-1]), len(anchors) - 1]
    first = np.r_[0, last[:-1] + 1]
    return hashes[anchors[first]], span_hashes(prefixes, first, last + length), anchors[first], first, last


def _runs(texts: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, found, held = [], [], 0
            for row, text in enumerate(batch.column(1)):
                data = np.frombuffer(text.as_py() or b"", np.uint8)
                for at in range(0, len(data) - length + 1, CHUNK_BYTES):
                    runs = anchored_runs(data[at : at + CHUNK_BYTES + length - 1], length)
                    found.append((*runs[:2], runs[2] + at, runs[3] + at, runs[4] + at))
                    names.append(np.full(len(runs[0]), batch.column(0)[row].as_py(), np.int64))
                    held += len(runs[0])
                if held > 200_000 or row == batch.num_rows - 1 and found:
                    columns = [np.concatenate(c) for c in zip(*found, strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(names)), pa.array(columns[0].view(np.int64)), pa.array(np.zeros(held, np.int32)), pa.array(columns[1].view(np.int64)), *(pa.array(c.astype(np.int32)) for c in columns[2:])],
                        RUN_COLUMNS,
                    )
                    names, found, held = [], [], 0

    return texts.mapInArrow(find, RUN)


def _cut_runs(
    text: np.ndarray, code: np.ndarray, anchor: np.ndarray, first: np.ndarray, last: np.ndarray, length: int, width: int
) -> tuple[np.ndarray, ...]:
    """The runs of one text in pieces of at most `width` starts, as the columns of `RUN` after the name."""
    low, high = (first - anchor) // width, (last - anchor) // width
    count = high - low + 1
    piece = np.arange(count.sum()) - np.repeat(np.r_[0, np.cumsum(count)[:-1]] - low, count)
    anchor, first, last, code = (np.repeat(x, count) for x in (anchor, first, last, code))
    start, end = np.maximum(first, anchor + piece * width), np.minimum(last, anchor + piece * width + width - 1)
    # A piece cut short by its run differs from a whole one: the hash covers the bounds too.
    prefixes = prefix_hashes(text)
    content = span_hashes(prefixes, start, end + length)
    content = mix(content + (start - anchor).astype(np.uint64) * np.uint64(1 << 32) + (end - start).astype(np.uint64))
    # Every passage of a piece holds these bytes; where they are found once, so is each passage.
    core = span_hashes(prefixes, anchor + piece * width + width - 1, anchor + piece * width + length)
    code = mix(code.view(np.uint64) ^ core).view(np.int64)
    return code, piece, content.view(np.int64), anchor, start, end


def _pieces(texts: DataFrame, length: int, width: int) -> DataFrame:
    """The runs in the column `runs` of each text, cut where the distance to the anchor is a multiple of `width`."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, texts, runs = (batch.column(batch.schema.get_field_index(c)) for c in ("name", "text", "runs"))
            fields = dict(zip((f.name for f in runs.type.value_type), runs.flatten().flatten(), strict=True))
            code, anchor, first, last = (fields[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("anchor_hash", "anchor", "first", "last"))
            bounds = np.r_[0, np.cumsum(runs.value_lengths().to_numpy(zero_copy_only=False))]
            found, held = [], 0
            for row, name in enumerate(names.to_pylist()):
                own = slice(bounds[row], bounds[row + 1])
                pieces = _cut_runs(np.frombuffer(texts[row].as_buffer(), np.uint8), code[own], anchor[own], first[own], last[own], length, width)
                found.append((np.full(len(pieces[0]), name), *pieces))
                held += len(pieces[0])
                if held > 200_000 or row == batch.num_rows - 1:
                    columns = (np.concatenate(c) for c in zip(*found, strict=True))
                    yield pa.RecordBatch.from_arrays([pa.array(c.astype(t)) for c, t in zip(columns, RUN_TYPES, strict=True)], RUN_COLUMNS)
                    found, held = [], 0

    return texts.mapInArrow(cut, RUN)


def _settle(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs found at several places; and one of each different run where some run is still found once only."""
    digit = ["anchor_hash", "piece"]
    places = F.min(F.struct("name", "anchor", "first", "last")).alias("place")
    contents = stored(runs.groupBy(*digit, "content").agg(F.count("*").alias("n"), places), "run_contents")
    repeated = stored(runs.join(contents.where("n > 1").select(*digit, "content"), [*digit, "content"]).select("name", "first", "last"), "repeated_runs")
    mixed = contents.groupBy(*digit).agg(F.count("*").alias("contents"), F.min("n").alias("fewest")).where("contents > 1 and fewest = 1")
    return repeated, contents.join(mixed.select(*digit), digit).select("anchor_hash", "place.*")


def repeated_spans(texts: DataFrame, length: int = 200) -> DataFrame:
    """(name, first, last) for texts (name, text as bytes): start positions, in runs, of passages that also start elsewhere."""
    runs = _runs(texts, length)
    # Stored, so that the join reads plain shuffles on both sides and can split an anchor that many passages share.
    again = stored(runs.groupBy("anchor_hash").agg(F.count("*").alias("n")).where("n > 1").select("anchor_hash"), "repeated_anchors")
    found, still_open = _settle(stored(runs.join(again, "anchor_hash").select(*RUN_COLUMNS), "anchored_runs"))
    for width in (16, 1):
        by_text = still_open.groupBy("name").agg(F.collect_list(F.struct("anchor_hash", "anchor", "first", "last")).alias("runs"))
        texts = texts.select("name", "text").join(by_text.hint("shuffle_hash"), "name").dropDuplicates(["name"])
        if width > 1:  # The next pass reads these texts again.
            texts = stored(texts, "open_texts")
        repeated, still_open = _settle(stored(_pieces(texts, length, width), "run_pieces"))
        found = found.unionAll(repeated)
    return found


def drop_repeated_text(docs: DataFrame, length: int = 200, id_column: str = "doc_id") -> DataFrame:
    """Each document's id with `n_bytes`, `n_removed`, `n_spans` and `kept`, the remaining bytes end to end.

    A byte goes if any passage of `length` bytes that covers it starts at
    another place too, in the same document or another; all copies go, and
    passages are judged on the texts as given. `n_spans` counts the maximal
    stretches that went. Null texts are empty; texts shorter than `length`
    stay whole. Repeated rows are copies of each other like any others.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    named = docs.select(F.col(id_column).alias("id"), F.xxhash64(id_column, "text").alias("name"), text.alias("text"))
    spans = repeated_spans(named.select("name", "text"), length).groupBy("name").agg(F.collect_list(F.struct("first", "last")).alias("spans"))

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, spans, strict=True):
            if own is None:
                rows.append((0, 0, text))
                continue
            edges = np.zeros(len(text) + 1, np.int64)
            np.add.at(edges, [s["first"] for s in own], 1)
            np.add.at(edges, [s["last"] + length for s in own], -1)
            gone = np.cumsum(edges[:-1]) > 0
            rows.append((gone.sum(), np.count_nonzero(gone & ~np.r_[False, gone[:-1]]), np.frombuffer(text, np.uint8)[~gone].tobytes()))
        return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept"])

    joined = named.join(spans.hint("shuffle_hash"), "name", "left")
    done = joined.select("id", F.octet_length("text").cast("long").alias("n_bytes"), cut.asNondeterministic()("text", "spans").alias("cut"))
    return done.select(F.col("id").alias(id_column), "n_bytes", "cut.*")
