"""Shared pieces of the text operators: stored intermediates, whole texts as byte arrays, word hashes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.sources.feed import scratch_path

# Bytes of text that a task turns into numpy arrays at a time; a longer text is handled alone.
CHUNK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written to the session's shared folder and read back, so that later steps do not compute it again
    and survive the loss of an executor."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_fold(id_column: str, folds: int) -> Column:
    """Which of `folds` parts a row belongs to: crc32 of its id written as text, modulo `folds`."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def byte_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column end to end as bytes, and each text's bounds in it (one more than rows). Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    if data is None or bounds[-1] == bounds[0]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8, bounds[-1] - bounds[0], bounds[0]), bounds - bounds[0]


def row_chunks(bounds: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold at most `limit` bytes together; a longer text forms a range of its own."""
    first, rows = 0, len(bounds) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1)
        yield first, last
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit of the result depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def byte_codes(seed: int = 0) -> np.ndarray:
    """A fixed random 64-bit value for each of the 256 bytes."""
    return mix(np.arange(1, 257, dtype=np.uint64) * _BASE + np.uint64(seed))


_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first `n` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, CHUNK_BYTES + 1)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        for name, base in (("up", _BASE), ("down", inverse)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def prefix_hashes(data: np.ndarray, seed: int = 0) -> np.ndarray:
    """Polynomial hashes of all prefixes of `data`; `span_hashes` turns them into hashes of any span."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_codes(seed)[data] * powers(len(data))[0], out=out[1:])
    return out


def span_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end): equal bytes give equal hashes wherever they stand."""
    return mix((prefixes[ends] - prefixes[starts]) * powers(len(prefixes))[1][starts])


def byte_classes(*members: bytes) -> bytes:
    """A translation table that lower-cases A-Z and turns the given bytes into spaces."""
    table = bytearray(range(256))
    table[65:91] = bytes(range(97, 123))
    for b in b"".join(members):
        table[b] = 32
    return bytes(table)


def words_in(data: np.ndarray, separator: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and each text's bounds in the list of words.

    `separator` tells for each byte value whether it parts words; `bounds`
    are the texts' bounds in `data`, which part words too.
    """
    inside = np.zeros(len(data) + 2, np.bool_)
    inside[1:-1] = ~separator[data]
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    joined = cuts[inside[cuts] & inside[cuts + 1]]  # a text that ends in a word, directly followed by one that starts with one
    starts[joined] = ends[joined] = True
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends), np.searchsorted(starts, bounds)
