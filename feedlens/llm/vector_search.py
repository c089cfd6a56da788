"""Exact top-k search by inner product, with whole blocks of vectors skipped by their bounds.

Blocks of queries meet slices of the vectors, which are kept in blocks too. For
a query, a block's largest possible score follows from the block's extremes in
each dimension; blocks are scored from the most promising down, until no bound
reaches the query's k-th best.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 512
_NONE = -(1 << 62)


def whole_vectors(ids: pa.Array, vectors: pa.Array, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors as floor(256 * x), without those that are null or hold null or non-finite parts.

    Vectors shorter than `width` (by default the longest) count as filled up with zeros, longer ones are cut.
    """
    lists = [None if v is None or None in v else np.floor(256 * np.asarray(v, np.float64)) for v in vectors.to_pylist()]
    good = [i for i, v in enumerate(lists) if v is not None and np.isfinite(v).all() and ids[i].is_valid]
    width = max((len(lists[i]) for i in good), default=0) if width is None else width
    out = np.zeros((len(good), width))
    for row, i in zip(out, good, strict=True):
        row[: len(lists[i])] = lists[i][:width]
    return np.asarray(ids.take(pa.array(good, pa.int64())), np.int64), out


class TopScores:
    """The k best (score, id) of each query so far; equal scores go to the smaller id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.scores = np.full((len(ids), k), _NONE, np.int64)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max, np.int64)

    def add_blocks(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Score the blocks of `vectors` that can matter, most promising first."""
        if not len(ids) or not len(self.ids):
            return
        starts = np.arange(0, len(ids), BLOCK_ROWS)
        highest, lowest = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
        bounds = np.maximum(self.queries, 0) @ highest.T + np.minimum(self.queries, 0) @ lowest.T
        order = np.argsort(-bounds, axis=1)
        for turn in range(len(starts)):
            block = order[:, turn]
            open_queries = bounds[np.arange(len(block)), block] >= self.scores[:, -1]
            if not open_queries.any():
                break
            for b in np.unique(block[open_queries]):
                rows = slice(starts[b], starts[b] + BLOCK_ROWS)
                self._add(np.flatnonzero(open_queries & (block == b)), ids[rows], vectors[rows])

    def _add(self, who: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = (self.queries[who] @ vectors.T).astype(np.int64)
        scores[self.ids[who][:, None] == ids] = _NONE
        least = self.scores[who, -1]
        if len(ids) > self.k:
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        query, vector = np.nonzero((scores >= least[:, None]) & (scores > _NONE))
        old = np.repeat(np.arange(len(who)), self.k)
        query = np.r_[old, query]
        score = np.r_[self.scores[who].ravel(), scores[query[len(old) :], vector]]
        name = np.r_[self.found[who].ravel(), ids[vector]]
        order = np.lexsort((name, -score, query))
        first = np.searchsorted(query[order], np.arange(len(who)))
        best = order[first[:, None] + np.arange(self.k)]
        self.scores[who], self.found[who] = score[best], name[best]


def top_matches(
    vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding", query_rows: int = 4096, slice_rows: int = 8192,
) -> DataFrame:
    """(query_id, rank, id, score): for each row that `is_query` picks, the `k` other rows with the highest scores.

    The score is the inner product of the vectors as floor(256 * x), exact up
    to 2**53. Equal scores are ranked by smaller id. A query with fewer
    candidates gets them all. Rows with a null id or vector, or a null or
    non-finite part, take no part; missing parts of shorter vectors count as 0.

    Queries are dealt into blocks of about `query_rows`, all vectors into
    slices of about `slice_rows`, and each block meets each slice in a group
    of its own. Each group gives at most `k` rows a query.
    """
    named = vectors.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull())
    rows = named.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if("asks")).first()
    slices, blocks = max(1, -(-n_rows // slice_rows)), max(1, -(-n_queries // query_rows))

    place = F.xxhash64("id", "vector")
    queries = rows.where("asks").select("id", "vector", F.pmod(place, F.lit(blocks)).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
    others = rows.select("id", "vector", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.pmod(place, F.lit(slices)).cast("int").alias("slice"))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        ids, wanted = whole_vectors(*_columns(asked))
        best = TopScores(ids, wanted, k)
        best.add_blocks(*whole_vectors(*_columns(held), wanted.shape[1]))
        query, rank = np.nonzero(best.scores > _NONE)
        return pa.table({"query_id": pa.array(ids[query]), "id": pa.array(best.found[query, rank]), "score": pa.array(best.scores[query, rank])})

    found = queries.groupBy("block", "slice").cogroup(others.groupBy("block", "slice")).applyInArrow(search, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")


def _columns(table: pa.Table) -> tuple[pa.Array, pa.Array]:
    return tuple(pa.concat_arrays(table[c].chunks) if table[c].num_chunks else pa.array([], table[c].type) for c in ("id", "vector"))
