"""A table kept by a stream: each batch upserts the keys it touched, and from time to time all is folded into a new copy.

Stored rows cannot be changed in place without a table format that supports
MERGE, and deleting and rewriting them would lose data if it failed in between.
So each micro-batch writes one row per key it touched, the key's whole new
row, as a part numbered by the batch; a replay replaces that part. A key's
newest row counts, and one that is marked as not present records a delete.

Every `FOLD_EVERY` batches the newest rows become a new copy of the table, to
which readers are switched in one step. They then read that copy and only the
batches after it, so reading costs the same however long the stream runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.render import packed, quoted
from feedlens.sources.copies import COPY, current_copy, publish_copy, read_copies

BATCH, PRESENT = "batch_id", "_present"
FOLD_EVERY = 20


def write_batch(rows: DataFrame, batch_id: int, target: str, keys: Sequence[str], fold_every: int = FOLD_EVERY) -> None:
    """Store a micro-batch's rows, one per key, and fold the table if it is time.

    A boolean column `_present`, if there is one, tells deletes (false) from rows.
    """
    publish_copy(rows, f"{target.rstrip('/')}/batches", int(batch_id))
    if (batch_id + 1) % fold_every == 0:
        fold(rows.sparkSession, target, keys)


def _newest_rows(spark: SparkSession, target: str, keys: Sequence[str], before: int | None) -> tuple[DataFrame | None, int]:
    """The newest row of every key, deletes included, and the last batch that is in it (-1: none)."""
    copy = current_copy(spark, f"{target.rstrip('/')}/copies")
    folded = -1 if copy is None else copy[0]
    parts = [] if copy is None else [spark.read.parquet(copy[1]).withColumn(BATCH, F.lit(-1))]
    path = f"{target.rstrip('/')}/batches"
    newest = current_copy(spark, path, before)
    if newest is None or newest[0] <= folded:
        return (parts[0].drop(BATCH) if parts else None), folded
    last = newest[0]
    parts.append(read_copies(spark, path, folded, last + 1).withColumnRenamed(COPY, BATCH))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    columns = [c for c in rows.columns if c != BATCH]
    latest = rows.groupBy(*[quoted(k) for k in keys]).agg(F.max_by(packed(columns), BATCH).alias("_row"))
    return latest.select(*[F.col("_row").getField(c).alias(c) for c in columns]), last


def _present(rows: DataFrame) -> DataFrame:
    return rows.where(F.col(PRESENT)) if PRESENT in rows.columns else rows


def read_current(spark: SparkSession, target: str, keys: Sequence[str], before: int | None = None) -> DataFrame | None:
    """The table's rows, as of batch `before` (not included) or now; None if nothing was stored yet."""
    rows, _ = _newest_rows(spark, target, keys, before)
    return None if rows is None else _present(rows).drop(PRESENT)


def fold(spark: SparkSession, target: str, keys: Sequence[str]) -> None:
    """Write the table's present rows as a new copy and switch readers to it.

    The parts of the batches in it, and older copies, are no longer read by
    anyone who starts afterwards; removing them is left to the storage's owner.
    """
    rows, last = _newest_rows(spark, target, keys, None)
    if rows is not None:
        publish_copy(_present(rows), f"{target.rstrip('/')}/copies", last)
