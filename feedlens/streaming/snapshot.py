"""Keep a current-state copy of a table up to date from its change feed stream.

The per-key state is Spark's own streaming aggregate: ``max_by`` of the image
over (version, insert/postimage above preimage/delete), exactly the rule of
`feedlens.operators.snapshot.snapshot`. An older image arriving late never
wins over a newer one, repeated rows change nothing, and the state is
checkpointed, so a restart resumes where it stopped. Each batch upserts and
deletes the keys it touched in the stored table (see `feedlens.streaming.upserts`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.functions.render import packed, quoted
from feedlens.operators.images import CHANGE_TYPE, INSERT, POSTIMAGE, drop_null_keys
from feedlens.operators.snapshot import image_order, table_columns
from feedlens.streaming.upserts import PRESENT, read_current, write_batch

LAST = "_last"


def merge_stream(
    feed_stream: DataFrame,
    keys: Sequence[str],
    target: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream that keeps the table's current rows at `target`.

    Read the result with `current_state`. With ``available_now`` the query
    processes what has arrived and stops; otherwise it runs every
    `processing_time`.
    """
    cols = table_columns(feed_stream)
    row = packed([*cols, CHANGE_TYPE])
    latest = drop_null_keys(feed_stream, keys).groupBy(*[quoted(k) for k in keys]).agg(
        F.max_by(row, image_order()).alias(LAST)
    )
    rows = latest.select(
        *[F.col(LAST).getField(c).alias(c) for c in cols],
        F.col(LAST).getField(CHANGE_TYPE).isin(INSERT, POSTIMAGE).alias(PRESENT),
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, target, keys)

    writer = rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def current_state(spark: SparkSession, target: str, keys: Sequence[str]) -> DataFrame:
    """The table's current rows as kept by `merge_stream`."""
    return read_current(spark, target, keys)
