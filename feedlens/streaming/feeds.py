"""Streams that copy a feed into storage and keep its commit history current."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedlens.operators.history import history
from feedlens.operators.images import COMMIT_VERSION
from feedlens.sources.copies import publish_copy


def _trigger(writer, available_now: bool, processing_time: str | None):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")


def copy_feed_stream(
    feed_stream: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Copy a feed stream into Parquet under `target`, partitioned by commit version, exactly once.

    The file sink commits each batch's files in its own log at `target`, and
    readers of `target` see only committed files, so a restart after a
    failure neither loses nor doubles rows. Late rows land in their own
    commit's partition.
    """
    writer = (
        feed_stream.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy(COMMIT_VERSION)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, processing_time).start(target)


def history_stream(
    feed_stream: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the per-commit row counts of a feed stream in the table at `target`.

    The counts are a streaming aggregate whose state is checkpointed, so a
    restart never counts a row twice; late rows of an earlier commit add to
    that commit. Each batch stores the table as a new copy, to which readers
    of `feedlens.sources.copies.read_copy` are switched when it is complete:
    it has one row per commit, however many rows the feed carries.
    """
    counts = history(feed_stream)

    def store(batch: DataFrame, batch_id: int) -> None:
        publish_copy(batch.coalesce(1), target, batch_id)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(store)
    return _trigger(writer, available_now, processing_time).start()
