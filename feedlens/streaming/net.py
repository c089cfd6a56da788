"""Keep the net change report of a table current while its feed streams in.

The table at the target holds what the net report needs of each key and no
more: the old-side images at its earliest commit time and the insert and
postimage images at its latest one. Each micro-batch merges its own end images
with the stored ones of the keys it touches and writes those keys anew, so a
commit split between batches and rows that arrive late count as in the batch
report. Values stay in their own types, and a batch replayed after a failure
merges with the same earlier batches and replaces its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedlens.operators.collapse import OLDS, endpoint_images, image_pairs, merge_endpoints
from feedlens.operators.images import CHANGE_TYPE, NEW, OLD, changed, project, wide_columns
from feedlens.plans.spec import TableSpec
from feedlens.streaming.upserts import read_current, write_batch


def net_changes_stream(
    feed_stream: DataFrame,
    spec: TableSpec,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream that keeps the net (oldest against newest) wide report at `target`.

    Read the result with `current_report`. The report equals the batch
    `net_changes` over everything that has arrived, without the run time.
    """
    spec = spec.bind(feed_stream.schema)

    def keep(batch: DataFrame, batch_id: int) -> None:
        ends = endpoint_images(project(batch, spec), spec.keys, columns=[*spec.tracked, CHANGE_TYPE])
        stored = read_current(batch.sparkSession, target, spec.keys, before=batch_id)
        if stored is not None:
            touched = stored.join(ends.select(*spec.keys), list(spec.keys), "left_semi")
            ends = merge_endpoints(ends.unionByName(touched), spec.keys)
        write_batch(ends, batch_id, target, spec.keys)

    writer = feed_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(keep)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def current_report(spark: SparkSession, target: str, spec: TableSpec) -> DataFrame:
    """The net report as kept by `net_changes_stream`, columns in position order."""
    ends = read_current(spark, target, spec.keys)
    spec = spec.bind(T.StructType(ends.schema.fields + ends.schema[OLDS].dataType.elementType.fields))
    pairs = image_pairs(ends, spec.keys, OLD, NEW)
    return changed(pairs, spec).select(*wide_columns(pairs, spec))
