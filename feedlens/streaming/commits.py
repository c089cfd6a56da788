"""Report the changed cells of each commit of a streamed feed, once the commit is complete.

Rows of one commit may arrive over several micro-batches, and rows of older
commits may arrive late. Each micro-batch ``n`` therefore:

1. stages its rows (only keys, tracked columns and metadata), partitioned by
   commit;
2. extends the progress table of batch ``n-1`` into its own: one row per commit
   seen so far, with its time and whether it is reported;
3. finds the commits now complete: those whose time is at least `lateness`
   older than the newest commit time seen, plus any reported commit that
   just received late rows;
4. rebuilds the report of exactly those commits from their staged rows
   (pairs formed only within a commit) and adds it to the target, where a
   commit's newest report counts.

Every write is a new part numbered by the batch, which readers see once it is
complete; nothing is deleted. Batch ``n`` reads only what batch ``n-1`` left, so
a batch replayed after a failure takes the place of its first try, and the
target is exactly the report of every complete commit. `finish` reports the commits still pending when the input
has ended. The progress table (one row per commit) stays in Spark; only the
newest commit time is read back to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.operators.images import COMMIT_TIMESTAMP, COMMIT_VERSION, project
from feedlens.plans.reports import changed_cells, pairs_of_commit
from feedlens.plans.spec import TableSpec
from feedlens.sources.copies import COPY, current_copy, publish_copy, read_copies

PROGRESS_SCHEMA = f"{COMMIT_VERSION} BIGINT, {COMMIT_TIMESTAMP} TIMESTAMP_NTZ, reported BOOLEAN"


class CommitReports:
    """Per-commit change reports of a feed stream, kept at `target` with working files under `work`."""

    def __init__(self, spark: SparkSession, spec: TableSpec, target: str, work: str, lateness: dt.timedelta):
        self.spark = spark
        self.spec = spec
        self.target = target.rstrip("/")
        self.staged = f"{work.rstrip('/')}/staged"
        self.progress = f"{work.rstrip('/')}/progress"
        self.lateness = lateness

    def _progress_before(self, batch_id: int) -> DataFrame:
        found = current_copy(self.spark, self.progress, before=batch_id)
        return self.spark.createDataFrame([], PROGRESS_SCHEMA) if found is None else self.spark.read.parquet(found[1])

    def _report(self, due: DataFrame, number: int) -> None:
        """Rebuild the report of the commits in `due`, a table of versions, as part `number` of the target."""
        if due.isEmpty():
            return
        rows = read_copies(self.spark, self.staged).drop(COPY).join(due, COMMIT_VERSION, "left_semi")
        pairs = pairs_of_commit(rows, self.spec)
        cells = changed_cells(pairs, self.spec, extra={COMMIT_VERSION: F.col(COMMIT_VERSION)})
        publish_copy(cells, self.target, number)

    def _advance(self, progress: DataFrame, batch_id: int, everything: bool) -> None:
        """Report the commits now due and store the progress of `batch_id`.

        `progress` has one row per commit seen (version, time, reported,
        touched). Only the newest time reaches the driver.
        """
        progress = progress.checkpoint()
        newest = progress.agg(F.max(COMMIT_TIMESTAMP)).first()[0]
        if newest is None:
            is_due = F.lit(False)
        else:
            horizon = F.lit((newest - self.lateness).isoformat(sep=" ")).cast("timestamp_ntz")
            is_due = F.col("touched") | ~F.col("reported")
            is_due = is_due & (F.col("reported") | F.lit(everything) | (F.col(COMMIT_TIMESTAMP) <= horizon))
        # The final report has a number of its own: it adds to that of the last batch.
        self._report(progress.where(is_due).select(COMMIT_VERSION), 2 * batch_id + everything)
        stored = progress.select(COMMIT_VERSION, COMMIT_TIMESTAMP, (F.col("reported") | is_due).alias("reported"))
        publish_copy(stored, self.progress, batch_id)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows = project(batch, self.spec)
        publish_copy(rows, self.staged, batch_id, partition_by=COMMIT_VERSION)
        touched = rows.groupBy(COMMIT_VERSION).agg(F.max(COMMIT_TIMESTAMP).alias("_ts"))
        prev = self._progress_before(batch_id)
        merged = prev.join(touched, on=COMMIT_VERSION, how="full_outer").select(
            COMMIT_VERSION,
            F.greatest(F.col(COMMIT_TIMESTAMP), F.col("_ts")).alias(COMMIT_TIMESTAMP),
            F.coalesce(F.col("reported"), F.lit(False)).alias("reported"),
            F.col("_ts").isNotNull().alias("touched"),
        )
        self._advance(merged, batch_id, everything=False)

    def finish(self) -> None:
        """Report every commit still pending, for when the input has ended."""
        last = current_copy(self.spark, self.progress)
        if last is not None:
            self._advance(self.spark.read.parquet(last[1]).withColumn("touched", F.lit(False)), last[0], everything=True)

    def start(self, feed_stream: DataFrame, checkpoint: str, available_now: bool = True,
              processing_time: str | None = None) -> StreamingQuery:
        writer = feed_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self.process)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
        return writer.start()

    def result(self, key_types: dict[str, str]) -> DataFrame:
        """The stored report: version, keys, variable, value. `key_types` gives each key's SQL type."""
        out = read_copies(self.spark, self.target)
        if out is None:
            keys = ", ".join(f"`{k}` {key_types[k]}" for k in self.spec.keys)
            return self.spark.createDataFrame([], f"{COMMIT_VERSION} BIGINT, {keys}, variable STRING, value STRING")
        out = out.join(out.groupBy(COMMIT_VERSION).agg(F.max(COPY).alias(COPY)), [COMMIT_VERSION, COPY], "left_semi")
        version = F.col(COMMIT_VERSION).cast("bigint").alias(COMMIT_VERSION)
        return out.select(version, *[F.col(f"`{k}`") for k in self.spec.keys], "variable", "value")
