"""Jobs that follow a change feed as a stream.

Each job reads its feed table as a file stream, runs the stream until the
input available now is processed, and returns what the stream stored. Output
and progress live in a fresh folder under the session's checkpoint
directory; running the same stream again on the same folders resumes from
the saved progress.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feedlens.jobs.common import ACCOUNT_KEYS, ACCOUNTS, SHELF, STUDENTS, read_table, resolved_spec, table_path
from feedlens.sources.copies import read_copy
from feedlens.sources.feed import read_feed, scratch_path
from feedlens.streaming.commits import CommitReports
from feedlens.streaming.feeds import copy_feed_stream, history_stream
from feedlens.streaming.net import current_report, net_changes_stream
from feedlens.streaming.snapshot import current_state, merge_stream
from feedlens.streaming.sources import read_feed_stream, run_to_end
from feedlens.streaming.upserts import fold

# How long after a commit its late rows may still arrive before it is reported.
COMMIT_LATENESS = dt.timedelta(hours=1)


def _stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    schema = read_table(spark, data_dir, table).schema
    # As a pattern the path stands for one file as well as for a folder of files.
    return read_feed_stream(spark, table_path(data_dir, table).removesuffix("t") + "[t]", schema)


def snapshot_merge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current accounts kept by a stream that upserts each batch of the feed by key."""
    base = scratch_path(spark, "snapshot_merge_stream")
    run_to_end(merge_stream(_stream(spark, data_dir, ACCOUNTS), ACCOUNT_KEYS, f"{base}/table", f"{base}/progress"))
    fold(spark, f"{base}/table", ACCOUNT_KEYS)
    return current_state(spark, f"{base}/table", ACCOUNT_KEYS)


def changes_per_commit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed student cells of each commit, reported as each commit completes in the stream."""
    base = scratch_path(spark, "changes_per_commit_stream")
    feed = _stream(spark, data_dir, STUDENTS)
    reports = CommitReports(spark, resolved_spec(spark, data_dir, STUDENTS), f"{base}/report", f"{base}/work", COMMIT_LATENESS)
    run_to_end(reports.start(feed, f"{base}/progress"))
    reports.finish()
    return reports.result({"student_id": "BIGINT"})


def commit_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-commit row counts of the shelf feed, kept current by a stream."""
    base = scratch_path(spark, "commit_history_stream")
    run_to_end(history_stream(_stream(spark, data_dir, SHELF), f"{base}/history", f"{base}/progress"))
    return read_copy(spark, f"{base}/history")


def changes_net_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net shelf change report (oldest against newest per key), kept current by a stream."""
    base = scratch_path(spark, "changes_net_stream")
    spec = resolved_spec(spark, data_dir, SHELF)
    run_to_end(net_changes_stream(_stream(spark, data_dir, SHELF), spec, f"{base}/report", f"{base}/progress"))
    fold(spark, f"{base}/report", spec.keys)
    return current_report(spark, f"{base}/report", spec)


def feed_write_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account feed copied by a stream into Parquet partitioned by version, read back."""
    base = scratch_path(spark, "feed_write_stream")
    run_to_end(copy_feed_stream(_stream(spark, data_dir, ACCOUNTS), f"{base}/feed", f"{base}/progress"))
    return read_feed(spark, path=f"{base}/feed")
