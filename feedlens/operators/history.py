"""Commit history read from a change feed, so a user can choose a range.

Counts are grouped aggregates with partial aggregation before the shuffle:
the shuffled data is one row per commit per task, however many rows a
commit wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.images import CHANGE_TYPE, COMMIT_TIMESTAMP, COMMIT_VERSION, DELETE, INSERT, POSTIMAGE


def _counts():
    t = F.col(CHANGE_TYPE)
    return [
        F.count_if(t == F.lit(INSERT)).cast("bigint").alias("rows_inserted"),
        F.count_if(t == F.lit(POSTIMAGE)).cast("bigint").alias("rows_updated"),
        F.count_if(t == F.lit(DELETE)).cast("bigint").alias("rows_deleted"),
    ]


def history(feed: DataFrame) -> DataFrame:
    """One row per commit present in the feed with its inserted, updated and deleted row counts.

    Every stored row counts, repeated rows and NULL keys included; commits
    that wrote no rows (such as the table's creation) do not appear.
    """
    return feed.groupBy(COMMIT_VERSION, COMMIT_TIMESTAMP).agg(*_counts())


def history_with_log(log: DataFrame, feed: DataFrame, table: str) -> DataFrame:
    """Every logged commit of `table` with its operation and user, plus the row counts its feed shows.

    `log` has ``table_name, commit_version, commit_timestamp, operation,
    user_name``. Commits with no feed rows get zero counts. The per-version
    counts are one row per commit, so the join is small on the feed side.
    """
    counts = feed.groupBy(F.col(COMMIT_VERSION).alias("commit_version")).agg(*_counts())
    commits = log.where(F.col("table_name") == F.lit(table)).select(
        "commit_version", "commit_timestamp", "operation", "user_name"
    )
    out = commits.join(counts, on="commit_version", how="left")
    return out.select(
        "commit_version",
        "commit_timestamp",
        "operation",
        "user_name",
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in ("rows_inserted", "rows_updated", "rows_deleted")],
    )
