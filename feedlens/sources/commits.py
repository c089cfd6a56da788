"""Which versions a time range covers, so that a feed stored by version is read only there."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.images import COMMIT_TIMESTAMP, COMMIT_VERSION

FIRST_TIME, LAST_TIME = "first_time", "last_time"


def commit_times(feed: DataFrame) -> DataFrame:
    """One row per version with the earliest and latest commit time of its rows; to be stored beside the feed.

    For rows appended later, the result of those rows alone can be appended
    too, for versions already listed as well as for new ones.
    """
    return feed.groupBy(COMMIT_VERSION).agg(F.min(COMMIT_TIMESTAMP).alias(FIRST_TIME), F.max(COMMIT_TIMESTAMP).alias(LAST_TIME))


def within_times(feed: DataFrame, commits: DataFrame, start_timestamp: str | None = None, end_timestamp: str | None = None) -> DataFrame:
    """`feed` without versions that hold no row between two times (both inclusive; None leaves a side open).

    `commits` is the result of `commit_times`. The bounds become numbers in the
    plan, so partitions outside them are not even listed for reading. Rows are
    not judged one by one: filter by time as well. Times may fall as versions
    rise; then the range between the outermost versions is read.
    """
    kind = feed.schema[COMMIT_TIMESTAMP].dataType
    covered = commits
    if start_timestamp is not None:
        covered = covered.where(F.col(LAST_TIME) >= F.lit(start_timestamp).cast(kind))
    if end_timestamp is not None:
        covered = covered.where(F.col(FIRST_TIME) <= F.lit(end_timestamp).cast(kind))
    low, high = covered.agg(F.min(COMMIT_VERSION), F.max(COMMIT_VERSION)).first()
    return feed.where(F.lit(False)) if low is None else feed.where(F.col(COMMIT_VERSION).between(low, high))
