"""Locating, selecting, publishing and storing change feeds.

A feed is any DataFrame with the table's columns and ``_change_type``,
``_commit_version`` (BIGINT) and ``_commit_timestamp``. It may come from a
catalog table, from files at a path, or from a table format's own change
reader where one is installed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.render import quoted
from feedlens.operators.images import CHANGE_TYPE, COMMIT_TIMESTAMP, COMMIT_VERSION, METADATA
from feedlens.sources.commits import within_times


def _feed_layout(df: DataFrame) -> DataFrame:
    """Table columns first, then the change metadata in its usual order, version as BIGINT.

    A partition column discovered from directory names reads back as INT and
    last; this puts ``_commit_version`` back in place with its own type.
    """
    if not set(METADATA) <= set(df.columns):
        return df
    table = [quoted(c) for c in df.columns if c not in METADATA]
    version = F.col(COMMIT_VERSION).cast("bigint").alias(COMMIT_VERSION)
    return df.select(*table, F.col(CHANGE_TYPE), version, F.col(COMMIT_TIMESTAMP))


def read_feed(
    spark: SparkSession,
    table: str | None = None,
    path: str | None = None,
    format: str = "parquet",
    schema: T.StructType | str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A stored feed, by catalog name or by path and format.

    `table` may be database-qualified with backtick-quoted parts, such as
    ``db.`student changes```; an unknown table raises. `path` may hold one
    file or a directory partitioned by ``_commit_version``; a missing path
    raises. ``_commit_version`` always comes back as BIGINT. A declared
    `schema` skips inference and fixes the column types.
    """
    if (table is None) == (path is None):
        raise ValueError("give exactly one of table or path")
    if table is not None:
        return _feed_layout(spark.read.table(table))
    reader = spark.read.format(format).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return _feed_layout(reader.load(path))


def read_table_changes(
    spark: SparkSession,
    table: str | None = None,
    path: str | None = None,
    starting_version: int | None = None,
    ending_version: int | None = None,
    starting_timestamp: str | None = None,
    ending_timestamp: str | None = None,
    format: str = "delta",
) -> DataFrame:
    """The change feed of a versioned table through its table format's own change reader.

    Bounds are passed to the reader so it reads only the commits in range.
    This needs the table format's connector on the classpath; without it a
    clear error is raised.
    """
    opts = {"readChangeFeed": "true"}
    for k, v in (
        ("startingVersion", starting_version),
        ("endingVersion", ending_version),
        ("startingTimestamp", starting_timestamp),
        ("endingTimestamp", ending_timestamp),
    ):
        if v is not None:
            opts[k] = str(v)
    reader = spark.read.format(format).options(**opts)
    try:
        if table is not None:
            return reader.table(table)
        return reader.load(path)
    except Exception as e:
        # A missing connector surfaces as an analysis error or, from the JVM, as a class-not-found error.
        if "DATA_SOURCE_NOT_FOUND" in str(e) or "Failed to find data source" in str(e):
            raise RuntimeError(f"the {format!r} connector is not installed in this session") from e
        raise


def select_changes(
    feed: DataFrame,
    start_version: int | None = None,
    end_version: int | None = None,
    start_timestamp: str | None = None,
    end_timestamp: str | None = None,
    commits: DataFrame | None = None,
) -> DataFrame:
    """Feed rows between two commits, both inclusive, or from one commit to the latest.

    Give versions or timestamps, not both. Timestamp bounds are strings read
    as the type of ``_commit_timestamp``, so commits sharing one time are all
    in or all out. A range with no commits is empty; a start after the end
    raises. The bounds are plain comparisons, so they reach the scan as
    pushed filters and prune ``_commit_version`` partitions. For timestamps,
    partitions are pruned where `commits` gives the versions' times (see
    `feedlens.sources.commits`).
    """
    by_version = start_version is not None or end_version is not None
    by_time = start_timestamp is not None or end_timestamp is not None
    if by_version and by_time:
        raise ValueError("give version bounds or timestamp bounds, not both")
    if by_version:
        if start_version is None:
            raise ValueError("a version range needs a start version")
        if end_version is not None and start_version > end_version:
            raise ValueError(f"start version {start_version} is after end version {end_version}")
        cond = F.col(COMMIT_VERSION) >= F.lit(int(start_version))
        if end_version is not None:
            cond = cond & (F.col(COMMIT_VERSION) <= F.lit(int(end_version)))
        return feed.where(cond)
    if by_time:
        if start_timestamp is None:
            raise ValueError("a timestamp range needs a start timestamp")
        if commits is not None:
            feed = within_times(feed, commits, start_timestamp, end_timestamp)
        ts_type = feed.schema[COMMIT_TIMESTAMP].dataType
        start = F.lit(start_timestamp).cast(ts_type)
        if end_timestamp is not None:
            if _parse_time(start_timestamp) > _parse_time(end_timestamp):
                raise ValueError(f"start timestamp {start_timestamp} is after end timestamp {end_timestamp}")
            return feed.where(F.col(COMMIT_TIMESTAMP).between(start, F.lit(end_timestamp).cast(ts_type)))
        return feed.where(F.col(COMMIT_TIMESTAMP) >= start)
    raise ValueError("give a start version or a start timestamp")


def _parse_time(text: str) -> dt.datetime:
    try:
        return dt.datetime.fromisoformat(text.strip())
    except ValueError as e:
        raise ValueError(f"not a timestamp: {text!r}") from e


def change_view_name(table: str) -> str:
    return f"V_CHANGE_{table}"


def register_changes(feed: DataFrame, table: str) -> str:
    """Publish a selected feed to SQL as the session view ``V_CHANGE_<table>``, replacing any earlier one.

    Returns the view name; later SQL reads exactly the selection.
    """
    name = change_view_name(table)
    feed.createOrReplaceTempView(name)
    return name


def write_feed(
    changes: DataFrame,
    path: str | None = None,
    table: str | None = None,
    mode: str = "append",
    format: str = "parquet",
    bucket_keys: list[str] | tuple[str, ...] | None = None,
    buckets: int = 0,
) -> None:
    """Store a feed partitioned by ``_commit_version``, at a path or as a catalog table.

    Partitioning by version lets a later version-range read prune whole
    directories. Appending one commit at a time never rewrites earlier ones.
    For a catalog table, `bucket_keys` with a number of `buckets` also
    buckets and sorts the rows by the table key, so the report's self-join
    on the key reads co-located buckets and needs no shuffle.
    """
    if (table is None) == (path is None):
        raise ValueError("give exactly one of table or path")
    if not bucket_keys:  # One version's rows meet in few tasks, and so in few files; a large version is still split.
        changes = changes.hint("rebalance", F.col(COMMIT_VERSION))
    writer = changes.write.mode(mode).format(format).partitionBy(COMMIT_VERSION)
    if bucket_keys:
        if table is None or buckets < 1:
            raise ValueError("bucketing needs a catalog table and a positive number of buckets")
        writer = writer.bucketBy(buckets, *bucket_keys).sortBy(*bucket_keys)
    if table is not None:
        writer.saveAsTable(table)
    else:
        writer.save(path)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the session's shared checkpoint directory, for data a job writes.

    The folder is named by the session setting ``spark.checkpoint.dir``
    (or the context's checkpoint directory); it is never machine-local.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write data")
    return f"{base.rstrip('/')}/feedlens/{purpose}/{uuid.uuid4().hex}"
