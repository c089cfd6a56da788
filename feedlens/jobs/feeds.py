"""Jobs that select, locate, order, summarise and store change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.jobs.common import (
    ACCOUNT_KEYS,
    ACCOUNTS,
    COMMIT_LOG,
    SHELF,
    SHELF_KEYS,
    STUDENT_KEYS,
    STUDENTS,
    read_table,
    resolved_spec,
    table_path,
)
from feedlens.operators.collapse import collapse, commit_bounds
from feedlens.operators.history import history, history_with_log
from feedlens.operators.images import COMMIT_VERSION, image_sides, project
from feedlens.operators.ordering import order_feed
from feedlens.sources.feed import read_feed, register_changes, scratch_path, select_changes, write_feed


def feed_version_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account feed rows of versions 100 to 180, both inclusive; all change types, duplicates kept."""
    return select_changes(read_table(spark, data_dir, ACCOUNTS), start_version=100, end_version=180)


def feed_from_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student feed rows from version 30 to the latest commit."""
    return select_changes(read_table(spark, data_dir, STUDENTS), start_version=30)


def feed_timestamp_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account feed rows committed during June 2024, bounds given as timestamp strings."""
    return select_changes(
        read_table(spark, data_dir, ACCOUNTS),
        start_timestamp="2024-06-01 00:00:00",
        end_timestamp="2024-06-30 23:59:59",
    )


def feed_from_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shelf feed rows committed at or after 2024-07-15 00:00:00."""
    return select_changes(read_table(spark, data_dir, SHELF), start_timestamp="2024-07-15 00:00:00")


def feed_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shelf feed located by storage path and format, versions 1 to 150."""
    feed = read_feed(spark, path=table_path(data_dir, SHELF), format="parquet")
    return select_changes(feed, start_version=1, end_version=150)


def feed_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student rows from version 2, published as view V_CHANGE_student_changes and read back through SQL."""
    view = register_changes(select_changes(read_table(spark, data_dir, STUDENTS), start_version=2), STUDENTS)
    return spark.sql(f"SELECT * FROM `{view}`")


def commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits present in the account feed with their inserted, updated and deleted row counts."""
    return history(read_table(spark, data_dir, ACCOUNTS))


def commit_history_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged commit of the account table, with operation, user and the feed's row counts."""
    log = read_table(spark, data_dir, COMMIT_LOG)
    return history_with_log(log, read_table(spark, data_dir, ACCOUNTS), ACCOUNTS)


def feed_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the student feed partitioned by commit version under a fresh path, then read it back."""
    target = scratch_path(spark, "feed_write")
    write_feed(read_table(spark, data_dir, STUDENTS), path=target)
    return read_feed(spark, path=target)


def feed_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit trail of the student feed: by student, then commit version."""
    return order_feed(read_table(spark, data_dir, STUDENTS), STUDENT_KEYS)


def feed_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shelf feed by sku and store, newest commit first within each key."""
    return order_feed(read_table(spark, data_dir, SHELF), SHELF_KEYS, newest_first=True)


def tenant_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account image of tenant 40017, by account and commit version.

    The tenant filter reaches the Parquet scan; the sort key runs past the
    account into the version, so even this large tenant spreads over tasks.
    """
    feed = read_table(spark, data_dir, ACCOUNTS).where(F.col("tenant_id") == F.lit(40017))
    return feed.orderBy(F.col("account_id").asc_nulls_first(), F.col(COMMIT_VERSION).asc())


def key_commit_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest commit time of every account key, over all change types."""
    return commit_bounds(read_table(spark, data_dir, ACCOUNTS), ACCOUNT_KEYS)


def collapse_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account history in versions 100 to 200, reduced per key to its oldest and newest images."""
    feed = select_changes(read_table(spark, data_dir, ACCOUNTS), start_version=100, end_version=200)
    return collapse(feed, ACCOUNT_KEYS)


def collapse_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's whole history reduced to oldest and newest images, ordered by commit version."""
    return collapse(read_table(spark, data_dir, STUDENTS), STUDENT_KEYS, order_by=COMMIT_VERSION)


def student_image_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """The student feed split into old side (inserts, preimages) and new side (postimages)."""
    return image_sides(read_table(spark, data_dir, STUDENTS))


def tracked_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account feed with only key and tracked columns, in position order, then the metadata."""
    feed = read_table(spark, data_dir, ACCOUNTS)
    return project(feed, resolved_spec(spark, data_dir, ACCOUNTS, feed.schema))
