"""Jobs that rebuild snapshots from feeds, compare snapshots, and capture new commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.jobs.common import (
    ACCOUNT_KEYS,
    ACCOUNTS,
    SHELF,
    SHELF_KEYS,
    STUDENT_KEYS,
    STUDENTS,
    TARIFF_KEYS,
    TARIFFS,
    read_table,
    resolved_spec,
)
from feedlens.operators.capture import capture_insert, capture_update
from feedlens.operators.extracts import feed_from_extracts
from feedlens.operators.images import POSTIMAGE
from feedlens.operators.periods import validity_periods
from feedlens.operators.snapshot import extract, snapshot, snapshots_to_feed, tag_snapshot
from feedlens.plans.reports import column_changes, diff_snapshots, diff_versions, to_long
from feedlens.sources.feed import read_feed, scratch_path, write_feed


def snapshot_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current contents of the accounts table, rebuilt from its whole change feed."""
    return snapshot(read_table(spark, data_dir, ACCOUNTS), ACCOUNT_KEYS)


def snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accounts table as it stood at version 180."""
    return snapshot(read_table(spark, data_dir, ACCOUNTS), ACCOUNT_KEYS, version=180)


def snapshot_as_of_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shelf table as it stood at 2024-06-01 00:00:00."""
    return snapshot(read_table(spark, data_dir, SHELF), SHELF_KEYS, timestamp="2024-06-01 00:00:00")


def tariff_snapshot_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tariff extract 2 tagged as postimages of version 2 with a stand-in commit time, to act as a feed."""
    return tag_snapshot(extract(read_table(spark, data_dir, TARIFFS), 2), POSTIMAGE, 2)


def tariff_snapshots_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tariff extracts 2 and 3 as one feed-shaped bag: preimages of version 2, postimages of version 3."""
    tariffs = read_table(spark, data_dir, TARIFFS)
    return snapshots_to_feed(extract(tariffs, 2), extract(tariffs, 3), 2, 3)


def changes_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide report between tariff extracts 2 and 3, paired on (tariff_code, zone); no feed needed."""
    tariffs = read_table(spark, data_dir, TARIFFS)
    spec = resolved_spec(spark, data_dir, TARIFFS, tariffs.schema)
    return diff_snapshots(extract(tariffs, 2), extract(tariffs, 3), spec)


def snapshot_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed cells between tariff extracts 1 and 4.

    The extracts are tagged as preimages of version 1 and postimages of
    version 4 and unioned into one feed, which goes through the ordinary
    wide report, unpivot and cleaning.
    """
    tariffs = read_table(spark, data_dir, TARIFFS)
    spec = resolved_spec(spark, data_dir, TARIFFS, tariffs.schema)
    feed = snapshots_to_feed(extract(tariffs, 1), extract(tariffs, 4), 1, 4)
    return to_long(column_changes(feed, spec), spec, changed_only=True)


def snapshot_diff_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts at version 120 against their latest state, both rebuilt from the feed, as a wide report."""
    feed = read_table(spark, data_dir, ACCOUNTS)
    return diff_versions(feed, resolved_spec(spark, data_dir, ACCOUNTS, feed.schema), old_version=120)


def snapshot_diff_by_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed cells of the accounts between the start of April and the start of October 2024, both rebuilt from the feed."""
    feed = read_table(spark, data_dir, ACCOUNTS)
    spec = resolved_spec(spark, data_dir, ACCOUNTS, feed.schema)
    return to_long(diff_versions(feed, spec, "2024-04-01 00:00:00", "2024-10-01 00:00:00"), spec, changed_only=True)


def shelf_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period over which an article's quantity, price and count time held in a store."""
    return validity_periods(read_table(spark, data_dir, SHELF), SHELF_KEYS, ("qty", "unit_price", "counted_at"))


def tariff_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """A change feed of the tariffs, derived from all their extracts; remarks take no part."""
    return feed_from_extracts(read_table(spark, data_dir, TARIFFS), TARIFF_KEYS, (*TARIFF_KEYS, "rate", "currency", "valid_from"))


def capture_update_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close every suspended account as commit 366, emitting a pre- and a postimage per account.

    The state is the current accounts table rebuilt from its feed. Both
    assignments read the row before the update, so memo becomes
    'was suspended'.
    """
    state = snapshot(read_table(spark, data_dir, ACCOUNTS), ACCOUNT_KEYS)
    _, changes = capture_update(
        state,
        F.col("status") == F.lit("suspended"),
        {"status": F.lit("closed"), "memo": F.concat(F.lit("was "), F.col("status"))},
        version=366,
        timestamp="2025-01-01 00:00:00",
    )
    return changes


def capture_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a new versioned students table with change capture, and return its stored feed.

    Commit 1 inserts the students' current state (rebuilt from their feed);
    commit 2 raises grade and year by one for names starting with 'T'. Each
    commit's changes are appended to a feed stored under a fresh path,
    partitioned by version, and the feed is read back from that path. Commit
    2 builds on the rows that commit 1 stored.
    """
    current = snapshot(read_table(spark, data_dir, STUDENTS), STUDENT_KEYS)
    path = scratch_path(spark, "capture_commits")
    empty = current.where(F.lit(False))
    _, inserts = capture_insert(empty, current, 1, "2025-01-01 00:00:00")
    write_feed(inserts, path=path, mode="append")
    state = snapshot(read_feed(spark, path=path), STUDENT_KEYS)
    _, updates = capture_update(
        state,
        F.col("name").startswith("T"),
        {"grade": F.col("grade") + F.lit(1), "year": F.col("year") + F.lit(1)},
        2,
        "2025-01-02 00:00:00",
    )
    write_feed(updates, path=path, mode="append")
    return read_feed(spark, path=path)
