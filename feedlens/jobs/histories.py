"""Jobs on the accounts' history: where values come from, what was undone, and feeds checked, repaired and shortened."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.jobs.common import ACCOUNT_KEYS, ACCOUNTS, COMMIT_LOG, STUDENTS, TARIFFS, read_table, resolved_spec
from feedlens.operators.bases import shorten_feed, snapshot_from_base, store_base
from feedlens.operators.checks import count_problems, faulty_rows
from feedlens.operators.key_candidates import key_candidates
from feedlens.operators.renumbering import key_changes, latest_numbers
from feedlens.operators.revert import revert_commit, three_states
from feedlens.operators.states import cell_origins, repair_feed, running_totals, undone_changes
from feedlens.plans.evolution import one_schema
from feedlens.plans.reports import net_changes, to_long
from feedlens.plans.summaries import net_changes_from_summaries, summarize
from feedlens.sources.commits import commit_times
from feedlens.sources.copies import publish_copy, read_copy, stored
from feedlens.sources.feed import read_feed, scratch_path, select_changes, write_feed

TRACKED = ("email", "status", "balance", "credit_limit", "tags", "address", "opened_on")


def _commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accounts' logged commits, one row per version."""
    log = read_table(spark, data_dir, COMMIT_LOG).where(F.col("table_name") == ACCOUNTS)
    return log.select("commit_version", "commit_timestamp", "user_name")


def cell_last_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every cell of the current accounts table, the commit that gave it its present value, its time and its user."""
    cells = cell_origins(read_table(spark, data_dir, ACCOUNTS), ACCOUNT_KEYS, TRACKED)
    return cells.join(_commits(spark, data_dir), "commit_version", "left").select(*ACCOUNT_KEYS, "variable", "value", "commit_version", "commit_timestamp", "user_name")


def undone_account_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account cells to which a commit gave back the value that the change before had replaced, with both users."""
    undone = undone_changes(read_table(spark, data_dir, ACCOUNTS), ACCOUNT_KEYS, TRACKED)
    for kind in ("changed", "undone"):
        users = _commits(spark, data_dir).select(F.col("commit_version").alias(f"{kind}_version"), F.col("user_name").alias(f"{kind}_by"))
        undone = undone.join(users, f"{kind}_version", "left")
    return undone.select(*ACCOUNT_KEYS, "variable", "changed_version", "changed_by", "undone_version", "undone_by")


def tenant_totals_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tenant's number of accounts and total balance after each commit that changed either."""
    totals = running_totals(read_table(spark, data_dir, ACCOUNTS), ACCOUNT_KEYS, "tenant_id", "balance")
    return totals.select("tenant_id", "commit_version", "commit_timestamp", F.col("n").alias("accounts"), F.col("total").cast("decimal(38,2)").alias("total_balance"))


def account_feed_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows of the account feed have which fault, per version; the faulty rows themselves are stored apart."""
    faulty = faulty_rows(read_table(spark, data_dir, ACCOUNTS), ACCOUNT_KEYS, _commits(spark, data_dir))
    return count_problems(stored(faulty, "faulty_account_rows"))


def account_feed_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account feed with images that match the state before each commit, and nothing repeated."""
    return repair_feed(read_table(spark, data_dir, ACCOUNTS), ACCOUNT_KEYS)


def account_feed_shortened(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account feed with its history up to version 200 replaced by one base image per account, as readers then see it.

    The stored feed is published as a first copy; the shortened one is written
    beside it, and readers are switched over when it is complete.
    """
    path = scratch_path(spark, "account_feed")
    publish_copy(read_table(spark, data_dir, ACCOUNTS), path, 1)
    feed = read_copy(spark, path)
    publish_copy(shorten_feed(feed, ACCOUNT_KEYS, 200), path, 2)
    return read_copy(spark, path)


def account_commit_revert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undo commit 360 of the accounts as commit 366; the conflicting accounts and the new state are stored apart."""
    states = stored(three_states(read_table(spark, data_dir, ACCOUNTS), ACCOUNT_KEYS, 360), "account_states")
    revert = revert_commit(states, ACCOUNT_KEYS, 366, "2025-01-01 00:00:00")
    stored(revert.conflicts, "revert_conflicts")
    stored(revert.state, "reverted_accounts")
    return revert.changes


def renumbered_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates that gave an account a new number, with the number it has come to since."""
    pairs = key_changes(read_table(spark, data_dir, ACCOUNTS), ("tenant_id",), "account_id", "opened_on")
    found = latest_numbers(pairs, ("tenant_id",))
    return found.select(
        "commit_version", "tenant_id", F.col("old").alias("old_account_id"), F.col("new").alias("new_account_id"), "certain", F.col("latest").alias("latest_account_id")
    )


def stored_feed_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account rows of June 2024 from a feed stored by version, reading only the versions of that time."""
    path = scratch_path(spark, "feed_by_version")
    write_feed(read_table(spark, data_dir, ACCOUNTS), path=path)
    feed = read_feed(spark, path=path)
    commits = stored(commit_times(feed), "commit_times")
    return select_changes(feed, start_timestamp="2024-06-01 00:00:00", end_timestamp="2024-06-30 23:59:59", commits=commits)


def snapshot_from_stored_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accounts as of version 180, from a stored state of version 150 and the thirty commits since."""
    path, bases = scratch_path(spark, "feed_by_version"), scratch_path(spark, "account_bases")
    write_feed(read_table(spark, data_dir, ACCOUNTS), path=path)
    feed = read_feed(spark, path=path)
    for version in (75, 150, 225):
        store_base(feed, ACCOUNT_KEYS, version, bases)
    return snapshot_from_base(feed, ACCOUNT_KEYS, bases, 180)


def net_report_from_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net account changes between versions 100 and 200, merged from summaries of 30 versions each."""
    feed, path = read_table(spark, data_dir, ACCOUNTS), scratch_path(spark, "account_summaries")
    spec = resolved_spec(spark, data_dir, ACCOUNTS, feed.schema)
    summarize(feed, spec, path, 30)
    return to_long(net_changes_from_summaries(feed, spec, path, 30, 100, 200), spec, changed_only=True)


def net_changes_across_schemas(parts: Sequence[DataFrame], history: DataFrame) -> DataFrame:
    """Net changed cells of the students, by version, over stored parts of the feed that differ in their schema."""
    feed, spec = one_schema(parts, history, STUDENTS)
    return to_long(net_changes(feed, spec, order_by="_commit_version", sysdate=None), spec, changed_only=True)


def tariff_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each set of tariff columns identifies a tariff, within an extract and from one to the next."""
    return key_candidates(read_table(spark, data_dir, TARIFFS), ("tariff_code", "zone", "rate", "currency", "valid_from", "remarks"))
