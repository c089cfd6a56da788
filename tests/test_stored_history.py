"""Feeds stored by version, base snapshots, summaries and copies give what the whole feed gives, and read less."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from feeds import FEED_DDL, dele, ins, upd
from feedlens.jobs import JOBS
from feedlens.operators.bases import base_versions, shorten_feed, snapshot_from_base, store_base
from feedlens.operators.checks import faulty_rows
from feedlens.operators.renumbering import key_changes, latest_numbers
from feedlens.operators.snapshot import snapshot
from feedlens.plans.reports import net_changes
from feedlens.plans.spec import TableSpec
from feedlens.plans.summaries import net_changes_from_summaries, summarize
from feedlens.sources.commits import commit_times, within_times
from feedlens.sources.copies import current_copy, publish_copy, read_copies, read_copy
from feedlens.sources.feed import read_feed, select_changes, write_feed

SPEC = TableSpec.of("t", ["id"], ["a"])


def bag(df) -> Counter:
    return Counter(map(str, df.select(sorted(df.columns)).collect()))


def partition_filters(df) -> str:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("PartitionFilters: [")[1].split("]")[0]


@pytest.fixture()
def stored_feed(spark, scratch):
    """Six commits; the fifth has an earlier time than the fourth."""
    rows = [ins(1, 1, 1), ins(2, 1, 1), *upd(1, 1, 2, 2), *upd(2, 1, 5, 3), *upd(1, 2, 3, 4), *upd(1, 3, 4, 5, ts=ins(0, 0, 3)[5]), dele(2, 5, 6), ins(None, 9, 2)]
    write_feed(spark.createDataFrame(rows, FEED_DDL), path=scratch + "/feed")
    return read_feed(spark, path=scratch + "/feed")


@pytest.mark.parametrize(("start", "end"), [("2024-01-03", "2024-01-03"), ("2024-01-02", "2024-01-04"), ("2024-01-06", None), ("2023-01-01", "2023-02-01")])
def test_time_range_reads_its_versions_only(stored_feed, start, end):
    pruned = select_changes(stored_feed, start_timestamp=start, end_timestamp=end, commits=commit_times(stored_feed))
    assert bag(pruned) == bag(select_changes(stored_feed, start_timestamp=start, end_timestamp=end))
    if not start.startswith("2023"):
        assert "_commit_version" in partition_filters(pruned) and ">=" in partition_filters(pruned)
    assert bag(within_times(stored_feed, commit_times(stored_feed))) == bag(stored_feed)


def test_snapshots_from_bases(stored_feed, scratch):
    assert base_versions(stored_feed.sparkSession, scratch + "/bases") == []
    for version in (2, 4):
        store_base(stored_feed, ["id"], version, scratch + "/bases")
    assert base_versions(stored_feed.sparkSession, scratch + "/bases") == [2, 4]
    for version in range(1, 7):
        assert bag(snapshot_from_base(stored_feed, ["id"], scratch + "/bases", version)) == bag(snapshot(stored_feed, ["id"], version))
    plan = snapshot_from_base(stored_feed, ["id"], scratch + "/bases", 5)._jdf.queryExecution().executedPlan().toString()
    assert ">= 5" in plan and "_copy=4-" in plan


def test_a_copy_written_again_counts_once(spark, scratch):
    for value, number in (("first", 1), ("again", 1), ("other", 2)):
        publish_copy(spark.createDataFrame([(value,)], "v STRING"), scratch + "/parts", number)
    assert {tuple(r) for r in read_copies(spark, scratch + "/parts").collect()} == {("again", 1), ("other", 2)}
    assert read_copies(spark, scratch + "/parts", after=2) is None and read_copies(spark, scratch + "/none") is None
    assert spark.read.parquet(current_copy(spark, scratch + "/parts", before=2)[1]).first().v == "again"


def test_shortened_feed_and_copies(spark, stored_feed, scratch):
    publish_copy(stored_feed, scratch + "/table", 1)
    before = read_copy(spark, scratch + "/table")
    publish_copy(shorten_feed(before, ["id"], 3), scratch + "/table", 2)
    after = read_copy(spark, scratch + "/table")
    assert after.count() < before.count() == stored_feed.count()  # a reader of the old copy goes on
    for version in (3, 4, 6):
        assert bag(snapshot(after, ["id"], version)) == bag(snapshot(before, ["id"], version))


@pytest.mark.parametrize("versions", [(1, 6), (2, 5), (3, 4), (4, 4)])
def test_net_report_from_summaries(stored_feed, scratch, versions):
    summarize(stored_feed.where("_commit_version != 3"), SPEC, scratch + "/blocks", 2)
    summarize(stored_feed.where("_commit_version = 3"), SPEC, scratch + "/blocks", 2)  # arrives late
    got = net_changes_from_summaries(stored_feed, SPEC, scratch + "/blocks", 2, *versions)
    assert bag(got) == bag(net_changes(select_changes(stored_feed, *versions), SPEC, sysdate=None))


@pytest.mark.parametrize("data", ["sf0001", "odd"])
@pytest.mark.parametrize(("stored", "whole"), [
    ("stored_feed_time_range", "feed_timestamp_range"), ("net_report_from_summaries", "net_change_report"), ("snapshot_from_stored_base", "snapshot_as_of"),
])
def test_jobs_equal_those_over_the_whole_feed(spark, request, data, stored, whole):
    folder = request.getfixturevalue(data)
    got, want = JOBS[stored](spark, folder), JOBS[whole](spark, folder)
    if (data, whole) == ("odd", "snapshot_as_of"):  # several images are tied as the last one there
        got, want = got.select("tenant_id", "account_id"), want.select("tenant_id", "account_id")
    assert bag(got) == bag(want) and got.count()


def test_every_fault_is_named(spark):
    """Made-up rows, each with the fault it is there for."""
    rows = [
        ins(1, 1, 1), ins(2, 1, 1), ins(2, 1, 1), *upd(1, 1, 2, 2), ins(None, 1, 2), upd(1, 2, 3, 3)[0], ins(2, 4, 3), ins(7, 1, 9), *upd(3, 1, 2, 2),
        dele(2, 8, 4), dele(2, 4, 4),
    ]
    feed = spark.createDataFrame(rows, FEED_DDL)
    log = feed.where("_commit_version != 9").select(F.col("_commit_version").alias("commit_version"), F.col("_commit_timestamp").alias("commit_timestamp"))
    got = {(r.id, r._change_type, r._commit_version, r.a): set(r._problems) for r in faulty_rows(feed, ["id"], log).collect()}
    assert got == {
        (2, "insert", 1, 1): {"repeated row"}, (None, "insert", 2, 1): {"null key"}, (1, "update_preimage", 3, 2): {"unpaired update"},
        (2, "insert", 3, 4): {"insert over existing"}, (7, "insert", 9, 1): {"not logged"}, (3, "update_preimage", 2, 1): {"wrong before image"},
        (2, "delete", 4, 8): {"wrong before image"},
    }


def test_chain_of_new_numbers(spark):
    def renumber(version: int, old: int, new: int, born: str | None = "x") -> list[tuple]:
        return [("g", old, born, "update_preimage", version), ("g", new, born, "update_postimage", version)]

    rows = [r for v in range(1, 12) for r in renumber(v, v, v + 1)]  # 1 becomes 2, 2 becomes 3 and so on
    rows += renumber(20, 50, 51, None) + renumber(21, 60, 61) + renumber(21, 62, 63) + renumber(22, 12, 1) + renumber(1, 5, 5)
    pairs = key_changes(spark.createDataFrame(rows, "grp STRING, id INT, born STRING, _change_type STRING, _commit_version BIGINT"), ["grp"], "id", "born")
    got = {(r.commit_version, r.old, r.new): r.latest for r in latest_numbers(pairs, ["grp"]).collect()}
    assert got == {(v, v, v + 1): 1 for v in range(1, 12)} | {(22, 12, 1): 1} | {(21, a, b): None for a in (60, 62) for b in (61, 63)}
