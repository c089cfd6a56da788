"""Queries that compare many rows send each of them between tasks once or a few times; their results stay exact."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedlens.operators.checks import faulty_rows
from feedlens.operators.key_candidates import key_candidates
from feedlens.plans.reports import net_changes, net_changes_by_range, to_long
from feedlens.plans.spec import TableSpec
from feedlens.sources.feed import select_changes
from feeds import FEED_DDL, day, ins, upd
from shuffles import shuffled

N = 1000


@pytest.fixture(scope="module")
def feed(spark):
    """Made-up rows with long notes: an insert and an update of each id, and one row twice."""
    note = "n" * 300
    rows = [r for i in range(N) for r in (ins(i, 0, 1, note), *upd(i, 0, i + 1, 2, note, note))]
    return spark.createDataFrame([*rows, rows[0]], FEED_DDL).localCheckpoint()


def commits(feed):
    return feed.select(F.col("_commit_version").alias("commit_version"), F.col("_commit_timestamp").alias("commit_timestamp"))


def test_feed_check_sends_whole_rows_once(feed):
    faulty = faulty_rows(feed, ["id"], commits(feed))
    assert shuffled(faulty, "dataSize") < 2 * 3 * N * 300
    assert [(r.id, r._commit_version, r._copies, r._problems) for r in faulty.collect()] == [(0, 1, 2, ["repeated row"])]


def test_before_images_that_differ_in_where_the_null_is(spark):
    """Made-up rows whose values are the same but stand in other fields or places."""
    ddl = "id INT, a STRING, b STRING, c ARRAY<STRING>, x DOUBLE, _change_type STRING, _commit_version BIGINT, _commit_timestamp TIMESTAMP_NTZ"
    left = {1: ("v", None, [None, "null"], 0.0), 2: ("v", None, [None, "null"], 0.0), 3: ("v", None, [None, "null"], 0.0), 4: ("v", None, None, 0.0)}
    met = {1: (None, "v", [None, "null"], 0.0), 2: ("v", None, ["null", None], 0.0), 3: ("v", None, [None, "null"], -0.0), 4: ("v", None, [], 0.0)}
    rows = [(i, *r, "insert", 1, day(1)) for i, r in left.items()] + [(i, *r, "delete", 2, day(2)) for i, r in met.items()]
    feed = spark.createDataFrame(rows, ddl)
    got = {(r.id, *r._problems) for r in faulty_rows(feed, ["id"], commits(feed)).collect()}
    assert got == {(i, "wrong before image") for i in (1, 2, 4)}


def test_key_candidates_send_a_row_once_for_each_uncommon_value(spark):
    rows = spark.range(3 * N).selectExpr("id % 2 AS snapshot_version", "id div 2 AS a", "id div 2 + 7 AS b", "'x' AS c", "id % 3 AS d", "nullif(id % 5, 0) AS e").localCheckpoint()
    found = key_candidates(rows, "abcde")
    assert shuffled(found) < 5 * 3 * N
    want = Counter(map(tuple, found.collect()))
    assert len(want) == 31
    for share in (0, 0.3, 1):  # all values are common, some, none
        assert Counter(map(tuple, key_candidates(rows, "abcde", common_share=share).collect())) == want


def test_ranges_share_one_grouping_of_the_feed(feed, spark):
    spec, ranges = TableSpec.of("t", ("id",), ("a", "note"), ("id", "a", "note")), [(1, 2), (1, 3), (2, 3), (1, 4)]
    assert shuffled(net_changes_by_range(feed, spec, ranges)) < 2 * 3 * N

    # Commits 2 and 3 have the same time, so both are an id's last in some ranges.
    at = day(2) + dt.timedelta(hours=1)
    some = spark.createDataFrame([ins(1, 0, 1), *upd(1, 0, 5, 2, ts=at), *upd(1, 5, 6, 3, ts=at), *upd(1, 6, 7, 4), ins(None, 1, 1), *upd(2, 1, 2, 4)], FEED_DDL)
    want = Counter()
    for start, end in ranges:
        one = to_long(net_changes(select_changes(some, start, end), spec, sysdate=None), spec, changed_only=True)
        want.update((start, end, *r) for r in one.collect())
    assert Counter(map(tuple, net_changes_by_range(some, spec, ranges).collect())) == want and len(want) > 6
