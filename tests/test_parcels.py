"""Every report shape on one small made-up table whose key is not its first column: parcels that move, are lost and come back."""

import datetime as dt
from collections import Counter

import pytest

from feedlens.operators.collapse import collapse
from feedlens.operators.ordering import order_report
from feedlens.operators.snapshot import snapshot
from feedlens.plans.reports import column_changes, diff_snapshots, net_changes, to_long
from feedlens.plans.spec import TableSpec
from feedlens.sources.feed import select_changes

DDL = "depot STRING, parcel STRING, weighed INT, fragile BOOLEAN, due DATE, _change_type STRING, _commit_version BIGINT, _commit_timestamp TIMESTAMP_NTZ"
SPEC = TableSpec.of("parcels", ["parcel"], ["depot", "due", "fragile"], ["depot", "parcel", "due", "fragile"])
MAY, JUNE = dt.date(2023, 5, 9), dt.date(2023, 6, 2)


@pytest.fixture(scope="module")
def feed(spark):
    rows = []

    def commit(version: int, *images: tuple) -> None:
        rows.extend((depot, parcel, 1, fragile, due, kind, version, dt.datetime(2023, 5, 1, version)) for kind, depot, parcel, fragile, due in images)

    commit(4, ("insert", "Lyon", "P-7", None, MAY), ("insert", "Oslo", "P-8", True, MAY))
    commit(5, ("update_preimage", "Lyon", "P-7", None, MAY), ("update_postimage", "Graz", "P-7", False, MAY))
    commit(6, ("delete", "Oslo", "P-8", True, MAY), ("update_preimage", "Graz", "P-7", False, MAY), ("update_postimage", "Lyon", "P-7", True, JUNE))
    commit(9, ("insert", "Bari", "P-8", True, MAY), ("insert", "Bari", "P-9", False, None))
    return spark.createDataFrame(rows, DDL)


def test_uncollapsed_report_pairs_all_images(feed):
    wide = column_changes(feed, SPEC, sysdate=None)
    assert wide.columns == ["depot", "parcel", "due", "fragile"]
    assert Counter(map(tuple, wide.collect())) == Counter([
        ("Lyon -> Graz", "P-7", "", ""),  # the insert with the first update; fragile comes from NULL, which is no change
        ("Lyon -> Graz", "P-7", "", ""),
        ("", "P-7", "2023-05-09 -> 2023-06-02", ""), ("", "P-7", "2023-05-09 -> 2023-06-02", ""),
        ("Graz -> Lyon", "P-7", "2023-05-09 -> 2023-06-02", "false -> true"),
    ])


def test_net_report_shows_the_ends_only(feed):
    assert [tuple(r) for r in net_changes(feed, SPEC, sysdate=None).collect()] == [("", "P-7", "2023-05-09 -> 2023-06-02", "")]
    long = order_report(to_long(net_changes(select_changes(feed, 5, 6), SPEC), SPEC), SPEC.keys)
    assert [tuple(r) for r in long.collect()] == [("P-7", "depot", ""), ("P-7", "due", "2023-05-09 -> 2023-06-02"), ("P-7", "fragile", "")]


def test_collapse_keeps_a_key_inserted_again(feed):
    kept = {(r.parcel, r._change_type, r._commit_version) for r in collapse(feed, ["parcel"]).collect()}
    assert kept == {("P-7", "insert", 4), ("P-7", "update_postimage", 6), ("P-8", "insert", 4), ("P-8", "insert", 9), ("P-9", "insert", 9)}


def test_snapshots_show_the_key_as_moved(feed):
    old, new = (snapshot(feed, ["parcel"], version=v) for v in (4, 9))
    got = diff_snapshots(old, new, SPEC, run_timestamp="2023-07-01 08:00:00").collect()
    assert {tuple(r)[:4] for r in got} == {("", "P-7", "2023-05-09 -> 2023-06-02", ""), ("Oslo -> Bari", "P-8", "", "")}
    assert {r.sysdate for r in got} == {dt.datetime(2023, 7, 1, 8)}
