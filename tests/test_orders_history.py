"""An eight-commit history of the orders table built with the capture operators, checked by arithmetic.

Keys run from 0 to 1,499, so every expected count below follows from which
keys each commit's modulo rule touches.
"""

import pytest
from pyspark.sql import functions as F

from feedlens.operators.capture import capture_insert, capture_update
from feedlens.operators.history import history
from feedlens.operators.snapshot import snapshot, tag_snapshot
from feedlens.plans.reports import column_changes, diff_snapshots, diff_versions, net_changes, to_long
from feedlens.plans.spec import TableSpec
from feedlens.sources.feed import select_changes

SPEC = TableSpec.of(
    "orders", ["o_orderkey"], ["o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority"],
    columns=["o_orderkey", "o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority"],
)


def at(v: int) -> str:
    return f"2024-01-{v:02d} 00:00:00"


@pytest.fixture(scope="module")
def feed(spark, sf0001):
    orders = spark.read.parquet(f"{sf0001}/orders.parquet").select(
        "o_orderkey", "o_custkey", "o_orderstatus",
        F.col("o_totalprice").cast("decimal(18,2)").alias("o_totalprice"),
        F.col("o_orderdate").cast("timestamp_ntz").alias("o_orderdate"),
        "o_orderpriority",
    )
    k, price = F.col("o_orderkey"), F.col("o_totalprice")
    state, c1 = capture_insert(orders.where(F.lit(False)), orders, 1, at(1))
    state, c2 = capture_update(state, k % 3 == 0, {"o_totalprice": price + 100}, 2, at(2))
    state, c3 = capture_update(state, k % 5 == 0, {"o_orderstatus": F.lit("X")}, 3, at(3))
    state, c4 = capture_update(state, k % 6 == 0, {"o_totalprice": price - 100}, 4, at(4))
    state, c5 = capture_update(state, k % 11 == 0, {"o_orderpriority": F.lit(None)}, 5, at(5))
    state, c6 = capture_update(state, k % 13 == 0, {"o_custkey": F.col("o_custkey") + 1}, 6, at(6))
    # Commit 7 deletes; written with plain expressions, as a delete is no capture operator.
    c7 = tag_snapshot(state.where(k % 7 == 0), "delete", 7, at(7))
    state = state.where(k % 7 != 0)
    state, c8 = capture_insert(state, orders.where(k % 14 == 0).withColumn("o_orderstatus", F.lit("R")), 8, at(8))
    out = c1
    for c in (c2, c3, c4, c5, c6, c7, c8):
        out = out.unionByName(c)
    return out.cache()


def sizes(wide):
    return wide.count(), to_long(wide, SPEC, changed_only=True).count()


def test_rows_per_commit(feed):
    counts = {r._commit_version: r for r in history(feed).collect()}
    written = {v: counts[v].rows_inserted + 2 * counts[v].rows_updated + counts[v].rows_deleted for v in counts}
    assert written == {1: 1500, 2: 1000, 3: 600, 4: 500, 5: 274, 6: 232, 7: 215, 8: 108}
    assert feed.count() == 4429


def test_single_commit(feed):
    assert sizes(column_changes(select_changes(feed, start_version=2, end_version=2), SPEC)) == (500, 500)
    assert sizes(net_changes(select_changes(feed, start_version=2, end_version=2), SPEC)) == (500, 500)


def test_net_changes_over_ranges(feed):
    # Versions 1-6: price changed net for k % 6 == 3 (250), status for k % 5 == 0 (300).
    assert sizes(net_changes(select_changes(feed, start_version=1, end_version=6), SPEC)) == (500, 550)
    # Versions 1-8: keys with k % 7 == 0 end deleted or re-inserted and drop out.
    assert sizes(net_changes(select_changes(feed, start_version=1, end_version=8), SPEC)) == (428, 471)
    assert sizes(net_changes(feed, SPEC, unique_commits=True)) == (428, 471)


def test_snapshots_compare_reinserted_keys_too(feed):
    old, new = snapshot(feed, SPEC.keys, version=1), snapshot(feed, SPEC.keys)
    assert new.count() == 1393
    assert sizes(diff_snapshots(old, new, SPEC)) == (536, 579)
    assert sizes(diff_versions(feed, SPEC, 1)) == (536, 579)
