"""Validity periods and feeds derived from extracts, each held against the law that defines it."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedlens.jobs.common import SHELF, SHELF_KEYS, TARIFFS, read_table
from feedlens.jobs.snapshots import shelf_history, tariff_feed
from feedlens.operators.extracts import feed_from_extracts
from feedlens.operators.periods import validity_periods
from feedlens.operators.snapshot import snapshot

FEED = "k int, v int, _change_type string, _commit_version long, _commit_timestamp timestamp_ntz"


def test_periods_join_equal_values_and_end_at_deletes(spark):
    rows = [
        (1, 5, "insert", 1), (1, 5, "insert", 1), (1, 5, "update_preimage", 2), (1, 5, "update_postimage", 2),
        (1, 5, "update_preimage", 3), (1, None, "update_postimage", 3), (1, None, "delete", 5), (1, None, "insert", 8),
        (2, 1, "delete", 4), (None, 1, "insert", 1),
    ]
    feed = spark.createDataFrame(rows, "k int, v int, _change_type string, _commit_version long")
    feed = feed.withColumn("_commit_timestamp", F.lit("2024-01-01").cast("timestamp_ntz"))
    got = validity_periods(feed, ["k"], ["v"]).select("k", "v", "from_version", "to_version").collect()
    assert Counter(map(tuple, got)) == Counter([(1, 5, 1, 3), (1, None, 3, 5), (1, None, 8, None)])
    assert validity_periods(spark.createDataFrame([], FEED), ["k"], ["v"]).count() == 0


@pytest.mark.parametrize("version", [1, 60, 150])
def test_periods_show_the_table_as_of_any_version(spark, sf0001, version):
    held = shelf_history(spark, sf0001).where(F.col("from_version") <= version).where(F.col("to_version").isNull() | (F.col("to_version") > version))
    columns = [*SHELF_KEYS, "qty", "unit_price", "counted_at"]
    table = snapshot(read_table(spark, sf0001, SHELF), SHELF_KEYS, version=version, columns=columns)
    assert Counter(map(tuple, held.select(columns).collect())) == Counter(map(tuple, table.collect()))


def test_extract_rows_cancel_copy_for_copy(spark):
    rows = [("a", 1, 1), ("a", 1, 1), ("b", 1, 1), (None, 1, 1), ("c", 1, 1), ("a", 1, 4), ("b", 2, 4), (None, 2, 4), ("c", 1, 4)]
    feed = feed_from_extracts(spark.createDataFrame(rows, "k string, v int, snapshot_version long"), ["k"], ["k", "v"])
    got = Counter((r[0], r[1], r[2], r[4].second) for r in feed.where("_commit_version = 4").collect())
    assert got == Counter([("a", 1, "delete", 4), ("b", 1, "update_preimage", 4), ("b", 2, "update_postimage", 4), (None, 1, "delete", 4), (None, 2, "insert", 4)])


def test_derived_feed_leads_from_each_extract_to_the_next(spark, sf0001):
    columns = ["tariff_code", "zone", "rate", "currency", "valid_from"]
    feed = [(tuple(r[:5]), r[5], r[6]) for r in tariff_feed(spark, sf0001).collect()]
    extracts = {v: Counter() for v in range(5)}
    for r in read_table(spark, sf0001, TARIFFS).select(*columns, "snapshot_version").collect():
        extracts[r[5]][tuple(r[:5])] += 1
    for version in range(1, 5):
        state = extracts[version - 1].copy()
        state.subtract(row for row, kind, v in feed if v == version and kind in ("delete", "update_preimage"))
        state.update(row for row, kind, v in feed if v == version and kind in ("insert", "update_postimage"))
        assert {k: n for k, n in state.items() if n} == extracts[version]
