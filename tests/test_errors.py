"""Errors raised before any work runs: missing connectors or inputs, clashing names, bad assignments."""

import pytest
from pyspark.sql import functions as F

from feedlens.operators.capture import capture_update
from feedlens.operators.collapse import collapse
from feedlens.plans.reports import report_tables, to_long
from feedlens.plans.spec import TableSpec
from feedlens.sources.feed import read_table_changes, write_feed
from feeds import FEED_DDL


def test_table_format_reader_without_its_connector(spark, scratch):
    with pytest.raises(RuntimeError, match="not installed"):
        read_table_changes(spark, path=f"{scratch}/t", starting_version=1, format="no_such_table_format")


def test_report_tables_needs_every_input(spark):
    spec = TableSpec.of("missing", ["id"], ["a"])
    with pytest.raises(ValueError, match="missing"):
        report_tables({"missing": spec}, feeds={})


def test_long_report_refuses_clashing_key(spark):
    wide = spark.createDataFrame([(1, "1 -> 2")], "variable INT, a STRING")
    with pytest.raises(ValueError):
        to_long(wide, TableSpec("t", ("variable", "a"), ("variable",), ("a",)))


def test_update_of_unknown_column(spark):
    state = spark.createDataFrame([(1, 2)], "id INT, a INT")
    with pytest.raises(ValueError, match="unknown"):
        capture_update(state, F.lit(True), {"b": F.lit(1)}, 1, "2025-01-01 00:00:00")


def test_collapse_order_column_is_checked(spark):
    feed = spark.createDataFrame([], FEED_DDL)
    with pytest.raises(ValueError):
        collapse(feed, ["id"], order_by="note")


def test_bucketing_needs_a_table(spark, scratch):
    feed = spark.createDataFrame([], FEED_DDL)
    with pytest.raises(ValueError):
        write_feed(feed, path=f"{scratch}/f", bucket_keys=["id"], buckets=4)
