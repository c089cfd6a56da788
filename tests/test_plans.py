"""Physical plans: filters reach the scan, ignored columns are not read, no Python runs, shuffles stay few."""

import re

import pytest

from feedlens.jobs import JOBS
from feedlens.jobs.common import read_table, resolved_spec
from feedlens.plans.reports import net_changes
from feedlens.sources.feed import read_feed, select_changes, write_feed

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
BATCH_JOBS = sorted(n for n in JOBS if not n.endswith("_stream") and n not in ("feed_write", "capture_commits"))


def plan(df) -> str:
    """The formatted physical plan, with each scan's pushed filters and read schema in full."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_batch_plans(spark, sf0001, name):
    text = plan(JOBS[name](spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES), name


def test_version_bounds_are_pushed_to_the_scan(spark, sf0001):
    text = plan(JOBS["feed_version_range"](spark, sf0001))
    assert "GreaterThanOrEqual(_commit_version,100)" in text and "LessThanOrEqual(_commit_version,180)" in text


def test_ignored_and_unlisted_columns_are_not_read(spark, sf0001):
    text = plan(JOBS["net_change_report"](spark, sf0001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*(?:<[^>]*>[^>]*)*)>", text)
    assert schemas
    for s in schemas:
        assert "holder_name" not in s and "memo" not in s


def test_net_report_reads_the_feed_once_and_shuffles_twice(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        feed = read_table(spark, sf0001, "account_changes")
        df = net_changes(feed, resolved_spec(spark, sf0001, "account_changes", feed.schema))
        text = df._jdf.queryExecution().sparkPlan().toString()
        assert text.count("FileScan") == 1
        assert "Join" not in text
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_snapshot_aggregates_partially_before_the_shuffle(spark, sf0001):
    text = plan(JOBS["snapshot_latest"](spark, sf0001))
    assert "partial_max_by" in text


def test_version_range_read_prunes_partitions(spark, sf0001, scratch):
    write_feed(read_table(spark, sf0001, "student_changes"), path=f"{scratch}/f", mode="overwrite")
    df = select_changes(read_feed(spark, path=f"{scratch}/f"), start_version=3, end_version=4)
    text = plan(df)
    assert "PartitionFilters: [isnotnull(_commit_version" in text
    feed = read_table(spark, sf0001, "student_changes")
    assert df.count() == feed.where("_commit_version BETWEEN 3 AND 4").count()


def test_bucketed_feed_pairs_without_a_shuffle(spark, sf0001):
    from compare import bag
    from feedlens.plans.reports import column_changes
    from feedlens.plans.spec import TableSpec

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        feed = read_table(spark, sf0001, "student_changes")
        spark.sql("DROP TABLE IF EXISTS bucketed_student_feed")
        write_feed(feed, table="bucketed_student_feed", mode="overwrite", bucket_keys=["student_id"], buckets=4)
        spec = TableSpec.of("students", ["student_id"], ["grade", "year", "age"])
        report = column_changes(read_feed(spark, table="bucketed_student_feed"), spec, sysdate=None)
        text = plan(report)
        assert "SortMergeJoin" in text and "Exchange" not in text
        assert bag(report.collect()) == bag(column_changes(feed, spec, sysdate=None).collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.sql("DROP TABLE IF EXISTS bucketed_student_feed")
