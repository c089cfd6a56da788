"""One key holding a third of all rows: net reports, snapshots and bounds stay linear and exact."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.operators.collapse import collapse, commit_bounds
from feedlens.operators.images import pair_images
from feedlens.operators.snapshot import snapshot
from feedlens.plans.reports import net_changes
from feedlens.plans.spec import TableSpec

SPEC = TableSpec.of("t", ["id"], ["a"])
COMMITS = 12_000
COLD_KEYS = 16_000


@pytest.fixture(scope="module")
def feed(spark):
    """Key 0 is updated in every commit (a -> a + 1); 16,000 other keys are inserted once and updated once."""
    base = dt.datetime(2024, 1, 1)
    hot = (
        spark.range(1, COMMITS + 1)
        .select(F.col("id").alias("v"))
        .select(
            F.explode(
                F.array(
                    F.struct(F.lit(0).alias("id"), (F.col("v") - 1).cast("int").alias("a"), F.lit("update_preimage").alias("t"), "v"),
                    F.struct(F.lit(0).alias("id"), F.col("v").cast("int").alias("a"), F.lit("update_postimage").alias("t"), "v"),
                )
            ).alias("r")
        )
        .select("r.*")
    )
    cold_ids = spark.range(1, COLD_KEYS + 1).select(F.col("id").cast("int").alias("id"))
    cold = cold_ids.select("id", F.lit(1).alias("a"), F.lit("insert").alias("t"), F.lit(1).cast("bigint").alias("v")).unionByName(
        cold_ids.select("id", F.lit(1).alias("a"), F.lit("update_preimage").alias("t"), F.lit(2).cast("bigint").alias("v"))
    ).unionByName(
        cold_ids.select("id", (F.col("id") % 3).alias("a"), F.lit("update_postimage").alias("t"), F.lit(2).cast("bigint").alias("v"))
    )
    rows = hot.unionByName(cold)
    ts = F.lit(base.isoformat(sep=" ")).cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("v").cast("double"))
    return rows.select(
        "id", "a", F.col("t").alias("_change_type"), F.col("v").cast("bigint").alias("_commit_version"), ts.alias("_commit_timestamp")
    ).repartition(8).cache()


def test_hot_key_holds_a_third_of_the_rows(feed):
    total = feed.count()
    hot = feed.where("id = 0").count()
    assert hot == 2 * COMMITS and 0.3 < hot / total < 0.36


def test_net_report_of_the_hot_key(feed):
    got = {r.id: r.a for r in net_changes(feed, SPEC, sysdate=None).collect()}
    assert got[0] == f"0 -> {COMMITS}"
    # Cold keys change from 1 to id % 3, which is a change unless id % 3 == 1.
    assert len(got) == 1 + sum(1 for i in range(1, COLD_KEYS + 1) if i % 3 != 1)
    single = {r.id: r.a for r in net_changes(feed, SPEC, unique_commits=True, sysdate=None).collect()}
    assert single == got


def test_snapshot_collapse_and_bounds_of_the_hot_key(feed):
    snap = {r.id: r.a for r in snapshot(feed, ["id"]).collect()}
    assert snap[0] == COMMITS and len(snap) == COLD_KEYS + 1
    kept = collapse(feed, ["id"]).where("id = 0").collect()
    assert sorted((r._change_type, r._commit_version) for r in kept) == [("update_postimage", COMMITS), ("update_preimage", 1)]
    b = commit_bounds(feed, ["id"], order_by="_commit_version", first="lo", last="hi").where("id = 0").first()
    assert (b.lo, b.hi) == (1, COMMITS)


def test_pairs_of_the_hot_key_spread_over_tasks(spark, monkeypatch):
    """One key with 2,000 updates among 3,000 ordinary ones, some rows repeated: the same pairs, in many tasks."""
    updates = spark.range(6_000).select(
        F.when(F.col("id") < 2_000, 0).otherwise(F.col("id") % 3_000 + 1).cast("int").alias("id"), F.col("id").alias("v"),
        F.explode(F.array(F.lit("update_preimage"), F.lit("update_postimage"), F.when(F.col("id") % 500 == 0, "update_postimage"))).alias("_change_type"),
    ).where("_change_type is not null")
    updates = updates.select("id", (F.col("v") * 2 + F.when(F.col("_change_type") == "update_preimage", 0).otherwise(1)).cast("int").alias("a"), "_change_type", F.col("v").alias("_commit_version"))

    def digest(pairs) -> tuple:
        return tuple(pairs.select(F.xxhash64("id", "_old", "_new").alias("h")).agg(F.count("*"), F.sum(F.col("h") % 1_000_003), F.bit_xor("h")).first())

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    whole = pair_images(updates, SPEC, pairs_per_block=1 << 60)
    split = pair_images(updates, SPEC, pairs_per_block=300_000)
    assert digest(whole) == digest(split) and digest(whole)[0] > 4_000_000
    assert digest(pair_images(updates, SPEC, same=["_commit_version"], pairs_per_block=1)) == digest(pair_images(updates, SPEC, same=["_commit_version"]))

    def largest_share(pairs) -> float:
        tasks = [r["count"] for r in pairs.where("id = 0").groupBy(F.spark_partition_id()).count().collect()]
        return max(tasks) / sum(tasks)

    assert largest_share(whole) == 1 and largest_share(split) < 0.6
    monkeypatch.setattr("feedlens.operators.images.MOST_LISTED", 0)
    assert digest(pair_images(updates, SPEC, pairs_per_block=300_000)) == digest(whole)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
