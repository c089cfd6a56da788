"""Streams fed file by file, stopped and restarted, end with the batch result over the whole feed."""

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from compare import bag
from feedlens.jobs.common import ACCOUNT_KEYS, read_spec
from feedlens.operators.history import history
from feedlens.operators.snapshot import snapshot
from feedlens.plans.reports import changed_cells, net_changes, pairs_of_commit
from feedlens.plans.spec import TableSpec, load_spec
from feedlens.sources.copies import current_copy, read_copy
from feedlens.sources.feed import read_feed
from feedlens.streaming.commits import CommitReports
from feedlens.streaming.feeds import copy_feed_stream, history_stream
from feedlens.streaming.net import current_report, net_changes_stream
from feedlens.streaming.snapshot import current_state, merge_stream
from feedlens.streaming.sources import read_feed_stream, run_to_end
from feedlens.streaming.upserts import BATCH, PRESENT, fold, read_current, write_batch

PARTS = 6


def split(source: str, folder: Path, parts: int = PARTS) -> list[Path]:
    """The stored feed cut into `parts` files in stored order, so late rows stay late."""
    table = pq.read_table(source)
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        f = folder / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), f)
        files.append(f)
    return files


def staged_run(spark, name, data_dir, scratch, start, read):
    """Run a stream over the first half of the files, restart it over all of them; return both results."""
    src, hold = Path(scratch) / "src", Path(scratch) / "hold"
    src.mkdir()
    hold.mkdir()
    files = split(f"{data_dir}/{name}.parquet", hold)
    schema = spark.read.parquet(f"{data_dir}/{name}.parquet").schema
    results = []
    for batch in (files[: PARTS // 2], files[PARTS // 2 :]):
        for f in batch:
            f.rename(src / f.name)
        run_to_end(start(read_feed_stream(spark, str(src), schema, max_files_per_trigger=1)))
        results.append(read())
    return results


def test_merged_snapshot_after_restart(spark, sf0001, scratch, monkeypatch):
    monkeypatch.setattr(write_batch, "__defaults__", (2,))  # folds between and after the restarts
    target, cp = f"{scratch}/table", f"{scratch}/cp"
    half, full = staged_run(
        spark, "account_changes", sf0001, scratch,
        lambda s: merge_stream(s, ACCOUNT_KEYS, target, cp),
        lambda: bag(current_state(spark, target, ACCOUNT_KEYS).collect()),
    )
    feed = spark.read.parquet(f"{sf0001}/account_changes.parquet")
    assert full == bag(snapshot(feed, ACCOUNT_KEYS).collect())
    assert half != full
    number, _ = current_copy(spark, f"{target}/copies")
    assert number >= PARTS - 2
    fold(spark, target, ACCOUNT_KEYS)
    folder = current_copy(spark, f"{target}/copies")[1]
    assert bag(spark.read.parquet(folder).drop("_present").collect()) == full  # the stored table itself, without deletes


def test_net_report_stream_after_restart(spark, sf0001, scratch):
    spec = load_spec(read_spec(spark, sf0001), "shelf_changes")
    target, cp = f"{scratch}/report", f"{scratch}/cp"
    _, full = staged_run(
        spark, "shelf_changes", sf0001, scratch,
        lambda s: net_changes_stream(s, spec, target, cp),
        lambda: bag(current_report(spark, target, spec).collect()),
    )
    feed = spark.read.parquet(f"{sf0001}/shelf_changes.parquet")
    assert full == bag(net_changes(feed, spec, sysdate=None).collect())


@pytest.mark.parametrize("lateness", [dt.timedelta(0), dt.timedelta(days=3)])
def test_per_commit_reports_after_restart(spark, sf0001, scratch, lateness):
    spec = load_spec(read_spec(spark, sf0001), "student_changes")
    reports = CommitReports(spark, spec, f"{scratch}/report", f"{scratch}/work", lateness)
    _, full = staged_run(
        spark, "student_changes", sf0001, scratch,
        lambda s: reports.start(s, f"{scratch}/cp"),
        lambda: None,
    )
    reports.finish()
    got = bag(reports.result({"student_id": "BIGINT"}).collect())
    feed = spark.read.parquet(f"{sf0001}/student_changes.parquet")
    pairs = pairs_of_commit(feed, spec)
    want = changed_cells(pairs, spec, extra={"_commit_version": pairs["_commit_version"]})
    want = want.select("_commit_version", "student_id", "variable", "value")
    assert got == bag(want.collect())


def test_history_and_copy_after_restart(spark, sf0001, scratch):
    hist, copy = f"{scratch}/history", f"{scratch}/copy"

    def start(s):
        return history_stream(s, hist, f"{scratch}/cp1")

    staged_run(spark, "shelf_changes", sf0001, f"{scratch}", start, lambda: None)
    feed = spark.read.parquet(f"{sf0001}/shelf_changes.parquet")
    assert bag(read_copy(spark, hist).collect()) == bag(history(feed).collect())

    scratch2 = Path(scratch) / "second"
    scratch2.mkdir()
    staged_run(spark, "shelf_changes", sf0001, str(scratch2),
               lambda s: copy_feed_stream(s, copy, f"{scratch}/cp2"), lambda: None)
    back = read_feed(spark, path=copy)
    assert back.schema == feed.schema
    assert bag(back.collect()) == bag(feed.collect())


def test_net_report_stream_keeps_microseconds(spark, scratch):
    spec = TableSpec.of("counts", ["id"], ["counted_at"])
    schema = "id INT, counted_at TIMESTAMP_NTZ, _change_type STRING, _commit_version BIGINT, _commit_timestamp TIMESTAMP_NTZ"
    start = dt.datetime(2024, 1, 1)

    def row(version, kind, micros):
        return 1, start.replace(microsecond=micros), kind, version, start + dt.timedelta(microseconds=version)

    # One commit is split between the batches, and the oldest arrives last.
    batches = [[row(3, "update_postimage", 123789), row(2, "update_preimage", 5)], [row(1, "insert", 123456), row(3, "update_preimage", 7)]]
    for batch in batches:
        spark.createDataFrame(batch, schema).write.mode("append").parquet(f"{scratch}/feed")
        stream = read_feed_stream(spark, f"{scratch}/feed", spark.read.parquet(f"{scratch}/feed").schema)
        run_to_end(net_changes_stream(stream, spec, f"{scratch}/report", f"{scratch}/progress"))
    got = current_report(spark, f"{scratch}/report", spec)
    assert [tuple(r) for r in got.collect()] == [(1, "2024-01-01 00:00:00.123456 -> 2024-01-01 00:00:00.123789")]


def test_readers_see_no_gap_while_a_table_is_folded(spark, scratch):
    """Upserts and deletes by key over seven batches, one of them replayed; every read gives whole tables."""
    held = {}
    for batch in range(7):
        rows = [(k, f"{batch}", (k + batch) % 4 != 0) for k in range(batch % 3, 12, 3)]
        held |= {k: v if there else None for k, v, there in rows}
        for _ in range(1 + (batch == 4)):
            write_batch(spark.createDataFrame(rows, f"k INT, v STRING, {PRESENT} BOOLEAN"), batch, scratch, ["k"], fold_every=3)
        started = read_current(spark, scratch, ["k"])
        fold(spark, scratch, ["k"])
        want = {k: v for k, v in held.items() if v}
        assert dict(map(tuple, started.collect())) == dict(map(tuple, read_current(spark, scratch, ["k"]).collect())) == want
    assert BATCH not in read_current(spark, scratch, ["k"]).columns
