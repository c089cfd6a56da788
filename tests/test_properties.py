"""Equivalences between the operators, checked on random histories with ties, copies, deletes and NULLs."""

import random

import pytest
from pyspark.sql import functions as F

from compare import bag
from feedlens.operators.capture import capture_insert, capture_update
from feedlens.operators.collapse import collapse
from feedlens.operators.snapshot import snapshot, snapshots_to_feed
from feedlens.plans.reports import column_changes, diff_snapshots, diff_versions, net_changes, to_long
from feedlens.plans.spec import TableSpec
from feeds import day

DDL = "id INT, grp STRING, note STRING, a INT, b DOUBLE, _change_type STRING, _commit_version BIGINT, _commit_timestamp TIMESTAMP_NTZ"
SPEC = TableSpec.of("t", ["id", "grp"], ["a", "b"], columns=["id", "a", "grp", "b"])


def random_history(seed: int, keys: int = 40, commits: int = 12):
    """Rows of a made-up table: per commit, random inserts, updates and deletes of live keys."""
    rng = random.Random(seed)
    live: dict[tuple, tuple] = {}
    rows = []
    times = [day(v) for v in range(1, commits + 1)]
    for i in range(2, commits, 4):
        times[i] = times[i - 1]  # some adjacent commits share a time
    for v in range(1, commits + 1):
        ts = times[v - 1]
        for _ in range(rng.randint(3, 12)):
            k = (rng.randint(1, keys), rng.choice(["x", "y", None]) if rng.random() < 0.05 else rng.choice(["x", "y"]))
            val = (rng.choice([None, 1, 2, 3]), rng.choice([None, 0.5, 1.0, -0.0, 0.0]))
            if k in live and rng.random() < 0.7:
                old = live[k]
                new = (rng.choice([old[0], 1, 2, 3, None]), rng.choice([old[1], 0.5, 2.5]))
                rows += [(*k, "n", *old, "update_preimage", v, ts), (*k, "m", *new, "update_postimage", v, ts)]
                live[k] = new
            elif k in live:
                rows.append((*k, "n", *live.pop(k), "delete", v, ts))
            else:
                rows.append((*k, "n", *val, "insert", v, ts))
                live[k] = val
    rows += rng.sample(rows, max(1, len(rows) // 30))  # replayed writes
    rng.shuffle(rows)
    return rows


SEEDS = [1, 2, 3, 4]


@pytest.fixture(scope="module", params=SEEDS)
def feed(spark, request):
    return spark.createDataFrame(random_history(request.param), DDL).cache()


@pytest.mark.parametrize("order_by", ["_commit_timestamp", "_commit_version"])
def test_net_report_is_the_report_over_the_collapse(feed, order_by):
    direct = net_changes(feed, SPEC, order_by=order_by, sysdate=None)
    composed = column_changes(collapse(feed, SPEC.keys, order_by), SPEC, sysdate=None)
    assert bag(direct.collect()) == bag(composed.collect())


def test_collapse_matches_its_definition(feed):
    keys = ["id", "grp"]
    fed = feed.where(F.col("id").isNotNull() & F.col("grp").isNotNull())
    b = fed.groupBy(*keys).agg(F.min("_commit_timestamp").alias("lo"), F.max("_commit_timestamp").alias("hi"))
    j = fed.join(b, keys)
    want = j.where(
        ((F.col("_commit_timestamp") == F.col("lo")) & F.col("_change_type").isin("insert", "update_preimage"))
        | ((F.col("_commit_timestamp") == F.col("hi")) & F.col("_change_type").isin("insert", "update_postimage"))
    ).select(*feed.columns)
    assert bag(collapse(feed, keys).collect()) == bag(want.collect())


def test_clean_long_report_is_the_non_empty_cells(feed):
    wide = column_changes(feed, SPEC, sysdate=None)
    cells = [(r["id"], r["grp"], c, r[c]) for r in wide.collect() for c in SPEC.tracked if r[c] != ""]
    assert bag(to_long(wide, SPEC, changed_only=True).collect()) == bag(cells)


def test_snapshot_report_is_the_report_over_the_tagged_union(spark, feed):
    old = snapshot(feed, SPEC.keys, version=5).drop("note")
    new = snapshot(feed, SPEC.keys).drop("note")
    direct = diff_snapshots(old, new, SPEC, sysdate=None)
    composed = column_changes(snapshots_to_feed(old, new, 5, 12), SPEC, sysdate=None)
    assert bag(direct.collect()) == bag(composed.collect())


def test_single_pass_snapshot_pair_equals_two_snapshots(feed):
    old = snapshot(feed, SPEC.keys, version=6)
    new = snapshot(feed, SPEC.keys)
    direct = diff_versions(feed, SPEC, 6, sysdate=None)
    assert bag(direct.collect()) == bag(diff_snapshots(old, new, SPEC, sysdate=None).collect())


def test_snapshot_matches_a_replay_in_python(feed):
    rank = {"insert": 1, "update_postimage": 1, "update_preimage": 0, "delete": 0}
    last = {}
    for r in feed.collect():
        k = (r["id"], r["grp"])
        if None in k:
            continue
        order = (r["_commit_version"], rank[r["_change_type"]])
        if k not in last or order >= last[k][0]:
            last[k] = (order, r)
    want = [tuple(r)[:5] for _, r in last.values() if r["_change_type"] in ("insert", "update_postimage")]
    got = snapshot(feed, SPEC.keys).collect()
    assert {tuple(r)[:2] for r in got} == {w[:2] for w in want}


def test_captured_commits_replay_to_the_final_state(spark):
    state0 = spark.createDataFrame([], "id INT, name STRING, grade DOUBLE")
    rows = spark.createDataFrame([(1, "Ted", 4.7), (2, "Ann", 5.5), (3, "Tom", None)], "id INT, name STRING, grade DOUBLE")
    state1, c1 = capture_insert(state0, rows, 1, "2025-01-01 00:00:00")
    state2, c2 = capture_update(state1, F.col("name").startswith("T"), {"grade": F.col("grade") + 1}, 2,
                                "2025-01-02 00:00:00")
    feed = c1.unionByName(c2)
    assert c2.count() == 4
    assert bag(snapshot(feed, ["id"]).collect()) == bag(state2.collect())
    assert {r.id: r.grade for r in state2.collect()} == {1: 5.7, 2: 5.5, 3: None}


def _text(v) -> str:
    if isinstance(v, float):
        return repr(v)
    return str(v)


def brute_force_report(rows, net: bool, order: int = 7):
    """The wide report computed in plain Python, straight from the definitions.

    Rows are tuples (id, grp, note, a, b, type, version, time); `order` is the
    index of the ordering column (7 time, 6 version) used when `net`.
    """
    live = [r for r in rows if r[0] is not None and r[1] is not None]
    by_key: dict[tuple, list] = {}
    for r in live:
        by_key.setdefault((r[0], r[1]), []).append(r)
    out = []
    for key, krows in by_key.items():
        if net:
            lo = min(r[order] for r in krows)
            hi = max(r[order] for r in krows)
            krows = [
                r for r in krows
                if (r[order] == lo and r[5] in ("insert", "update_preimage"))
                or (r[order] == hi and r[5] in ("insert", "update_postimage"))
            ]
        olds = [r for r in krows if r[5] in ("insert", "update_preimage")]
        news = [r for r in krows if r[5] == "update_postimage"]
        for o in olds:
            for n in news:
                cells = []
                for i in (3, 4):
                    changed = o[i] is not None and n[i] is not None and o[i] != n[i]
                    cells.append(f"{_text(o[i])} -> {_text(n[i])}" if changed else "")
                if any(cells):
                    out.append((key[0], cells[0], key[1], cells[1]))
    return out


@pytest.mark.parametrize("seed", SEEDS)
@pytest.mark.parametrize("net, order_by", [(False, None), (True, "_commit_timestamp"), (True, "_commit_version")])
def test_reports_match_a_brute_force_in_python(spark, seed, net, order_by):
    rows = random_history(seed)
    feed = spark.createDataFrame(rows, DDL)
    if net:
        got = net_changes(feed, SPEC, order_by=order_by, sysdate=None)
        want = brute_force_report(rows, True, 7 if order_by == "_commit_timestamp" else 6)
    else:
        got = column_changes(feed, SPEC, sysdate=None)
        want = brute_force_report(rows, False)
    assert bag(got.collect()) == bag(want)
