"""One key per semantic case: NULL-blind comparison, backward pairs, ties, deletes, key changes."""

import pytest

from feedlens.operators.collapse import collapse
from feedlens.plans.reports import column_changes, net_changes
from feedlens.plans.spec import TableSpec
from feeds import FEED_DDL, day, dele, ins, upd

SPEC = TableSpec.of("cases", ["id"], ["a"], columns=["id", "a"])


def history():
    rows = []
    rows += upd(1, 1, 2, 2)
    rows += upd(2, 1, 2, 2) + upd(2, 2, 3, 3) + upd(2, 3, 4, 4)
    rows += upd(3, 1, 2, 2) + upd(3, 2, 1, 3)
    rows += [ins(4, 1, 1)] + upd(4, 1, 2, 2)
    rows += [ins(5, 1, 1)]
    rows += upd(6, 1, 2, 2) + [dele(6, 2, 3)]
    rows += upd(7, 1, 2, 2) + [dele(7, 2, 3), ins(7, 9, 4)]
    rows += [dele(8, 1, 2), ins(8, 5, 3)] + upd(8, 5, 6, 4)
    rows += upd(9, None, 2, 2)
    rows += upd(10, 1, 1, 2, note_old="x", note_new="y")
    same = day(5)
    rows += upd(11, 1, 2, 5, ts=same) + upd(11, 2, 3, 6, ts=same)
    rows += [(12, "n", 1, "update_preimage", 2, day(2)), (112, "n", 1, "update_postimage", 2, day(2))]
    rows += [(None, "n", 1, "update_preimage", 2, day(2)), (None, "n", 2, "update_postimage", 2, day(2))]
    return rows


@pytest.fixture(scope="module")
def feed(spark):
    return spark.createDataFrame(history(), FEED_DDL)


def by_key(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["id"], []).append(r["a"])
    return {k: sorted(v) for k, v in out.items()}


def test_uncollapsed_report(feed):
    got = by_key(column_changes(feed, SPEC, sysdate=None))
    assert got == {
        1: ["1 -> 2"],
        2: sorted(["1 -> 2", "1 -> 3", "1 -> 4", "2 -> 3", "2 -> 4", "3 -> 2", "3 -> 4"]),
        3: ["1 -> 2", "2 -> 1"],
        4: ["1 -> 2", "1 -> 2"],
        6: ["1 -> 2"],
        7: ["1 -> 2", "9 -> 2"],
        8: ["5 -> 6", "5 -> 6"],
        11: ["1 -> 2", "1 -> 3", "2 -> 3"],
    }


def test_collapse_rows(feed):
    kept = collapse(feed, ["id"]).collect()
    got = {}
    for r in kept:
        got.setdefault(r["id"], []).append((r["_change_type"], r["_commit_version"]))
    got = {k: sorted(v) for k, v in got.items()}
    assert got[1] == [("update_postimage", 2), ("update_preimage", 2)]
    assert got[2] == [("update_postimage", 4), ("update_preimage", 2)]
    assert got[4] == [("insert", 1), ("update_postimage", 2)]
    assert got[5] == [("insert", 1)]
    assert got[6] == [("update_preimage", 2)]
    assert got[7] == [("insert", 4), ("update_preimage", 2)]
    assert got[8] == [("update_postimage", 4)]
    assert len(got[11]) == 4
    assert got[12] == [("update_preimage", 2)] and got[112] == [("update_postimage", 2)]
    assert None not in got


def test_net_report(feed):
    got = by_key(net_changes(feed, SPEC, sysdate=None))
    assert got == {1: ["1 -> 2"], 2: ["1 -> 4"], 4: ["1 -> 2"], 11: ["1 -> 2", "1 -> 3", "2 -> 3"]}


def test_net_report_by_version_tells_tied_commits_apart(feed):
    got = by_key(net_changes(feed, SPEC, order_by="_commit_version", sysdate=None))
    assert got[11] == ["1 -> 3"]


def test_net_report_single_pass(feed):
    got = by_key(net_changes(feed, SPEC, unique_commits=True, sysdate=None))
    assert got == {1: ["1 -> 2"], 2: ["1 -> 4"], 4: ["1 -> 2"], 11: ["1 -> 3"]}


def test_null_transition_renders_empty_beside_a_real_change(spark):
    spec = TableSpec.of("t", ["id"], ["a", "b"])
    feed = spark.createDataFrame(
        [(1, None, 5, "update_preimage", 2), (1, 3, 6, "update_postimage", 2)],
        "id INT, a INT, b INT, _change_type STRING, _commit_version BIGINT",
    )
    got = [tuple(r) for r in column_changes(feed, spec, sysdate=None).collect()]
    assert got == [(1, "", "5 -> 6")]


def test_empty_feed_gives_empty_reports(spark):
    feed = spark.createDataFrame([], FEED_DDL)
    assert column_changes(feed, SPEC).count() == 0
    assert net_changes(feed, SPEC).count() == 0


def test_insert_kept_at_the_latest_commit_pairs_as_old_side(spark):
    # A key re-inserted in the same commit as an update: the late insert is
    # an old-side row of the collapsed feed and pairs with the postimage.
    rows = [ins(1, 7, 1)] + [(1, "n", 7, "update_preimage", 2, day(2)), (1, "n", 3, "insert", 2, day(2)),
                             (1, "n", 7, "update_postimage", 2, day(2))]
    feed = spark.createDataFrame(rows, FEED_DDL)
    assert by_key(net_changes(feed, SPEC, sysdate=None)) == {1: ["3 -> 7"]}
    assert by_key(column_changes(collapse(feed, ["id"]), SPEC, sysdate=None)) == {1: ["3 -> 7"]}
