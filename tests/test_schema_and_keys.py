"""Feeds stored under changing schemas, and the search for keys, on made-up rows and the given extracts."""

from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from feeds import FEED_DDL, ins, upd
from feedlens.jobs import JOBS
from feedlens.plans.evolution import column_history, one_schema
from feedlens.plans.reports import net_changes
from feedlens.plans.spec import SpecError


@pytest.fixture(scope="module")
def parts(spark):
    """From version 3 on, `a` is text and called `amount`, and `note` is gone."""
    early = spark.createDataFrame([ins(1, 5, 1), ins(2, 7, 1), *upd(2, 7, 8, 2)], FEED_DDL)
    late = spark.createDataFrame([*upd(1, 5, 5, 3), *upd(2, 8, 12, 4), ins(3, None, 4)], FEED_DDL).drop("note").withColumnRenamed("a", "amount")
    return early, late.withColumn("amount", late["amount"].cast("string"))


def test_renamed_and_retyped_column(spark, parts):
    history = column_history(spark, [
        ("id", 1, "key", "id", "int", "int", 1, 2), ("id", 1, "key", "id", "int", "int", 3, None), ("amount", 2, "tracked", "a", "int", "int", 1, 2),
        ("amount", 2, "tracked", "amount", "string", "int", 3, None), ("note", 3, "tracked", "note", "string", "string", 1, 2),
    ])
    feed, spec = one_schema(parts, history, "t")
    assert (spec.keys, spec.tracked) == (("id",), ("amount", "note")) and feed.count() == 9
    # The first id's value is the same number before and after; only its type changed.
    assert [tuple(r) for r in net_changes(feed, spec, sysdate=None).collect()] == [(2, "7 -> 12", "")]
    with pytest.raises(SpecError, match="version 3"):
        one_schema(parts[:1], history, "t")


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_key_candidates(spark, request, data):
    folder = request.getfixturevalue(data)
    rows = {tuple(r.items()) for r in pq.read_table(f"{folder}/tariff_snapshots.parquet").to_pylist()}
    rows = [dict(r) for r in rows]
    extracts = sorted({r["snapshot_version"] for r in rows})
    following = dict(zip(extracts, extracts[1:], strict=False))
    names, want = sorted(set(rows[0]) - {"snapshot_version"}), set()
    for n in range(1, 7):
        for some in combinations(names, n):
            seen = Counter((r["snapshot_version"], *(r[c] for c in some)) for r in rows)
            values = [(r["snapshot_version"], *(r[c] for c in some)) for r in rows]
            unmatched = sum(v[0] in following and (following[v[0]], *v[1:]) not in seen for v in values)
            want.add((", ".join(some), sum(seen[v] > 1 for v in values), unmatched, sum(None in v for v in values)))
    assert {tuple(r) for r in JOBS["key_candidates"](spark, folder).collect()} == want and len(want) == 63
