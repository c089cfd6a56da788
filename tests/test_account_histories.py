"""The history jobs against a plain-Python replay of the account feed, on the smallest tables and on odd rows."""

from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from feedlens.jobs import JOBS
from test_report_jobs import text

KIND, VERSION, TIME = "_change_type", "_commit_version", "_commit_timestamp"
KEYS = ("tenant_id", "account_id")
TRACKED = ("email", "status", "balance", "credit_limit", "tags", "address", "opened_on")
PRESENT = ("insert", "update_postimage")


def frozen(value):
    """A value that can be put in a set, lists and structs included."""
    if isinstance(value, dict):
        value = value.values()
    return value if not hasattr(value, "__iter__") or isinstance(value, str) else tuple(map(frozen, value))


def ordered(row: tuple):
    """Sorts rows as Spark does: column by column, NULL first."""
    return tuple((v is not None, ordered(v) if isinstance(v, tuple) else v) if v is not None else (False,) for v in row)


class Replay:
    def __init__(self, folder: str):
        self.rows = pq.read_table(f"{folder}/account_changes.parquet").to_pylist()
        self.columns = [c for c in self.rows[0] if not c.startswith("_")]
        log = [r for r in pq.read_table(f"{folder}/commit_log.parquet").to_pylist() if r["table_name"] == "account_changes"]
        self.log = {r["commit_version"]: r for r in log}
        self.logged = {(r["commit_version"], r["commit_timestamp"]) for r in log}
        self.by_key = defaultdict(lambda: defaultdict(list))
        for r in self.rows:
            if None not in (r["tenant_id"], r["account_id"]):
                self.by_key[r["tenant_id"], r["account_id"]][r[VERSION]].append(r)

    def states(self, key, best=None) -> list[tuple[int, dict | None]]:
        """(version, row or None) after each commit that wrote the key; of tied images the greatest by `best`."""
        best = best or (lambda r: ordered(tuple(frozen(r[c]) for c in self.columns)))
        out = []
        for version, rows in sorted(self.by_key[key].items()):
            there = [r for r in rows if r[KIND] in PRESENT]
            out.append((version, max(there, key=best) if there else None))
        return out


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def replay(data):
    return Replay(data)


def bag(df) -> Counter:
    return Counter(tuple(frozen(v) for v in r) for r in df.collect())


def tracked_order(r: dict):
    return ordered(tuple(frozen(r[c]) for c in TRACKED))


def test_cell_last_change(spark, data, replay):
    want = Counter()
    for key in replay.by_key:
        states = replay.states(key, tracked_order)
        if states[-1][1] is None:
            continue
        for c in TRACKED:
            value, start = states[-1][1][c], states[-1][0]
            for version, row in reversed(states):
                if row is None or row[c] != value:
                    break
                start = version
            commit = replay.log.get(start, {})
            want[*key, c, None if value is None else text(value), start, commit.get("commit_timestamp"), commit.get("user_name")] += 1
    assert want and bag(JOBS["cell_last_change"](spark, data)) == want


def test_undone_changes(spark, data, replay):
    want = Counter()
    for key in replay.by_key:
        for c in TRACKED:
            runs = []
            for version, row in replay.states(key, tracked_order):
                value = (row is not None, row and frozen(row[c]))
                if not runs or runs[-1][1] != value:
                    runs.append((version, value))
            for (_, a), (changed, b), (undone, d) in zip(runs, runs[1:], runs[2:], strict=False):
                if a == d and a[0] and b[0]:
                    want[*key, c, changed, replay.log.get(changed, {}).get("user_name"), undone, replay.log.get(undone, {}).get("user_name")] += 1
    assert want and bag(JOBS["undone_changes"](spark, data)) == want


def test_tenant_totals(spark, data, replay):
    changes, times = defaultdict(lambda: [0, Decimal(0)]), {}
    for key in replay.by_key:
        before = (0, Decimal(0))
        for version, row in replay.states(key, lambda r: (r["balance"] is not None, r["balance"] or 0)):
            now = (0, Decimal(0)) if row is None else (1, row["balance"] or Decimal(0))
            changes[key[0], version][0] += now[0] - before[0]
            changes[key[0], version][1] += now[1] - before[1]
            times[version] = max(r[TIME] for r in replay.by_key[key][version])
            before = now
    want, totals = {}, defaultdict(lambda: [0, Decimal(0)])
    for (tenant, version), (n, amount) in sorted(changes.items()):
        totals[tenant][0] += n
        totals[tenant][1] += amount
        if n or amount:
            want[tenant, version] = times[version], *totals[tenant]
    got = {(r.tenant_id, r.commit_version): (r.commit_timestamp, r.accounts, r.total_balance) for r in JOBS["tenant_totals_history"](spark, data).collect()}
    assert want and got == want


def test_feed_check(spark, data, replay):
    want = Counter()
    for r, n in Counter(tuple((k, frozen(v)) for k, v in r.items()) for r in replay.rows).items():
        row = dict(r)
        v, kind, key = row[VERSION], row[KIND], tuple(row[k] for k in KEYS)
        want[v, "repeated row"] += n - 1
        want[v, "not logged"] += n * ((v, row[TIME]) not in replay.logged)
        want[v, "null key"] += n * (None in key)
        if None in key:
            continue
        history = replay.by_key[key]
        kinds = {x[KIND] for x in history[v]}
        want[v, "unpaired update"] += n * (kind.startswith("update") and not {"update_preimage", "update_postimage"} <= kinds)
        earlier = [x for x in history if x < v]
        last = [tuple(frozen(x[c]) for c in replay.columns) for x in history[max(earlier)] if x[KIND] in PRESENT] if earlier else []
        want[v, "insert over existing"] += n * (kind == "insert" and bool(last))
        want[v, "wrong before image"] += n * (kind in ("update_preimage", "delete") and tuple(row[c] for c in replay.columns) not in last)
    assert {(r[0], r[1]): r[2] for r in JOBS["feed_check"](spark, data).collect()} == dict(+want)


def images(before: dict | None, after: dict | None) -> list[tuple[str, dict]]:
    if before is None or after is None:
        return [("insert", after)] if after else [("delete", before)] if before else []
    return [("update_preimage", before), ("update_postimage", after)]


def test_feed_repair(spark, data, replay):
    want = Counter()
    for key in replay.by_key:
        before = None
        for version, row in replay.states(key):
            time = max(r[TIME] for r in replay.by_key[key][version])
            for kind, image in images(before, row):
                want[*[frozen(image[c]) for c in replay.columns], kind, version, time] += 1
            before = row
    assert bag(JOBS["feed_repair"](spark, data)) == want


def test_feed_shorten(spark, data, replay):
    want = Counter(tuple(frozen(v) for v in r.values()) for r in replay.rows if r[VERSION] > 200)
    got = bag(JOBS["feed_shorten"](spark, data))
    assert Counter({r: n for r, n in got.items() if r[-2] > 200}) == want
    time = max(r[TIME] for r in replay.rows if r[VERSION] <= 200)
    based = {}
    for key, history in replay.by_key.items():
        past = [v for v in history if v <= 200]
        rows = [r for r in history[max(past)] if r[KIND] in PRESENT] if past else []
        if rows:
            based[key] = {tuple(frozen(r[c]) for c in replay.columns) for r in rows}
    bases = {(r[1], r[0]): r for r in got if r[-2] <= 200}
    assert bases.keys() == based.keys() and sum(n for r, n in got.items() if r[-2] <= 200) == len(based)
    assert all(r[:-3] in based[k] and r[-3:] == ("insert", 200, time) for k, r in bases.items())


def test_commit_revert(spark, data, replay):
    want = Counter()
    for key in replay.by_key:
        states = replay.states(key)
        before, after, now = (next((r for v, r in reversed(states) if v <= cut), None) for cut in (359, 360, 10**9))
        before, after, now = (r and {c: r[c] for c in replay.columns} for r in (before, after, now))
        if before != after and now == after:
            for kind, image in images(now, before):
                want[*map(frozen, image.values()), kind, 366] += 1
    assert want and bag(JOBS["commit_revert"](spark, data).drop("_commit_timestamp")) == want


def test_renumbered_accounts(spark, data, replay):
    pairs = set()
    by_commit = defaultdict(lambda: ([], []))
    for key, history in replay.by_key.items():
        for version, rows in history.items():
            kinds = {r[KIND] for r in rows if r[KIND].startswith("update")}
            if len(kinds) == 1:
                side = int("update_postimage" in kinds)
                for opened in {r["opened_on"] for r in rows if r[KIND] in kinds} - {None}:
                    by_commit[version, key[0], opened][side].append(key[1])
    for (version, tenant, _), (old, new) in by_commit.items():
        pairs |= {(version, tenant, a, b) for a in old for b in new}
    olds, news = Counter(p[:3] for p in pairs), Counter((*p[:2], p[3]) for p in pairs)
    certain = {p for p in pairs if olds[p[:3]] == 1 == news[*p[:2], p[3]]}
    want = set()
    for version, tenant, a, b in pairs:
        latest = None
        if (version, tenant, a, b) in certain:
            at, latest = version, b
            while later := [p for p in certain if p[0] > at and p[1:3] == (tenant, latest)]:
                at, _, _, latest = min(later)
        want.add((version, tenant, a, b, latest is not None, latest))
    assert {tuple(r) for r in JOBS["renumbered_accounts"](spark, data).collect()} == want
