"""The report jobs against a plain-Python reading of what a change report is, on the smallest tables."""

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from feedlens.jobs import JOBS

OLD, NEW = ("insert", "update_preimage"), ("update_postimage",)
VERSION, TIME, KIND = "_commit_version", "_commit_timestamp", "_change_type"


def text(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, list):
        return "[" + ", ".join(map(text, value)) + "]"
    if isinstance(value, dict):
        return "{" + ", ".join(map(text, value.values())) + "}"
    if isinstance(value, dt.datetime):
        return value.isoformat(" ").rstrip("0") if value.microsecond else value.isoformat(" ")
    return str(value)


class Reader:
    """Tables as lists of dictionaries, with each table's keys and tracked columns as its spec rows give them."""

    def __init__(self, folder: str):
        self.folder, self.tables = folder, {}
        self.spec = defaultdict(list)
        for r in sorted(self.rows("column_spec"), key=lambda r: r["column_pos"]):
            if r["is_ignore"] is False:
                self.spec[r["table_name"]].append((r["column_name"], bool(r["is_key"])))

    def rows(self, table: str) -> list[dict]:
        if table not in self.tables:
            self.tables[table] = pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()
        return self.tables[table]

    def report(self, table: str, rows: list[dict], net: str | None = None, within: tuple[str, ...] = ()) -> list[dict]:
        """Wide report rows: keys, tracked cells, and the columns `within` on which both images must agree."""
        keys = [c for c, is_key in self.spec[table] if is_key]
        tracked = [c for c, is_key in self.spec[table] if not is_key]
        by_key = defaultdict(list)
        for r in rows:
            if all(r[k] is not None for k in keys):
                by_key[tuple(r[k] for k in (*keys, *within))].append(r)
        out = []
        for key, images in by_key.items():
            old, new = ([r for r in images if r[KIND] in side] for side in (OLD, NEW))
            if net:
                first, last = min(r[net] for r in images), max(r[net] for r in images)
                kept = [r for r in images if r[net] == first and r[KIND] in OLD or r[net] == last and r[KIND] in ("insert", *NEW)]
                old, new = ([r for r in kept if r[KIND] in side] for side in (OLD, NEW))
            for a in old:
                for b in new:
                    cells = {c: f"{text(a[c])} -> {text(b[c])}" if None not in (a[c], b[c]) and a[c] != b[c] else "" for c in tracked}
                    if any(cells.values()):
                        out.append(dict(zip((*keys, *within), key, strict=True)) | cells)
        return out

    def cells(self, table: str, report: list[dict], empty: bool = False) -> list[dict]:
        tracked = [c for c, is_key in self.spec[table] if not is_key]
        return [{k: v for k, v in r.items() if k not in tracked} | {"variable": c, "value": r[c]} for r in report for c in tracked if r[c] or empty]


@pytest.fixture(scope="module")
def read(sf0001):
    return Reader(sf0001)


def extracts(read: Reader, old: int, new: int) -> list[dict]:
    kinds = {old: "update_preimage", new: "update_postimage"}
    return [r | {KIND: kinds[r["snapshot_version"]]} for r in read.rows("tariff_snapshots") if r["snapshot_version"] in kinds]


def since(rows: list[dict], low, high=None, by: str = VERSION) -> list[dict]:
    return [r for r in rows if r[by] >= low and (high is None or r[by] <= high)]


A, S, H, T = "account_changes", "student_changes", "shelf_changes", "tariff_snapshots"
JUNE = dt.datetime(2024, 6, 1), dt.datetime(2024, 6, 30, 23, 59, 59)
SPRING = dt.datetime(2024, 4, 1), dt.datetime(2024, 6, 30, 23, 59, 59)
RANGES = (1, 91), (92, 182), (183, 274), (275, 365), (1, 365)
EXPECTED = {
    "changes_wide": lambda r: r.report(A, r.rows(A)),
    "changes_long": lambda r: r.cells(H, r.report(H, r.rows(H)), empty=True),
    "changes_long_clean": lambda r: r.cells(H, r.report(H, r.rows(H))),
    "changes_net": lambda r: r.report(S, r.rows(S), net=TIME),
    "changes_net_by_version": lambda r: r.report(A, r.rows(A), net=VERSION),
    "changes_net_composite_key": lambda r: r.report(H, r.rows(H), net=TIME),
    "changes_net_stream": lambda r: r.report(H, r.rows(H), net=TIME),
    "changes_single_commit": lambda r: r.cells(A, r.report(A, since(r.rows(A), 250, 250))),
    "changes_net_timestamp_range": lambda r: r.cells(A, r.report(A, since(r.rows(A), *JUNE, TIME), net=TIME)),
    "report_ordered": lambda r: r.cells(S, r.report(S, since(r.rows(S), 2)), empty=True),
    "run_stamp": lambda r: r.report(S, since(r.rows(S), 2)),
    "column_change_report": lambda r: r.cells(S, r.report(S, since(r.rows(S), 2))),
    "net_change_report": lambda r: r.cells(A, r.report(A, since(r.rows(A), 100, 200), net=TIME)),
    "change_report_from_path": lambda r: r.report(H, since(r.rows(H), *SPRING, TIME), net=TIME),
    "changes_net_long_all_ranges": lambda r: [
        c | {"start_version": a, "end_version": b} for a, b in RANGES for c in r.cells(A, r.report(A, since(r.rows(A), a, b), net=TIME))
    ],
    "changes_per_commit": lambda r: r.cells(S, r.report(S, r.rows(S), within=(VERSION,))),
    "changes_per_commit_stream": lambda r: r.cells(S, r.report(S, r.rows(S), within=(VERSION,))),
    "changes_snapshots": lambda r: r.report(T, extracts(r, 2, 3)),
    "snapshot_change_report": lambda r: r.cells(T, r.report(T, extracts(r, 1, 4))),
}


def image_pairs(read: Reader, table: str, only_changed: bool = False) -> Counter:
    """(key, old change type, old version, new version, old cells, new cells) of every old and new image of a key."""
    keys = [c for c, is_key in read.spec[table] if is_key]
    tracked = [c for c, is_key in read.spec[table] if not is_key]
    images = defaultdict(lambda: ([], []))
    for r in read.rows(table):
        if r[KIND] != "delete" and all(r[k] is not None for k in keys):
            images[tuple(r[k] for k in keys)][r[KIND] in NEW].append(r)
    out = Counter()
    for key, (old, new) in images.items():
        for a in old:
            for b in new:
                before, after = ([r[c] for c in tracked] for r in (a, b))
                if not only_changed or any(None not in (x, y) and x != y for x, y in zip(before, after, strict=True)):
                    out[(*key, a[KIND], a[VERSION], b[VERSION], *before, *after)] += 1
    return out


@pytest.mark.parametrize(("name", "table", "only_changed"), [("pair_images", S, False), ("changed_pairs", S, True), ("pair_composite_key", H, False)])
def test_pairs(spark, sf0001, read, name, table, only_changed):
    got = JOBS[name](spark, sf0001)
    want = image_pairs(read, table, only_changed)
    width = len(got.columns)  # the shelf pairs come without their cells
    shorter = Counter()
    for row, n in want.items():
        shorter[row[:width]] += n
    assert want and Counter(map(tuple, got.collect())) == shorter


def as_bag(rows, columns) -> Counter:
    return Counter(tuple(r[c] for c in columns) for r in rows)


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report_job(spark, sf0001, read, name):
    got = JOBS[name](spark, sf0001).drop("sysdate")
    want = EXPECTED[name](read)
    assert want and as_bag(got.collect(), got.columns) == as_bag(want, got.columns)


def stacked(read: Reader, net: str | None) -> list[tuple[str, str, str, str]]:
    """(table, key text, column, value) over all tables of the spec."""
    out = []
    for table in (A, S, H, T):
        report = read.report(table, extracts(read, 1, 4)) if table == T else read.report(table, read.rows(table), net)
        keys = [c for c, is_key in read.spec[table] if is_key]
        out += [(table, "|".join(text(r[k]) for k in keys), r["variable"], r["value"]) for r in read.cells(table, report)]
    return out


@pytest.mark.parametrize("name, net", [("changes_all_tables", None), ("all_tables_change_report", TIME)])
def test_stacked_reports(spark, sf0001, read, name, net):
    got = JOBS[name](spark, sf0001)
    assert Counter(map(tuple, got.select("table_name", "key_text", "variable", "value").collect())) == Counter(stacked(read, net))


def test_counts(spark, sf0001, read):
    cells = stacked(read, TIME)
    keys = {(t, c): len({k for u, k, d, _ in cells if (u, d) == (t, c)}) for t, _, c, _ in cells}
    want = {(t, c, n, keys[t, c]) for (t, c), n in Counter((t, c) for t, _, c, _ in cells).items()}
    assert {tuple(r) for r in JOBS["column_change_counts"](spark, sf0001).collect()} == want

    accounts = read.cells(A, read.report(A, read.rows(A), net=TIME))
    changed = defaultdict(set)
    for r in accounts:
        changed[r["tenant_id"]].add(r["account_id"])
    want = {(t, len(changed[t]), n) for t, n in Counter(r["tenant_id"] for r in accounts).items()}
    assert {tuple(r) for r in JOBS["tenant_change_counts"](spark, sf0001).collect()} == want

    per_commit = read.cells(A, read.report(A, read.rows(A), within=(VERSION,)))
    want = {(*k, n) for k, n in Counter((r[VERSION], r["variable"]) for r in per_commit).items()}
    assert {tuple(r) for r in JOBS["commit_change_counts"](spark, sf0001).collect()} == want


def accounts_at(read: Reader, point, by: str) -> dict[tuple, dict]:
    """The accounts present at a version or commit time, by key."""
    last = {}
    for r in read.rows(A):
        key, rank = (r["tenant_id"], r["account_id"]), (r[VERSION], r[KIND] in ("insert", *NEW))
        if None not in key and r[by] <= point and (key not in last or rank > last[key][0]):
            last[key] = rank, r
    return {k: r for k, (_, r) in last.items() if r[KIND] in ("insert", *NEW)}


def test_difference_between_two_times(spark, sf0001, read):
    old, new = (accounts_at(read, dt.datetime(2024, month, 1), TIME) for month in (4, 10))
    columns = [c for c, is_key in read.spec[A] if not is_key]
    want = {
        (*k, c, f"{text(old[k][c])} -> {text(new[k][c])}")
        for k in old.keys() & new.keys() for c in columns if None not in (old[k][c], new[k][c]) and old[k][c] != new[k][c]
    }
    got = JOBS["snapshot_diff_by_timestamp"](spark, sf0001).select("tenant_id", "account_id", "variable", "value").collect()
    assert want and Counter(map(tuple, got)) == Counter(want)


def test_full_difference_between_two_versions(spark, sf0001, read):
    old, new = (accounts_at(read, version, VERSION) for version in (100, 200))
    want = set()
    for k in old.keys() | new.keys():
        kind = "added" if k not in old else "removed" if k not in new else "changed"
        for c in (c for c, is_key in read.spec[A] if not is_key):
            a, b = (side.get(k, {}).get(c) for side in (old, new))
            if kind != "changed" or a != b:
                want.add((*k, kind, c, None if a is None else text(a), None if b is None else text(b)))
    got = JOBS["full_change_report"](spark, sf0001).select("tenant_id", "account_id", "row_change", "variable", "old_value", "new_value")
    assert {kind for _, _, kind, *_ in want} == {"added", "removed", "changed"}
    assert Counter(map(tuple, got.collect())) == Counter(want)
