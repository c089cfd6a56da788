"""End-to-end change reports: wide (one row per changed pair) and long (one row per cell).

A *wide report* has the keys and tracked columns in position order, each
tracked cell rendered as ``'old -> new'`` when it changed and ``''``
otherwise, then ``sysdate``, the run time. A *long report* has the keys,
``variable`` (column name) and ``value`` (the rendered cell).

Comparison is NULL-blind on purpose: a change to or from NULL neither selects
a pair nor renders. Only pairs with a postimage are reported, so inserts that
were never updated and deletes give nothing.

Every report is one lazy plan of built-in expressions: ignored columns are
pruned before the scan, each side of the self-join is packed into a struct,
and the changed-pair test becomes the join's residual condition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.render import comparable_sql, differs_sql, key_text, packed, quoted, ref, render_value
from feedlens.operators.collapse import endpoint_images_by_range, endpoint_pairs, image_pairs
from feedlens.operators.images import (
    CHANGE_TYPE,
    COMMIT_VERSION,
    NEW,
    OLD,
    POSTIMAGE,
    cell,
    changed,
    drop_null_keys,
    is_old_side,
    pair_images,
    project,
    rendered_cells,
    wide_columns,
)
from feedlens.operators.snapshot import image_order, snapshot_pair, snapshots_to_feed
from feedlens.plans.spec import SYSDATE, VALUE, VARIABLE, TableSpec

TABLE_NAME, KEY_TEXT = "table_name", "key_text"


def run_stamp(run_timestamp: str | None = None) -> Column:
    """The run time: the query's start time, or a given literal so reruns are reproducible."""
    if run_timestamp is None:
        return F.current_timestamp()
    return F.lit(run_timestamp).cast(T.TimestampType())


def _wide(pairs: DataFrame, spec: TableSpec, run_timestamp: str | None, sysdate: str | None) -> DataFrame:
    cols = wide_columns(pairs, spec)
    if sysdate is not None:
        cols.append(run_stamp(run_timestamp).alias(sysdate))
    return changed(pairs, spec).select(*cols)


def column_changes(
    feed: DataFrame,
    spec: TableSpec,
    run_timestamp: str | None = None,
    sysdate: str | None = SYSDATE,
) -> DataFrame:
    """Wide report over a feed, uncollapsed: every old-side image against every postimage of its key.

    Over a multi-commit range a key with several updates also yields
    backward and repeated pairs; use `net_changes` for oldest against newest.
    Pass ``sysdate=None`` to leave the run time out.
    """
    spec = spec.bind(feed.schema)
    pairs = pair_images(project(feed, spec), spec, carry=())
    return _wide(pairs, spec, run_timestamp, sysdate)


def net_changes(
    feed: DataFrame,
    spec: TableSpec,
    order_by: str = "_commit_timestamp",
    unique_commits: bool = False,
    run_timestamp: str | None = None,
    sysdate: str | None = SYSDATE,
) -> DataFrame:
    """Wide report of each key's oldest image against its newest image over the feed.

    By default this equals `column_changes` over `collapse`: rows tied on the
    ordering column all stay and every combination is reported. It runs as
    one scan and a two-level aggregate (see `endpoint_pairs`), not as a
    collapse followed by a self-join. A value
    changed and changed back gives nothing, and so does a key whose last
    event is a delete or an insert.

    With ``unique_commits=True`` the caller promises one operation per key
    and version, and the report is one grouped aggregate: per key, the first
    and last image by version (a preimage or delete before an insert or
    postimage within a version), reported when the first is an insert or
    preimage and the last a postimage. That plan is a single shuffle with
    partial aggregation and gives at most one row per key.
    """
    spec = spec.bind(feed.schema)
    fed = project(feed, spec)
    if not unique_commits:
        pairs = endpoint_pairs(fed, spec.keys, spec.tracked, order_by, old=OLD, new=NEW)
        return _wide(pairs, spec, run_timestamp, sysdate)
    fed = drop_null_keys(fed, spec.keys)
    row = packed([*spec.tracked, CHANGE_TYPE])
    ends = fed.groupBy(*[quoted(k) for k in spec.keys]).agg(
        F.min_by(row, image_order()).alias(OLD), F.max_by(row, image_order()).alias(NEW)
    )
    ends = ends.where(is_old_side(cell(OLD, CHANGE_TYPE)) & (cell(NEW, CHANGE_TYPE) == F.lit(POSTIMAGE)))
    return _wide(ends, spec, run_timestamp, sysdate)


def net_pairs(feed: DataFrame, spec: TableSpec, order_by: str = "_commit_timestamp") -> DataFrame:
    """The changed pairs behind `net_changes`: keys, then structs ``_old`` and ``_new`` of tracked values."""
    spec = spec.bind(feed.schema)
    return changed(endpoint_pairs(project(feed, spec), spec.keys, spec.tracked, order_by, old=OLD, new=NEW), spec)


def changed_cell_count(pairs: DataFrame, spec: TableSpec) -> Column:
    """How many tracked cells of each pair are non-NULL on both sides and differ."""
    types = {f.name: f.dataType for f in pairs.schema[OLD].dataType.fields}
    terms = [f"CASE WHEN {differs_sql(ref(OLD, c), ref(NEW, c), types[c])} THEN 1 ELSE 0 END" for c in spec.tracked]
    return F.expr(" + ".join(terms))


def diff_snapshots(
    old: DataFrame,
    new: DataFrame,
    spec: TableSpec,
    run_timestamp: str | None = None,
    sysdate: str | None = SYSDATE,
) -> DataFrame:
    """Wide report between two snapshots of a table, paired on the key; no feed needed.

    Equal to `column_changes` over `snapshots_to_feed(old, new, ...)`, run as
    one equi-join. Keys in one snapshot only give nothing; a row repeated
    within a snapshot pairs once per copy. A tracked column missing from one
    snapshot counts as NULL there.
    """
    in_old = {c.lower() for c in old.columns}
    merged = T.StructType(old.schema.fields + [f for f in new.schema.fields if f.name.lower() not in in_old])
    spec = spec.bind(merged)
    types = {f.name.lower(): f.dataType for f in merged.fields}

    def side(df: DataFrame, name: str) -> DataFrame:
        present = {c.lower() for c in df.columns}
        vals = [
            (quoted(c) if c.lower() in present else F.lit(None).cast(types[c.lower()])).alias(c) for c in spec.tracked
        ]
        return drop_null_keys(df, spec.keys).select(*[quoted(k) for k in spec.keys], F.struct(*vals).alias(name))

    pairs = side(old, OLD).join(side(new, NEW), on=list(spec.keys), how="inner")
    return _wide(pairs, spec, run_timestamp, sysdate)


def diff_versions(
    feed: DataFrame,
    spec: TableSpec,
    old_version: int | str,
    new_version: int | str | None = None,
    run_timestamp: str | None = None,
    sysdate: str | None = SYSDATE,
) -> DataFrame:
    """Wide report between the table as of `old_version` and as of `new_version` (default: latest).

    Either may be a commit time, given as text, in place of a version number.
    Both snapshots are rebuilt from the feed in one grouped pass (see
    `snapshot_pair`). Only keys present in both are compared, so a key
    deleted and inserted again in between is compared like any other.
    """
    spec = spec.bind(feed.schema)
    fed = project(feed, spec)
    both = snapshot_pair(fed, spec.keys, old_version, new_version, columns=spec.tracked, old=OLD, new=NEW)
    return _wide(both, spec, run_timestamp, sysdate)


def full_changes(feed: DataFrame, spec: TableSpec, old_version: int | str, new_version: int | str | None = None) -> DataFrame:
    """Every difference between two states of a table, rows added and removed and changes to and from NULL included.

    One row per key and tracked column: the keys, `row_change` ('added',
    'removed' or 'changed'), `variable`, `old_value` and `new_value` as text.
    An added or removed row gives all its tracked columns, a changed one those
    that differ, where NULL differs from any value.
    """
    spec = spec.bind(feed.schema)
    both = snapshot_pair(project(feed, spec), spec.keys, old_version, new_version, spec.tracked, OLD, NEW, in_both=False)
    row_change = F.when(F.col(OLD).isNull(), "added").when(F.col(NEW).isNull(), "removed").otherwise("changed")

    def compared(column: str) -> Column:
        dtype = feed.schema[column].dataType
        old, new = ref(OLD, column), ref(NEW, column)
        same = F.expr(f"{comparable_sql(old, dtype)} <=> {comparable_sql(new, dtype)}")
        texts = (render_value(old, dtype).alias("old_value"), render_value(new, dtype).alias("new_value"))
        return F.struct(F.lit(column).alias(VARIABLE), *texts, same.alias("_same"))

    cells = both.select(*[quoted(k) for k in spec.keys], row_change.alias("row_change"), F.inline(F.array(*map(compared, spec.tracked))))
    return cells.where((F.col("row_change") != "changed") | ~F.col("_same")).drop("_same")


def net_changes_by_range(feed: DataFrame, spec: TableSpec, ranges: Sequence[tuple[int, int]]) -> DataFrame:
    """Net changed cells for several version ranges (both ends inclusive) at once, each range reported by itself.

    The range joins the key: `start_version` and `end_version`, then the keys,
    `variable` and `value`. The feed is read and grouped once for all ranges.
    """
    spec = spec.bind(feed.schema)
    bounds = ("start_version", "end_version")
    ranged = TableSpec.of(spec.table, bounds + spec.keys, spec.tracked, bounds + spec.columns)
    pairs = image_pairs(endpoint_images_by_range(project(feed, spec), spec.keys, spec.tracked, ranges), ranged.keys, OLD, NEW)
    return to_long(_wide(pairs, ranged, None, None), ranged, changed_only=True)


def changed_cell_counts(pairs: DataFrame, spec: TableSpec, by: Sequence[str]) -> DataFrame:
    """How many cells of each tracked column changed per value of `by`: `by`, `variable`, `changed_cells`; no text is made."""
    types = {f.name: f.dataType for f in pairs.schema[OLD].dataType.fields}
    counts = [F.count_if(F.expr(differs_sql(ref(OLD, c), ref(NEW, c), types[c]))).alias(f"_n{i}") for i, c in enumerate(spec.tracked)]
    cells = F.array(*[F.struct(F.lit(c).alias(VARIABLE), F.col(f"_n{i}").alias("changed_cells")) for i, c in enumerate(spec.tracked)])
    counted = changed(pairs, spec).groupBy(*map(quoted, by)).agg(*counts)
    return counted.select(*map(quoted, by), F.inline(cells)).where("changed_cells > 0")


def to_long(
    wide: DataFrame,
    spec: TableSpec,
    changed_only: bool = False,
    variable: str = VARIABLE,
    value: str = VALUE,
) -> DataFrame:
    """Unpivot a wide report to one row per pair and tracked column; the run time is dropped.

    With `changed_only`, the empty cells are dropped, leaving only the cells
    that really changed. The unpivot is a projection with no shuffle.
    """
    spec = spec.bind(wide.schema)
    clash = [k for k in spec.keys if k.lower() in (variable.lower(), value.lower())]
    if clash:
        raise ValueError(f"key columns {clash} clash with the long report's columns")
    long = wide.unpivot(
        [quoted(k) for k in spec.keys], [quoted(c) for c in spec.tracked], variable, value
    )
    if changed_only:
        long = long.where(quoted(value) != F.lit(""))
    return long


def changed_cells(pairs: DataFrame, spec: TableSpec, extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Long report of changed cells straight from old/new pairs: keys, `extra`, variable, value.

    Same rows as `to_long(..., changed_only=True)` over the wide report of
    these pairs, without building the wide rows first.
    """
    cells = rendered_cells(pairs, spec)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias(VARIABLE), cells[c].alias(VALUE)) for c in spec.tracked])
    ).alias("_cell")
    ids = [quoted(k) for k in spec.keys] + [v.alias(k) for k, v in (extra or {}).items()]
    out = pairs.select(*ids, stacked)
    return out.select(
        *[quoted(k) for k in spec.keys],
        *[quoted(k) for k in (extra or {})],
        F.col("_cell").getField(VARIABLE).alias(VARIABLE),
        F.col("_cell").getField(VALUE).alias(VALUE),
    ).where(F.col(VALUE) != F.lit(""))


def _keyed_long(wide: DataFrame, spec: TableSpec, table: str) -> DataFrame:
    types = {f.name: f.dataType for f in wide.schema.fields}
    long = to_long(wide, spec, changed_only=True)
    return long.select(
        F.lit(table).alias(TABLE_NAME),
        key_text([(ref(k), types[k]) for k in spec.keys]).alias(KEY_TEXT),
        F.col(VARIABLE),
        F.col(VALUE),
    )


def report_tables(
    specs: Mapping[str, TableSpec],
    feeds: Mapping[str, DataFrame],
    net: bool = False,
    snapshots: Mapping[str, tuple[DataFrame, DataFrame]] | None = None,
) -> dict[str, DataFrame]:
    """One cleaned long report per spec table, keyed by table name and sorted by name.

    Each report has ``table_name``, ``key_text`` (key values as text in
    position order, joined by '|'), ``variable`` and ``value``. Tables are
    read from `feeds`, or from `snapshots` as an (old, new) pair that enters
    as a feed through `snapshots_to_feed`. With `net`, feeds are collapsed to
    oldest against newest first. A spec table with no input raises.
    """
    snapshots = snapshots or {}
    missing = [t for t in specs if t not in feeds and t not in snapshots]
    if missing:
        raise ValueError(f"spec tables without a feed or snapshots: {sorted(missing)}")
    out: dict[str, DataFrame] = {}
    for table in sorted(specs):
        spec = specs[table]
        if table in feeds:
            feed = feeds[table]
        else:
            old, new = snapshots[table]
            feed = snapshots_to_feed(old, new, 1, 2)
        builder = net_changes if net else column_changes
        wide = builder(feed, spec, sysdate=None)
        out[table] = _keyed_long(wide, spec.bind(feed.schema), table)
    return out


def stack_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """The per-table long reports stacked into one, by column name."""
    frames = [reports[t] for t in sorted(reports)]
    if not frames:
        raise ValueError("no reports to stack")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def pairs_of_commit(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Old/new pairs formed only within one commit: the pairing key includes the version."""
    spec = spec.bind(feed.schema)
    return pair_images(project(feed, spec), spec, carry=(COMMIT_VERSION,), same=(COMMIT_VERSION,))
