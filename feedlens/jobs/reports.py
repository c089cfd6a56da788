"""Jobs that pair images and report column-level changes, wide or long, for one table or all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.jobs.common import (
    ACCOUNTS,
    EXTRACT_VERSION,
    SHELF,
    STUDENTS,
    read_spec,
    read_table,
    resolved_spec,
    maybe_table,
    table_path,
)
from feedlens.operators.images import (
    CHANGE_TYPE,
    COMMIT_VERSION,
    NEW,
    OLD,
    cell,
    changed,
    drop_null_keys,
    pair_images,
    project,
    rendered_cells,
)
from feedlens.operators.ordering import order_report
from feedlens.operators.snapshot import extract, snapshots_to_feed
from feedlens.plans.reports import (
    TABLE_NAME,
    changed_cell_count,
    changed_cell_counts,
    changed_cells,
    column_changes,
    full_changes,
    net_changes,
    net_changes_by_range,
    net_pairs,
    pairs_of_commit,
    report_tables,
    stack_reports,
    to_long,
)
from feedlens.plans.spec import load_specs
from feedlens.sources.feed import read_feed, register_changes, select_changes

# Declared schema of the stored shelf feed, so reading it by path needs no inference.
SHELF_FEED_SCHEMA = (
    "store_id BIGINT, sku STRING, qty INT, unit_price DECIMAL(12,2), aisle STRING, counted_at TIMESTAMP_NTZ, "
    "note STRING, _change_type STRING, _commit_version BIGINT, _commit_timestamp TIMESTAMP_NTZ"
)


def _feed_and_spec(spark: SparkSession, data_dir: str, table: str):
    feed = read_table(spark, data_dir, table)
    return feed, resolved_spec(spark, data_dir, table, feed.schema)


def _student_pairs(spark: SparkSession, data_dir: str):
    feed, spec = _feed_and_spec(spark, data_dir, STUDENTS)
    return pair_images(project(feed, spec), spec, carry=(CHANGE_TYPE, COMMIT_VERSION)), spec


def _pair_columns(pairs: DataFrame, spec) -> list:
    return [
        *[F.col(k) for k in spec.keys],
        cell(OLD, CHANGE_TYPE).alias("old_change_type"),
        cell(OLD, COMMIT_VERSION).alias("old_version"),
        cell(NEW, COMMIT_VERSION).alias("new_version"),
        *[cell(OLD, c).alias(f"old_{c}") for c in spec.tracked],
        *[cell(NEW, c).alias(f"new_{c}") for c in spec.tracked],
    ]


def student_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every old-side student image with every postimage of the same student, whatever the versions."""
    pairs, spec = _student_pairs(spark, data_dir)
    return pairs.select(*_pair_columns(pairs, spec))


def shelf_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old-side and new-side shelf images paired on the exact two-column key (sku, store_id)."""
    feed, spec = _feed_and_spec(spark, data_dir, SHELF)
    pairs = pair_images(project(feed, spec), spec, carry=(CHANGE_TYPE, COMMIT_VERSION))
    return pairs.select(
        "sku",
        "store_id",
        cell(OLD, CHANGE_TYPE).alias("old_change_type"),
        cell(OLD, COMMIT_VERSION).alias("old_version"),
        cell(NEW, COMMIT_VERSION).alias("new_version"),
    )


def student_changed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student image pairs in which some tracked column is non-NULL on both sides and differs."""
    pairs, spec = _student_pairs(spark, data_dir)
    return changed(pairs, spec).select(*_pair_columns(pairs, spec))


def student_rendered_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each changed student pair with its tracked cells rendered as 'old -> new' or ''."""
    pairs, spec = _student_pairs(spark, data_dir)
    cells = rendered_cells(pairs, spec)
    return changed(pairs, spec).select(
        *spec.keys,
        cell(OLD, COMMIT_VERSION).alias("old_version"),
        cell(NEW, COMMIT_VERSION).alias("new_version"),
        *[cells[c] for c in spec.tracked],
    )


def student_report_stamped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide student report from version 2, stamped with a given run time so reruns match."""
    feed, spec = _feed_and_spec(spark, data_dir, STUDENTS)
    return column_changes(select_changes(feed, start_version=2), spec, run_timestamp="2025-03-01 12:00:00")


def changes_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide report over the whole account feed: every changed old/new image pair."""
    feed, spec = _feed_and_spec(spark, data_dir, ACCOUNTS)
    return column_changes(feed, spec)


def changes_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide shelf report unpivoted to one row per pair and tracked column, empty cells included."""
    feed, spec = _feed_and_spec(spark, data_dir, SHELF)
    return to_long(column_changes(feed, spec), spec)


def changes_long_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long shelf report without empty cells: only the cells that changed."""
    feed, spec = _feed_and_spec(spark, data_dir, SHELF)
    return to_long(column_changes(feed, spec), spec, changed_only=True)


def changes_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net change per student over the whole feed: oldest image against newest, wide."""
    feed, spec = _feed_and_spec(spark, data_dir, STUDENTS)
    return net_changes(feed, spec)


def changes_net_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net account changes over the whole feed, oldest and newest chosen by commit version."""
    feed, spec = _feed_and_spec(spark, data_dir, ACCOUNTS)
    return net_changes(feed, spec, order_by=COMMIT_VERSION)


def changes_net_unique_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net student changes, one operation per key and version promised: at most one row per student."""
    feed, spec = _feed_and_spec(spark, data_dir, STUDENTS)
    return net_changes(feed, spec, unique_commits=True)


def changes_net_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net shelf changes over the whole feed on the key (sku, store_id), wide."""
    feed, spec = _feed_and_spec(spark, data_dir, SHELF)
    return net_changes(feed, spec)


def changes_single_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed cells of the accounts in commit 250 alone."""
    feed, spec = _feed_and_spec(spark, data_dir, ACCOUNTS)
    one = select_changes(feed, start_version=250, end_version=250)
    return to_long(column_changes(one, spec), spec, changed_only=True)


def changes_net_timestamp_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net account changes committed during June 2024, range given as timestamps, as changed cells."""
    feed, spec = _feed_and_spec(spark, data_dir, ACCOUNTS)
    june = select_changes(feed, start_timestamp="2024-06-01 00:00:00", end_timestamp="2024-06-30 23:59:59")
    return to_long(net_changes(june, spec), spec, changed_only=True)


def report_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long student report from version 2, sorted by student and then by column name."""
    feed, spec = _feed_and_spec(spark, data_dir, STUDENTS)
    long = to_long(column_changes(select_changes(feed, start_version=2), spec), spec)
    return order_report(long, spec.keys)


def column_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job: every changed student cell from version 2 on, as 'old -> new' in long form.

    Roles come from the column spec (a malformed spec is rejected); the
    selection is published as view V_CHANGE_student_changes and the report
    reads that view: wide report with run time, unpivot, drop empty cells.
    """
    feed, spec = _feed_and_spec(spark, data_dir, STUDENTS)
    view = register_changes(select_changes(feed, start_version=2), STUDENTS)
    wide = column_changes(spark.table(f"`{view}`"), spec)
    return to_long(wide, spec, changed_only=True)


def net_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net change per account between versions 100 and 200, as changed cells."""
    feed, spec = _feed_and_spec(spark, data_dir, ACCOUNTS)
    wide = net_changes(select_changes(feed, start_version=100, end_version=200), spec)
    return to_long(wide, spec, changed_only=True)


def change_report_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shelf feed read by path with a declared schema; April to June 2024, collapsed, wide report."""
    feed = read_feed(spark, path=table_path(data_dir, SHELF), schema=SHELF_FEED_SCHEMA)
    spec = resolved_spec(spark, data_dir, SHELF, feed.schema)
    rng = select_changes(feed, start_timestamp="2024-04-01 00:00:00", end_timestamp="2024-06-30 23:59:59")
    return net_changes(rng, spec)


def tenant_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tenant, how many accounts and cells changed net over the whole year.

    Cells are counted per changed pair, then summed per account and per
    tenant. The net pairs come out partitioned by account, so the per-account
    sum needs no shuffle, and a tenant holding a large share of the accounts
    is reduced to one row per account before it meets one task.
    """
    feed, spec = _feed_and_spec(spark, data_dir, ACCOUNTS)
    pairs = net_pairs(feed, spec)
    per_pair = pairs.select("tenant_id", "account_id", changed_cell_count(pairs, spec).alias("cells"))
    per_account = per_pair.groupBy("tenant_id", "account_id").agg(F.sum("cells").alias("cells"))
    return per_account.groupBy("tenant_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("changed_accounts"),
        F.sum("cells").cast("bigint").alias("changed_cells"),
    )


def _all_inputs(spark: SparkSession, data_dir: str):
    """The specs of all tables, the feeds by table, and the (old, new) extracts of tables without a feed."""
    tables: dict[str, DataFrame | None] = {}

    def schema_of(name: str):
        if name not in tables:
            tables[name] = maybe_table(spark, data_dir, name)
        return None if tables[name] is None else tables[name].schema

    specs = load_specs(read_spec(spark, data_dir), schema_of)
    feeds: dict[str, DataFrame] = {}
    snapshots: dict[str, tuple[DataFrame, DataFrame]] = {}
    for t in specs:
        table = tables[t]
        if t in EXTRACT_VERSION:
            snapshots[t] = (extract(table, 1, EXTRACT_VERSION[t]), extract(table, 4, EXTRACT_VERSION[t]))
        else:
            feeds[t] = table
    return specs, feeds, snapshots


def _all_reports(spark: SparkSession, data_dir: str, net: bool) -> dict[str, DataFrame]:
    specs, feeds, snapshots = _all_inputs(spark, data_dir)
    return report_tables(specs, feeds, net=net, snapshots=snapshots)


def changes_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncollapsed changed cells of every spec table, stacked with table name and key text."""
    return stack_reports(_all_reports(spark, data_dir, net=False))


def all_tables_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net changed cells of every spec table (tariffs as extract 1 against 4), stacked."""
    return stack_reports(_all_reports(spark, data_dir, net=True))


def column_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and tracked column, how many cells and distinct keys changed net.

    Counted per key first, then per column, so a key or a column that holds
    much of the change is pre-aggregated before the final shuffle.
    """
    specs, feeds, snapshots = _all_inputs(spark, data_dir)
    feeds |= {table: snapshots_to_feed(old, new, 1, 2) for table, (old, new) in snapshots.items()}
    counts = {}
    for table, spec in specs.items():
        per_key = changed_cell_counts(net_pairs(feeds[table], spec), spec, spec.keys)
        per_column = per_key.groupBy("variable").agg(F.sum("changed_cells").alias("changed_cells"), F.count("*").alias("changed_keys"))
        counts[table] = per_column.select(F.lit(table).alias(TABLE_NAME), "variable", "changed_cells", "changed_keys")
    return stack_reports(counts)


def changes_per_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed student cells of every commit, each commit compared within itself.

    Old-side and new-side images pair only when they belong to the same
    commit, so a report row says exactly what one write changed; the
    version joins the key in the pairing.
    """
    feed, spec = _feed_and_spec(spark, data_dir, STUDENTS)
    pairs = pairs_of_commit(feed, spec)
    cells = changed_cells(pairs, spec, extra={COMMIT_VERSION: F.col(COMMIT_VERSION)})
    return cells.select(COMMIT_VERSION, *spec.keys, "variable", "value")


def commit_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account commit and tracked column, how many cells that commit changed.

    Shows which columns each write touched, to help choose a range to report on.
    """
    feed, spec = _feed_and_spec(spark, data_dir, ACCOUNTS)
    return changed_cell_counts(pairs_of_commit(feed, spec), spec, [COMMIT_VERSION])


def changes_net_long_all_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net changed account cells of each quarter of the versions and of all of them, to compare periods side by side."""
    feed, spec = _feed_and_spec(spark, data_dir, ACCOUNTS)
    return net_changes_by_range(feed, spec, [(1, 91), (92, 182), (183, 274), (275, 365), (1, 365)])


def full_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All that changed in the accounts between versions 100 and 200: accounts added and removed, and every cell."""
    feed, spec = _feed_and_spec(spark, data_dir, ACCOUNTS)
    return full_changes(feed, spec, 100, 200)


def key_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account key: commits that touched it, updates, deletes and its uncollapsed pair count.

    An uncollapsed report gives a key (inserts + updates) x updates pairs;
    this lists that number per key, so the keys that dominate such a report
    (and call for the net report instead) stand out.
    """
    feed, spec = _feed_and_spec(spark, data_dir, ACCOUNTS)
    keyed = drop_null_keys(feed, spec.keys)
    t = F.col(CHANGE_TYPE)
    per_key = keyed.groupBy(*spec.keys).agg(
        F.countDistinct(COMMIT_VERSION).cast("bigint").alias("commits"),
        F.count_if(t == F.lit("update_postimage")).cast("bigint").alias("updates"),
        F.count_if(t == F.lit("delete")).cast("bigint").alias("deletes"),
        F.count_if(t.isin("insert", "update_preimage")).cast("bigint").alias("_old_side"),
    )
    return per_key.select(
        *spec.keys, "commits", "updates", "deletes", (F.col("_old_side") * F.col("updates")).alias("candidate_pairs")
    )
