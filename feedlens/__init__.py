"""Column-level change reports for versioned tables, built from Spark DataFrame operators.

The main entry points, re-exported here:

* `read_feed`, `select_changes`, `register_changes`, `write_feed`: locate,
  select, publish and store change feeds;
* `load_spec`, `load_specs`, `spec_table`, `TableSpec`: column roles from the spec;
* `column_changes`, `net_changes`, `diff_snapshots`, `diff_versions`,
  `to_long`, `report_tables`, `stack_reports`: the reports;
* `collapse`, `snapshot`, `snapshots_to_feed`, `capture_insert`,
  `capture_update`, `history`: the operators the reports are made of.
"""

from feedlens.operators.capture import capture_insert, capture_update
from feedlens.operators.collapse import collapse
from feedlens.operators.history import history
from feedlens.operators.snapshot import snapshot, snapshots_to_feed, tag_snapshot
from feedlens.plans.reports import (
    column_changes,
    diff_snapshots,
    diff_versions,
    net_changes,
    report_tables,
    stack_reports,
    to_long,
)
from feedlens.plans.spec import SpecError, TableSpec, load_spec, load_specs, spec_table
from feedlens.sources.feed import read_feed, register_changes, select_changes, write_feed

__all__ = [
    "SpecError",
    "TableSpec",
    "capture_insert",
    "capture_update",
    "collapse",
    "column_changes",
    "diff_snapshots",
    "diff_versions",
    "history",
    "load_spec",
    "load_specs",
    "net_changes",
    "read_feed",
    "register_changes",
    "report_tables",
    "select_changes",
    "snapshot",
    "snapshots_to_feed",
    "stack_reports",
    "tag_snapshot",
    "to_long",
    "write_feed",
]
