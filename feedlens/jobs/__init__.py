"""Ready-made jobs over a folder of tables, one function of (spark, data_dir) each.

`JOBS` names every job, so a job can be run by name from the command line:
``python -m feedlens.jobs <job> <data_dir> [<output_path>]``.
"""

from __future__ import annotations

from feedlens.jobs import feeds, histories, reports, snapshots, streams

JOBS = {
    # Feed selection, location, ordering and history.
    "feed_version_range": feeds.feed_version_range,
    "feed_from_version": feeds.feed_from_version,
    "feed_timestamp_range": feeds.feed_timestamp_range,
    "feed_from_timestamp": feeds.feed_from_timestamp,
    "feed_by_path": feeds.feed_by_path,
    "feed_view": feeds.feed_view,
    "feed_write": feeds.feed_write,
    "feed_ordered": feeds.feed_ordered,
    "feed_newest_first": feeds.feed_newest_first,
    "tenant_audit_trail": feeds.tenant_audit_trail,
    "commit_history": feeds.commit_history,
    "commit_history_full": feeds.commit_history_full,
    "key_commit_bounds": feeds.key_commit_bounds,
    "collapse_endpoints": feeds.collapse_endpoints,
    "collapse_by_version": feeds.collapse_by_version,
    "image_sides": feeds.student_image_sides,
    "tracked_projection": feeds.tracked_projection,
    # Pairing and reports.
    "pair_images": reports.student_pairs,
    "pair_composite_key": reports.shelf_pairs,
    "changed_pairs": reports.student_changed_pairs,
    "render_cells": reports.student_rendered_cells,
    "run_stamp": reports.student_report_stamped,
    "changes_wide": reports.changes_wide,
    "changes_long": reports.changes_long,
    "changes_long_clean": reports.changes_long_clean,
    "changes_net": reports.changes_net,
    "changes_net_by_version": reports.changes_net_by_version,
    "changes_net_unique_commits": reports.changes_net_unique_commits,
    "changes_net_composite_key": reports.changes_net_composite_key,
    "changes_single_commit": reports.changes_single_commit,
    "changes_net_timestamp_range": reports.changes_net_timestamp_range,
    "report_ordered": reports.report_ordered,
    "column_change_report": reports.column_change_report,
    "net_change_report": reports.net_change_report,
    "change_report_from_path": reports.change_report_from_path,
    "tenant_change_counts": reports.tenant_change_counts,
    "changes_all_tables": reports.changes_all_tables,
    "all_tables_change_report": reports.all_tables_change_report,
    "column_change_counts": reports.column_change_counts,
    "changes_per_commit": reports.changes_per_commit,
    "commit_change_counts": reports.commit_change_counts,
    "key_activity": reports.key_activity,
    "changes_net_long_all_ranges": reports.changes_net_long_all_ranges,
    "full_change_report": reports.full_change_report,
    # Snapshots and capture.
    "snapshot_latest": snapshots.snapshot_latest,
    "snapshot_as_of": snapshots.snapshot_as_of,
    "snapshot_as_of_timestamp": snapshots.snapshot_as_of_timestamp,
    "snapshot_tag": snapshots.tariff_snapshot_tagged,
    "snapshots_to_feed": snapshots.tariff_snapshots_feed,
    "changes_snapshots": snapshots.changes_snapshots,
    "snapshot_change_report": snapshots.snapshot_change_report,
    "snapshot_diff_from_feed": snapshots.snapshot_diff_from_feed,
    "snapshot_diff_by_timestamp": snapshots.snapshot_diff_by_timestamp,
    "shelf_history": snapshots.shelf_history,
    "feed_from_extracts": snapshots.tariff_feed,
    "capture_update": snapshots.capture_update_job,
    "capture_commits": snapshots.capture_commits,
    # Histories and repairs.
    "cell_last_change": histories.cell_last_change,
    "undone_changes": histories.undone_account_changes,
    "tenant_totals_history": histories.tenant_totals_history,
    "feed_check": histories.account_feed_check,
    "feed_repair": histories.account_feed_repaired,
    "feed_shorten": histories.account_feed_shortened,
    "commit_revert": histories.account_commit_revert,
    "renumbered_accounts": histories.renumbered_accounts,
    "key_candidates": histories.tariff_key_candidates,
    "stored_feed_time_range": histories.stored_feed_time_range,
    "snapshot_from_stored_base": histories.snapshot_from_stored_base,
    "net_report_from_summaries": histories.net_report_from_summaries,
    # Streams.
    "snapshot_merge_stream": streams.snapshot_merge_stream,
    "changes_per_commit_stream": streams.changes_per_commit_stream,
    "commit_history_stream": streams.commit_history_stream,
    "changes_net_stream": streams.changes_net_stream,
    "feed_write_stream": streams.feed_write_stream,
}
