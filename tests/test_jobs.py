"""Every job against an independent DuckDB statement of its result, on the given tables."""

import pytest

from compare import compare, duck
from feedlens.jobs import JOBS
from feedlens.jobs.oracle import oracle_queries, untimed_queries
from feedlens.plans.spec import SpecError

WHOLE = sorted(n for n in oracle_queries() if n in JOBS)
UNTIMED = sorted(n for n in untimed_queries() if n in JOBS)

# In the odd copy the spec leaves qty out of the shelf table (its row has no
# table name) and ignores counted_at, and the tariff rows repeat a column and
# name an unknown one, so shelf reports track less and tariff reports refuse to run.
ODD_SHELF_ROLES = {"changes_long", "changes_long_clean", "changes_net_composite_key", "change_report_from_path", "changes_net_stream"}
# The odd copy has keys whose last image is tied between different rows; either
# may be taken, so these jobs are compared on keys and change types only there.
ODD_TIES = {
    "snapshot_latest": ("tenant_id", "account_id"),
    "snapshot_as_of": ("tenant_id", "account_id"),
    "snapshot_merge_stream": ("tenant_id", "account_id"),
    "snapshot_as_of_timestamp": ("sku", "store_id"),
    "capture_update": ("tenant_id", "account_id", "_change_type"),
    "capture_commits": ("student_id", "_change_type", "_commit_version"),
}
# Which keys changed between two snapshots depends on which tied image is taken;
# the single-pass net report is defined only for one operation per key and
# version, which the odd copy breaks.
ODD_AMBIGUOUS = {"snapshot_diff_from_feed", "changes_net_unique_commits"}
ODD_REFUSED = {"changes_snapshots", "snapshot_change_report", "changes_all_tables", "all_tables_change_report", "column_change_counts"}


@pytest.fixture(scope="module")
def con001(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def con_odd(odd):
    return duck(odd)


@pytest.mark.parametrize("name", WHOLE)
def test_job_matches_statement(spark, sf001, con001, name):
    ok, msg = compare(JOBS[name](spark, sf001), con001, oracle_queries()[name])
    assert ok, msg


@pytest.mark.parametrize("name", UNTIMED)
def test_timed_job_matches_statement_without_run_time(spark, sf001, con001, name):
    ok, msg = compare(JOBS[name](spark, sf001), con001, untimed_queries()[name], drop=("sysdate",))
    assert ok, msg


@pytest.mark.parametrize("name", sorted(n for n in WHOLE + UNTIMED if n not in ODD_SHELF_ROLES | ODD_REFUSED | ODD_AMBIGUOUS))
def test_job_on_odd_rows(spark, odd, con_odd, name):
    sql = oracle_queries().get(name) or untimed_queries()[name]
    df = JOBS[name](spark, odd)
    drop = ("sysdate",) if name in UNTIMED else ()
    if name in ODD_TIES:
        keep = ODD_TIES[name]
        df, drop = df.select(*keep), ()
        sql = f"SELECT {', '.join(keep)} FROM ({sql})"
    ok, msg = compare(df, con_odd, sql, drop=drop)
    assert ok, msg


@pytest.mark.parametrize("name", sorted(ODD_REFUSED))
def test_reports_refuse_a_bad_spec(spark, odd, name):
    with pytest.raises(SpecError):
        JOBS[name](spark, odd).collect()


ORDERED = {
    "feed_ordered": lambda r: (r.student_id is not None, r.student_id or 0, r._commit_version),
    "tenant_audit_trail": lambda r: (r.account_id is not None, r.account_id or 0, r._commit_version),
    "report_ordered": lambda r: (r.student_id, r.variable),
    "feed_newest_first": lambda r: (r.sku is not None, (r.sku or "").encode(), r.store_id is not None, r.store_id or 0,
                                    -r._commit_timestamp.timestamp()),
}


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_ordered_jobs_come_sorted(spark, sf001, name):
    rows = JOBS[name](spark, sf001).collect()
    keys = [ORDERED[name](r) for r in rows]
    assert rows and keys == sorted(keys)
