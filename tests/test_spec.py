"""Column roles from the spec, and the checks that keep reports from running on a bad spec."""

import pytest
from pyspark.sql import types as T

from feedlens.jobs.common import read_spec
from feedlens.plans.spec import (
    SpecError,
    TableSpec,
    list_tables,
    load_spec,
    load_specs,
    spec_columns,
    spec_problems,
    spec_table,
)

SCHEMA = T.StructType([T.StructField(n, T.IntegerType()) for n in ("id", "a", "b", "c", "value")])


def rows(*cols):
    return [("t", *c) for c in cols]


def test_roles_ignore_wins_and_null_means_ignored(spark):
    meta = spec_table(spark, rows(("id", 1, True, False), ("a", 2, True, True), ("b", 3, None, False), ("c", 4, False, None)))
    spec = load_spec(meta, "t", SCHEMA)
    assert spec.keys == ("id",) and spec.tracked == ("b",) and spec.columns == ("id", "b")


def test_keys_may_come_after_tracked_columns(spark):
    meta = spec_table(spark, rows(("a", 1, False, False), ("id", 2, True, False)))
    spec = load_spec(meta, "t", SCHEMA)
    assert spec.columns == ("a", "id") and spec.keys == ("id",)


def test_names_match_case_insensitively_and_take_the_tables_spelling(spark):
    meta = spec_table(spark, rows(("ID", 1, True, False), ("A", 2, False, False)))
    spec = load_spec(meta, "t", SCHEMA)
    assert spec.keys == ("id",) and spec.tracked == ("a",)


@pytest.mark.parametrize(
    "spec_rows, problem",
    [
        ([("a", 1, False, False)], "no key"),
        ([("id", 1, True, False)], "no tracked column"),
        ([("id", 1, True, False), ("a", 2, False, False), ("A", 3, False, False)], "repeated column"),
        ([("id", 1, True, False), ("zzz", 2, False, False)], "unknown column"),
        ([("value", 1, True, False), ("a", 2, False, False)], "name clash"),
    ],
)
def test_bad_specs_are_refused(spark, spec_rows, problem):
    meta = spec_table(spark, rows(*spec_rows))
    with pytest.raises(SpecError, match=problem):
        load_spec(meta, "t", SCHEMA)
    assert problem in {p for _, _, p in spec_problems(spark, meta, {"t": SCHEMA}).collect()}


def test_tracked_column_called_value_is_fine():
    TableSpec.of("t", ["id"], ["value"]).require_valid(SCHEMA)


def test_missing_input_is_a_problem(spark):
    meta = spec_table(spark, rows(("id", 1, True, False), ("a", 2, False, False)))
    assert [tuple(r) for r in spec_problems(spark, meta, {"t": None}).collect()] == [("t", None, "no input")]
    with pytest.raises(SpecError, match="no feed"):
        load_specs(meta, {"t": None})


def test_given_spec_is_valid_and_resolves(spark, sf001):
    specs = load_specs(read_spec(spark, sf001))
    assert sorted(specs) == ["account_changes", "shelf_changes", "student_changes", "tariff_snapshots"]
    assert specs["shelf_changes"].columns == ("sku", "qty", "store_id", "unit_price", "counted_at")
    assert specs["shelf_changes"].keys == ("sku", "store_id")
    assert specs["account_changes"].tracked == ("email", "status", "balance", "credit_limit", "tags", "address", "opened_on")


def test_odd_spec_rows(spark, odd):
    meta = read_spec(spark, odd)
    assert {r[0] for r in list_tables(meta).collect()} == {
        "account_changes", "shelf_changes", "student_changes", "tariff_snapshots",
    }
    cols = {(r.table_name, r.column_name): (r.role, r.rank) for r in spec_columns(meta).collect()}
    assert ("shelf_changes", "counted_at") not in cols  # NULL is_ignore means ignored
    assert cols[("shelf_changes", "unit_price")] == ("tracked", 3)
    problems = {(t, c, p) for t, c, p in spec_problems(spark, meta, {
        "account_changes": spark.read.parquet(f"{odd}/account_changes.parquet").schema,
        "shelf_changes": spark.read.parquet(f"{odd}/shelf_changes.parquet").schema,
        "student_changes": spark.read.parquet(f"{odd}/student_changes.parquet").schema,
        "tariff_snapshots": spark.read.parquet(f"{odd}/tariff_snapshots.parquet").schema,
    }).collect()}
    assert ("tariff_snapshots", "rate", "repeated column") in problems
    assert ("tariff_snapshots", "balance", "unknown column") in problems
    with pytest.raises(SpecError):
        load_spec(meta, "tariff_snapshots")
