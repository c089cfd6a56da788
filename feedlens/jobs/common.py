"""Shared pieces of the jobs: where tables live and how each table is keyed.

Every job takes ``(spark, data_dir)``, where `data_dir` is a folder holding
one Parquet file per table (``<data_dir>/<table>.parquet``), and returns a
lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from feedlens.plans.spec import TableSpec, load_spec, spec_table

ACCOUNTS, STUDENTS, SHELF, TARIFFS = "account_changes", "student_changes", "shelf_changes", "tariff_snapshots"
COLUMN_SPEC, COMMIT_LOG = "column_spec", "commit_log"

# Keys of the tables, for jobs that do not consult the column spec.
ACCOUNT_KEYS = ("tenant_id", "account_id")
STUDENT_KEYS = ("student_id",)
SHELF_KEYS = ("sku", "store_id")
TARIFF_KEYS = ("tariff_code", "zone")

# Tables that hold full extracts rather than a feed, with the extracts' version column.
EXTRACT_VERSION = {TARIFFS: "snapshot_version"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    return spec_table(spark, read_table(spark, data_dir, COLUMN_SPEC))


def table_schema(spark: SparkSession, data_dir: str, name: str) -> T.StructType | None:
    """Schema of a stored table, or None when the table has no input."""
    table = maybe_table(spark, data_dir, name)
    return None if table is None else table.schema


def maybe_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """A stored table, or None when there is none of that name."""
    try:
        return read_table(spark, data_dir, name)
    except AnalysisException:
        return None


def resolved_spec(spark: SparkSession, data_dir: str, table: str, schema: T.StructType | None = None) -> TableSpec:
    """Roles of `table` from the column spec, checked against the table's schema (read when not given)."""
    schema = schema if schema is not None else read_table(spark, data_dir, table).schema
    return load_spec(read_spec(spark, data_dir), table, schema)
