"""The column spec: which columns of a table are keys, which are tracked, which are ignored.

The spec is a small hand-filled table with one row per column:
``table_name, column_name, column_pos, is_key, is_ignore``. A column is
ignored unless ``is_ignore`` is false (so NULL means ignored, and ignoring
beats being a key); a column that is not ignored is a key when ``is_key`` is
true and tracked otherwise. Columns missing from the spec are ignored.

The spec is metadata whose size is bounded by the number of columns in the
catalog, not by table data, so resolving it needs one small collect.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPEC_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("column_pos", T.IntegerType()),
        T.StructField("is_key", T.BooleanType()),
        T.StructField("is_ignore", T.BooleanType()),
    ]
)

# Where table schemas come from: a mapping, or a function of the table name (None: no input).
SchemaSource = Mapping[str, T.StructType | None] | Callable[[str], T.StructType | None]

# Output column names that reports add beside the table's own columns.
SYSDATE, VARIABLE, VALUE = "sysdate", "variable", "value"


class SpecError(ValueError):
    """The column spec cannot drive a well-formed report for a table."""


def spec_table(spark: SparkSession, rows: Iterable[tuple] | DataFrame) -> DataFrame:
    """Column spec as a DataFrame with the spec schema, from tuples or any table with those columns."""
    if isinstance(rows, DataFrame):
        return rows.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in SPEC_SCHEMA.fields])
    return spark.createDataFrame(list(rows), SPEC_SCHEMA)


def role() -> Column:
    """'key', 'tracked' or 'ignored' for one spec row."""
    not_ignored = F.col("is_ignore") == F.lit(False)
    return (
        F.when(not_ignored & (F.col("is_key") == F.lit(True)), F.lit("key"))
        .when(not_ignored, F.lit("tracked"))
        .otherwise(F.lit("ignored"))
    )


def list_tables(meta: DataFrame) -> DataFrame:
    """Distinct non-NULL table names in the spec, compared exactly."""
    return meta.where(F.col("table_name").isNotNull()).select("table_name").distinct()


def spec_columns(meta: DataFrame) -> DataFrame:
    """Each table's compared columns: role 'key' or 'tracked', and their 1-based rank by position.

    Ignored rows and rows without a table or column name give nothing. Keys
    need not come first.
    """
    live = meta.where(F.col("table_name").isNotNull() & F.col("column_name").isNotNull()).withColumn("role", role())
    live = live.where(F.col("role") != "ignored")
    w = Window.partitionBy("table_name").orderBy(F.col("column_pos").asc_nulls_last(), "column_name")
    return live.select(
        "table_name", "column_name", "column_pos", "role", F.row_number().over(w).cast("int").alias("rank")
    )


@dataclass(frozen=True)
class TableSpec:
    """Resolved roles of one table: compared columns in position order, split into keys and tracked."""

    table: str
    columns: tuple[str, ...]
    keys: tuple[str, ...]
    tracked: tuple[str, ...]

    @staticmethod
    def of(table: str, keys: Iterable[str], tracked: Iterable[str], columns: Iterable[str] | None = None) -> TableSpec:
        """A spec written by hand. Without `columns`, keys come first, then tracked columns."""
        keys, tracked = tuple(keys), tuple(tracked)
        cols = tuple(columns) if columns is not None else keys + tracked
        spec = TableSpec(table, cols, keys, tracked)
        spec.require_valid()
        return spec

    def shape_problems(self) -> list[tuple[str | None, str]]:
        """Problems that need no table schema: no key, no tracked column, repeats, clashing names."""
        found: list[tuple[str | None, str]] = []
        if not self.keys:
            found.append((None, "no key"))
        if not self.tracked:
            found.append((None, "no tracked column"))
        seen: set[str] = set()
        for c in self.columns:
            if c.lower() in seen:
                found.append((c, "repeated column"))
            seen.add(c.lower())
        # The wide report adds `sysdate`; the long report adds `variable` and
        # `value` beside the keys only, so a tracked column may be called so.
        for k in self.keys:
            if k.lower() in (SYSDATE, VARIABLE, VALUE):
                found.append((k, "name clash"))
        for c in self.tracked:
            if c.lower() == SYSDATE:
                found.append((c, "name clash"))
        return found

    def require_valid(self, schema: T.StructType | None = None) -> None:
        problems = self.shape_problems()
        if schema is not None:
            names = {f.name.lower() for f in schema.fields}
            problems += [(c, "unknown column") for c in self.columns if c.lower() not in names]
        if problems:
            listed = ", ".join(f"{c or '(table)'}: {p}" for c, p in problems)
            raise SpecError(f"column spec of {self.table!r} is not usable: {listed}")

    def bind(self, schema: T.StructType) -> TableSpec:
        """Validate against a table schema and adopt the table's spelling of each name."""
        self.require_valid(schema)
        by_lower = {f.name.lower(): f.name for f in schema.fields}

        def fix(names: tuple[str, ...]) -> tuple[str, ...]:
            return tuple(by_lower[n.lower()] for n in names)

        return TableSpec(self.table, fix(self.columns), fix(self.keys), fix(self.tracked))


def _resolve_rows(rows: Iterable) -> dict[str, list]:
    by_table: dict[str, list] = {}
    for r in rows:
        if r["table_name"] is None:
            continue
        by_table.setdefault(r["table_name"], []).append(r)
    return by_table


def _spec_from_rows(table: str, rows: list) -> tuple[TableSpec, list[tuple[str | None, str]]]:
    live = [r for r in rows if r["column_name"] is not None and r["is_ignore"] is False]
    live.sort(key=lambda r: (r["column_pos"] is None, r["column_pos"] or 0, r["column_name"]))
    cols = tuple(r["column_name"] for r in live)
    keys = tuple(r["column_name"] for r in live if r["is_key"] is True)
    tracked = tuple(r["column_name"] for r in live if r["is_key"] is not True)
    spec = TableSpec(table, cols, keys, tracked)
    # Repeats are looked for over every spec row of the table, ignored ones included.
    seen: dict[str, int] = {}
    for r in rows:
        if r["column_name"] is not None:
            seen[r["column_name"].lower()] = seen.get(r["column_name"].lower(), 0) + 1
    problems = [p for p in spec.shape_problems() if p[1] != "repeated column"]
    problems += sorted(
        {(min(r["column_name"] for r in rows if r["column_name"] and r["column_name"].lower() == n), "repeated column")
         for n, k in seen.items() if k > 1}
    )
    return spec, problems


def collect_spec(meta: DataFrame) -> list:
    """The spec rows, read once. The spec is metadata: one row per catalogued column."""
    return spec_table(meta.sparkSession, meta).collect()


def spec_problems(spark: SparkSession, meta: DataFrame, schemas: SchemaSource) -> DataFrame:
    """Every problem that would make a report of a spec table malformed, one row each; a valid spec gives none.

    `schemas` maps table names to their schema, or to None when the table has
    no input. Problems: 'no input', 'unknown column', 'repeated column',
    'no key', 'no tracked column', 'name clash'.
    """
    get = schemas if callable(schemas) else schemas.get
    found = {r[0]: get(r[0]) for r in list_tables(meta).collect()}
    known = [(t, None if s is None else [f.name.lower() for f in s.fields]) for t, s in found.items()]
    tables = spark.createDataFrame(known, "table_name STRING, _columns ARRAY<STRING>")
    # The catalog's column names join the spec as one short list per table.
    rows = meta.where("table_name is not null").join(tables, "table_name").withColumns({"role": role(), "_name": F.lower("column_name")})
    named = rows.where("column_name is not null")

    def problem(df: DataFrame, name: str, column: str | None = "column_name") -> DataFrame:
        return df.select("table_name", (F.col(column) if column else F.lit(None).cast("string")).alias("column_name"), F.lit(name).alias("problem"))

    per_table = rows.groupBy("table_name").agg(
        F.bool_or(F.col("_columns").isNull()).alias("unread"),
        *[F.count_if((F.col("role") == r) & F.col("column_name").isNotNull()).alias(r) for r in ("key", "tracked")],
    )
    repeated = named.groupBy("table_name", "_name").agg(F.min("column_name").alias("column_name"), F.count("*").alias("n")).where("n > 1")
    clash = (F.col("role") == "key") & F.col("_name").isin(SYSDATE, VARIABLE, VALUE) | (F.col("role") == "tracked") & (F.col("_name") == SYSDATE)
    problems = [
        problem(per_table.where("unread"), "no input", None), problem(named.where("role != 'ignored' and not array_contains(_columns, _name)"), "unknown column"),
        problem(repeated, "repeated column"), problem(per_table.where("key = 0"), "no key", None),
        problem(per_table.where("tracked = 0"), "no tracked column", None), problem(named.where(clash), "name clash"),
    ]
    return reduce(DataFrame.unionAll, problems)


def load_specs(meta: DataFrame, schemas: SchemaSource | None = None) -> dict[str, TableSpec]:
    """Resolve every table of the spec with one collect.

    With `schemas` (a mapping, or a function of the table name), each table is
    checked against its schema and bound to its spelling of the column names;
    any problem raises `SpecError`, so no report runs on a malformed spec.
    """
    rows = collect_spec(meta)
    if schemas is not None and not callable(schemas):
        schemas = schemas.get
    out: dict[str, TableSpec] = {}
    for table, trows in sorted(_resolve_rows(rows).items()):
        spec, problems = _spec_from_rows(table, trows)
        if problems:
            listed = ", ".join(f"{c or '(table)'}: {p}" for c, p in problems)
            raise SpecError(f"column spec of {table!r} is not usable: {listed}")
        if schemas is not None:
            schema = schemas(table)
            if schema is None:
                raise SpecError(f"column spec names {table!r}, which has no feed or snapshot")
            spec = spec.bind(schema)
        out[table] = spec
    return out


def load_spec(meta: DataFrame, table: str, schema: T.StructType | None = None) -> TableSpec:
    """Resolve one table of the spec, checked against `schema` when given."""
    rows = [r for r in collect_spec(meta) if r["table_name"] == table]
    if not rows:
        raise SpecError(f"column spec has no rows for {table!r}")
    spec, problems = _spec_from_rows(table, rows)
    if problems:
        listed = ", ".join(f"{c or '(table)'}: {p}" for c, p in problems)
        raise SpecError(f"column spec of {table!r} is not usable: {listed}")
    return spec.bind(schema) if schema is not None else spec
