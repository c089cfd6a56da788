"""Reports on feeds whose table had columns renamed or retyped along the way.

A hand-filled table says, for each range of versions, under which name and
type a column was stored, and in which type it is compared. Each stored part
of the feed is brought to the newest names and the compared types, so a column's
history goes on without a break and the schema change itself shows nowhere.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.render import quoted
from feedlens.operators.images import COMMIT_VERSION, METADATA
from feedlens.plans.spec import SpecError, TableSpec

# One row per column and range of versions; `to_version` is NULL for the newest range.
HISTORY_SCHEMA = (
    "column_name STRING, column_pos INT, role STRING, stored_name STRING, stored_type STRING, compared_type STRING, from_version BIGINT, to_version BIGINT"
)


def column_history(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), HISTORY_SCHEMA)


def one_schema(parts: Sequence[DataFrame], history: DataFrame, table: str) -> tuple[DataFrame, TableSpec]:
    """The stored parts of a feed as one feed under its newest column names, and the columns' roles.

    Every range of versions in `history` takes its rows from the part that has
    the columns as they were stored then; a range that no part fits is an
    error. A column that a range does not list is NULL there.
    """
    rows = history.orderBy("column_pos", "column_name").collect()  # metadata: a row per column and schema change
    newest = {r.column_name: r for r in sorted(rows, key=lambda r: r.from_version)}
    columns = list(dict.fromkeys(r.column_name for r in rows))
    found = []
    for start, end in sorted({(r.from_version, r.to_version) for r in rows}, key=lambda x: x[0]):
        stored = {r.column_name: r for r in rows if r.from_version == start}
        wanted = {(r.stored_name, r.stored_type.lower()) for r in stored.values()}
        part = next((p for p in parts if wanted <= {(f.name, f.dataType.simpleString()) for f in p.schema.fields}), None)
        if part is None:
            raise SpecError(f"no stored part of {table!r} has the columns of version {start}: {sorted(wanted)}")
        cells = [(quoted(stored[c].stored_name) if c in stored else F.lit(None)).cast(newest[c].compared_type).alias(c) for c in columns]
        until = F.lit(True) if end is None else F.col(COMMIT_VERSION) <= end
        found.append(part.where((F.col(COMMIT_VERSION) >= start) & until).select(*cells, *METADATA))
    roles = {role: [c for c in columns if newest[c].role == role] for role in ("key", "tracked")}
    return reduce(DataFrame.unionByName, found), TableSpec.of(table, roles["key"], roles["tracked"], [c for c in columns if newest[c].role != "ignored"])
