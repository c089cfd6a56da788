"""Helpers that compare a Spark result with a DuckDB statement of it, as bags of rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = ("account_changes", "student_changes", "shelf_changes", "tariff_snapshots", "column_spec", "commit_log")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, Decimal):
        return ("dec", str(v))
    if isinstance(v, float):
        return ("float", repr(v))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def compare(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, drop: tuple[str, ...] = ()) -> tuple[bool, str]:
    """(equal, message): the Spark rows and the SQL rows as bags, after dropping `drop` columns."""
    if drop:
        df = df.drop(*drop)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = bag(res.fetchall())
    got = bag(df.collect())
    if names != df.columns:
        return False, f"columns differ: spark {df.columns} vs sql {names}"
    if got == want:
        return True, f"{sum(got.values())} rows"
    extra, missing = got - want, want - got
    return False, (
        f"spark {sum(got.values())} rows, sql {sum(want.values())} rows; "
        f"only in spark {sum(extra.values())} e.g. {list(extra)[:2]}; only in sql {sum(missing.values())} e.g. {list(missing)[:2]}"
    )
