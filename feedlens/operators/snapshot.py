"""Whole-table snapshots: rebuilt from a change feed, or tagged to stand in for one.

Rebuilding picks, per key, the last row by commit version, where within one
version an insert or postimage ranks above a preimage or delete. The key is
present when that row is an insert or postimage. This is one grouped
``max_by`` aggregate, partially aggregated before the shuffle: each task keeps
one candidate image per key, so keys with long histories and hot keys stay
cheap, and repeated rows change nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.render import packed, quoted, ref
from feedlens.operators.images import (
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    INSERT,
    METADATA,
    POSTIMAGE,
    PREIMAGE,
    drop_null_keys,
)

LAST = "_last"
_EPOCH = dt.datetime(1970, 1, 1)


def table_columns(feed: DataFrame) -> list[str]:
    """The feed's own table columns, without the change metadata."""
    return [c for c in feed.columns if c not in METADATA]


def image_order() -> Column:
    """Ordering of feed rows in a key's history: version, then insert/postimage above preimage/delete."""
    return F.expr(
        f"named_struct('v', {ref(COMMIT_VERSION)}, "
        f"'r', CASE WHEN {ref(CHANGE_TYPE)} IN ('{INSERT}', '{POSTIMAGE}') THEN 1 ELSE 0 END)"
    )


def _is_present(last: Column) -> Column:
    return last.getField(CHANGE_TYPE).isin(INSERT, POSTIMAGE)


def as_of(feed: DataFrame, version: int | None = None, timestamp: str | None = None) -> DataFrame:
    """The feed cut at a version or a commit time (inclusive); both None keeps all."""
    if version is not None and timestamp is not None:
        raise ValueError("give a version or a timestamp, not both")
    point = version if version is not None else timestamp
    return feed if point is None else feed.where(_until(feed, point))


def _until(feed: DataFrame, point: int | str) -> Column:
    """Whether a feed row was committed at or before a version (a number) or a commit time (text)."""
    if isinstance(point, str):
        return F.col(COMMIT_TIMESTAMP) <= F.lit(point).cast(feed.schema[COMMIT_TIMESTAMP].dataType)
    return F.col(COMMIT_VERSION) <= F.lit(point)


def snapshot(
    feed: DataFrame,
    keys: Sequence[str],
    version: int | None = None,
    timestamp: str | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """The table as it stood at `version` or `timestamp` (default: latest), rebuilt from its feed.

    Requires a feed that starts at the table's creation. Output: the table
    columns (or `columns`), one row per present non-NULL key. If different
    images tie as a key's last row, either may be returned.
    """
    cols = list(columns) if columns is not None else table_columns(feed)
    fed = drop_null_keys(as_of(feed, version, timestamp), keys)
    row = packed([*cols, CHANGE_TYPE])
    last = fed.groupBy(*[quoted(k) for k in keys]).agg(F.max_by(row, image_order()).alias(LAST))
    return last.where(_is_present(F.col(LAST))).select(*[F.col(LAST).getField(c).alias(c) for c in cols])


def snapshot_pair(
    feed: DataFrame,
    keys: Sequence[str],
    old_point: int | str,
    new_point: int | str | None = None,
    columns: Sequence[str] | None = None,
    old: str = "_old",
    new: str = "_new",
    in_both: bool = True,
) -> DataFrame:
    """Two snapshots of one feed side by side, in a single pass over the feed.

    Output: the keys, then structs `old` and `new` holding the table columns
    as of `old_point` and `new_point` (default: latest), for keys present in
    both; a point is a version or, as text, a commit time. With
    ``in_both=False``, keys present in only one are there too, the other struct
    NULL. Each snapshot is a conditional ``max_by`` in the same grouped
    aggregate, so the feed is scanned and shuffled once.
    """
    if new_point is not None and new_point < old_point:
        raise ValueError("the new version or time must not precede the old one")
    cols = list(columns) if columns is not None else table_columns(feed)
    fed = drop_null_keys(feed, keys)
    if new_point is not None:
        fed = fed.where(_until(feed, new_point))
    row = packed([*cols, CHANGE_TYPE])
    in_old = _until(feed, old_point)
    both = fed.groupBy(*[quoted(k) for k in keys]).agg(
        F.max_by(F.when(in_old, row), F.when(in_old, image_order())).alias(old),
        F.max_by(row, image_order()).alias(new),
    )
    if in_both:
        return both.where(_is_present(F.col(old)) & _is_present(F.col(new)))
    present = {side: F.when(_is_present(F.col(side)), F.col(side)) for side in (old, new)}
    return both.withColumns(present).where(F.col(old).isNotNull() | F.col(new).isNotNull())


def epoch_time(version: int) -> str:
    """A stand-in commit time: the version read as seconds after 1970-01-01 00:00:00."""
    return (_EPOCH + dt.timedelta(seconds=int(version))).isoformat(sep=" ")


def tag_snapshot(
    df: DataFrame,
    change_type: str,
    version: int,
    timestamp: str | None = None,
    timestamp_type: T.DataType = T.TimestampNTZType(),
) -> DataFrame:
    """Every row of a snapshot with a change type, version and commit time, so it reads as a feed.

    Without a time, the version read as seconds after the epoch stands in,
    so the time is never NULL.
    """
    if change_type not in (INSERT, PREIMAGE, POSTIMAGE, "delete"):
        raise ValueError(f"unknown change type {change_type!r}")
    ts = timestamp if timestamp is not None else epoch_time(version)
    return df.withColumns(
        {
            CHANGE_TYPE: F.lit(change_type),
            COMMIT_VERSION: F.lit(int(version)).cast("bigint"),
            COMMIT_TIMESTAMP: F.lit(ts).cast(timestamp_type),
        }
    )


def snapshots_to_feed(
    old: DataFrame,
    new: DataFrame,
    old_version: int,
    new_version: int,
    old_timestamp: str | None = None,
    new_timestamp: str | None = None,
) -> DataFrame:
    """Two snapshots as one feed-shaped bag: old rows as preimages, new rows as postimages.

    The union is by column name; a column on one side only is NULL on the other.
    """
    return tag_snapshot(old, PREIMAGE, old_version, old_timestamp).unionByName(
        tag_snapshot(new, POSTIMAGE, new_version, new_timestamp), allowMissingColumns=True
    )


def extract(snapshots: DataFrame, version: int, version_column: str = "snapshot_version") -> DataFrame:
    """One extract out of a table that stores several full extracts, without the version column."""
    return snapshots.where(quoted(version_column) == F.lit(version)).drop(version_column)
