"""Reduce each key's history to its oldest and newest images.

Per key, the collapse keeps the rows at the key's earliest commit that are an
insert or preimage, and the rows at its latest commit that are an insert or
postimage. Earliest and latest are taken over every change type. It is one
filter, not a union: a lone insert meets both conditions and appears once.
Rows tied on the ordering column all stay, and repeated rows stay repeated.

Plan shape: a two-level aggregate over one scan of the feed. First the rows
are grouped by key and commit (time or version), so each group holds the
images one commit wrote for one key and a key with a long history spreads
over many groups. Then, per key, ``min_by`` and ``max_by`` over the commit
pick the groups at the two ends; these are partially aggregated before the
shuffle, so only a couple of small arrays per key and task cross it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.render import packed, quoted
from feedlens.operators.images import (
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    INSERT,
    POSTIMAGE,
    drop_null_keys,
    is_old_side,
)

ORDER_COLUMNS = (COMMIT_TIMESTAMP, COMMIT_VERSION)
FIRST, LAST, OLDS, NEWS = "_first", "_last", "_olds", "_news"


def commit_bounds(
    feed: DataFrame,
    keys: Sequence[str],
    order_by: str = COMMIT_TIMESTAMP,
    first: str = "first_commit_timestamp",
    last: str = "last_commit_timestamp",
) -> DataFrame:
    """Smallest and largest `order_by` value per non-NULL key, over all change types."""
    return (
        drop_null_keys(feed, keys)
        .groupBy(*[quoted(k) for k in keys])
        .agg(F.min(quoted(order_by)).alias(first), F.max(quoted(order_by)).alias(last))
    )


def _check_order(order_by: str) -> None:
    if order_by not in ORDER_COLUMNS:
        raise ValueError(f"order_by must be one of {ORDER_COLUMNS}, not {order_by!r}")


def endpoint_images(
    feed: DataFrame,
    keys: Sequence[str],
    order_by: str = COMMIT_TIMESTAMP,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Per non-NULL key, its oldest old-side images and its newest insert/postimage images.

    Output: the keys, `_first` and `_last` (the key's earliest and latest
    `order_by` value over all its rows), `_olds` (structs of `columns` and
    the change type, for the insert and preimage rows at `_first`) and
    `_news` (the insert and postimage rows at `_last`). Either array may be
    empty, for instance when a key's last event is a delete.
    """
    _check_order(order_by)
    cols = list(columns) if columns is not None else [c for c in feed.columns if c not in keys]
    fed = drop_null_keys(feed, keys)
    image = packed([*[c for c in cols if c != CHANGE_TYPE], CHANGE_TYPE])
    per_commit = fed.groupBy(*[quoted(k) for k in keys], quoted(order_by).alias("_at")).agg(
        F.collect_list(F.when(is_old_side(), image)).alias(OLDS),
        F.collect_list(F.when(F.col(CHANGE_TYPE).isin(INSERT, POSTIMAGE), image)).alias(NEWS),
    )
    return _ends(per_commit, keys)


def _ends(per_commit: DataFrame, keys: Sequence[str]) -> DataFrame:
    return per_commit.groupBy(*[quoted(k) for k in keys]).agg(
        F.min("_at").alias(FIRST),
        F.max("_at").alias(LAST),
        F.min_by(OLDS, "_at").alias(OLDS),
        F.max_by(NEWS, "_at").alias(NEWS),
    )


def endpoint_images_by_range(
    feed: DataFrame, keys: Sequence[str], columns: Sequence[str], ranges: Sequence[tuple[int, int]], order_by: str = COMMIT_TIMESTAMP
) -> DataFrame:
    """`endpoint_images` of several version ranges (both ends inclusive) at once, each taken by itself.

    Output: `start_version` and `end_version`, then as `endpoint_images`. The
    images one commit wrote for one key are grouped once for all ranges, and a
    key's ends in all ranges are found together, so a row is not copied to
    every range that holds it.
    """
    _check_order(order_by)
    version = F.col(COMMIT_VERSION)
    fed = drop_null_keys(feed, keys)
    image = F.struct(version.alias("_version"), packed([*[c for c in columns if c != CHANGE_TYPE], CHANGE_TYPE]).alias("_image"))
    per_commit = fed.groupBy(*[quoted(k) for k in keys], quoted(order_by).alias("_at")).agg(
        F.collect_set(version).alias("_versions"),
        F.collect_list(F.when(is_old_side(), image)).alias(OLDS),
        F.collect_list(F.when(F.col(CHANGE_TYPE).isin(INSERT, POSTIMAGE), image)).alias(NEWS),
    )
    ends = []
    for i, (start, end) in enumerate(ranges):
        at = F.when(F.exists("_versions", lambda v: v.between(start, end)), F.col("_at"))
        olds, news = (F.transform(F.filter(side, lambda r: r["_version"].between(start, end)), lambda r: r["_image"]) for side in (OLDS, NEWS))
        ends += [F.min(at).alias(f"{FIRST}{i}"), F.max(at).alias(f"{LAST}{i}"), F.min_by(olds, at).alias(f"{OLDS}{i}"), F.max_by(news, at).alias(f"{NEWS}{i}")]
    by_range = [
        F.struct(F.lit(start).cast("bigint").alias("start_version"), F.lit(end).cast("bigint").alias("end_version"), *[F.col(f"{c}{i}").alias(c) for c in (FIRST, LAST, OLDS, NEWS)])
        for i, (start, end) in enumerate(ranges)
    ]
    per_key = per_commit.groupBy(*[quoted(k) for k in keys]).agg(*ends)
    found = per_key.select(*[quoted(k) for k in keys], F.inline(F.array(*by_range))).where(F.col(FIRST).isNotNull())
    return found.select("start_version", "end_version", *[quoted(k) for k in keys], FIRST, LAST, OLDS, NEWS)


def merge_endpoints(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """`endpoint_images` of a whole feed from the stacked results of its parts, however its rows were split."""
    none = F.lit(0)
    first = F.struct(F.col(FIRST).alias("_at"), F.col(OLDS), F.slice(NEWS, 1, none).alias(NEWS))
    last = F.struct(F.col(LAST).alias("_at"), F.slice(OLDS, 1, none).alias(OLDS), F.col(NEWS))
    ends = parts.select(*[quoted(k) for k in keys], F.inline(F.array(first, last)))
    per_commit = ends.groupBy(*[quoted(k) for k in keys], "_at").agg(
        F.flatten(F.collect_list(OLDS)).alias(OLDS), F.flatten(F.collect_list(NEWS)).alias(NEWS)
    )
    return _ends(per_commit, keys)


def _images(arr: Column, keep) -> Column:
    return F.filter(arr, keep)


def collapse(feed: DataFrame, keys: Sequence[str], order_by: str = COMMIT_TIMESTAMP) -> DataFrame:
    """The feed reduced to each key's oldest old-side and newest new-side rows, still in feed form.

    `order_by` is ``_commit_timestamp`` by default; ``_commit_version`` tells
    apart commits that share a timestamp. Rows with a NULL key part are
    dropped. The output has the input's columns in the input's order.
    """
    ends = endpoint_images(feed, keys, order_by)
    # When a key's history is one commit, an insert there is in both arrays; it is kept once.
    single = F.col(FIRST) == F.col(LAST)
    news = F.when(single, _images(F.col(NEWS), lambda r: r.getField(CHANGE_TYPE) == F.lit(POSTIMAGE))).otherwise(
        F.col(NEWS)
    )
    rows = ends.select(*[quoted(k) for k in keys], F.explode(F.concat(F.col(OLDS), news)).alias("_row"))
    return rows.select(*[quoted(k) if k in keys else F.col("_row").getField(k).alias(k) for k in feed.columns])


def endpoint_pairs(
    feed: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order_by: str = COMMIT_TIMESTAMP,
    old: str = "_old",
    new: str = "_new",
) -> DataFrame:
    """Every kept old-side image of a key with every kept postimage, as structs `old` and `new`.

    Equal to pairing the old-side and postimage rows of `collapse` on the
    key (an insert kept at the latest commit is old side there too), without
    a second pass over the feed: the pairs are generated from the two arrays of
    `endpoint_images`, which hold only a key's end images.
    """
    return image_pairs(endpoint_images(feed, keys, order_by, [*columns, CHANGE_TYPE]), keys, old, new)


def image_pairs(ends: DataFrame, keys: Sequence[str], old: str = "_old", new: str = "_new") -> DataFrame:
    """The pairs of `endpoint_pairs`, from a result of `endpoint_images` or `merge_endpoints`."""
    posts = _images(F.col(NEWS), lambda r: r.getField(CHANGE_TYPE) == F.lit(POSTIMAGE))
    # An insert kept at the latest commit is an old-side row of the collapsed
    # feed too; when the history is one commit it is already among `_olds`.
    late_inserts = _images(F.col(NEWS), lambda r: r.getField(CHANGE_TYPE) == F.lit(INSERT))
    old_side = F.when(F.col(FIRST) == F.col(LAST), F.col(OLDS)).otherwise(F.concat(F.col(OLDS), late_inserts))
    olds = ends.select(*[quoted(k) for k in keys], F.explode(old_side).alias(old), posts.alias("_posts"))
    return olds.select(*[quoted(k) for k in keys], F.col(old), F.explode("_posts").alias(new))
