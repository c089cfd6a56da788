"""Image sides, projection, pairing and rendering of change-feed rows.

A change feed has the table's columns followed by ``_change_type``,
``_commit_version`` and ``_commit_timestamp``. The *old side* of a change is
an ``insert`` or ``update_preimage`` row, the *new side* an
``update_postimage`` row; ``delete`` rows belong to neither.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.render import any_differs, packed, quoted, ref, render_change
from feedlens.plans.spec import TableSpec

CHANGE_TYPE = "_change_type"
COMMIT_VERSION = "_commit_version"
COMMIT_TIMESTAMP = "_commit_timestamp"
METADATA = (CHANGE_TYPE, COMMIT_VERSION, COMMIT_TIMESTAMP)

INSERT, PREIMAGE, POSTIMAGE, DELETE = "insert", "update_preimage", "update_postimage", "delete"
OLD_TYPES = (INSERT, PREIMAGE)
NEW_TYPES = (POSTIMAGE,)

OLD, NEW = "_old", "_new"
BLOCK, BLOCKS = "_block", "_blocks"
# How many image pairs of one key are made in one place.
PAIRS_PER_BLOCK = 1_000_000
# Up to this many keys with more pairs are sent to all tasks; beyond it they are joined like any table.
MOST_LISTED = 100_000


def is_old_side(change_type: Column | None = None) -> Column:
    return (change_type if change_type is not None else F.col(CHANGE_TYPE)).isin(*OLD_TYPES)


def is_new_side(change_type: Column | None = None) -> Column:
    return (change_type if change_type is not None else F.col(CHANGE_TYPE)) == F.lit(POSTIMAGE)


def old_images(feed: DataFrame) -> DataFrame:
    """Inserts and preimages."""
    return feed.where(is_old_side())


def new_images(feed: DataFrame) -> DataFrame:
    """Postimages."""
    return feed.where(is_new_side())


def image_sides(feed: DataFrame, side: str = "side") -> DataFrame:
    """Every old-side row tagged 'old' and every postimage tagged 'new'; deletes are dropped."""
    return feed.where(is_old_side() | is_new_side()).withColumn(
        side, F.when(is_new_side(), F.lit("new")).otherwise(F.lit("old"))
    )


def project(feed: DataFrame, spec: TableSpec, metadata: Sequence[str] = METADATA) -> DataFrame:
    """Keys and tracked columns in position order, then the metadata columns present.

    Ignored and unlisted columns are dropped here, before any shuffle, so they
    are neither read from storage nor compared.
    """
    meta = [m for m in metadata if m in feed.columns]
    return feed.select(*[quoted(c) for c in spec.columns], *[quoted(m) for m in meta])


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key columns are all non-NULL. NULL keys never pair or group."""
    cond = None
    for k in keys:
        term = quoted(k).isNotNull()
        cond = term if cond is None else cond & term
    return df if cond is None else df.where(cond)


def _side(feed: DataFrame, spec: TableSpec, cond: Column, name: str, carry: Sequence[str]) -> DataFrame:
    return feed.where(cond).select(*[quoted(k) for k in spec.keys], packed([*spec.tracked, *carry]).alias(name))


def busy_keys(feed: DataFrame, keys: Sequence[str], pairs_per_block: int = PAIRS_PER_BLOCK) -> DataFrame:
    """Keys whose old-side rows and postimages make more than `pairs_per_block` pairs, with `_blocks`, the parts to cut them in."""
    pairs = F.count_if(is_old_side()) * F.count_if(is_new_side())
    counted = drop_null_keys(feed, keys).groupBy(*map(quoted, keys)).agg(F.ceil(pairs / pairs_per_block).alias(BLOCKS))
    return counted.where(F.col(BLOCKS) > 1)


def _in_blocks(old: DataFrame, new: DataFrame, on: list[str], busy: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides with a block number: each postimage of a busy key is in one block, its old-side rows are in all of them."""
    blocks = F.coalesce(F.col(BLOCKS), F.lit(1))
    old = old.join(busy, on, "left").withColumn(BLOCK, F.explode(F.sequence(F.lit(0), blocks.cast("int") - 1)))
    new = new.join(busy, on, "left").withColumn(BLOCK, F.pmod(F.xxhash64(NEW), blocks).cast("int"))
    # Tasks are counted out here because blocks have few bytes but many pairs, and small partitions would be put together again.
    tasks = int(old.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tuple(side.drop(BLOCKS).repartition(tasks, *map(quoted, on), F.col(BLOCK)) for side in (old, new))


def pair_images(
    feed: DataFrame,
    spec: TableSpec,
    carry: Sequence[str] = METADATA,
    same: Sequence[str] = (),
    pairs_per_block: int = PAIRS_PER_BLOCK,
) -> DataFrame:
    """Every old-side row with every postimage of the same non-NULL key, whatever their versions.

    Output: the keys, then struct ``_old`` and struct ``_new`` holding the
    tracked columns and the `carry` metadata of each side. A key with i
    inserts and u updates gives (i+u) x u pairs, backward pairs included;
    repeated feed rows repeat pairs. Columns in `same` (such as the commit
    version) are added to the join condition.

    The pairs of a key with a long history grow with its square, so keys with
    more than `pairs_per_block` of them are found first, in a pass that reads
    keys and change types only, and each is joined in several blocks.
    """
    carry = [c for c in carry if c in feed.columns]
    fed = drop_null_keys(feed, spec.keys)
    on = list(spec.keys) + list(same)
    old = _side(fed, spec, is_old_side(), OLD, carry)
    new = _side(fed, spec, is_new_side(), NEW, carry)
    if same:
        old = old.withColumns({c: cell(OLD, c) for c in same})
        new = new.withColumns({c: cell(NEW, c) for c in same})
    busy = busy_keys(fed, on, pairs_per_block)
    listed = busy.limit(MOST_LISTED + 1).collect()
    if not listed:
        return old.join(new, on=on, how="inner")
    if len(listed) <= MOST_LISTED:
        busy = F.broadcast(feed.sparkSession.createDataFrame(listed, busy.schema))
    old, new = _in_blocks(old, new, on, busy)
    return old.join(new, on=[*on, BLOCK], how="inner").drop(BLOCK)


def cell(side: str, column: str) -> Column:
    return F.col(side).getField(column)


def changed(pairs: DataFrame, spec: TableSpec) -> DataFrame:
    """Pairs in which some tracked column is non-NULL on both sides and differs."""
    types = {f.name: f.dataType for f in pairs.schema[OLD].dataType.fields}
    return pairs.where(any_differs([(ref(OLD, c), ref(NEW, c), types[c]) for c in spec.tracked]))


def rendered_cells(pairs: DataFrame, spec: TableSpec) -> dict[str, Column]:
    """Per tracked column, 'old -> new' when it changed, else ''."""
    types = {f.name: f.dataType for f in pairs.schema[OLD].dataType.fields}
    return {c: render_change(ref(OLD, c), ref(NEW, c), types[c]).alias(c) for c in spec.tracked}


def wide_columns(pairs: DataFrame, spec: TableSpec) -> list[Column]:
    """Keys and rendered tracked columns in position order."""
    cells = rendered_cells(pairs, spec)
    return [cells[c] if c in cells else quoted(c) for c in spec.columns]
