"""What a table held after each commit, key by key, and what follows from that history.

All functions here read the feed once. The rows that one commit wrote for a
key are first reduced to the key's state after it, so a key's window holds at
most one row per commit, however often rows are repeated. Of different images
tied as a key's last row in a commit, the greatest in column order counts, so
all results agree on it. Rows with a NULL key part are left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.render import packed, quoted, ref, render_value
from feedlens.operators.images import (
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    DELETE,
    INSERT,
    POSTIMAGE,
    PREIMAGE,
    drop_null_keys,
)
from feedlens.operators.snapshot import table_columns

STATE, BEFORE = "_state", "_before"


def commit_states(feed: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per key and commit that wrote it: `_state` after it (a struct of `columns`), NULL if the key is gone."""
    image = F.when(F.col(CHANGE_TYPE).isin(INSERT, POSTIMAGE), packed(columns))
    by = [quoted(k) for k in keys]
    states = drop_null_keys(feed, keys).groupBy(*by, COMMIT_VERSION).agg(F.max(image).alias(STATE), F.max(COMMIT_TIMESTAMP).alias(COMMIT_TIMESTAMP))
    return states.withColumn(BEFORE, F.lag(STATE).over(_history(keys)))


def _history(keys: Sequence[str]):
    return Window.partitionBy(*[quoted(k) for k in keys]).orderBy(COMMIT_VERSION)


def _same(a: Column, b: Column, column: str) -> Column:
    """Whether two states hold the same value: both exist, and the values are equal or both NULL."""
    return a.isNotNull() & b.isNotNull() & a[column].eqNullSafe(b[column])


def cell_origins(feed: DataFrame, keys: Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """For every cell of the current table, the commit from which on it has had its present value without a break.

    One row per key present after the last commit and tracked column: the
    keys, `variable`, `value` as text and `commit_version`. A key deleted and
    inserted again starts anew.
    """
    states = commit_states(feed, keys, tracked)
    state, before = F.col(STATE), F.col(BEFORE)
    starts = {f"_start{i}": F.when(state.isNotNull() & ~_same(state, before, c), F.col(COMMIT_VERSION)) for i, c in enumerate(tracked)}
    last = states.withColumns(starts).groupBy(*[quoted(k) for k in keys]).agg(
        F.max_by(STATE, COMMIT_VERSION).alias(STATE), *[F.max(s).alias(s) for s in starts]
    )
    cells = [
        F.struct(F.lit(c).alias("variable"), render_value(ref(STATE, c), feed.schema[c].dataType).alias("value"), F.col(s).alias("commit_version"))
        for c, s in zip(tracked, starts, strict=True)
    ]
    return last.where(F.col(STATE).isNotNull()).select(*[quoted(k) for k in keys], F.inline(F.array(*cells)))


def undone_changes(feed: DataFrame, keys: Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """Cells to which a commit gave back the value that the change before had replaced.

    One row per such commit: the keys, `variable`, `changed_version` (the
    change) and `undone_version` (its undoing). The key must exist all along.
    """
    state, before, earlier = F.col(STATE), F.col(BEFORE), _history(keys).rowsBetween(Window.unboundedPreceding, -1)
    states = commit_states(feed, keys, tracked)
    turns, once, twice = {}, {}, {}
    for i, c in enumerate(tracked):
        # Where a stretch of one value, or of absence, begins, and the two stretches before it.
        begins = ~_same(state, before, c) & (state.isNotNull() | before.isNotNull())
        turns[f"_turn{i}"] = F.when(begins, F.struct(F.col(COMMIT_VERSION).alias("at"), state.isNotNull().alias("there"), state[c].alias("value")))
        once[f"_once{i}"] = F.last(f"_turn{i}", ignorenulls=True).over(earlier)
        twice[f"_twice{i}"] = F.last(F.when(F.col(f"_turn{i}").isNotNull(), F.col(f"_once{i}")), ignorenulls=True).over(earlier)
    runs = states.withColumns(turns).withColumns(once).withColumns(twice)

    def cell(i: int, column: str) -> Column:
        now, one, two = (F.col(f"{name}{i}") for name in ("_turn", "_once", "_twice"))
        undone = now["there"] & one["there"] & two["there"] & now["value"].eqNullSafe(two["value"])
        return F.when(undone, F.struct(F.lit(column).alias("variable"), one["at"].alias("changed_version"), now["at"].alias("undone_version")))

    cells = F.array_compact(F.array(*[cell(i, c) for i, c in enumerate(tracked)]))
    return runs.select(*[quoted(k) for k in keys], F.inline(cells))


def running_totals(feed: DataFrame, keys: Sequence[str], by: str, amount: str) -> DataFrame:
    """How many keys each group `by` holds and what their `amount` adds up to, after each commit that changed either.

    Output: `by`, `commit_version`, `commit_timestamp`, `n` and `total`. NULL
    amounts count as 0; of images tied as a key's last one, the highest amount
    counts. Changes are summed by group and commit before they are added up, so
    a group's window holds one row per commit.
    """
    state, before = F.col(STATE), F.col(BEFORE)
    added = F.coalesce(state[amount], F.lit(0)) - F.coalesce(before[amount], F.lit(0))
    changes = commit_states(feed, keys, [amount]).groupBy(quoted(by), COMMIT_VERSION).agg(
        F.sum(state.isNotNull().cast("long") - before.isNotNull().cast("long")).alias("_n"),
        F.sum(added).alias("_amount"), F.max(COMMIT_TIMESTAMP).alias("commit_timestamp"),
    )
    so_far = Window.partitionBy(quoted(by)).orderBy(COMMIT_VERSION)
    totals = changes.withColumns({"n": F.sum("_n").over(so_far), "total": F.sum("_amount").over(so_far)})
    return totals.where("_n != 0 or _amount != 0").select(quoted(by), F.col(COMMIT_VERSION).alias("commit_version"), "commit_timestamp", "n", "total")


def as_changes(before: Column, after: Column) -> Column:
    """The images that lead from one state of a row to another: an array of (`type`, `row`), empty if it exists in neither."""

    def image(kind: str, row: Column) -> Column:
        return F.struct(F.lit(kind).alias("type"), row.alias("row"))

    return (
        F.when(before.isNull() & after.isNull(), F.slice(F.array(image(INSERT, after)), 1, 0))
        .when(before.isNull(), F.array(image(INSERT, after)))
        .when(after.isNull(), F.array(image(DELETE, before)))
        .otherwise(F.array(image(PREIMAGE, before), image(POSTIMAGE, after)))
    )


def repair_feed(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The feed without its faults: for each key and commit, the images that lead from the state before to the state after.

    Nothing is repeated, every image before a change is the state that the
    commit found, and rows with a NULL key part are gone. The table as of any
    version is the same, and repairing a repaired feed changes nothing.
    """
    columns = table_columns(feed)
    states = commit_states(feed, keys, columns)
    images = states.select(COMMIT_VERSION, COMMIT_TIMESTAMP, F.inline(as_changes(F.col(BEFORE), F.col(STATE))))
    return images.select(*[F.col("row").getField(c).alias(c) for c in columns], F.col("type").alias(CHANGE_TYPE), COMMIT_VERSION, COMMIT_TIMESTAMP)
