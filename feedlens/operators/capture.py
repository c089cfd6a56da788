"""Change capture: apply a write to a table's state and emit the feed rows it produces.

Each function returns ``(new_state, changes)``. Both are lazy and are
evaluated separately, so the caller supplies the commit version and time and
every expression must be deterministic. To make a commit durable, write the
changes with `feedlens.sources.feed.write_feed` and persist or checkpoint the
new state before building the next commit on it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.render import quoted
from feedlens.operators.images import INSERT, POSTIMAGE, PREIMAGE
from feedlens.operators.snapshot import tag_snapshot


def capture_insert(state: DataFrame, rows: DataFrame, version: int, timestamp: str) -> tuple[DataFrame, DataFrame]:
    """Append `rows` to `state` as one commit; emit one insert image per added row, copies included."""
    added = rows.select(*[quoted(c) for c in state.columns])
    new_state = state.unionByName(added)
    return new_state, tag_snapshot(added, INSERT, version, timestamp)


def capture_update(
    state: DataFrame,
    condition: Column,
    assignments: Mapping[str, Column],
    version: int,
    timestamp: str,
) -> tuple[DataFrame, DataFrame]:
    """Apply ``UPDATE state SET assignments WHERE condition`` as one commit.

    Every assignment reads the row as it was before the update, and each
    result is cast back to its column's type. A NULL condition does not
    match. The changes hold an update_preimage (old values) and an
    update_postimage (new values) for every matched row, even when the
    assignments change nothing.
    """
    types = {f.name: f.dataType for f in state.schema.fields}
    unknown = [c for c in assignments if c not in types]
    if unknown:
        raise ValueError(f"cannot assign unknown columns {unknown}")
    hit = F.coalesce(condition, F.lit(False))
    updated = {c: F.when(hit, expr.cast(types[c])).otherwise(quoted(c)) for c, expr in assignments.items()}
    new_state = state.withColumns(updated)

    matched = state.where(hit)
    pre = F.struct(*[quoted(c).alias(c) for c in state.columns], F.lit(PREIMAGE).alias("_change_type"))
    post = F.struct(
        *[(assignments[c].cast(types[c]) if c in assignments else quoted(c)).alias(c) for c in state.columns],
        F.lit(POSTIMAGE).alias("_change_type"),
    )
    images = matched.select(F.inline(F.array(pre, post)))
    changes = images.withColumns(
        {
            "_commit_version": F.lit(int(version)).cast("bigint"),
            "_commit_timestamp": F.lit(timestamp).cast("timestamp_ntz"),
        }
    )
    return new_state, changes
