"""Undo one commit of a table while later changes stay."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.render import packed, quoted
from feedlens.operators.images import CHANGE_TYPE, COMMIT_TIMESTAMP, COMMIT_VERSION, INSERT, POSTIMAGE, drop_null_keys
from feedlens.operators.snapshot import table_columns
from feedlens.operators.states import as_changes


class Revert(NamedTuple):
    """The undoing commit's feed rows, the table after it, and the keys it left alone because they changed again."""

    changes: DataFrame
    state: DataFrame
    conflicts: DataFrame


def three_states(feed: DataFrame, keys: Sequence[str], version: int) -> DataFrame:
    """Per key its row before and after a commit and now, as structs `before`, `after` and `now`, NULL where it does not exist.

    One grouped aggregate over the feed. Of images tied as the last one, the
    greatest counts, in all three states.
    """
    present = F.col(CHANGE_TYPE).isin(INSERT, POSTIMAGE)
    place = F.struct(F.col(COMMIT_VERSION).alias("version"), present.alias("present"), packed(table_columns(feed)).alias("row"))
    cuts = {"before": F.col(COMMIT_VERSION) < version, "after": F.col(COMMIT_VERSION) <= version, "now": F.lit(True)}
    last = drop_null_keys(feed, keys).groupBy(*[quoted(k) for k in keys]).agg(*[F.max(F.when(cut, place)).alias(name) for name, cut in cuts.items()])
    return last.select(*[quoted(k) for k in keys], *[F.when(F.col(name)["present"], F.col(name)["row"]).alias(name) for name in cuts])


def revert_commit(states: DataFrame, keys: Sequence[str], new_version: int, timestamp: str) -> Revert:
    """Undo the commit between `before` and `after` of `three_states` as commit `new_version`.

    A row goes back to what it was if the commit changed it and nothing has
    since; if something has, its key is a conflict and the row stays as it is.
    """
    before, after, now = (F.col(c) for c in ("before", "after", "now"))
    hit, untouched = ~before.eqNullSafe(after), now.eqNullSafe(after)
    columns = states.schema["now"].dataType.names
    images = states.where(hit & untouched).select(F.inline(as_changes(now, before)))
    changes = images.select(
        *[F.col("row").getField(c).alias(c) for c in columns], F.col("type").alias(CHANGE_TYPE),
        F.lit(new_version).cast("bigint").alias(COMMIT_VERSION), F.lit(timestamp).cast("timestamp_ntz").alias(COMMIT_TIMESTAMP),
    )
    row = states.select(F.when(hit & untouched, before).otherwise(now).alias("row")).where("row is not null")
    return Revert(changes, row.select("row.*"), states.where(hit & ~untouched).select(*[quoted(k) for k in keys]))
