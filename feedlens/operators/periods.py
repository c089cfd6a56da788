"""A table's past as periods: each stretch of versions over which a key's tracked values held."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.render import quoted
from feedlens.operators.images import CHANGE_TYPE, COMMIT_TIMESTAMP, COMMIT_VERSION, INSERT, POSTIMAGE, drop_null_keys


def validity_periods(feed: DataFrame, keys: Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """One row per key and unbroken run of versions with the same tracked values (NULL equals NULL).

    Output: keys, tracked columns, ``from_version``, ``to_version`` (the first
    version after the run, NULL if it lasts), and the commit times of both as
    ``valid_from`` and ``valid_to``. The rows with ``from_version <= v`` and
    ``to_version`` NULL or above v are the table as of version v. Rows with a
    NULL key part are left out. Each commit is first reduced to one state per
    key, so a key's window holds at most one row per version.
    """
    present = F.col(CHANGE_TYPE).isin(INSERT, POSTIMAGE)
    values = F.when(present, F.struct(*[quoted(c) for c in tracked]))
    by = [quoted(k) for k in keys]
    states = drop_null_keys(feed, keys).groupBy(*by, COMMIT_VERSION).agg(
        F.max_by(values, present).alias("_state"), F.max(COMMIT_TIMESTAMP).alias("_at")
    )
    history = Window.partitionBy(*by).orderBy(COMMIT_VERSION)
    turns = states.withColumn("_same", F.lag("_state").over(history).eqNullSafe(F.col("_state"))).where("not _same")
    ended = turns.withColumns({"to_version": F.lead(COMMIT_VERSION).over(history), "valid_to": F.lead("_at").over(history)})
    return ended.where(F.col("_state").isNotNull()).select(
        *by, "_state.*", F.col(COMMIT_VERSION).alias("from_version"), "to_version", F.col("_at").alias("valid_from"), "valid_to"
    )
