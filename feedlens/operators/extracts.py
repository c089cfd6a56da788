"""A change feed for a table without change capture, derived from its successive full extracts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.render import quoted
from feedlens.operators.images import CHANGE_TYPE, COMMIT_TIMESTAMP, COMMIT_VERSION, DELETE, INSERT, POSTIMAGE, PREIMAGE


def feed_from_extracts(extracts: DataFrame, keys: Sequence[str], columns: Sequence[str], version_column: str = "snapshot_version") -> DataFrame:
    """The changes from each extract to the next, the first being compared with an empty table.

    Rows equal in all `columns` (keys included; NULL equals NULL) cancel copy
    for copy. If one old and one new row of a key without NULLs remain, they
    are an update's pre- and postimage; other old rows are deletes, other new
    rows inserts. The version is the newer extract's, its commit time that
    number of seconds after 1970. Each extract counts its rows once, plus for
    itself and minus for the next, so one aggregate compares them all.
    """
    row = [quoted(c) for c in columns]
    version = quoted(version_column)
    # One row per extract.
    following = extracts.select(version.alias("_extract")).distinct().withColumn("_next", F.lead("_extract").over(Window.orderBy("_extract")))
    counted = extracts.groupBy(*row, version.alias("_extract")).agg(F.count("*").alias("_n")).join(F.broadcast(following), "_extract")
    signed = F.array(
        F.struct(F.col("_extract").cast("long").alias(COMMIT_VERSION), F.col("_n").alias("_copies")),
        F.struct(F.col("_next").cast("long").alias(COMMIT_VERSION), (-F.col("_n")).alias("_copies")),
    )
    changes = counted.select(*row, F.inline(signed)).where(F.col(COMMIT_VERSION).isNotNull())
    left = changes.groupBy(*row, COMMIT_VERSION).agg(F.sum("_copies").alias("_copies")).where("_copies != 0")

    # Rows with a NULL key part are never updates; a group for each whole row keeps them from meeting in one window.
    whole = reduce(lambda a, b: a & b, [quoted(k).isNotNull() for k in keys])
    key = Window.partitionBy(*[quoted(k) for k in keys], COMMIT_VERSION, F.when(~whole, F.xxhash64(*row)))
    is_old = F.col("_copies") < 0
    one_each = (F.sum(F.when(is_old, -F.col("_copies"))).over(key) == 1) & (F.sum(F.when(~is_old, F.col("_copies"))).over(key) == 1)
    update = F.coalesce(one_each, F.lit(False)) & whole
    kind = F.when(is_old, F.when(update, PREIMAGE).otherwise(DELETE)).otherwise(F.when(update, POSTIMAGE).otherwise(INSERT))
    time = F.expr(f"TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, {COMMIT_VERSION})")
    typed = left.withColumn(CHANGE_TYPE, kind).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.abs("_copies"))))
    return typed.select(*row, CHANGE_TYPE, COMMIT_VERSION, time.alias(COMMIT_TIMESTAMP))
