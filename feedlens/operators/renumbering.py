"""Updates that changed a row's key, found by what the two images still have in common."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.render import quoted
from feedlens.operators.images import CHANGE_TYPE, COMMIT_VERSION, POSTIMAGE, PREIMAGE, drop_null_keys
from feedlens.sources.copies import stored


def key_changes(feed: DataFrame, within: Sequence[str], number: str, alike: str) -> DataFrame:
    """Pairs of an old and a new `number` that one update may have joined.

    The key is `within` (which an update never changes) and `number`. An
    update that renumbers a row leaves a preimage under the old key without a
    postimage there, and the reverse under the new key; both have the same
    `within` and the same `alike` (NULL matches nothing). Output:
    `commit_version`, `within`, `old`, `new` and `certain`, which is true
    where neither number has another pair in that commit.
    """
    group = [quoted(c) for c in within]
    updates = drop_null_keys(feed, [*within, number]).where(F.col(CHANGE_TYPE).isin(PREIMAGE, POSTIMAGE))
    keys = updates.groupBy(COMMIT_VERSION, *group, quoted(number).alias("_number")).agg(
        F.bool_and(F.col(CHANGE_TYPE) == PREIMAGE).alias("_is_old"), F.bool_and(F.col(CHANGE_TYPE) == POSTIMAGE).alias("_is_new"), F.collect_set(alike).alias("_alike")
    )
    lone = keys.where("_is_old or _is_new").withColumn("_alike", F.explode("_alike"))
    old, new = (lone.where(side).select(COMMIT_VERSION, *group, "_alike", F.col("_number").alias(name)) for side, name in (("_is_old", "old"), ("_is_new", "new")))
    pairs = old.join(new, [COMMIT_VERSION, *within, "_alike"]).drop("_alike").distinct()
    alone = [F.count("*").over(Window.partitionBy(COMMIT_VERSION, *group, side)) == 1 for side in ("old", "new")]
    return pairs.select(F.col(COMMIT_VERSION).alias("commit_version"), *group, "old", "new", (alone[0] & alone[1]).alias("certain"))


def latest_numbers(pairs: DataFrame, within: Sequence[str]) -> DataFrame:
    """`key_changes` with `latest`: for certain pairs, the number that later certain ones lead the new number to.

    From a number the way goes on to the earliest later commit that changed
    it. Each round doubles the steps that every row has taken, so long chains
    need few rounds.
    """
    pairs = stored(pairs, "key_changes")
    group = [quoted(c) for c in within]
    certain = pairs.where("certain").drop("certain")
    following = certain.select(*group, F.col("old").alias("new"), F.col("commit_version").alias("_later"))
    step = certain.join(following.where("_later is not null"), [*within, "new"], "left")
    step = step.groupBy("commit_version", *group, "old", "new").agg(F.min(F.when(F.col("_later") > F.col("commit_version"), F.col("_later"))).alias("_next"))
    # Each row knows the last number reached so far, and the commit that renumbers it next.
    ways = stored(step.withColumnRenamed("new", "latest"), "key_ways")
    while not ways.where("_next is not null").isEmpty():
        ahead = ways.select(*group, F.col("commit_version").alias("_next"), F.col("old").alias("latest"), F.col("latest").alias("_reached"), F.col("_next").alias("_after"))
        joined = ways.join(ahead, [*within, "_next", "latest"], "left")
        reached = F.when(F.col("_next").isNull(), F.col("latest")).otherwise(F.col("_reached"))
        ways = stored(joined.select("commit_version", *group, "old", reached.alias("latest"), F.col("_after").alias("_next")), "key_ways")
    return pairs.join(ways.drop("_next").withColumn("certain", F.lit(True)), ["commit_version", *within, "old", "certain"], "left").select(*pairs.columns, "latest")
