"""Mixing sources to target weights: random order within a source, cut at the exact budget, epochs repeated as needed.

A document's random key is a hash of its id. Each source is split into ranges
of keys, the ranges' sizes are summed and prefix-summed, and within a range
documents are ordered by key, so that every document knows how many words
stand before it in its source without any task holding a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.common import stored

# About how many documents share one key range.
RANGE_ROWS = 20_000


def source_targets(sizes: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, epochs: float = 2.0) -> DataFrame:
    """(source, source_size, target) for each source of `sizes` (columns source, size).

    Sources in code point order, null last, take the weights in turn and share
    `share` times all sizes by weight. No target exceeds `epochs` times its
    source's size; what that leaves over is shared again by weight among the
    others. With level L, a target is min(limit, weight * L): sources reach
    their limits in order of limit / weight, so L follows from prefix sums.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source"))) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(number, F.lit(len(weights))))
    limit = F.col("source_size") * float(epochs)
    weighted = totals.withColumn("weight", weight).withColumn("limit", limit).withColumn("reach", F.col("limit") / F.col("weight"))
    ordered = Window.orderBy("reach", F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    left = F.greatest(F.sum("source_size").over(every) * share - F.coalesce(F.sum("limit").over(ordered), F.lit(0.0)), F.lit(0.0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(ordered), F.lit(0.0))
    # The level if this source and all that follow stay below their limits; the first source to do so sets it.
    levels = weighted.withColumn("level", left / open_weight)
    level = F.coalesce(F.min(F.when(F.col("level") <= F.col("reach"), F.struct("reach", "level"))).over(every)["level"], F.lit(float("inf")))
    return levels.withColumn("level", level).select("source", "source_size", F.least(F.col("limit"), F.col("weight") * F.col("level")).alias("target"))


def _sized(docs: DataFrame, seed: int, id_column: str) -> DataFrame:
    """Each document's id, source, size and random key; without an id its text gives the key."""
    size = F.when(F.col("text").isNull(), 0).otherwise(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))).cast("long")
    key = F.when(F.col(id_column).isNull(), F.xxhash64(F.lit(seed), "text")).otherwise(F.xxhash64(F.lit(seed), F.col(id_column)))
    return docs.select(F.col(id_column).alias("id"), "source", size.alias("size"), key.alias("key"), F.struct("*").alias("row"))


def _planned(sized: DataFrame, weights: Sequence[int], share: float, epochs: float) -> DataFrame:
    """`sized` with `source_size`, `target` and `taken`."""
    ranges = max(1, sized.count() // RANGE_ROWS)
    placed = sized.withColumn("range", F.floor((F.col("key") / float(1 << 63) + 1) / 2 * ranges))
    by_range = stored(placed.groupBy("source", "range").agg(F.sum("size").alias("size")), "range_sizes")
    targets = stored(source_targets(by_range, weights, share, epochs), "source_targets")
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_range.select(F.col("source").alias("s"), F.col("range").alias("r"), F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    starts = stored(starts.join(targets.withColumnRenamed("source", "t"), F.col("s").eqNullSafe(F.col("t"))).drop("t"), "range_starts")
    within = Window.partitionBy("source", "range").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    ordered = placed.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
    ordered = ordered.join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))

    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    rest = budget - whole * F.col("source_size") - F.col("start") - F.col("inside")
    taken = whole * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    return ordered.select(*sized.columns, "source_size", "target", taken.cast("long").alias("taken"))


def mix_sources(
    docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, epochs: float = 2.0, seed: int = 0, id_column: str = "doc_id",
) -> DataFrame:
    """Each document's id with `size` (its words), `source_size`, `target` and `taken`, the words the mix takes from it.

    A source's documents are taken whole in random order, again from the start
    when they run out, and the last one only as far as the budget goes, so
    `taken` adds up to the target rounded to a whole word. Words are parted by
    ASCII white space; null and empty texts have none and are taken zero
    times. A null source is a source. Repeated rows and rows without an id
    count each by itself. Reruns give the same mix.
    """
    sized = stored(_sized(docs, seed, id_column).drop("row"), "document_sizes")
    return _planned(sized, weights, share, epochs).select(F.col("id").alias(id_column), "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, epochs: float = 2.0, seed: int = 0, id_column: str = "doc_id") -> DataFrame:
    """The mix itself: one row for each time a document is taken, with all its columns, `epoch` from 1 and `taken`.

    `taken` is the number of words of that row; where a source's budget ends
    within a document, its last row's text ends after that many words. The
    rows are those of `mix_sources`, repeated ones and those without an id
    included. Columns of `docs` that are called `epoch` or `taken` give way.
    """
    planned = _planned(_sized(docs, seed, id_column), weights, share, epochs).where("taken > 0").withColumnRenamed("taken", "total")
    copies = planned.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.ceil(F.col("total") / F.col("size")).cast("int"))))
    copies = copies.withColumn("taken", F.least(F.col("size"), F.col("total") - (F.col("epoch") - 1) * F.col("size")))
    words = F.regexp_extract_all(F.col("row.text"), F.lit(r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)"), F.lit(1))
    cut = F.array_join(F.slice(words, F.lit(1), F.col("taken").cast("int")), "")
    text = F.when(F.col("taken") == F.col("size"), F.col("row.text")).otherwise(cut)
    columns = [text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("epoch", "taken")]
    return copies.select(*columns, "epoch", "taken")
