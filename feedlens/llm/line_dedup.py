"""Line deduplication: drop passages of three consecutive lines that appeared before.

Every run of three consecutive non-blank lines is hashed. A run found at
several places stays at the first (smallest document id, then position) and
its lines go everywhere else; overlapping runs merge, so a repeated passage
goes as a whole. Each line that goes has an equal line that stays. Built from
Spark's own functions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _line_runs(docs: DataFrame, width: int) -> DataFrame:
    """One row for each run of `width` non-blank lines: the text's key, the run's line numbers and two hashes."""
    lines = F.filter(F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("at"), F.trim(x).alias("line"))), lambda x: x["line"] != "")
    runs = F.transform(
        F.sequence(F.lit(0), F.size("lines") - width),
        lambda i: F.struct(
            F.transform(F.slice("lines", i + 1, width), lambda x: x["at"]).alias("at"),
            F.xxhash64(F.transform(F.slice("lines", i + 1, width), lambda x: x["line"])).alias("h1"),
            F.xxhash64(F.lit(1), F.transform(F.slice("lines", i + 1, width), lambda x: x["line"])).alias("h2"),
        ),
    )
    kept = docs.select("id", "key", lines.alias("lines")).where(F.size("lines") >= width)
    return kept.select("id", "key", F.inline(runs))


def drop_repeated_lines(docs: DataFrame, width: int = 3, id_column: str = "doc_id") -> DataFrame:
    """`docs` with the later copies of repeated passages cut out of `text`, and `n_lines` and `n_removed` added.

    Lines are compared without surrounding spaces; blank lines belong to no
    passage and stay. Texts with fewer than `width` non-blank lines, empty
    and null texts come back unchanged (a null text has no lines). A text may
    end up empty; its row stays. Rows that agree in id and text count as one
    document and are treated alike. Other columns, whatever their names, are
    carried along unread.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    keyed = docs.select(F.struct(*rest).alias("row"), F.col(id_column).alias("id"), F.xxhash64(id_column, "text").alias("key"), "text")
    runs = _line_runs(keyed, width)
    place = F.struct("id", "key", F.col("at")[0].alias("line"))
    first = runs.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    later = runs.join(first.select("h1", "h2", "first"), ["h1", "h2"]).where(place != F.col("first"))
    gone = later.groupBy("id", "key").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("at")))).alias("gone"))
    gone = gone.select(F.col("id").alias("gone_id"), F.col("key").alias("gone_key"), "gone")

    lines = F.split("text", "\n")
    # Line numbers that are cut, between two sentinels; the lines between neighbours stay.
    cuts = F.concat(F.array(F.lit(-1)), F.col("gone"), F.array(F.size("lines")))
    between = F.transform(
        F.sequence(F.lit(0), F.size("cuts") - 2),
        lambda i: F.slice("lines", F.get("cuts", i) + 2, F.get("cuts", i + 1) - F.get("cuts", i) - 1),
    )
    joined = keyed.join(gone.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("key") == F.col("gone_key")), "left")
    parts = joined.select("row", "text", "gone", lines.alias("lines"))
    parts = parts.select("row", "text", "gone", "lines", F.when(F.col("gone").isNotNull(), cuts).alias("cuts"))
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(between), "\n"))
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size("lines"))
    n_removed = F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone"))
    others = [F.col("row").getField(c).alias(c) if c != "text" else text.alias(c) for c in docs.columns if c not in ("n_lines", "n_removed")]
    return parts.select(*others, n_lines.cast("long").alias("n_lines"), n_removed.cast("long").alias("n_removed"))
