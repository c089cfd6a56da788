"""Which columns identify a row within one extract of a table and from one extract to the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.render import quoted

# A value in more than this share of the rows is common: its rows don't meet in one task.
COMMON_SHARE = 0.001


def _common_values(rows: DataFrame, places: Sequence[Column], most: float) -> list[int]:
    """The places of the values that more than `most` rows have."""
    counts = rows.select(F.explode(F.array(*places)).alias("_place")).groupBy("_place").count()
    return [r["_place"] for r in counts.where(F.col("count") > most).collect()]


def key_candidates(
    extracts: DataFrame, columns: Sequence[str], version_column: str = "snapshot_version", common_share: float = COMMON_SHARE
) -> DataFrame:
    """For every set of `columns`, how far its values fail to identify rows.

    `column_names` lists the set; `ambiguous_rows` share their values with
    another row of the same extract, `unmatched_rows` find no row with their
    values in the next extract, `null_rows` have a NULL in the set. Rows equal
    in all columns count once; NULL equals NULL.

    Rows that are equal in a set have the same value in its first column with
    an uncommon one. So a row is sent once for each of its uncommon values, not
    for each set, and meets there all rows that it has to be compared with.
    Sets in which a row has common values only are counted before the shuffle;
    they have few different values. At most 1 / `common_share` values of a
    column are common.
    """
    names = sorted(columns)
    # A set of columns is a number with one bit for each.
    bits = {c: 1 << i for i, c in enumerate(names)}
    sets = range(1, 1 << len(names))
    rows = extracts.select(quoted(version_column).alias("_extract"), *map(quoted, names)).distinct()
    # One row per extract.
    following = rows.select("_extract").distinct().withColumn("_next", F.lead("_extract").over(Window.orderBy("_extract")))

    places = {c: F.xxhash64(F.lit(bits[c]), quoted(c)) for c in names}
    common = _common_values(rows, list(places.values()), extracts.count() * common_share)
    uncommon = {c: ~places[c].isin(common) for c in names}
    rows = rows.join(F.broadcast(following), "_extract").withColumn("_uncommon", sum(F.when(uncommon[c], bits[c]).otherwise(0) for c in names))

    meetings = F.array_compact(F.array(*[F.when(uncommon[c], F.struct(F.lit(bits[c]).alias("_bit"), places[c].alias("_place"))) for c in names]))
    # Tasks are counted out because a row has few bytes but many sets, and small partitions would be put together again.
    tasks = int(extracts.sparkSession.conf.get("spark.sql.shuffle.partitions")) * len(names)
    met = rows.select("*", F.inline(meetings)).repartition(tasks, "_place")

    def first_uncommon(s: Column) -> Column:
        both = s.bitwiseAND(F.col("_uncommon"))
        return both.bitwiseAND(-both)

    def counted(rows: DataFrame, at: Sequence[str], chosen: Column) -> DataFrame:
        """Per set, the sums over its values; `chosen` are the sets that a row counts for."""
        each = rows.withColumn("_set", F.explode(chosen))
        inside = [F.when(F.col("_set").bitwiseAND(bits[c]) > 0, quoted(c)).alias(c) for c in names]
        n_null = sum(((F.col("_set").bitwiseAND(bits[c]) > 0) & quoted(c).isNull()).cast("int") for c in names)
        # A row is there in its own extract and looked for in the next.
        looks = F.expr("inline(array(named_struct('_in', _extract, '_there', 1, '_sought', 0), named_struct('_in', _next, '_there', 0, '_sought', 1)))")
        values = each.select(*at, "_set", *inside, (n_null > 0).alias("_has_null"), looks).where("_in is not null")
        values = values.groupBy(*at, "_set", *map(quoted, names), "_has_null", "_in").agg(F.sum("_there").alias("_there"), F.sum("_sought").alias("_sought"))
        return values.groupBy("_set").agg(
            F.sum(F.expr("if(_there > 1, _there, 0)")).alias("ambiguous_rows"), F.sum(F.expr("if(_there = 0, _sought, 0)")).alias("unmatched_rows"),
            F.sum(F.expr("if(_has_null, _there, 0)")).alias("null_rows"),
        )

    every = F.array(*map(F.lit, sets))
    apart = counted(met, ["_place"], F.filter(every, lambda s: first_uncommon(s) == F.col("_bit")))
    together = counted(rows, [], F.filter(every, lambda s: first_uncommon(s) == 0))
    column_names = F.concat_ws(", ", *[F.when(F.col("_set").bitwiseAND(bits[c]) > 0, F.lit(c)) for c in names])
    sums = [F.sum(n).alias(n) for n in ("ambiguous_rows", "unmatched_rows", "null_rows")]
    return apart.unionByName(together).groupBy(column_names.alias("column_names")).agg(*sums)
