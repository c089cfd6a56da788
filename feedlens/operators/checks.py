"""Check a change feed against its own history and the commit log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.render import packed, quoted
from feedlens.operators.images import CHANGE_TYPE, COMMIT_TIMESTAMP, COMMIT_VERSION, DELETE, INSERT, POSTIMAGE, PREIMAGE, drop_null_keys
from feedlens.operators.snapshot import table_columns

NULL_KEY, NOT_LOGGED, REPEATED = "null key", "not logged", "repeated row"
UNPAIRED, OVER_EXISTING, WRONG_BEFORE = "unpaired update", "insert over existing", "wrong before image"
COPIES, PROBLEMS = "_copies", "_problems"
# Images of a row before and after a commit.
BEFORE, AFTER = (PREIMAGE, DELETE), (INSERT, POSTIMAGE)
VERSION_FACTS = ("_pre", "_post", "_last", "_existed", "_unmatched")


def _doubtful_versions(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The versions of each key that may hold a faulty row or the images to judge one by; all others are in order.

    Output: the keys, the version, `_last`, the key's version before, and what
    `faulty_rows` asks of a version. Only a digest of each image is sent
    between tasks. A version whose one before image has the digest of the one
    image that the version before left is in order: two different images have
    the same digest once in 2^64 times.
    """
    columns, by, kind = table_columns(feed), [quoted(k) for k in keys], F.col(CHANGE_TYPE)
    # The JSON text tells in which fields the NULLs are, which the hash of the columns leaves out.
    digest = F.xxhash64(F.to_json(packed(columns), {"ignoreNullFields": "false"}), *[quoted(c) for c in columns])
    images = drop_null_keys(feed, keys).select(*by, COMMIT_VERSION, CHANGE_TYPE, digest.alias("_digest"))

    def only(kinds: Sequence[str]) -> Column:
        """The digest that all images of these kinds share, else NULL."""
        found = F.when(kind.isin(*kinds), F.col("_digest"))
        return F.when(F.min(found) == F.max(found), F.min(found))

    n_kinds = sum(F.max((kind == k).cast("int")) for k in (INSERT, PREIMAGE, POSTIMAGE, DELETE))
    versions = images.groupBy(*by, COMMIT_VERSION).agg(
        F.bool_or(kind == PREIMAGE).alias("_pre"), F.bool_or(kind == POSTIMAGE).alias("_post"), F.bool_or(kind == INSERT).alias("_inserted"),
        F.bool_or(kind.isin(*BEFORE)).alias("_replaced"), F.bool_or(kind.isin(*AFTER)).alias("_there"),
        only(BEFORE).alias("_before"), only(AFTER).alias("_after"), (F.count("*") > n_kinds).alias("_several"),
    )
    history = Window.partitionBy(*by).orderBy(COMMIT_VERSION)
    matches = F.coalesce(F.col("_before") == F.lag("_after").over(history), F.lit(False))
    versions = versions.withColumns({
        "_last": F.lag(COMMIT_VERSION).over(history), "_existed": F.coalesce(F.lag("_there").over(history), F.lit(False)), "_unmatched": F.col("_replaced") & ~matches,
    }).withColumn("_needed", F.coalesce(F.lead("_unmatched").over(history), F.lit(False)))
    doubtful = versions.where("_several or _unmatched or _needed or _pre != _post or _inserted and _existed")
    return doubtful.select(*by, COMMIT_VERSION, *VERSION_FACTS)


def faulty_rows(feed: DataFrame, keys: Sequence[str], commits: DataFrame) -> DataFrame:
    """The feed's faulty rows, each once, with `_copies`, how often it is stored, and `_problems`, a list of names.

    `commits` holds the logged (commit_version, commit_timestamp). Problems: a
    NULL key part; a version and time that are not logged; a row stored more
    than once; and, for rows with a key, an update with only one of its
    images, an insert of a key that existed, and a preimage or delete that
    equals none of the key's images of the version before. Whole rows are sent
    between tasks once, to find those of doubtful versions; only these are then
    compared with each other, by all their values. A key's rows never meet in
    one place.
    """
    by, kind = [quoted(k) for k in keys], F.col(CHANGE_TYPE)
    logged = commits.select(F.col("commit_version").alias("_v"), F.col("commit_timestamp").alias("_t"), F.lit(True).alias("_logged")).distinct()
    rows = feed.join(logged, (F.col(COMMIT_VERSION) == F.col("_v")) & (F.col(COMMIT_TIMESTAMP) == F.col("_t")), "left").drop("_v", "_t")
    has_null = F.greatest(*[quoted(k).isNull() for k in keys], F.lit(False))
    rows = rows.withColumn("_null_key", has_null).join(_doubtful_versions(feed, keys).withColumn("_doubtful", F.lit(True)), [*keys, COMMIT_VERSION], "left")
    rows = rows.where("_doubtful or _null_key or _logged is null")
    rows = rows.groupBy(*[quoted(c) for c in feed.columns], "_null_key", "_logged", *VERSION_FACTS).agg(F.count("*").alias(COPIES))

    # Images that a version left meet the before images of the key's next version.
    rows = rows.withColumns({"_image": packed(table_columns(feed)), "_state": F.when(kind.isin(*AFTER), F.col(COMMIT_VERSION)).otherwise(F.col("_last"))})
    found_before = F.bool_or(kind.isin(*AFTER)).over(Window.partitionBy(*by, "_state", "_image"))
    rows = rows.withColumn("_found", found_before)

    found = {
        NULL_KEY: F.col("_null_key"),
        NOT_LOGGED: F.col("_logged").isNull(),
        REPEATED: F.col(COPIES) > 1,
        UNPAIRED: (kind == PREIMAGE) & ~F.col("_post") | (kind == POSTIMAGE) & ~F.col("_pre"),
        OVER_EXISTING: (kind == INSERT) & F.col("_existed"),
        WRONG_BEFORE: kind.isin(*BEFORE) & F.col("_unmatched") & ~F.col("_found"),
    }
    problems = F.array_compact(F.array(*[F.when(test, name) for name, test in found.items()]))
    return rows.select(*[quoted(c) for c in feed.columns], COPIES, problems.alias(PROBLEMS)).where(F.size(PROBLEMS) > 0)


def count_problems(faulty: DataFrame) -> DataFrame:
    """How many stored rows have each problem, per version. Of a repeated row, the copies beyond the first count as such."""
    each = faulty.select(COMMIT_VERSION, COPIES, F.explode(PROBLEMS).alias("problem"))
    n = F.when(F.col("problem") == REPEATED, F.col(COPIES) - 1).otherwise(F.col(COPIES))
    return each.groupBy(COMMIT_VERSION, "problem").agg(F.sum(n).alias("affected_rows"))
