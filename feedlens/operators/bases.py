"""Base images: a table's state at one version, stored so that its earlier history need not be read again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.render import quoted
from feedlens.operators.images import CHANGE_TYPE, COMMIT_TIMESTAMP, COMMIT_VERSION, INSERT
from feedlens.operators.snapshot import snapshot
from feedlens.sources.copies import copy_folders, current_copy, publish_copy


def base_images(feed: DataFrame, keys: Sequence[str], version: int) -> DataFrame:
    """The table as of `version` in feed form: one insert per present key, at that version and the latest commit time up to it."""
    past = feed.where(F.col(COMMIT_VERSION) <= version)
    time = past.agg(F.max(COMMIT_TIMESTAMP).alias("_time"))  # one row
    rows = snapshot(past, keys).withColumns({CHANGE_TYPE: F.lit(INSERT), COMMIT_VERSION: F.lit(version).cast("bigint")})
    return rows.crossJoin(F.broadcast(time)).withColumnRenamed("_time", COMMIT_TIMESTAMP).select(*[quoted(c) for c in feed.columns])


def shorten_feed(feed: DataFrame, keys: Sequence[str], version: int) -> DataFrame:
    """The feed with its history up to `version` replaced by one base image per key; later rows stay as they are.

    Snapshots from that version on and reports on later versions come out as before.
    """
    return base_images(feed, keys, version).unionAll(feed.where(F.col(COMMIT_VERSION) > version))


def store_base(feed: DataFrame, keys: Sequence[str], version: int, bases: str) -> None:
    """Store the table as of `version` under the folder `bases`, built from the newest base before it if there is one.

    A base stored again takes the place of the earlier one, which stays for those who read it.
    """
    publish_copy(base_images(_since_base(feed, bases, version - 1, version), keys, version), bases, version)


def base_versions(spark: SparkSession, bases: str) -> list[int]:
    """The versions for which `bases` holds a base, in order; none if the folder is missing."""
    return list(copy_folders(spark, bases))


def snapshot_from_base(feed: DataFrame, keys: Sequence[str], bases: str, version: int) -> DataFrame:
    """The table as of `version`, from the newest stored base up to it and the commits since; equal to `snapshot`.

    Of a feed partitioned by version, only the partitions after the base are
    read. Commits that arrive late, below the base's version, are not seen
    until the base is stored again.
    """
    return snapshot(_since_base(feed, bases, version, version), keys, version)


def _since_base(feed: DataFrame, bases: str, newest: int, version: int) -> DataFrame:
    """The last base up to version `newest` and the feed's rows after it, up to `version`; without a base, the whole feed."""
    found = current_copy(feed.sparkSession, bases, before=newest + 1)
    if found is None:
        return feed
    base = feed.sparkSession.read.schema(feed.schema).parquet(found[1])
    return base.unionAll(feed.where(F.col(COMMIT_VERSION).between(found[0] + 1, version)))
