"""Stored tables that are replaced as a whole while others read them.

Each version of the data lies in a folder of its own. A pointer, a tiny table
beside them, gets one row when a copy is complete, and readers take the
newest: they see the old copy or the new one, never a part of either. A
failed write leaves no pointer row. Old copies stay, for readers that have
started on them and for whoever looks after the storage to remove.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from feedlens.sources.feed import scratch_path

POINTER = "number BIGINT, folder STRING"
# The column that tells rows of several copies apart; their folders are named as its partitions.
COPY = "_copy"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written to the session's shared folder and read back, for results that several later steps use."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_copy(df: DataFrame, path: str, number: int, partition_by: str | None = None) -> None:
    """Store `df` as copy `number` of the table at `path` and switch readers to it.

    The copy with the highest number counts, and of several with the same
    number the last one written: a write repeated after a failure replaces
    what it did before, and nothing is deleted.
    """
    root, folder = path.rstrip("/"), f"{COPY}={number}-{time.time_ns():020d}-{uuid.uuid4().hex}"
    writer = df.write if partition_by is None else df.write.partitionBy(partition_by)
    writer.parquet(f"{root}/{folder}")
    df.sparkSession.range(1).select(F.lit(number).cast("bigint").alias("number"), F.lit(folder).alias("folder")).coalesce(1).write.mode("append").parquet(f"{root}/pointer")


def copy_folders(spark: SparkSession, path: str, after: int = -1, before: int | None = None) -> dict[int, str]:
    """The folder of every complete copy of the table at `path` with a number above `after` and below `before`, in order."""
    root = path.rstrip("/")
    try:
        copies = spark.read.schema(POINTER).parquet(f"{root}/pointer").where(F.col("number") > after)
    except AnalysisException:
        return {}
    copies = copies if before is None else copies.where(F.col("number") < before)
    return {n: f"{root}/{folder}" for n, folder in sorted(copies.groupBy("number").agg(F.max("folder")).collect())}


def current_copy(spark: SparkSession, path: str, before: int | None = None) -> tuple[int, str] | None:
    """The number and the folder of the newest complete copy of the table at `path`, or of those numbered below `before`; None if there is none."""
    root = path.rstrip("/")
    try:
        copies = spark.read.schema(POINTER).parquet(f"{root}/pointer")
    except AnalysisException:
        return None
    copies = copies if before is None else copies.where(F.col("number") < before)
    newest = copies.agg(F.max(F.struct("number", "folder")).alias("newest")).first().newest
    return None if newest is None else (newest.number, f"{root}/{newest.folder}")


def read_copies(spark: SparkSession, path: str, after: int = -1, before: int | None = None) -> DataFrame | None:
    """The rows of all those copies together, for tables whose copies add up, with `_copy`, the number of each; None if there are none."""
    folders = copy_folders(spark, path, after, before)
    if not folders:
        return None
    rows = spark.read.option("basePath", path.rstrip("/")).parquet(*folders.values())
    return rows.withColumn(COPY, F.substring_index(COPY, "-", 1).cast("bigint"))


def read_copy(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete copy of the table at `path`."""
    copy = current_copy(spark, path)
    if copy is None:
        raise FileNotFoundError(f"no complete copy at {path}")
    return spark.read.parquet(copy[1])
