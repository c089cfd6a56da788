"""Net reports over any range of versions from stored summaries of blocks of versions.

A summary holds, per key, the end images of one block of versions: all that a
net report needs of it. A report merges the summaries of the blocks inside its
range with the end images of what is left at both sides, so it reads at most
two partial blocks of the feed, however long the range is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.collapse import endpoint_images, image_pairs, merge_endpoints
from feedlens.operators.images import CHANGE_TYPE, COMMIT_VERSION, NEW, OLD, changed, project, wide_columns
from feedlens.plans.spec import TableSpec

BLOCK = "version_block"


def summarize(feed: DataFrame, spec: TableSpec, path: str, block_versions: int) -> None:
    """Add the feed's end images to the summaries at `path`, in blocks of `block_versions` versions.

    Call it again with later rows, or late ones, to add them; a block may have
    several parts.
    """
    spec = spec.bind(feed.schema)
    blocks = project(feed, spec).withColumn(BLOCK, F.floor(F.col(COMMIT_VERSION) / block_versions))
    ends = endpoint_images(blocks, [*spec.keys, BLOCK], columns=[*spec.tracked, CHANGE_TYPE])
    ends.hint("rebalance", F.col(BLOCK)).write.mode("append").partitionBy(BLOCK).parquet(path)


def net_changes_from_summaries(feed: DataFrame, spec: TableSpec, path: str, block_versions: int, start_version: int, end_version: int) -> DataFrame:
    """The wide net report of the versions from `start_version` to `end_version`, equal to `net_changes` over them, without the run time."""
    spec = spec.bind(feed.schema)
    first, last = -(-start_version // block_versions), (end_version + 1) // block_versions - 1
    version = F.col(COMMIT_VERSION)
    rest = feed.where(version.between(start_version, end_version))
    if first <= last:
        rest = rest.where((version < first * block_versions) | (version >= (last + 1) * block_versions))
    parts = endpoint_images(project(rest, spec), spec.keys, columns=[*spec.tracked, CHANGE_TYPE])
    if first <= last:
        parts = parts.unionByName(feed.sparkSession.read.parquet(path).where(F.col(BLOCK).between(first, last)).drop(BLOCK))
    pairs = image_pairs(merge_endpoints(parts, spec.keys), spec.keys, OLD, NEW)
    return changed(pairs, spec).select(*wide_columns(pairs, spec))
