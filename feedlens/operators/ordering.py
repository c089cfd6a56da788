"""Presentation orders for feeds and long reports.

These are global sorts (a range-partitioned shuffle). The sort key always
goes past the key columns (version, time or column name), so the range
partitioner can cut inside one hot key and no task has to take a whole key.
Apply them last, only when a caller needs ordered output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.render import quoted
from feedlens.operators.images import COMMIT_TIMESTAMP, COMMIT_VERSION


def order_feed(feed: DataFrame, keys: Sequence[str], newest_first: bool = False) -> DataFrame:
    """Audit trail order: by key (NULL first), then by commit version ascending.

    With `newest_first`, by key and then by commit time descending.
    """
    by = [quoted(k).asc_nulls_first() for k in keys]
    then = F.col(COMMIT_TIMESTAMP).desc() if newest_first else F.col(COMMIT_VERSION).asc()
    return feed.orderBy(*by, then)


def order_report(long: DataFrame, keys: Sequence[str], variable: str = "variable", value: str = "value") -> DataFrame:
    """A long report by key, then by column name (not by position), then by the cell's text."""
    return long.orderBy(*[quoted(k).asc_nulls_first() for k in keys], quoted(variable).asc(), quoted(value).asc())
