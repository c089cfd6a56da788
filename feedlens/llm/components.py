"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (id, component) for every node of `edges` (columns a, b), the component named by its smallest node.

    Each round every node takes the smallest name among its own, its
    neighbours' and those nodes' names in turn, so long chains close in a
    number of rounds that grows with the logarithm of their length. Labels
    stay in tables; only the count of changed labels comes to the driver.
    """
    both = stored(edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "graph_edges")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("component")), "graph_labels")
    while True:
        near = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("near"))
        joined = labels.join(near, labels["id"] == near["a"]).select("id", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        names = labels.select(F.col("id").alias("component"), F.col("component").alias("further"))
        labels = stored(joined.join(names, "component").select("id", "old", F.least("component", "further").alias("component")), "graph_labels")
        if labels.where("component != old").isEmpty():
            return labels.select("id", "component")
