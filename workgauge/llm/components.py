"""Connected components of a graph held in a table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workgauge.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``; the component is one of its nodes.

    Every round joins each node to its smallest neighbour and keeps the edges
    between what is left.  With ids in random order (hashes) a constant share
    of the nodes goes each round.  No neighbour list is ever gathered, so a node
    may have any number of edges.
    """
    edges = materialize(edges.filter("a <> b").distinct())
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    labels = nodes.select("node", F.col("node").alias("component"))
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        lower = materialize(both.groupBy("a").agg(F.min("b").alias("low"))
                            .select(F.col("a").alias("old"), F.least("a", "low").alias("new")))
        labels = materialize(labels.join(lower, F.col("component") == F.col("old"), "left")
                             .select("node", F.coalesce("new", "component").alias("component")))
        edges = materialize(edges.join(lower, F.col("a") == F.col("old")).select(F.col("new").alias("a"), "b")
                            .join(lower, F.col("b") == F.col("old")).select("a", F.col("new").alias("b"))
                            .filter("a <> b").distinct())
    return labels
