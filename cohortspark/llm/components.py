"""Connected components of a graph given as links, by rounds of joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id: columns node and component, from links (a, b).

    Alternates two steps that point every node at smaller neighbours until the graph is a set of
    stars. The number of rounds grows with the logarithm of the longest path, and a node with very
    many neighbours is only ever one side of a join.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "components")
    while True:
        # Every larger neighbour of a node moves to the node's smallest neighbour.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        # Then every smaller neighbour does, and the node itself.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct())
        after = stored(small, "components")
        # A set of stars: no node has two centres, and no centre is attached to another.
        ends = after.select("a", F.lit(2).alias("n")).unionByName(
            after.select(F.col("b").alias("a"), F.lit(3).alias("n")).distinct())
        if ends.groupBy("a").agg(F.sum("n").alias("n")).where("n > 3").isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                after.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        edges = after
