"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyco.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): each node with the smallest node it can reach.

    ``edges`` holds pairs (a, b) of longs, in either direction. Every round
    links each node's larger neighbours to its smallest one, then its smaller
    neighbours likewise; the table shrinks to stars in a number of rounds that
    grows with the logarithm of the longest chain. Each round is a grouped
    minimum and an equi-join, written to the shared work folder, so neither a
    large component nor the graph ever meets in one task, and a lost executor
    costs one round at most. Nodes without an edge are absent.
    """
    spark = edges.sparkSession
    edges = materialize(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), spark, "edges")
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")) \
            .select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        kept = smallest.where("a <> m").select("a", F.col("m").alias("b"))
        large = materialize(larger.union(kept).distinct(), spark, "edges")

        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = materialize(moved.union(lowest.select("a", F.col("m").alias("b"))).distinct(), spark, "edges")

        # A forest of stars: nobody has two parents, and no parent has one.
        parents = small.select(F.col("b").alias("a")).distinct()
        chained = small.join(parents, "a", "left_semi").limit(1).count()
        if not chained and small.count() == small.select("a").distinct().count():
            roots = small.select(F.col("b").alias("node")).distinct()
            return small.select(F.col("a").alias("node"), F.col("b").alias("component")) \
                .union(roots.select("node", F.col("node").alias("component")))
        edges = small
