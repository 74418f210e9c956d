"""Connected components of a graph of any size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """`node` and `component`, the smallest node that can be reached, for every node with a link.

    `links` has two columns of comparable ids, in any order and direction. Rounds of two steps
    turn every component into a star around its smallest node: first each node's larger
    neighbours move to its smallest neighbour, then its smaller ones do. The number of rounds
    grows with the logarithm of the longest path, not with its length. `store(df, name)` keeps
    each round's links in shared storage; steps are joins on a node, which adaptive execution
    splits where one node has very many links.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = store(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct(), "links")

    def measure(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    before, now = None, measure(edges)
    while now[0] and now != before:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        # Larger neighbours of u go to its smallest neighbour (or itself).
        edges = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Every edge now points from a larger to a smaller node.
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        joined = edges.join(least, "u")
        moved = joined.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = store(moved.union(least.select("u", F.col("m").alias("v"))).distinct(), "links")
        before, now = now, measure(edges)
    roots = edges.select("v").distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots.select("v", "v"))
