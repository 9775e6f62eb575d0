"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehour.sources.workspace import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b); the smallest node names it.

    Each round first links every node's larger neighbours to its smallest neighbour, then its
    smaller neighbours, until nothing changes; the number of rounds grows with the logarithm of
    the graph's size. A round is a grouped minimum and a join, so a node with very many
    neighbours is pre-aggregated and its join partition can be split. Every round is
    checkpointed, so a lost executor repeats one round at most.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = links.checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(smallest, "a").select(F.col("m").alias("a"), "b")
        large = large.where("a != b").distinct()
        smallest = large.groupBy("b").agg(F.min("a").alias("m"))
        small = large.join(smallest, "b").select(F.explode(F.array("a", "b")).alias("b"), "m")
        links = small.where("b != m").select(F.col("m").alias("a"), "b").distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    members = links.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return members.union(links.select("a", "a").distinct())
