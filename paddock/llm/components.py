"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.common import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b) but the
    smallest of each component, whose number the others carry.

    Each round hooks a node's larger neighbours to its smallest neighbour, then
    its smaller ones (the alternating star contraction), which halves paths, so
    long chains end after a few rounds.  Only minima are gathered per node, so a
    node with very many neighbours is no burden.  Rounds are written to the
    shared folder.
    """
    edges = staged(edges.where("a <> b").select("a", "b").distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        # Every edge now points from a larger node to a smaller one.
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        hooked = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        edges = staged(hooked.union(least.select("a", "m")).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
