"""Connected components of an undirected graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links reach from it.

    ``links`` has columns ``a`` and ``b``; links of a node with itself count
    for nothing.  The smallest node of a component has no row.  In each round every node hands the
    smallest node it knows of to its larger neighbours, then to its smaller
    ones, until all links point at the smallest node of their component.  The
    rounds grow with the logarithm of the longest path.
    """
    def pointed(edges: DataFrame) -> DataFrame:
        return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    edges, before = stored(pointed(links), "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = pointed(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        edges = stored(pointed(smaller.select("b", F.col("least").alias("a")).unionByName(
            least.select(F.col("a").alias("b"), F.col("least").alias("a")))), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
