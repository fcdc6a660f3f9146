"""Connected components of links by alternating large-star and small-star steps.

Every step is a join with a minimum per node, so a node with very many links is
never gathered in one task, and each round's links are stored in the shared
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botrecon.llm.storage import stored


def connected(links: DataFrame, name: str = "links") -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of links ``a``-``b``; smallest nodes map to themselves."""
    edges = stored(links.select("a", "b").where("a != b"), name)
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        small = edges.join(least, "a")
        edges = stored(small.select("a", F.col("m").alias("b")).union(small.where("b != m").select("b", "m")).distinct(), name)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", F.col("node")))
