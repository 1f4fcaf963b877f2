"""Connected components of a graph of links, by alternating star contractions.

Each round first points a node's larger neighbours, then its smaller ones, at the
smallest node it knows.  The links become stars in a number of rounds that grows
with the logarithm of the graph's size, and no step gathers a node's neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.stages import staged


def _contract(edges: DataFrame, larger: bool) -> DataFrame:
    """Point each node's larger (or smaller) neighbours at its smallest neighbour or itself."""
    reverse = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = edges.unionByName(reverse) if larger else edges.where("a > b").unionByName(reverse.where("a > b"))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = around.join(least, "a")
    pairs = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        pairs = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return pairs.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of links ``a``-``b``; the root is the smallest node."""
    current, before = staged(edges.select("a", "b").where("a != b").distinct(), "links"), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        current = staged(_contract(_contract(current, larger=True), larger=False), "links")
    stars = current.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())
