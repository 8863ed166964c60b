"""Connected components of a large graph, by joins and minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspace.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node it can reach: node, component.

    ``links`` has columns a and b, two integers each; nulls link nothing.  Each round first hangs every
    node's larger neighbours, then its smaller ones, under the smallest neighbour, until each
    component is a star around its smallest node.  Every round is stored, so that neither plans nor
    recomputation grow, and a node with very many neighbours only costs sums and joins that Spark can split.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = materialize(links.where("a != b").select(larger, smaller).distinct(), "component-links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        # larger neighbours move to the smallest neighbour (or the node itself)
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # smaller neighbours and the node itself move to the smallest of them
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
        links = materialize(moved.union(least.select("a", "least")).distinct(), "component-links")
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )
