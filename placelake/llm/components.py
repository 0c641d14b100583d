"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelake.operators.relational import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the ``a, b`` links.

    The component is its smallest node. Each step ties a node's larger
    neighbours, then its smaller ones, to the smallest of them, until every
    component is a star around its smallest node. Links are only joined and
    aggregated, so a node with very many links needs no task of its own.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a > b").distinct())
    seen = None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(smallest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = materialize(smaller.union(smallest.select("a", F.col("m").alias("b"))).distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
