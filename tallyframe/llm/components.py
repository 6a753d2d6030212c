"""Connected components of an undirected graph by alternating large-star and small-star steps.

Each step replaces a node's links by links to its smallest neighbour, so every
component shrinks to a star around its smallest node. Only links move through
the shuffle, and each table of links is written and read back, so a lost
executor costs one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.session import cut_lineage


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of these."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node of each linked node's component, as (``node``, ``component``).

    ``links`` has two columns of node ids and may repeat links or hold both
    directions. A component's smallest node itself has no row.
    """
    first, second = links.columns
    links = cut_lineage(links.select(F.col(first).alias("a"), F.col(second).alias("b")).where("a != b").distinct())
    state = None
    while True:
        # Links are distinct, so their number and a sum of hashes tell whether a step changed anything.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        links = cut_lineage(_small_star(_large_star(links)))
