"""Connected components over DataFrames by alternating star steps.

Each blob shared by several repositories links every one of them to the least of them (a star, never
all pairs). A large-star step then links every neighbour above a node to the node's least neighbour, a
small-star step does the same for the neighbours below; long chains halve at every turn, so the number
of rounds grows with the logarithm of the largest component, not with its diameter.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakaudit.session import checkpointed


def star_edges(memberships: DataFrame, node: str, group: str) -> DataFrame:
    """Edges (src, dst) linking each member of a group to the group's least member."""
    least = memberships.groupBy(group).agg(F.min(node).alias("_hub"))
    return memberships.join(least, group).where(F.col(node) != F.col("_hub")).select(
        F.col(node).alias("src"), F.col("_hub").alias("dst")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("_low"))
    return both.where("dst > src").join(least, "src").select(
        F.col("dst").alias("src"), F.least("src", "_low").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("src").agg(F.min("dst").alias("_low"))
    moved = edges.join(least, "src").where("dst != _low").select(F.col("dst").alias("src"), F.col("_low").alias("dst"))
    return moved.unionByName(least.withColumnRenamed("_low", "dst")).distinct()


def component_stars(edges: DataFrame) -> DataFrame:
    """(src, dst): every node that has an edge, other than the least of its component, with that least node."""
    edges = edges.where("src != dst").select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    edges, seen, rounds = checkpointed(edges), None, 0
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            break
        seen, rounds = mark, rounds + 1
        edges = checkpointed(_small_star(_large_star(edges)))
    logging.getLogger(__name__).info("connected components converged after %d rounds", rounds)
    return edges


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) where component is the least node of each connected part."""
    stars = component_stars(edges).select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return nodes.select("node").distinct().join(stars, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
