"""Connected components by alternating large-star and small-star.

Both operations replace the links of a node by links to the smallest node
around it, so a component of any shape turns into a star around its smallest
node within a few rounds. Only minima per node are aggregated (combined before
the shuffle); a node with very many links is a large key of a join, which
adaptive execution splits. No round holds more links than the one before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.scratch import Scratch


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(smallest, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(smallest.select("a", F.col("low").alias("b"))).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for every node in ``links`` (columns a, b).

    The component is the smallest node that a chain of links reaches. Links in
    either direction, repeated links, and links of a node to itself are
    accepted; rows with a null end are ignored. Without links the result is empty.
    """
    ordered = scratch.save(links.filter("a IS NOT NULL AND b IS NOT NULL AND a <> b")
                           .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _state(ordered)
    while before[0]:
        ordered = scratch.save(_small_star(_large_star(ordered)))
        now = _state(ordered)
        if now == before:
            break
        before = now
    leaves = ordered.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = ordered.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return leaves.union(centres)
