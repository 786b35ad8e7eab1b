"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import written


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    """Per node of symmetric ``edges``, the smallest of its neighbours and itself."""
    return edges.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node with an edge down (from ``a`` to ``b``) has no other edge."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("down")).union(edges.select("b", F.lit(0)))
    return ends.groupBy("node").agg(F.count("*").alias("edges"), F.max("down").alias("down")).where("down = 1 and edges > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns ``a``, ``b``) with the smallest node it reaches.

    Alternates two star contractions until only stars are left: every node first
    hands its larger neighbours, then its smaller ones, to the smallest of them.
    Each round works on edges only, with minima combined before the shuffle, so
    a node with very many neighbours is no burden to one task.

    Returns ``node``, ``component``.  Nodes without a link do not occur; an empty
    table gives an empty result.
    """
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    while not _only_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_lowest_neighbour(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # Now every edge leads down; the smaller neighbours of a node, and itself, go to the smallest.
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = written(small.unionByName(low.withColumnRenamed("low", "b")).distinct(), "stars")
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
