"""Connected components of a graph given as links, in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.storage import written


def components(links: DataFrame) -> DataFrame:
    """The smallest node each node can reach, from links (a, b) between different nodes.

    Returns (node, component) for all linked nodes that aren't the smallest of their component.
    Each round hangs the larger neighbours of every node, and then the node itself, on its
    smallest neighbour, until nothing moves. Rows of a node with many links never meet in one task:
    only minima are grouped.
    """
    edges, before = written(_pairs(links), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy(F.col("a").alias("of")).agg(F.least(F.min("b"), F.min("a")).alias("low"))
        larger = both.join(lowest, F.col("a") == F.col("of")).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = larger.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, F.col("a") == F.col("of")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = written(_pairs(smaller.unionByName(lowest.select(F.col("of").alias("a"), F.col("low").alias("b")))), "links")


def _pairs(links: DataFrame) -> DataFrame:
    """Distinct links with the larger node first."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
