"""Connected components of a graph whose edges do not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.store import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node that has an edge: columns ``node`` and ``component``.

    ``edges`` has two columns of whole numbers. Nodes are linked to their smallest neighbour, first
    among larger and then among smaller ones, until every component is a star around its smallest
    node; that takes a number of rounds near the logarithm of the longest path. Each round is made
    of joins and minima, so a node with very many edges is shared among tasks.
    """
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low")
    pairs, before = saved(pairs.distinct(), "edges"), None
    while True:
        mark = pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20, 0)"))).first()
        if mark == before or not mark[0]:
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                pairs.select("low", "low").distinct()
            )
        before = mark
        pairs = saved(_linked(_linked(pairs, larger=True), larger=False), "edges")


def _linked(pairs: DataFrame, larger: bool) -> DataFrame:
    """Give each node's larger (or its smaller) neighbours, and the node, the smallest of them as neighbour."""
    if larger:
        sides = pairs.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            pairs.select("low", "high")
        )
        lowest = sides.groupBy("node").agg(F.least("node", F.min("other")).alias("lowest"))
        moved = sides.where("other > node").join(lowest, "node").select(F.col("other").alias("high"), "lowest")
    else:
        lowest = pairs.groupBy("high").agg(F.min("low").alias("lowest"))
        moved = pairs.join(lowest, "high").select(F.col("low").alias("high"), "lowest").union(lowest)
    return moved.toDF("high", "low").where("high > low").distinct()
