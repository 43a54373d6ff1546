"""Connected components of a graph whose edges are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import cut_lineage


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that its edges lead to, for every
    node of ``edges`` (``a``, ``b``: integers that are not null).

    Each round hangs every node's larger neighbours, then its smaller ones, on the
    smallest node among them, until each component is a star.  The number of rounds
    grows with the logarithm of the nodes, and no task gathers a component.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        edges = cut_lineage(edges, "component-edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        hung = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        edges = (hung.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(lowest.select("a", "low")).distinct())
