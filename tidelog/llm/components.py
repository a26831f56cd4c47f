"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.shared import written


def components(edges: DataFrame) -> DataFrame:
    """Give every node of `edges` (a, b) the smallest node it is connected to: (node, root).

    In each step every node links its neighbours to the smallest of them, until
    each component is a star around its smallest node.  Edges are only ever
    aggregated and joined, never gathered by component.
    """
    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = written(edges.where("a != b").select("a", "b").distinct(), "edges")
    before, now = None, state(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = written(both.groupBy("a").agg(F.min("b").alias("low"))
                         .select("a", F.least("a", "low").alias("low")), "lowest-neighbours")
        linked = both.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select("a", F.col("low").alias("b")))
        edges = written(linked.where("a != b").distinct(), "edges")
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
