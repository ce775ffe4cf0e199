"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import write_table


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is named by its smallest node.

    Alternates linking each node's larger and smaller neighbours to its smallest one until nothing changes, which takes
    a number of rounds in the order of the logarithm of the graph's diameter. Each round is written to the shared
    state folder, so lost executors cost no more than one round.
    """
    def finished(table: DataFrame) -> bool:
        """Whether every node points to one other at most, and those point nowhere."""
        ends = table.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("out")),
                                              F.struct(F.col("b").alias("node"), F.lit(0).alias("out")))).alias("end"))
        nodes = ends.groupBy("end.node").agg(F.sum("end.out").alias("out"), F.min("end.out").alias("least"))
        return not nodes.where("out > 1 or (out = 1 and least = 0)").head(1)

    def star(table: DataFrame, large: bool) -> DataFrame:
        around = table.unionByName(table.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = around.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        links = around.join(lowest, "a").where(F.col("b") > F.col("a") if large else F.col("b") < F.col("a"))
        links = links.select(F.col("b").alias("a"), F.col("low").alias("b"))
        if not large:
            links = links.unionByName(lowest.select("a", F.col("low").alias("b")))
        return links.where("a != b").distinct()

    turned = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    table = write_table(turned.where("a != b").distinct(), "component_edges")
    while not finished(table):
        table = write_table(star(star(table, large=True), large=False), "component_edges")
    return table.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        table.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
