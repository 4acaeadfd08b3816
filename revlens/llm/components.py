"""Connected components of links between very many nodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.work_tables import stored


def _drawn(node: str, turn: int) -> Column:
    """A node with its place in the order of a pass."""
    return F.struct(F.xxhash64(node, F.lit(turn)).alias("place"), F.col(node).alias("to"))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), where the component is its smallest node.

    In each pass every node joins its first neighbour, or stays, in an order that is drawn anew, and links between
    joined nodes vanish. That removes a constant share of the nodes whatever the shape, so chains end after few
    passes too. All steps are joins and sums over stored tables; nothing is brought together in one place."""
    left = stored(links.where("a <> b").select("a", "b"), "links")
    labels, turn = None, 0
    while not left.isEmpty():
        ends = left.select(F.col("a").alias("node"), F.col("b").alias("near")).union(left.select("b", "a"))
        first = ends.groupBy("node").agg(F.min(_drawn("near", turn)).alias("near"))
        joined = stored(first.select("node", F.least(_drawn("node", turn), F.col("near"))["to"].alias("to")), "joined")
        if labels is None:
            labels = joined.select("node", F.col("to").alias("label"))
        else:
            on = joined.select(F.col("node").alias("label"), "to")
            labels = stored(labels.join(on, "label", "left").select("node", F.coalesce("to", "label").alias("label")), "labels")
        for end in ("a", "b"):
            left = left.join(joined.withColumnRenamed("node", end), end, "left").drop(end).withColumnRenamed("to", end)
        left, turn = stored(left.where("a <> b").select("a", "b").distinct(), "links"), turn + 1
    if labels is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = stored(labels.groupBy("label").agg(F.min("node").alias("component")), "smallest")
    return labels.join(smallest, "label").select("node", "component")
