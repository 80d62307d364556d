"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlab.session import write_scratch


def connected(edges: DataFrame) -> DataFrame:
    """Component of every node in ``a, b`` edges, as ``node, root``.

    In each round every node joins the neighbour (or itself) that comes first
    in an order drawn anew for the round, and the edges shrink to those
    between joined nodes. A constant share of the nodes goes in each round,
    however long the chains are. A node with many edges is first reduced
    within each partition, so it does not gather its edges in one task.
    """
    edges = write_scratch(edges.where("a <> b"), "edges")
    joined = None
    turn = 0
    while not edges.isEmpty():
        order = F.struct(F.xxhash64("to", F.lit(turn)).alias("draw"), "to")
        ends = F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("to")),
                                 F.struct(F.col("b").alias("node"), F.col("a").alias("to")),
                                 F.struct(F.col("a").alias("node"), F.col("a").alias("to")),
                                 F.struct(F.col("b").alias("node"), F.col("b").alias("to"))))
        chosen = write_scratch(edges.select(ends.alias("e")).select("e.*").groupBy("node").agg(
            F.min(order).getField("to").alias("root")), "chosen")
        if joined is None:
            joined = chosen
        else:
            later = chosen.select(F.col("node").alias("root"), F.col("root").alias("next"))
            joined = write_scratch(joined.join(later, "root", "left").select(
                "node", F.coalesce("next", "root").alias("root")), "components")
        left = chosen.select(F.col("node").alias("a"), F.col("root").alias("x"))
        right = chosen.select(F.col("node").alias("b"), F.col("root").alias("y"))
        edges = write_scratch(edges.join(left, "a").join(right, "b").where("x <> y").select(
            F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "edges")
        turn += 1
    if joined is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return joined
