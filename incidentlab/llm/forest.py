"""Totals over everything below a node, in forests of any shape and depth.

Adding values up level by level takes as many steps as the deepest branch, and
sending every node to all nodes above it takes quadratic work on a long chain.
A centroid, the node whose removal leaves no part heavier than half, avoids
both. Its component total goes to the nodes on the way from it to the top of
its component; then the parts around it are treated alike. The number of
rounds grows with the logarithm of the heaviest component.

Spark splits all heavy components at once, a round at a time. A component that
fits a task goes through the same steps there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlab.llm.rows import map_stream
from incidentlab.session import write_scratch

#: Heaviest component that one task takes whole.
WITHIN_TASK = 50_000


def component_totals(parents: list[int], values: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Subtree totals of one tree; a parent stands before its children, the top has parent -1."""
    totals = [(0,) * len(values[0])] * len(values)
    parts = [range(len(values))]
    while parts:
        part = parts.pop()
        sizes = dict.fromkeys(part, 1)
        for node in reversed(part):
            if parents[node] in sizes:
                sizes[parents[node]] += sizes[node]
        centre = min((node for node in part if 2 * sizes[node] >= len(part)), key=sizes.get)
        below: dict[int, list[int]] = {centre: []}
        rest, total = [], values[centre]
        for node in part:
            if parents[node] in below:
                # A child of the centroid starts a part; deeper nodes join their parent's.
                below[node] = [] if parents[node] == centre else below[parents[node]]
                below[node].append(node)
                total = tuple(map(int.__add__, total, values[node]))
                if parents[node] == centre:
                    parts.append(below[node])
            elif node != centre:
                rest.append(node)
        if rest:
            parts.append(rest)
        while centre in sizes:
            totals[centre] = tuple(map(int.__add__, totals[centre], total))
            centre = parents[centre]
    return totals


def _stream_totals(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Totals of the components in rows ``top, top_depth, depth, node, parent, *values``, sorted so."""
    for _, members in groupby(rows, lambda row: row[:2]):
        members = list(members)
        place = {(row[3], row[2]): i for i, row in enumerate(members)}
        parents = [place.get((row[4], row[2] - 1), -1) for row in members]
        for row, total in zip(members, component_totals(parents, [row[5:] for row in members])):
            yield row[3], row[2], *total


def subtree_totals(nodes: DataFrame, ways: DataFrame, values: list[str], within_task: int = WITHIN_TASK) -> DataFrame:
    """Sum ``values`` (integers) over the subtree of every node, the node included.

    A node is named by ``node, depth``. ``nodes`` also has ``parent`` and
    ``size``, the weight of its subtree: at least 1 more than its children's
    together. ``ways`` lists for each ``conv_id`` used as a name its ``node``
    and ``parent`` at every ``depth`` from 1 on. Returns ``node, depth`` and
    the totals.
    """
    name, top = ["node", "depth"], ["top", "top_depth"]
    tops = ways.where("depth = 1").select(F.col("conv_id").alias("node"), F.col("node").alias("top"))
    state = nodes.select(*name, "parent", "size", *values).join(tops, "node").withColumn(
        "top_depth", F.lit(1).cast("bigint"))
    light, added = [], []
    while True:
        weights = state.groupBy(*top).agg(F.max("size").alias("weight"))
        state = write_scratch(state.join(weights, top), "components")
        light.append(state.where(F.col("weight") <= within_task))
        heavy = state.where(F.col("weight") > within_task)
        if heavy.isEmpty():
            break
        # Nodes with half the weight below them form one way down; the last one is the centroid.
        centres = heavy.where("2 * size >= weight").groupBy(*top).agg(
            F.min(F.struct(F.col("size").alias("c_size"), F.col("node").alias("c_node"),
                           F.col("depth").alias("c_depth"))).alias("c")).select(*top, "c.*")
        centres = write_scratch(centres, "centroids")
        # What a node's way passes just under the centroid's depth tells whether it lies below it.
        under = ways.select(F.col("conv_id").alias("node"), F.col("depth").alias("u_depth"),
                            F.col("node").alias("u_node"), F.col("parent").alias("u_parent"))
        placed = heavy.join(centres, top).withColumn("u_depth", F.col("c_depth") + 1).join(
            under, ["node", "u_depth"], "left")
        centre = (F.col("node") == F.col("c_node")) & (F.col("depth") == F.col("c_depth"))
        below = F.coalesce((F.col("depth") > F.col("c_depth")) & (F.col("u_parent") == F.col("c_node")), F.lit(False))
        placed = write_scratch(placed.withColumn("centre", centre).withColumn("below", below), "placed")
        sums = placed.where("centre or below").groupBy(*top).agg(*[F.sum(v).alias(v) for v in values])
        upward = centres.join(sums, top).join(
            ways.select(F.col("conv_id").alias("c_node"), "node", "depth"), "c_node").where(
            "depth between top_depth and c_depth")
        upward = write_scratch(upward.select(*name, "c_size", *values), "upward")
        added.append(upward.select(*name, *values))
        parts = placed.where("below").select(
            *name, "parent", "size", *values, F.col("u_node").alias("top"), F.col("u_depth").alias("top_depth"))
        rest = placed.where("not below and not centre").drop("c_size").join(
            upward.select(*name, "c_size"), name, "left").select(
            *name, "parent", (F.col("size") - F.coalesce("c_size", F.lit(0))).alias("size"), *values, *top)
        state = parts.unionByName(rest)
    columns = [*top, "depth", "node", "parent", *values]
    whole = reduce(DataFrame.unionByName, light).select(*columns).repartition(*top).sortWithinPartitions(*columns[:4])
    schema = ", ".join(f"{c} bigint" for c in [*name, *values])
    added.append(map_stream(whole, _stream_totals, schema))
    return reduce(DataFrame.unionByName, added).groupBy(*name).agg(*[F.sum(v).alias(v) for v in values])
