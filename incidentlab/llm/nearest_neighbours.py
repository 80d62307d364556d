"""Approximate nearest neighbours over sharded neighbour graphs.

Distinct vectors are dealt at random into shards, whose size grows with the
table up to ``SHARD_BYTES``. Each shard gets a directed graph (see :mod:`incidentlab.llm.vector_graph`) and is stored
with it, so a lost machine costs one shard's work. Queries travel in blocks;
every block searches every shard, and the best finds over all shards remain.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import nsmallest

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentlab.llm.rows import map_rows
from incidentlab.llm.vector_graph import VectorGraph
from incidentlab.session import write_scratch
from incidentlab.sources.tables import read_table

#: Least vectors in a shard, shards before they grow, and most bytes of vectors in one.
SHARD, SHARDS, SHARD_BYTES = 4000, 256, 64_000_000
#: Queries that search a shard at a time.
BLOCK = 500


def usable_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """``id, vector, width`` of the rows with an id and a finite vector other than zero.

    Rows that repeat both id and vector count once.
    """
    parts = F.col(vector).cast("array<double>")
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.where(F.col(key).isNotNull() & finite & F.exists(parts, lambda x: x != 0))
            .select(F.col(key).alias("id"), parts.alias("vector"), F.size(parts).alias("width"))
            .dropDuplicates())


def _scaled(*parts: np.ndarray) -> tuple[float, list[np.ndarray], type]:
    """Vectors divided by a power of two that brings them near 1, which changes no digit.

    Returns the divisor, the vectors, and a type in which their squared
    distances neither overflow nor vanish.
    """
    tops = np.concatenate([np.abs(part).max(1) for part in parts])
    unit = 2.0 ** min(1000, np.frexp(tops.max())[1])
    return unit, [part / unit for part in parts], np.float32 if tops.min() / unit > 1e-12 else np.float64


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    vectors = np.stack(rows["vector"])
    _, (near_one,), kind = _scaled(vectors)
    graph = VectorGraph.build(near_one.astype(kind))
    return pd.DataFrame({
        "width": [rows["width"].iloc[0]], "shard": [rows["shard"].iloc[0]],
        "ids": [rows["ids"].tolist()], "vectors": [vectors.tobytes()],
        "edges": [graph.edges.tobytes()], "entry": [graph.entry]})


def _search(count: int, beam: int):
    def run(widths, ids, vectors, edges, entries, query_ids, queries) -> Iterator[tuple]:
        for width, names, data, links, entry, asked, asked_vectors in zip(
                widths, ids, vectors, edges, entries, query_ids, queries):
            unit, (exact, wanted), kind = _scaled(np.frombuffer(data).reshape(-1, width), np.array(asked_vectors))
            graph = VectorGraph(exact.astype(kind), np.frombuffer(links, np.int32).reshape(len(names), -1), entry)
            found, _ = graph.search(wanted.astype(kind), beam)
            for query, vector, rows in zip(asked, wanted, found):
                rows = rows[rows >= 0]
                scores = (np.sqrt(((exact[rows] - vector) ** 2).sum(1)) * unit).tolist()
                near = ((score, name) for score, row in zip(scores, rows) for name in names[row]
                        if name != query)
                for score, name in nsmallest(count, near):
                    yield query, name, score

    return run


def nearest(vectors: DataFrame, queries: Column, count: int = 10, beam: int = 100) -> DataFrame:
    """The ``count`` nearest rows found for each row of ``id, vector, width`` that ``queries`` selects.

    Returns ``query_id, rank, id, score``: Euclidean distances in double
    precision, nearest first, ties to the smaller id. Rows with the query's
    own id and vectors of another length are no candidates.

    Equal vectors are one point of a graph. It carries their ``count + 1``
    smallest ids: a query ranks copies by id, so it can never reach further.
    """
    vectors = write_scratch(vectors, "vectors")
    copy = F.row_number().over(Window.partitionBy("width", "vector").orderBy("id"))
    points = write_scratch(
        vectors.withColumn("copy", copy).where(F.col("copy") <= count + 1)
        .groupBy("width", "vector").agg(F.collect_list("id").alias("ids")), "distinct-vectors")
    count_all = F.count("*")
    size = F.greatest(F.lit(SHARD), F.least(count_all / SHARDS, SHARD_BYTES / (8 * F.col("width"))))
    sizes = write_scratch(points.groupBy("width").agg(
        F.ceil(count_all / size).cast("int").alias("shards")), "shard-counts")
    # Graphs take long for little data, so the shards are spread over tasks by number.
    tasks = 4 * (sizes.agg(F.sum("shards")).first()[0] or 1)
    dealt = points.join(sizes, "width").select(
        "width", F.pmod(F.xxhash64("vector"), "shards").cast("int").alias("shard"), "ids", "vector")
    graphs = write_scratch(dealt.repartition(tasks, "width", "shard").groupBy("width", "shard").applyInPandas(
        _build, "width int, shard int, ids array<array<bigint>>, vectors binary, edges binary, entry int"),
        "vector-graphs")

    # The queries travel to the graphs, which are far larger than a block of queries.
    asked = vectors.where(queries)
    blocks = asked.join(asked.groupBy("width").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")), "width")
    blocks = blocks.groupBy("width", F.pmod(F.xxhash64("id"), "blocks").alias("block")).agg(
        F.collect_list(F.struct("id", "vector")).alias("queries")).join(sizes, "width").select(
        "width", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"),
        F.col("queries.id").alias("query_ids"), F.col("queries.vector").alias("queries"))
    work = graphs.repartition(tasks, "width", "shard").join(
        blocks.repartition(tasks, "width", "shard"), ["width", "shard"]).select(
        "width", "ids", "vectors", "edges", "entry", "query_ids", "queries")
    found = map_rows(work, _search(count, beam), "query_id bigint, id bigint, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.select("query_id", place.alias("rank"), "id", "score").where(F.col("rank") <= count)


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 nearest rows of every embedding whose ``vec_id`` is divisible by 100.

    Returns ``query_id, rank, vec_id, score``. Embeddings that are null, zero
    or hold null or non-finite components take no part.
    """
    vectors = usable_vectors(read_table(spark, base_dir, "embeddings"), "vec_id", "embedding")
    return nearest(vectors, F.col("id") % 100 == 0).withColumnRenamed("id", "vec_id")
