"""A training mixture with chosen shares per source, made by repeating documents.

To give a source its target share, each of its documents should appear at a
certain mean rate, such as 0.4 or 2.7 times. Every document draws its own
number of copies from a Poisson distribution with that mean: the draw inverts
the distribution at a number hashed from the document's id, so it needs no
coordination and a repeated task draws the same number.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from incidentlab.llm.rows import boxed, text_key
from incidentlab.session import write_scratch
from incidentlab.sources.tables import read_table


def poisson_count(rate: float, draw: float) -> int:
    """Smallest count whose cumulative Poisson probability at ``rate`` exceeds ``draw``.

    Counts more than nine standard deviations below the mean are passed over:
    together they are less likely than the smallest step of a draw.
    """
    if rate <= 0:
        return 0
    count = max(0, int(rate - 9 * math.sqrt(rate)))
    total = math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    while total <= draw:
        count += 1
        share = math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
        if count > rate and share < 1e-17:
            break
        total += share
    return count


@F.arrow_udf(IntegerType())
def _copies(rates: pa.Array, draws: pa.Array) -> pa.Array:
    return pa.array(map(poisson_count, rates.to_pylist(), draws.to_pylist()), pa.int32())


def _sizes(docs: DataFrame) -> DataFrame:
    """Characters of each source: ``source, size``."""
    return write_scratch(docs.groupBy("source").agg(F.sum(F.length("text")).alias("size")), "source-sizes")


def weighted_rates(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """Mean repetitions per source that reach the target weights ``source, weight``: ``source, rate``.

    A source's share of the mixture's characters is its weight over the sum of
    the weights; the mixture is as long as ``docs``. Sources without a
    positive weight drop out, and weights of sources without any character do
    not count. Null is a source of its own; weights given twice add up.
    """
    targets = weights.where("weight > 0").groupBy(F.col("source").alias("target")).agg(F.sum("weight").alias("weight"))
    sizes = _sizes(docs)
    total = sizes.agg(F.sum("size")).first()[0]
    aimed = sizes.where("size > 0").join(targets, F.col("source").eqNullSafe(F.col("target")))
    whole = aimed.agg(F.sum("weight")).first()[0]
    return aimed.select("source", (F.col("weight") / F.lit(whole) * F.lit(total) / F.col("size")).alias("rate"))


def tempered_rates(docs: DataFrame, temper: float) -> DataFrame:
    """Mean repetitions per source: ``source, rate``.

    A source's target share is its number of characters to the power
    ``temper``, made to sum to one (1 keeps the present shares, 0 makes all
    sources equal); the mixture is as long as the input. A source without any
    character keeps its documents once. Null is a source of its own.
    """
    sizes = _sizes(docs)
    whole = sizes.where("size > 0").agg(
        F.sum("size").alias("total"), F.sum(F.pow("size", F.lit(temper))).alias("weights")).first()
    share = F.pow("size", F.lit(temper)) / F.lit(whole.weights)
    return sizes.select("source", F.when(
        F.col("size") > 0, share * F.lit(whole.total) / F.col("size")).otherwise(1.0).alias("rate"))


def mix(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Documents repeated at the mean rates ``source, rate``, in an order shuffled over all sources.

    ``docs`` needs ``doc_id, text, source`` and keeps its columns. Sources
    without a rate drop out. Rows that repeat both id and text draw the same
    number of copies.
    """
    name = F.struct("doc_id", text_key(F.col("text")))
    draw = F.shiftrightunsigned(F.xxhash64(name, F.lit(seed)), 11) / F.lit(float(1 << 53))
    rows = boxed(docs, origin=F.col("source"), name=F.xxhash64(name, F.lit(seed + 1)), draw=draw)
    counted = rows.join(rates, rows.origin.eqNullSafe(rates.source)).select(
        "row", "name", _copies("rate", "draw").alias("copies"))
    place = F.xxhash64("name", "copy")
    return (counted.where("copies > 0")
            .select("row", "name", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
            .select("row", place.alias("place")).repartition("place").sortWithinPartitions("place")
            .select("row.*"))


def document_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents as a training mixture in which large sources weigh less.

    Shares follow the square root of the sources' sizes.
    """
    docs = read_table(spark, base_dir, "documents")
    return mix(docs, tempered_rates(docs, 0.5))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The given documents as a training mixture, with shares as in :func:`document_mixture`."""
    return mix(docs, tempered_rates(docs, 0.5))
