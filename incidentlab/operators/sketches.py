"""Approximate aggregates: distinct counts, heavy hitters and quantiles.

All use Spark's mergeable built-in sketches, which aggregate partially on the
map side: HyperLogLog++, Greenwald-Khanna and frequent items. Where every
group needs a tight relative bound, including groups with only a few values,
``distinct_count_by`` counts exactly with a two-level aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, key: str, col: str, rsd: float = 0.01,
                       rows: str = "rows", estimate: str = "estimate") -> DataFrame:
    """Per ``key``: exact row count and a HyperLogLog++ estimate of the
    distinct non-null values of ``col`` (relative standard deviation ``rsd``)."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias(rows),
        F.approx_count_distinct(col, rsd).cast("double").alias(estimate))


def distinct_count_by(df: DataFrame, key: str, col: str, rows: str = "rows",
                      estimate: str = "estimate") -> DataFrame:
    """Per ``key``: row count and the exact number of distinct non-null
    values of ``col``, as a double.

    Spark plans this as two aggregations: first by (key, value), shuffled on
    both so one hot key spreads over many tasks, then by key over partial
    counts. Use it where every group needs a tight relative bound: a
    HyperLogLog estimate of a handful of values can be off by one value,
    which for small groups is far more than a few percent.
    """
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias(rows),
        F.count_distinct(col).cast("double").alias(estimate))


def approx_quantiles_by(df: DataFrame, key: str, col: str, probabilities: Sequence[float],
                        names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Per ``key``: the number ``n`` of non-null, non-NaN values of ``col`` and
    approximate quantiles, each an actual value whose rank is within
    ``n / accuracy`` of the requested one."""
    values = df.where(F.col(col).isNotNull() & ~F.isnan(col))
    q = F.percentile_approx(col, list(probabilities), accuracy)
    out = values.groupBy(key).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(key, "n", *[F.col("_q")[i].cast("double").alias(name)
                                  for i, name in enumerate(names)])


def heavy_hitters(df: DataFrame, col: str, support: float = 0.01, error: float = 0.001,
                  tracked: int = 16384) -> DataFrame:
    """Values holding at least ``support`` of the non-null rows of ``col``.

    Every value with at least ``support * N`` rows is reported, none with
    fewer than ``(support - error) * N`` (N = non-null rows). One aggregate of
    Spark's frequent-items sketch, which follows ``tracked`` values.
    """
    top = F.call_function("approx_top_k", F.col(col), F.lit(math.ceil(1 / (support - error))), F.lit(tracked))
    found = df.where(F.col(col).isNotNull()).agg(top.alias("top"), F.count(F.lit(1)).alias("rows"))
    return found.select("rows", F.explode("top").alias("top")).where(
        F.col("top.count") >= F.lit(support - error) * F.col("rows")).select(
        F.col("top.item").alias(col), F.col("top.count").cast("bigint").alias("estimated_count"))
