"""Projection, filtering, keyed folding, counting and ordering operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def equals(col: str, value) -> Column:
    """Exact, case-sensitive equality; null matches nothing."""
    return F.col(col) == F.lit(value)


def one_of(col: str, values: Sequence) -> Column:
    """Equality with any of ``values``; null matches nothing."""
    return F.col(col).isin(list(values))


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly."""
    return df.where(equals(col, value))


def filter_in(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Rows whose ``col`` equals one of ``values`` exactly."""
    return df.where(one_of(col, values))


def add_constant_column(df: DataFrame, name: str, value) -> DataFrame:
    """Add, or replace, a column holding one literal on every row."""
    return df.withColumn(name, F.lit(value))


def extract_column(df: DataFrame, col: str) -> DataFrame:
    """Map each row to one field, as a single ``value`` column."""
    return df.select(F.col(col).alias("value"))


def count_where(df: DataFrame, predicate: Column, name: str = "count") -> DataFrame:
    """One row: the number of rows a predicate keeps."""
    return df.agg(F.count_if(F.coalesce(predicate, F.lit(False))).alias(name))


def conditional_counts(df: DataFrame, predicates: Mapping[str, Column],
                       by: Sequence[str] = (), total: str | None = None) -> DataFrame:
    """Count rows matching each predicate in one pass over ``df``.

    With ``by`` the counts are per group; ``total`` names an extra column with
    all rows of the group. Null predicate results count as no match.
    """
    aggs = [] if total is None else [F.count(F.lit(1)).alias(total)]
    aggs += [F.count_if(F.coalesce(p, F.lit(False))).alias(name) for name, p in predicates.items()]
    if by:
        return df.groupBy(*by).agg(*aggs)
    return df.agg(*aggs)


def observed_counts(df: DataFrame, predicates: Mapping[str, Column],
                    name: str = "counts") -> tuple[DataFrame, Observation]:
    """Attach counters to ``df`` that fill in as a side effect of its action.

    Returns the observed DataFrame and the ``Observation``; after an action on
    the DataFrame (a write, say), ``observation.get`` holds the counts from
    that same run, with no separate counting job.
    """
    observation = Observation(name)
    aggs = [F.count_if(F.coalesce(p, F.lit(False))).alias(k) for k, p in predicates.items()]
    aggs.append(F.count(F.lit(1)).alias("_rows"))
    return df.observe(observation, *aggs), observation


def sum_by_key(df: DataFrame, key: str, value: str, total: str = "total") -> DataFrame:
    """Sum a numeric value per key, as a double."""
    return df.groupBy(key).agg(F.sum(F.col(value).cast("double")).alias(total))


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Order rows by key in byte order (the default binary collation)."""
    return df.orderBy(F.col(key).asc_nulls_first())


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order_by`` order with their rank 1..k.

    ``orderBy`` followed by ``limit`` plans as a per-partition top-k followed
    by one small merge, so no full sort or single-task window is needed. The
    rank is attached to the at most ``k`` surviving rows.
    """
    from pyspark.sql import Window

    top = df.orderBy(*order_by).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order_by)).cast("int"))
