"""Profiling: shape, schema, missing values, sparse columns and frequencies.

Every per-column statistic is computed in a single aggregate over the table
(one scan), and frequency tables unpivot all requested columns into
``(column_name, value)`` pairs so one partially aggregated shuffle serves them
all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentlab.functions import is_missing
from incidentlab.operators.ranking import ordered_rank


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_text(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def _col(name: str) -> Column:
    return F.col(_quote(name))


def describe_schema(df: DataFrame) -> DataFrame:
    """``position, column_name, data_type`` for every column (from metadata)."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(
        rows, "position int, column_name string, data_type string")


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``n_rows`` and ``n_columns``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  F.lit(len(df.columns)).cast("int").alias("n_columns"))


def _unpivot(stats: DataFrame, names: Sequence[str], value_name: str) -> DataFrame:
    pairs = ", ".join(f"'{_sql_text(n)}', {_quote('_s' + str(i))}" for i, n in enumerate(names))
    return stats.selectExpr("*", f"stack({len(names)}, {pairs}) AS (column_name, {value_name})")


def missing_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Missing values (null, or NaN in floating columns) per column.

    Returns ``[by...,] rows, column_name, missing`` with one aggregate over
    ``df`` followed by an unpivot of the (small) aggregated rows.
    """
    fields = [f for f in df.schema.fields]
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(is_missing(_col(f.name), f.dataType)).alias(f"_s{i}")
             for i, f in enumerate(fields)]
    stats = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    long = _unpivot(stats, [f.name for f in fields], "missing")
    return long.select(*by, "rows", "column_name", "missing")


def stored_missing_counts(spark: SparkSession, path: str) -> DataFrame:
    """What :func:`missing_counts` returns for a Parquet table, mostly without reading it.

    The files' own statistics answer for every column of a plain type. Only
    floating columns, whose NaN they do not count, and nested ones are
    scanned. Files written without statistics are scanned as a whole.
    """
    df = spark.read.parquet(path)
    plain = [f.name for f in df.schema if not isinstance(
        f.dataType, (T.DoubleType, T.FloatType, T.ArrayType, T.MapType, T.StructType, T.VariantType))]
    # Statistics are read by another session, since the settings for it would touch all reads of this one.
    reader = spark.newSession()
    reader.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    reader.conf.set("spark.sql.sources.useV1SourceList", "avro,csv,json,kafka,orc,text")
    counts = reader.read.parquet(path).agg(F.count(F.lit(1)), *[F.count(_col(c)) for c in plain])
    try:
        rows, *present = (n or 0 for n in counts.first())  # no file with rows: null
    except Exception as error:
        if "aggregatePushdown" not in str(error):
            raise
        return missing_counts(df)
    missing = {name: rows - n for name, n in zip(plain, present)}
    others = df.select(*[_col(c) for c in df.columns if c not in missing])
    if others.columns:
        missing |= {row.column_name: row.missing for row in missing_counts(others).collect()}
    return spark.createDataFrame([(rows, c, missing[c]) for c in df.columns],
                                 "rows bigint, column_name string, missing bigint")


def column_profile(df: DataFrame, min_fraction: float = 0.75, counts: DataFrame | None = None) -> DataFrame:
    """One row per column: position, name, type, rows, missing, present, kept.

    ``kept`` is true exactly when ``present >= min_fraction * n_rows``,
    compared without rounding (the threshold is inclusive). ``counts`` are the
    missing values, if already known.
    """
    types = describe_schema(df)
    counts = (missing_counts(df) if counts is None else counts).withColumnRenamed("rows", "n_rows")
    # Both sides hold one row per column, so this join is tiny.
    prof = F.broadcast(types).join(counts, "column_name")
    present = F.col("n_rows") - F.col("missing")
    return prof.select(
        "position", "column_name", "data_type", "n_rows", "missing",
        present.alias("present"),
        (present.cast("double") >= F.col("n_rows").cast("double") * F.lit(float(min_fraction)))
        .alias("kept"),
    )


def drop_sparse_columns(df: DataFrame, min_fraction: float = 0.75,
                        profile: DataFrame | None = None) -> DataFrame:
    """Keep the columns at least ``min_fraction`` filled, and every row.

    The kept set depends on the data, so it is decided by one aggregate whose
    per-column result (one row per column) reaches the driver.
    """
    prof = profile if profile is not None else column_profile(df, min_fraction)
    kept = {r.column_name for r in prof.where("kept").select("column_name").collect()}
    return df.select(*[_col(c) for c in df.columns if c in kept])


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """``value, count`` for each non-null value of ``col``."""
    return (df.where(_col(col).isNotNull())
            .groupBy(_col(col).alias("value")).agg(F.count(F.lit(1)).alias("count")))


def sort_by_frequency(counts: DataFrame, count: str = "count", value: str = "value") -> DataFrame:
    """Order value counts largest first, ties by value in byte order."""
    return counts.orderBy(F.desc(count), F.asc(value))


def long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Unpivot ``cols`` into ``(column_name, value)`` text pairs, nulls dropped.

    Integers become decimal text. Only the named columns are read.
    """
    selected = df.select(*[_col(c).cast("string").alias(f"_s{i}") for i, c in enumerate(cols)])
    long = _unpivot(selected, list(cols), "value").select("column_name", "value")
    return long.where(F.col("value").isNotNull())


def frequency_table(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Ranked value counts of several columns in one job.

    ``column_name, value, count, rank``: rank 1 is the largest count, equal
    counts are ordered by value in byte order, so ranks have no gaps or ties.
    """
    counts = long_values(df, cols).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("count"))
    ranked = ordered_rank(counts, ["column_name"], [F.desc("count"), F.asc("value")])
    return ranked.select("column_name", "value", "count", "rank")


def key_skew(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Skew report per column: non-null rows, distinct values, singletons,
    the most common value (ties to the smallest in byte order), its count and
    its share of non-null rows. All-null columns report zeros and nulls."""
    counts = long_values(df, cols).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))
    per_col = counts.groupBy("column_name").agg(
        F.sum("n").alias("non_null"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.count_if(F.col("n") == 1).alias("singletons"),
        F.min_by("value", F.struct(-F.col("n"), F.col("value"))).alias("top_value"),
        F.max("n").alias("top_count"),
    )
    spark = df.sparkSession
    names = spark.createDataFrame([(c,) for c in cols], "column_name string")
    out = F.broadcast(names).join(per_col, "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce("non_null", F.lit(0)).cast("bigint").alias("non_null"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        F.coalesce("singletons", F.lit(0)).cast("bigint").alias("singletons"),
        "top_value",
        F.coalesce("top_count", F.lit(0)).cast("bigint").alias("top_count"),
        (F.col("top_count") / F.col("non_null")).cast("double").alias("share"),
    )


def count_histogram(df: DataFrame, col: str) -> DataFrame:
    """How many values of ``col`` occur exactly n times: ``n, groups``."""
    per_value = df.where(_col(col).isNotNull()).groupBy(_col(col)).agg(
        F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("n").agg(F.count(F.lit(1)).alias("groups"))
