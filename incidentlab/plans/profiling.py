"""Profiling and frequency jobs over the wide export."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlab.operators.profiling import (
    column_profile,
    drop_sparse_columns,
    frequency_table,
    key_skew,
    missing_counts,
    stored_missing_counts,
)
from incidentlab.plans.delivery import deliver
from incidentlab.schema import EXPORT_CATEGORICAL, EXPORT_SCHEMA, EXPORT_SMALL_INTS
from incidentlab.session import write_scratch
from incidentlab.sources.sinks import table_sink
from incidentlab.sources.tables import read_export, table_path

FREQUENCY_COLUMNS = ["country_txt", "region_txt", "attacktype1_txt"]
VALUE_COUNT_COLUMNS = EXPORT_CATEGORICAL + EXPORT_SMALL_INTS


def _export_profile(spark: SparkSession, base_dir: str, min_fraction: float = 0.75) -> DataFrame:
    """Profile of the export's columns, from file statistics where they can tell."""
    counts = stored_missing_counts(spark, table_path(base_dir, "incident_export"))
    return column_profile(read_export(spark, base_dir), min_fraction, counts)


def profile_and_prune(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per column: type, rows, missing, present and whether it is kept
    (at least 75% filled)."""
    export = read_export(spark, base_dir)
    profile = write_scratch(_export_profile(spark, base_dir), "column-profile")
    deliver(spark, "pruned-export", lambda folder: write_pruned(export, profile, folder, 0.75))
    return profile


@dataclass
class PruneReport:
    rows_before: int
    columns_before: int
    rows_after: int
    columns_after: int
    kept: list[str]


def run_profile_and_prune(df: DataFrame, output_dir: str, min_fraction: float = 0.75,
                          mode: str = "errorifexists") -> PruneReport:
    """Profile ``df``, write the pruned table (all rows, kept columns in
    order) and report the shape before and after."""
    profile = write_scratch(column_profile(df, min_fraction), "column-profile")
    return write_pruned(df, profile, output_dir, min_fraction, mode)


def write_pruned(df: DataFrame, profile: DataFrame, output_dir: str, min_fraction: float,
                 mode: str = "errorifexists") -> PruneReport:
    """Write ``df`` without the columns that ``profile`` found too sparse."""
    rows = profile.select(F.max("n_rows")).first()[0] or 0
    pruned = drop_sparse_columns(df, min_fraction, profile)
    table_sink(pruned, output_dir, mode)
    after = df.sparkSession.read.parquet(output_dir)
    return PruneReport(rows, len(df.columns), after.count(), len(after.columns), after.columns)


def prune_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and columns of the export before and after dropping columns
    less than 75% filled (rows are never dropped)."""
    return _export_profile(spark, base_dir).agg(
        F.max("n_rows").alias("rows_before"), F.count(F.lit(1)).alias("columns_before"),
        F.max("n_rows").alias("rows_after"), F.count_if("kept").alias("columns_after"))


def frequency_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranked frequencies of country, region and incident category."""
    return frequency_table(read_export(spark, base_dir), FREQUENCY_COLUMNS)


def run_frequency_report(df: DataFrame, columns: list[str], output_dir: str,
                         mode: str = "errorifexists") -> dict[str, int]:
    """Write the ranked frequencies of ``columns``; returns the number of values per column."""
    table_sink(frequency_table(df, columns), output_dir, mode)
    written = df.sparkSession.read.parquet(output_dir)
    return {r.column_name: r["count"] for r in written.groupBy("column_name").count().collect()}


def value_counts_all_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranked frequencies of every categorical and small integer column."""
    return frequency_table(read_export(spark, base_dir), VALUE_COUNT_COLUMNS)


def null_counts_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values of every column per event year."""
    out = missing_counts(read_export(spark, base_dir), by=["iyear"])
    return out.select("iyear", "column_name", "rows", "missing")


def largest_key_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per categorical column: its most common value and that value's share."""
    return key_skew(read_export(spark, base_dir), EXPORT_CATEGORICAL)


def _unpivot_sql(cols: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM incident_export"
        for c in cols)


def _ranked_sql(cols: list[str]) -> str:
    return f"""
WITH v AS ({_unpivot_sql(cols)}),
c AS (SELECT column_name, value, CAST(count(*) AS BIGINT) AS count FROM v
      WHERE value IS NOT NULL GROUP BY column_name, value)
SELECT column_name, value, count,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS INT) AS rank
FROM c
"""


# Ranked frequency tables (DuckDB; byte-order ties need the C collation).
FREQUENCY_REPORT_SQL = _ranked_sql(FREQUENCY_COLUMNS)
VALUE_COUNTS_SQL = _ranked_sql(VALUE_COUNT_COLUMNS)

LARGEST_KEY_SHARE_SQL = f"""
WITH v AS ({_unpivot_sql(EXPORT_CATEGORICAL)}),
c AS (SELECT column_name, value, count(*) AS n FROM v WHERE value IS NOT NULL
      GROUP BY column_name, value),
s AS (SELECT column_name, sum(n) AS non_null, count(*) AS distinct_values,
             count(*) FILTER (WHERE n = 1) AS singletons,
             arg_min(value, (-n, value)) AS top_value, max(n) AS top_count
      FROM c GROUP BY column_name),
names AS (SELECT unnest([{', '.join(repr(c) for c in EXPORT_CATEGORICAL)}]) AS column_name)
SELECT names.column_name, CAST(coalesce(non_null, 0) AS BIGINT) AS non_null,
       CAST(coalesce(distinct_values, 0) AS BIGINT) AS distinct_values,
       CAST(coalesce(singletons, 0) AS BIGINT) AS singletons, top_value,
       CAST(coalesce(top_count, 0) AS BIGINT) AS top_count,
       CAST(top_count AS DOUBLE) / non_null AS share
FROM names LEFT JOIN s USING (column_name)
"""


def _missing_sql(field) -> str:
    name = field.name
    if field.dataType.typeName() in ("double", "float"):
        return f"count(*) FILTER (WHERE {name} IS NULL OR isnan({name}))"
    return f"count(*) FILTER (WHERE {name} IS NULL)"


# Missing values of every export column per event year (DuckDB).
NULL_COUNTS_BY_YEAR_SQL = " UNION ALL ".join(
    f"SELECT iyear, '{f.name}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST({_missing_sql(f)} AS BIGINT) AS missing FROM incident_export GROUP BY iyear"
    for f in EXPORT_SCHEMA.fields)

# Per-column profile of the export with the 75% rule (DuckDB).
PROFILE_SQL = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INT) AS position, '{f.name}' AS column_name, "
    f"'{f.dataType.simpleString()}' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST({_missing_sql(f)} AS BIGINT) AS missing, "
    f"CAST(count(*) - {_missing_sql(f)} AS BIGINT) AS present, "
    f"(count(*) - {_missing_sql(f)}) >= 0.75 * count(*) AS kept FROM incident_export"
    for i, f in enumerate(EXPORT_SCHEMA.fields))

PRUNE_SHAPE_SQL = f"""
SELECT max(n_rows) AS rows_before, CAST(count(*) AS BIGINT) AS columns_before,
       max(n_rows) AS rows_after, CAST(count(*) FILTER (WHERE kept) AS BIGINT) AS columns_after
FROM ({PROFILE_SQL})
"""
