"""Parquet tables stored as ``<base_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Location of a named table under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a named parquet table; filters and projections reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def read_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide incident export (one row per delivered record version)."""
    return read_table(spark, base_dir, "incident_export")


def read_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered incident CSV lines: file_name, line_no, arrived_at, value."""
    return read_table(spark, base_dir, "incident_lines")


def read_tallies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key/number pair lines: file_name, line_no, value."""
    return read_table(spark, base_dir, "tally_lines")


def read_admission_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exported admission documents: doc_id, body, exported_at."""
    return read_table(spark, base_dir, "admission_docs")


def default_format_scan(spark: SparkSession, path: str) -> DataFrame:
    """Load a table through the session's default source format, no options."""
    return spark.read.load(path)
