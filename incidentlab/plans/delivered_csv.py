"""Profiles and frequencies straight from delivered CSV files: 13-field lines and the wide export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlab.functions import csv_field, null_if_token
from incidentlab.operators.profiling import column_profile, frequency_table
from incidentlab.plans.delivery import deliver
from incidentlab.plans.line_counts import csv_records
from incidentlab.plans.profiling import FREQUENCY_COLUMNS, write_pruned
from incidentlab.schema import EXPORT_SCHEMA, LINE_FIELDS, NA_TOKENS
from incidentlab.session import write_scratch
from incidentlab.sources.csv import csv_scan_na
from incidentlab.sources.sinks import table_sink


def delivered_values(lines: DataFrame, columns: Sequence[str] = tuple(LINE_FIELDS)) -> DataFrame:
    """The named fields of the lines in ``value``, as text.

    Missing-value tokens and fields past the end of a line are null. Lines
    with more than 13 fields are left out.
    """
    records = csv_records(lines.select("value")).where(F.size("fields") <= len(LINE_FIELDS))
    return records.select(*[
        null_if_token(csv_field(F.col("fields"), LINE_FIELDS.index(c)), NA_TOKENS).alias(c) for c in columns])


def overlong_lines(lines: DataFrame) -> DataFrame:
    """The lines with more than 13 fields, unchanged."""
    return csv_records(lines).where(F.size("fields") > len(LINE_FIELDS)).drop("fields")


def delivered_frequencies(lines: DataFrame) -> DataFrame:
    """Ranked frequencies of country, region and incident category."""
    return frequency_table(delivered_values(lines, FREQUENCY_COLUMNS), FREQUENCY_COLUMNS)


def delivered_profile(lines: DataFrame, min_fraction: float = 0.75) -> DataFrame:
    """Missing values of every delivered column, and whether it is filled enough to keep.

    Also writes the rows without the other columns, sets overlong lines
    aside, and logs rows and columns before and after.
    """
    rows = write_scratch(delivered_values(lines), "delivered-values")
    profile = write_scratch(column_profile(rows, min_fraction), "column-profile")

    def write(folder: str):
        table_sink(overlong_lines(lines), f"{folder}/quarantine")
        return write_pruned(rows, profile, f"{folder}/cleaned", min_fraction)

    deliver(lines.sparkSession, "cleaned-deliveries", write)
    return profile.select("position", "column_name", "n_rows", "missing", "present", "kept")


def load_wide_export(spark: SparkSession, path: str, min_fraction: float = 0.75) -> DataFrame:
    """Every record of the wide export's CSV files as a typed row, repeats included.

    Quoted fields keep their line breaks, and missing-value tokens are null.
    Also writes the missing values of each column, and all rows without the
    columns less than ``min_fraction`` filled; rows and columns before and
    after are logged.
    """
    rows = write_scratch(csv_scan_na(spark, path, schema=EXPORT_SCHEMA), "wide-export")
    profile = write_scratch(column_profile(rows, min_fraction), "column-profile")

    def write(folder: str):
        table_sink(profile, f"{folder}/profile")
        return write_pruned(rows, profile, f"{folder}/cleaned", min_fraction)

    deliver(spark, "cleaned-export", write)
    return rows
