"""Raw text files: one row per line, with the file each line came from, and key/number lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlab.functions import parse_decimal, split_fields, strip_whitespace


def text_scan(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """``file_name, value`` for every line of the files under ``path``
    (header lines included; nothing is parsed).

    Lines end at a line feed, a carriage return or both, or only at
    ``line_sep`` if given.
    """
    return spark.read.text(path, lineSep=line_sep).select(
        F.col("_metadata.file_path").alias("file_name"), "value")


def _parts() -> Column:
    return split_fields(strip_whitespace(F.col("value")), "\t")


def pair_reason() -> Column:
    """First rule a line fails: blank, one_field, many_fields, bad_number; else ok."""
    t = strip_whitespace(F.col("value"))
    parts = _parts()
    return (F.when(t == F.lit(""), F.lit("blank"))
            .when(F.size(parts) == 1, F.lit("one_field"))
            .when(F.size(parts) > 2, F.lit("many_fields"))
            .when(parse_decimal(F.get(parts, 1)).isNull(), F.lit("bad_number"))
            .otherwise(F.lit("ok")))


def classify_pairs(tallies: DataFrame) -> DataFrame:
    """Add ``reason``, ``key`` (first field after trimming) and ``number``."""
    parts = _parts()
    return tallies.withColumn("reason", pair_reason()).withColumn(
        "key", F.get(parts, 0)).withColumn("number", parse_decimal(F.get(parts, 1)))


def kv_scan(spark: SparkSession, path: str) -> DataFrame:
    """``key, value`` of the accepted key/number lines of the files under ``path``."""
    return classify_pairs(text_scan(spark, path)).where(F.col("reason") == "ok").select(
        "key", F.col("number").alias("value"))
