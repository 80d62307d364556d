"""CSV input: whole files, and single delivered lines parsed in the JVM."""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from incidentlab.functions import csv_field, null_if_token, strip_whitespace
from incidentlab.schema import NA_TOKENS
from incidentlab.sources.csv_records import csv_records

INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def csv_scan(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read headed CSV with the reader's defaults and inferred column types."""
    return spark.read.csv(path, sep=sep, header=True, inferSchema=True)


def csv_scan_na(spark: SparkSession, path: str, na_values: Sequence[str] = tuple(NA_TOKENS),
                sep: str = ",", schema: StructType | None = None) -> DataFrame:
    """Read headed CSV, keeping all text inside quotes and nulling missing-value tokens.

    Quoted fields may hold line breaks, and a large file is still read by many
    tasks (see :mod:`incidentlab.sources.csv_records`). A field, quoted or not,
    is null when its whole text is one of ``na_values``. Columns get the types
    of ``schema``, matched by name; a value that does not fit is null. Without
    a schema each column gets the narrowest of bigint, double or string that
    holds all its values, chosen by one aggregate. Every file starts with the
    same header. Short records end in nulls, and fields past the header are
    ignored.
    """
    records = csv_records(spark, path)
    header = records.where("leads").select("record").first()
    if header is None:
        return spark.createDataFrame([], schema or StructType())
    names = next(csv.reader([header.record.removeprefix("\ufeff")], delimiter=sep))
    fields = F.from_csv("record", ", ".join(f"f{i} string" for i in range(len(names))), {
        "sep": sep, "escape": '"', "multiLine": "true", "nullValue": "\u0000", "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxColumns": str(len(names) + 1000)})
    other = F.regexp_replace("record", "^\ufeff", "") != header.record.removeprefix("\ufeff")
    wrong = F.raise_error(F.concat(F.lit("a file starts with another header: "), "record")).cast("boolean")
    rows = records.where(F.when(~F.col("leads"), True).when(other, wrong).otherwise(False)).select(fields.alias("f"))
    cleaned = rows.select(*[null_if_token(F.col(f"f.f{i}"), list(na_values)).alias(name)
                            for i, name in enumerate(names)])
    if schema is None:
        return infer_types(cleaned)
    return cleaned.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema])


def infer_types(df: DataFrame) -> DataFrame:
    """Cast text columns to bigint or double when every non-null value fits."""
    checks = []
    for i, c in enumerate(df.columns):
        col = F.col(f"`{c}`")
        checks.append(F.count_if(col.isNotNull() & col.try_cast("bigint").isNull()).alias(f"l{i}"))
        checks.append(F.count_if(col.isNotNull() & col.try_cast("double").isNull()).alias(f"d{i}"))
    bad = df.agg(*checks).first()
    out = []
    for i, c in enumerate(df.columns):
        col = F.col(f"`{c}`")
        if bad[f"l{i}"] == 0:
            out.append(col.try_cast("bigint").alias(c))
        elif bad[f"d{i}"] == 0:
            out.append(col.try_cast("double").alias(c))
        else:
            out.append(col)
    return df.select(*out)


def strict_integer(text: Column) -> Column:
    """Whole decimal text (surrounding whitespace allowed) as int, else null."""
    t = strip_whitespace(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def typed_fields(tokens: Column, names: Sequence[str], int_fields: Sequence[str],
                 na_values: Sequence[str]) -> list[Column]:
    """Columns ``names`` from a raw CSV token array, padded with nulls,
    missing-value tokens nulled, integer fields parsed strictly."""
    out = []
    for i, name in enumerate(names):
        raw = null_if_token(csv_field(tokens, i), list(na_values))
        out.append((strict_integer(raw) if name in int_fields else raw).alias(name))
    return out
