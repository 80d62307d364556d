"""One spelling for names that differ only in case or outer whitespace."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlab.functions import strip_whitespace
from incidentlab.operators.profiling import long_values
from incidentlab.plans.delivery import deliver
from incidentlab.session import write_scratch
from incidentlab.sources.sinks import table_sink
from incidentlab.sources.tables import read_export

NAME_COLUMNS = ["country_txt", "gname"]


def name_spellings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name, value, spelling, rows`` for every distinct value of ``columns``.

    Values that are equal without outer whitespace and in lower case are one
    name. Its spelling is the trimmed text that most of its rows hold, ties to
    the first in byte order. Nulls are no names.
    """
    counts = long_values(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    text = strip_whitespace("value")
    counts = write_scratch(counts.select("*", text.alias("text"), F.lower(text).alias("name")), "name-counts")
    spellings = (counts.groupBy("column_name", "name", "text").agg(F.sum("rows").alias("n"))
                 .groupBy("column_name", "name")
                 .agg(F.min_by("text", F.struct(-F.col("n"), F.col("text"))).alias("spelling")))
    return counts.join(spellings, ["column_name", "name"]).select("column_name", "value", "spelling", "rows")


def respell(df: DataFrame, spellings: DataFrame) -> DataFrame:
    """``df`` with the values listed in ``spellings`` replaced; rows and other columns stay.

    Only values that change take part in the join, so the common spellings
    that fill most rows never meet in one task.
    """
    changed = spellings.where("value <> spelling")
    columns = [r.column_name for r in spellings.select("column_name").distinct().collect()]
    names = df.columns
    for c in columns:
        entries = changed.where(F.col("column_name") == c).select(
            F.col("value").alias("_value"), F.col("spelling").alias("_spelling"))
        df = df.join(entries, df[c] == F.col("_value"), "left").select(
            *[F.coalesce("_spelling", c).alias(c) if n == c else n for n in names])
    return df


def unify_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """The spelling chosen for every country and group name as written; writes the respelled export."""
    export = read_export(spark, base_dir)
    spellings = write_scratch(name_spellings(export, NAME_COLUMNS), "spellings")
    deliver(spark, "respelled-export", lambda folder: table_sink(respell(export, spellings), folder))
    return spellings


_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"

# Spelling of every country and group name (DuckDB).
NAME_SPELLINGS_SQL = f"""
WITH v AS (SELECT 'country_txt' AS column_name, country_txt AS value FROM incident_export
           UNION ALL SELECT 'gname', gname FROM incident_export),
c AS (SELECT column_name, value, trim(value, {_WS}) AS text, count(*) AS rows FROM v
      WHERE value IS NOT NULL GROUP BY ALL),
t AS (SELECT column_name, lower(text) AS name, text, sum(rows) AS n FROM c GROUP BY ALL),
s AS (SELECT column_name, name, text AS spelling FROM t
      QUALIFY row_number() OVER (PARTITION BY column_name, name ORDER BY n DESC, text) = 1)
SELECT c.column_name, value, spelling, CAST(rows AS BIGINT) AS rows
FROM c JOIN s ON c.column_name = s.column_name AND lower(c.text) = s.name
"""
