"""What changed between the versions of an incident."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentlab.sources.tables import read_export


def version_changes(df: DataFrame, key: str = "eventid", version: str = "modified_at") -> DataFrame:
    """One row per column in which a version differs from the one before it.

    Returns ``key, version, column_name, previous_<version>, old_value,
    new_value``, values as text. Null equals null and NaN equals NaN. Rows
    equal in key and version must be copies: each row is compared with its
    neighbour in version order, where a copy shows no difference, so copies
    need no pass of their own.
    """
    order = Window.partitionBy(key).orderBy(version)
    rows = df.select(F.struct(*df.columns).alias("new"), F.lag(F.struct(*df.columns)).over(order).alias("old"))
    changes = F.array(*[
        F.when(~F.col("new")[c].eqNullSafe(F.col("old")[c]),
               F.struct(F.lit(c).alias("column_name"), F.col("old")[c].cast("string").alias("old_value"),
                        F.col("new")[c].cast("string").alias("new_value")))
        for c in df.columns if c not in (key, version)])
    changed = rows.where("old is not null").select(
        F.col("new")[key].alias(key), F.col("new")[version].alias(version),
        F.col("old")[version].alias(f"previous_{version}"), F.explode(F.array_compact(changes)).alias("change"))
    return changed.select(key, version, "change.column_name", f"previous_{version}",
                          "change.old_value", "change.new_value")


def incident_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every revision of an incident changed, column by column."""
    return version_changes(read_export(spark, base_dir))
