"""Record versions: current row per key, duplicate and revision reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str = "eventid", version: str = "modified_at",
                    columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows equal in key and version are assumed identical, so repeats collapse.
    Only ``columns`` (default: all) travel through the shuffle, which is
    hash-partitioned on the key and sorted by version inside each partition;
    a key holds only its own versions, so no task sees a skewed group.
    """
    cols = list(columns) if columns is not None else df.columns
    keep = list(dict.fromkeys([key, version, *cols]))
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    ranked = df.select(*keep).withColumn("_version_rank", F.row_number().over(w))
    return ranked.where(F.col("_version_rank") == 1).select(*cols)


def duplicate_report(df: DataFrame, key: str = "eventid",
                     version: str = "modified_at") -> DataFrame:
    """Keys delivered more than once: rows, distinct versions, exact repeats,
    and the first and last version."""
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(version).alias("versions"),
        F.min(version).alias("first_modified"),
        F.max(version).alias("last_modified"),
    )
    return per_key.where(F.col("rows") > 1).select(
        key, "rows", "versions", (F.col("rows") - F.col("versions")).alias("repeats"),
        "first_modified", "last_modified")
