"""Writers: headed CSV folders, key-sorted text totals and parquet tables.

Writers run in parallel by default. ``single_file`` repartitions to one task
only after all upstream work, so the costly stages keep their parallelism.
The default save mode fails when the target exists, so a rerun never
silently replaces earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from incidentlab.functions import format_pair

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_sink(df: DataFrame, path: str, single_file: bool = False,
             mode: str = "errorifexists") -> None:
    """Write a folder of headed CSV.

    Fields holding a comma or quote are quoted with inner quotes doubled;
    null is an empty field and spaces are kept.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def kv_sink(df: DataFrame, key: str, value: str, path: str,
            mode: str = "errorifexists") -> int:
    """Write one ``key<TAB>value`` line per row, sorted by key in byte order,
    and return the number of lines written.

    The sort is a range-partitioned parallel sort: part files in name order
    hold consecutive key ranges. The line count is observed after the sort,
    so the sort's sampling pass does not count rows twice.
    """
    lines = df.orderBy(F.col(key).asc_nulls_first()).select(
        format_pair(F.col(key), F.col(value)).alias("value"))
    observation = Observation("written_lines")
    lines.observe(observation, F.count(F.lit(1)).alias("lines")).write.mode(mode).text(path)
    return observation.get["lines"]


def table_sink(df: DataFrame, path: str, mode: str = "errorifexists",
               partition_by: list[str] | None = None) -> None:
    """Write a parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
