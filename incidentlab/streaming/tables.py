"""Versioned output tables for incremental jobs.

A streaming aggregate in complete mode hands each micro-batch the whole
result; ``write_version`` stores it under ``v=<epoch>`` with overwrite, so a
micro-batch replayed after a failure rewrites the same folder with the same
rows. Readers take the newest version that finished writing (it holds
Spark's ``_SUCCESS`` marker), so a half-written version is never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Completed versions under ``table_dir``, ascending."""
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    done = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                done.append(int(name[2:]))
    return sorted(done)


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/v={version:012d}"


def write_version(df: DataFrame, table_dir: str, version: int) -> None:
    """Write one complete version (overwrite, so replays are idempotent)."""
    df.write.mode("overwrite").parquet(version_path(table_dir, version))


def remove_version(spark: SparkSession, table_dir: str, version: int) -> None:
    """Remove a version that the calling job wrote itself and has replaced since."""
    fs, path = _fs(spark, version_path(table_dir, version))
    fs.delete(path, True)


def read_latest(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The newest completed version, or an empty table of ``schema``."""
    versions = list_versions(spark, table_dir)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(table_dir, versions[-1]))


def read_versions(spark: SparkSession, table_dir: str, schema: str,
                  versions: list[int] | None = None) -> DataFrame:
    """The rows of the given versions (default: all completed ones), for tables
    whose versions add up."""
    chosen = list_versions(spark, table_dir) if versions is None else versions
    parts = [version_path(table_dir, v) for v in chosen]
    return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``"available_now"``: process what has landed, then stop; an interval
    such as ``"1 minute"``: keep running; None: Spark's default."""
    if trigger == "available_now":
        return writer.trigger(availableNow=True)
    if trigger:
        return writer.trigger(processingTime=trigger)
    return writer


def start_versioned_output(result: DataFrame, mode: str, table_dir: str, checkpoint: str,
                           trigger: str | None, name: str) -> StreamingQuery:
    """Start ``result`` writing each micro-batch as a table version.

    Of the versions that this query writes, the newest two stay, so a reader
    may lag one micro-batch behind.
    """
    spark, written = result.sparkSession, []

    def write(batch: DataFrame, epoch: int) -> None:
        write_version(batch, table_dir, epoch)
        written.append(epoch)
        if len(written) > 2:
            remove_version(spark, table_dir, written.pop(0))

    writer = (result.writeStream.outputMode(mode).queryName(name)
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    return with_trigger(writer, trigger).start()
