"""Incremental counts over delivered files as they land.

Delivered lines land as parquet files (``file_name, line_no, arrived_at,
value``, or ``file_name, line_no, value`` for pair lines) in a landing
folder. Each job is a Structured Streaming query over that folder:

- the file source logs which files each micro-batch took, in the query's
  checkpoint, so a restart neither skips nor re-reads a file;
- totals per key live in the state store (also in the checkpoint) and are
  emitted in complete mode; daily counts keep no state;
- each micro-batch writes a new table version keyed by its epoch,
  overwriting on replay, so the output is exactly-once.

``trigger="available_now"`` processes what has landed and stops (a scheduled
incremental run); a processing-time trigger keeps the query running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from incidentlab.plans.line_counts import accepted_keys
from incidentlab.schema import LINES_SCHEMA, TALLY_SCHEMA
from incidentlab.sources.text import classify_pairs
from incidentlab.streaming.tables import (
    read_latest,
    read_versions,
    start_versioned_output,
    with_trigger,
    write_version,
)


def landed_files(spark: SparkSession, landing: str, schema, max_files: int | None = None) -> DataFrame:
    """A stream of the rows of files landing under ``landing`` (a folder or glob)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def start_key_counts(spark: SparkSession, landing: str, field_index: int, key: str,
                     table_dir: str, checkpoint: str, trigger: str | None = "available_now",
                     max_files: int | None = None) -> StreamingQuery:
    """Keep ``key, total`` (accepted lines per key) up to date."""
    lines = landed_files(spark, landing, LINES_SCHEMA, max_files)
    totals = accepted_keys(lines, field_index, key).groupBy(key).agg(
        F.count(F.lit(1)).cast("double").alias("total"))
    return start_versioned_output(totals, "complete", table_dir, checkpoint, trigger, f"{key}_line_counts")


def utc_date(ts) -> "F.Column":
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def start_daily_counts(spark: SparkSession, landing: str, field_index: int, key: str,
                       table_dir: str, checkpoint: str, trigger: str | None = "available_now",
                       max_files: int | None = None) -> StreamingQuery:
    """Keep ``arrival_date, key, lines`` up to date.

    Days and keys pile up for ever, so each micro-batch only adds its own
    counts, which readers sum up; earlier days are never written again.

    The day is the UTC date of the file's own arrival, so a file landing
    days late counts on its own day and no watermark can drop it.
    """
    lines = landed_files(spark, landing, LINES_SCHEMA, max_files)
    dated = lines.withColumn("arrival_date", utc_date(F.col("arrived_at")))
    accepted = accepted_keys(dated, field_index, key, carry=("arrival_date",))

    def add(batch: DataFrame, epoch: int) -> None:
        write_version(batch.groupBy("arrival_date", key).agg(F.count(F.lit(1)).alias("lines")),
                      table_dir, epoch)

    writer = (accepted.writeStream.queryName(f"{key}_daily_counts")
              .option("checkpointLocation", checkpoint).foreachBatch(add))
    return with_trigger(writer, trigger).start()


def start_pair_sums(spark: SparkSession, landing: str, table_dir: str, rejects_dir: str,
                    checkpoint: str, trigger: str | None = "available_now",
                    max_files: int | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Keep ``key, total`` sums of accepted pair lines up to date, and append
    rejected lines (with their reason) to ``rejects_dir``; two queries over
    the same landing folder, each with its own checkpoint."""
    pairs = classify_pairs(landed_files(spark, landing, TALLY_SCHEMA, max_files))
    totals = pairs.where(F.col("reason") == "ok").groupBy("key").agg(
        F.sum("number").alias("total"))
    q1 = start_versioned_output(totals, "complete", table_dir, checkpoint + "/totals", trigger, "pair_sums")
    rejects = pairs.where(F.col("reason") != "ok").select("file_name", "line_no", "value",
                                                          "reason")
    writer = (rejects.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint + "/rejects").option("path", rejects_dir))
    return q1, with_trigger(writer, trigger).start()


def current_key_totals(spark: SparkSession, table_dir: str, key: str) -> DataFrame:
    """The latest completed totals table."""
    return read_latest(spark, table_dir, f"`{key}` string, total double")


def current_daily_counts(spark: SparkSession, table_dir: str, key: str) -> DataFrame:
    """Lines per day and key over all completed micro-batches."""
    counts = read_versions(spark, table_dir, f"arrival_date date, `{key}` string, lines bigint")
    return counts.groupBy("arrival_date", key).agg(F.sum("lines").alias("lines"))
