"""A typed incident table that takes every delivered file once.

Some files arrive again under another name. Each micro-batch looks its files up
in a register of all files taken before, by a hash of their content, and then
compares every line with the file that seems to be repeated. New files are
parsed into the table and their lines kept for later comparisons; a repeated one
is set aside whole, with the name of the file it repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from incidentlab.plans.line_counts import file_fingerprints, parse_incident_lines, same_content
from incidentlab.schema import LINE_FIELDS, LINE_INT_FIELDS, LINES_SCHEMA
from incidentlab.session import scratch_scope, write_scratch
from incidentlab.streaming.line_counts import landed_files
from incidentlab.streaming.tables import list_versions, read_versions, with_trigger, write_version

REGISTER_SCHEMA = "file_name string, lines bigint, arrived_at timestamp, h1 bigint, h2 bigint, original string"
INCIDENT_SCHEMA = "file_name string, line_no bigint, " + ", ".join(
    f"{c} {'int' if c in LINE_INT_FIELDS else 'string'}" for c in LINE_FIELDS)
CONTENT_SCHEMA = "file_name string, line_no bigint, value string"
QUARANTINE_SCHEMA = "file_name string, line_no bigint, value string, reason string"


def register(spark: SparkSession, root: str) -> DataFrame:
    """Every file seen so far; ``original`` names the file that it repeats, else it is null."""
    return read_versions(spark, f"{root}/files", REGISTER_SCHEMA)


def ingested_incidents(spark: SparkSession, root: str) -> DataFrame:
    """The typed rows of every file taken so far."""
    return read_versions(spark, f"{root}/incidents", INCIDENT_SCHEMA)


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines with more than 13 fields."""
    return read_versions(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)


def _take(lines: DataFrame, root: str, epoch: int) -> None:
    spark = lines.sparkSession
    earlier = [v for v in list_versions(spark, f"{root}/files") if v < epoch]
    known = read_versions(spark, f"{root}/files", REGISTER_SCHEMA, earlier).where("original is null")
    files = file_fingerprints(lines).withColumn("epoch", F.lit(1)).unionByName(
        known.drop("original").withColumn("epoch", F.lit(0)))
    same = Window.partitionBy("lines", "h1", "h2").orderBy("epoch", "arrived_at", "file_name")
    first = F.first("file_name").over(same)
    files = write_scratch(files.withColumn("first", first).where("epoch = 1"), "delivered-files")
    pairs = files.where("first <> file_name").select("file_name", F.col("first").alias("original"), "lines")
    content = lines.select("file_name", "line_no", "value")
    taken = read_versions(spark, f"{root}/content", CONTENT_SCHEMA, earlier).unionByName(content)
    taken = taken.join(F.broadcast(pairs.select(F.col("original").alias("file_name")).distinct()), "file_name", "left_semi")
    repeats = same_content(pairs, content, taken).select("file_name", "original")
    files = write_scratch(files.drop("first", "epoch").join(repeats, "file_name", "left"), "checked-files")
    fresh = lines.join(files.where("original is not null"), "file_name", "left_anti")
    rows, quarantine = parse_incident_lines(fresh)
    write_version(rows, f"{root}/incidents", epoch)
    write_version(quarantine, f"{root}/quarantine", epoch)
    write_version(fresh.select("file_name", "line_no", "value"), f"{root}/content", epoch)
    write_version(files, f"{root}/files", epoch)


def start_ingestion(spark: SparkSession, landing: str, root: str, checkpoint: str,
                    trigger: str | None = "available_now") -> StreamingQuery:
    """Take newly landed deliveries into the tables under ``root``.

    All lines of a delivered file must land together. Each micro-batch writes
    its own part of every table and looks only at parts of earlier ones, so a
    replay after a failure writes the same rows again. Its intermediate tables
    go when it ends.
    """
    def take(batch: DataFrame, epoch: int) -> None:
        with scratch_scope(batch.sparkSession):
            _take(batch, root, epoch)

    writer = (landed_files(spark, landing, LINES_SCHEMA).writeStream
              .queryName("delivery_ingestion").option("checkpointLocation", checkpoint)
              .foreachBatch(take))
    return with_trigger(writer, trigger).start()
