"""Incremental jobs over export rows: running counts and current incidents.

Export rows land as parquet files in a landing folder.

- ``start_government_counts``: a global streaming aggregate (complete mode)
  whose single row is written as a new version per micro-batch.
- ``SnapshotTable``: batch deliveries applied as upserts to versioned
  snapshots, with a ledger of applied batches so reruns change nothing.
- ``start_latest_incidents``: upserts each micro-batch of export rows into a
  snapshot table. A late, older row never replaces a newer one, no row is
  dropped for lateness, and no state is kept beside the table itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from incidentlab.operators.versions import latest_versions
from incidentlab.plans.export_reports import government_predicates
from incidentlab.schema import EXPORT_SCHEMA
from incidentlab.streaming.line_counts import landed_files
from incidentlab.streaming.tables import (
    exists,
    read_latest,
    remove_version,
    start_versioned_output,
    version_path,
    with_trigger,
)


def start_government_counts(spark: SparkSession, landing: str, table_dir: str, checkpoint: str,
                            trigger: str | None = "available_now",
                            max_files: int | None = None) -> StreamingQuery:
    """Keep the running diplomatic and government counts up to date."""
    rows = landed_files(spark, landing, EXPORT_SCHEMA, max_files)
    preds = government_predicates()
    counts = rows.agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(n)
                        for n, p in preds.items()])
    return start_versioned_output(counts, "complete", table_dir, checkpoint, trigger, "government_counts")


def current_government_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    out = read_latest(spark, table_dir, "diplomatic bigint, government bigint")
    zero = spark.createDataFrame([(0, 0)], "diplomatic bigint, government bigint")
    # The empty case (nothing processed yet) reads as zero counts.
    return out.unionByName(zero).agg(F.max("diplomatic").alias("diplomatic"),
                                     F.max("government").alias("government"))


def start_latest_incidents(spark: SparkSession, landing: str, table_dir: str,
                           checkpoint: str, trigger: str | None = "available_now",
                           max_files: int | None = None) -> StreamingQuery:
    """Upsert every micro-batch into the snapshot table under ``table_dir``.

    The table's ledger names batches by epoch, so a table belongs to one
    checkpoint; a batch replayed after a failure changes nothing.
    """
    table = SnapshotTable(spark, table_dir)
    writer = (landed_files(spark, landing, EXPORT_SCHEMA, max_files).writeStream
              .queryName("latest_incidents").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, epoch: table.apply(f"epoch-{epoch}", batch) and None))
    return with_trigger(writer, trigger).start()


def current_incidents(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per eventid: its newest row so far."""
    return SnapshotTable(spark, table_dir).current()


class SnapshotTable:
    """A current-row-per-key table maintained by batch upserts.

    The table is split into ``buckets`` hash buckets of the key. Applying a
    batch rewrites only the buckets the batch touches: their current rows and
    the batch rows are merged (the latest ``version_col`` per key wins; equal
    keys and versions are identical rows) and written as a new version of
    those buckets. A ledger row per applied batch records, for every bucket,
    the version that holds it, and is written only after the new bucket
    files are complete, so:

    - applying an already recorded batch is a no-op;
    - a run stopped mid-batch leaves unrecorded files that are never read
      and are overwritten when the batch is applied again;
    - merging is idempotent, so even a replayed batch changes nothing.

    A version that this object wrote is removed once neither the current nor
    the previous layout uses it: a reader may lag one batch behind. Versions
    of earlier runs stay.
    """

    def __init__(self, spark: SparkSession, root: str, key: str = "eventid",
                 version_col: str = "modified_at", schema=EXPORT_SCHEMA, buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.version_col = version_col
        self.schema = schema
        self.buckets = buckets
        self._written: list[int] = []

    @property
    def _ledger(self) -> str:
        return f"{self.root}/_ledger"

    _LEDGER_SCHEMA = "batch_id string, version bigint, bucket_versions array<bigint>"

    def ledger(self) -> DataFrame:
        """``batch_id, version, bucket_versions`` of every applied batch."""
        if not exists(self.spark, self._ledger):
            return self.spark.createDataFrame([], self._LEDGER_SCHEMA)
        return self.spark.read.schema(self._LEDGER_SCHEMA).option(
            "recursiveFileLookup", "true").parquet(self._ledger)

    def _state(self, batch_id: str | None = None) -> tuple[bool, int, list[int]]:
        """Whether the batch was applied, the last version and its layout."""
        state = self.ledger().agg(
            F.coalesce(F.bool_or(F.col("batch_id") == F.lit(batch_id)), F.lit(False)).alias("applied"),
            F.coalesce(F.max("version"), F.lit(0)).alias("version"),
            F.max_by("bucket_versions", "version").alias("layout")).first()
        return state.applied, state.version, state.layout or [0] * self.buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.buckets)).cast("int")

    def _read(self, layout: dict[int, int]) -> DataFrame:
        """Rows of the given buckets: each version folder is read once and
        pruned to the buckets it still holds (a partition filter)."""
        by_version: dict[int, list[int]] = {}
        for b, v in layout.items():
            if v:
                by_version.setdefault(v, []).append(b)
        out = self.spark.createDataFrame([], self.schema)
        schema = T.StructType([*self.schema.fields, T.StructField("bucket", T.IntegerType())])
        for v, buckets in sorted(by_version.items()):
            part = self.spark.read.schema(schema).parquet(version_path(self.root, v))
            out = out.unionByName(part.where(F.col("bucket").isin(buckets)).select(*self.schema.fieldNames()))
        return out

    def current(self) -> DataFrame:
        """The snapshot as of the last applied batch."""
        _, _, layout = self._state()
        return self._read(dict(enumerate(layout)))

    def apply(self, batch_id: str, rows: DataFrame) -> bool:
        """Upsert one delivered batch; returns False if it was applied before."""
        applied, version, layout = self._state(batch_id)
        if applied:
            return False
        cols = self.schema.fieldNames()
        incoming = rows.select(*cols).withColumn("bucket", self._bucket())
        touched = sorted(r.bucket for r in incoming.select("bucket").distinct().collect())
        before = self._read({b: layout[b] for b in touched}).withColumn("bucket", self._bucket())
        merged = latest_versions(before.unionByName(incoming), self.key, self.version_col,
                                 [*cols, "bucket"])
        target = version + 1
        # Rebalancing gathers small buckets into few files and splits large ones over several tasks.
        (merged.hint("rebalance", "bucket").write.mode("overwrite")
         .partitionBy("bucket").parquet(version_path(self.root, target)))
        new_layout = [target if b in set(touched) else v for b, v in enumerate(layout)]
        entry = self.spark.createDataFrame([(batch_id, target, new_layout)], self._LEDGER_SCHEMA)
        entry.coalesce(1).write.mode("overwrite").parquet(
            f"{self._ledger}/batch={_safe(batch_id)}")
        self._written.append(target)
        for unused in set(self._written) - {*layout, *new_layout}:
            remove_version(self.spark, self.root, unused)
            self._written.remove(unused)
        return True


def _safe(text: str) -> str:
    return "".join(ch if ch.isalnum() or ch in "-_." else "_" for ch in text)
