"""Session helpers: building a session and cutting lineage safely."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "incidentlab", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume (UTC, AQE on).

    On a cluster, leave ``master`` unset so the launcher decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


#: Folders of the intermediate tables written inside the current scope.
_scope: ContextVar[list[str] | None] = ContextVar("scope", default=None)


def scratch_dir(spark: SparkSession, prefix: str) -> str:
    """A new, unique folder path under the shared checkpoint folder.

    Jobs that need intermediate files (streaming checkpoints, staged
    deliveries) take one per run; nothing else is ever written there.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    return f"{base.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def write_scratch(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` once as a table in the shared folder and read it back.

    Unlike a checkpoint, the rows are computed a single time, compressed, and
    later reads fetch only the columns they use. A lost executor costs only
    the tasks it was running. The folder goes when the application ends, or
    with the enclosing :func:`scratch_scope`.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, prefix)
    scope = _scope.get()
    if scope is None:
        drop_on_exit(spark, path)
    else:
        scope.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def drop_on_exit(spark: SparkSession, *paths: str) -> None:
    """Remove folders that this application wrote under the shared folder when it ends."""
    for path in paths:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove the intermediate tables that the block writes when it ends.

    For steps that a running application repeats, such as micro-batches. Nothing
    that the block returns may still read those tables.
    """
    written: list[str] = []
    outer = _scope.set(written)
    try:
        yield
    finally:
        _scope.reset(outer)
        for path in written:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
