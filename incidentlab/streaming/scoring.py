"""Labels for new incidents from a saved classifier, as the rows land.

A model is fitted once on past rows and saved with its dictionaries. The
stream loads what was saved, so training and scoring can run in different
applications and a restart scores with the same model.
"""

from __future__ import annotations

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from incidentlab.operators import naive_bayes as nb
from incidentlab.operators.encoding import DICTIONARY_SCHEMA, apply_dictionaries, decode, encode
from incidentlab.plans.classification import label_features
from incidentlab.plans.delivery import log
from incidentlab.schema import EXPORT_SCHEMA, MODEL_COLUMNS, STRING_MODEL_COLUMNS
from incidentlab.session import scratch_scope
from incidentlab.streaming.line_counts import landed_files
from incidentlab.streaming.tables import read_versions, with_trigger, write_version

LABEL = "targtype1_txt"
MODEL_SCHEMA = "label double, log_prior double, theta array<double>"
SCORED_SCHEMA = "eventid bigint, modified_at timestamp, predicted_target string"


def save_classifier(past: DataFrame, model_dir: str) -> None:
    """Fit the target-category classifier on ``past`` and save it under a new folder."""
    _, features = label_features(LABEL)
    rows, dictionaries = encode(past, MODEL_COLUMNS, STRING_MODEL_COLUMNS, label=LABEL)
    dictionaries.write.parquet(f"{model_dir}/dictionaries")
    nb.fit(rows, features).write.parquet(f"{model_dir}/classes")


def load_classes(spark: SparkSession, model_dir: str) -> list[Broadcast]:
    """The classes of a saved classifier, shared with all workers."""
    _, features = label_features(LABEL)
    return nb.share(spark.read.schema(MODEL_SCHEMA).parquet(f"{model_dir}/classes"), features)


def label_rows(rows: DataFrame, model_dir: str, classes: list[Broadcast]) -> DataFrame:
    """``eventid, modified_at, predicted_target`` of export rows, by a saved classifier.

    Rows with a null or a value the classifier never saw in a coded feature are skipped.
    """
    dictionaries = rows.sparkSession.read.schema(DICTIONARY_SCHEMA).parquet(f"{model_dir}/dictionaries")
    _, features = label_features(LABEL)
    coded = apply_dictionaries(rows.select("eventid", "modified_at", *MODEL_COLUMNS), dictionaries,
                               [c for c in STRING_MODEL_COLUMNS if c != LABEL])
    scored = nb.predict(classes, coded.select("eventid", "modified_at", *features), features)
    return decode(scored, dictionaries, LABEL, "prediction", "predicted_target").select(
        "eventid", "modified_at", "predicted_target")


def start_scoring(spark: SparkSession, landing: str, model_dir: str, table_dir: str, checkpoint: str,
                  trigger: str | None = "available_now", max_files: int | None = None) -> StreamingQuery:
    """Label export rows as they land and log how many each micro-batch skipped.

    Each micro-batch writes its own part of the table; a replay overwrites it.
    The classes are loaded once, when the stream starts.
    """
    classes = load_classes(spark, model_dir)

    def score(batch: DataFrame, epoch: int) -> None:
        with scratch_scope(batch.sparkSession):
            write_version(label_rows(batch, model_dir, classes), table_dir, epoch)
        scored = read_versions(spark, table_dir, SCORED_SCHEMA, [epoch]).count()
        log.info("scoring batch %s: %s rows labelled, %s skipped", epoch, scored, batch.count() - scored)

    writer = (landed_files(spark, landing, EXPORT_SCHEMA, max_files).writeStream
              .queryName("incident_scoring").option("checkpointLocation", checkpoint).foreachBatch(score))
    return with_trigger(writer, trigger).start()


def scored_incidents(spark: SparkSession, table_dir: str) -> DataFrame:
    """All rows labelled so far."""
    return read_versions(spark, table_dir, SCORED_SCHEMA)
