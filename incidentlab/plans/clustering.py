"""Clustering jobs on the encoded incidents.

The 12 features, in model order, are month, day, the country, region and
city codes, the success and suicide flags, then the incident category,
nationality, weapon, group and target codes. The encoded rows are
written once and every k-means round reads them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentlab.operators import kmeans as km
from incidentlab.operators.encoding import apply_dictionaries, encode, fit_dictionaries
from incidentlab.plans.delivery import deliver
from incidentlab.schema import MODEL_COLUMNS, STRING_MODEL_COLUMNS
from incidentlab.session import write_scratch
from incidentlab.sources.sinks import csv_sink
from incidentlab.sources.tables import read_export

FEATURES = [c + "_indexed" if c in STRING_MODEL_COLUMNS else c for c in MODEL_COLUMNS]
KEEP = ["eventid", "modified_at"]


def encoded_rows(export: DataFrame) -> DataFrame:
    """Encoded incidents (eventid, modified_at, 12 features), written once."""
    encoded, _ = encode(export, MODEL_COLUMNS, STRING_MODEL_COLUMNS, keep=KEEP)
    return write_scratch(encoded.select(*KEEP, *FEATURES), "encoded")


def fixed_start_centers(encoded: DataFrame, k: int = 5, rounds: int = 3) -> list[list[float]]:
    """k-means centres after ``rounds`` from the k smallest eventids' earliest rows."""
    initial = km.first_rows_by_key(encoded, "eventid", "modified_at", FEATURES, k)
    return km.lloyd(encoded, FEATURES, [initial], rounds)[0].tolist()


def kmeans_fixed_init(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centres and sizes of the fixed-start five-cluster k-means."""
    encoded = encoded_rows(read_export(spark, base_dir))
    centers = fixed_start_centers(encoded)
    sizes = km.measure(encoded, FEATURES, [centers])[0].sizes
    return spark.createDataFrame(list(zip(range(len(centers)), centers, sizes)),
                                 "cluster int, center array<double>, size bigint")


def cluster_assignments_fixed_init(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each encoded incident row with its fixed-start cluster."""
    labelled = fixed_start_labels(read_export(spark, base_dir))
    deliver(spark, "clusters", lambda folder: _write_labels(
        labelled, f"{folder}/records", f"{folder}/features"))
    return labelled.select("eventid", "modified_at", "cluster")


def cluster_composition(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each fixed-start cluster holds: rows, share and lift of every category value."""
    return composition(fixed_start_labels(read_export(spark, base_dir)), STRING_MODEL_COLUMNS)


def composition(labelled: DataFrame, columns: list[str]) -> DataFrame:
    """``cluster, column_name, value, rows, share, lift`` of the values of ``columns``.

    ``share`` is the value's part of its cluster's rows, ``lift`` that share
    over the value's part of all rows. Null values have no row.
    """
    # As many rows as there are clusters.
    sizes = labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    sizes = sizes.withColumn("total", F.sum("size").over(Window.partitionBy()))
    held = labelled.unpivot("cluster", columns, "column_name", "value").where("value is not null").groupBy(
        "cluster", "column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    everywhere = F.sum("rows").over(Window.partitionBy("column_name", "value"))
    share = F.col("rows") / F.col("size")
    return held.withColumn("everywhere", everywhere).join(F.broadcast(sizes), "cluster").select(
        "cluster", "column_name", "value", "rows", share.alias("share"),
        (share / (F.col("everywhere") / F.col("total"))).alias("lift"))


def silhouette_fixed_init(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean silhouette (squared Euclidean) of the fixed-start clustering."""
    encoded = encoded_rows(read_export(spark, base_dir))
    found = km.measure(encoded, FEATURES, [fixed_start_centers(encoded)])[0]
    return spark.createDataFrame([(found.silhouette,)], "silhouette double")


def k_sweep(encoded: DataFrame, ks=range(2, 9)) -> DataFrame:
    """``k, sse, silhouette`` of the fixed-start k-means for each k.

    The starting rows of the largest k serve every k (the first k of them).
    """
    ks = list(ks)
    starts = km.first_rows_by_key(encoded, "eventid", "modified_at", FEATURES, max(ks))
    found = km.measure(encoded, FEATURES, km.lloyd(encoded, FEATURES, [starts[:k] for k in ks]))
    return encoded.sparkSession.createDataFrame(
        [(k, fit.sse, fit.silhouette) for k, fit in zip(ks, found)], "k int, sse double, silhouette double")


def kmeans_k_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silhouette and within-cluster error for k = 2..8."""
    return k_sweep(encoded_rows(read_export(spark, base_dir)))


def labelled_rows(export: DataFrame) -> DataFrame:
    """Surviving incidents with the 12 original model columns and the codes
    of the text columns, written once."""
    dictionaries = write_scratch(fit_dictionaries(export, STRING_MODEL_COLUMNS), "dictionaries")
    rows = apply_dictionaries(export.select(*KEEP, *MODEL_COLUMNS), dictionaries,
                              STRING_MODEL_COLUMNS)
    return write_scratch(rows, "encoded")


def feature_columns() -> list:
    """The 12 features as doubles, named as in the encoded table."""
    return [F.col(c).cast("double").alias(c) for c in FEATURES]


def fixed_start_labels(export: DataFrame) -> DataFrame:
    """Surviving incidents, columns and codes, with their fixed-start cluster."""
    rows = labelled_rows(export)
    return km.assign(rows, FEATURES, fixed_start_centers(rows.select(*KEEP, *feature_columns())))


def _write_labels(labelled: DataFrame, records_dir: str, features_dir: str,
                  single_file: bool = False, mode: str = "errorifexists") -> None:
    csv_sink(labelled.select(*MODEL_COLUMNS, "cluster"), records_dir, single_file, mode)
    csv_sink(labelled.select(*feature_columns(), "cluster"), features_dir, single_file, mode)


def run_fixed_start_exports(export: DataFrame, records_dir: str, features_dir: str,
                            single_file: bool = False, mode: str = "errorifexists") -> None:
    """Write the 12 original model columns with ``cluster``, and the 12
    numeric features with ``cluster``, as two headed CSV folders."""
    _write_labels(fixed_start_labels(export), records_dir, features_dir, single_file, mode)


@dataclass
class SeededClustering:
    model: object
    predictions: DataFrame  # 12 original columns, 12 features, prediction
    sizes: DataFrame  # prediction, count

    def silhouette(self) -> float:
        """Mean silhouette with squared Euclidean distance."""
        from pyspark.ml.evaluation import ClusteringEvaluator

        return ClusteringEvaluator(featuresCol="features", predictionCol="prediction").evaluate(
            self.predictions)


def seeded_clustering(export: DataFrame, k: int = 5, seed: int = 1) -> SeededClustering:
    """MLlib k-means (seeded k-means|| start) on all 12 model features."""
    rows = labelled_rows(export)
    model, predictions = km.seeded_kmeans(rows, FEATURES, k, seed)
    sizes = predictions.groupBy("prediction").count()
    return SeededClustering(model, predictions, sizes)


def cluster_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every incident's 12 original model columns with its seeded cluster."""
    result = seeded_clustering(read_export(spark, base_dir))
    return result.predictions.select(*KEEP, *MODEL_COLUMNS, "prediction")


def cluster_records_indexed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every incident's 12 numeric model features with its seeded cluster."""
    result = seeded_clustering(read_export(spark, base_dir))
    return result.predictions.select(*KEEP, *feature_columns(), "prediction")


def cluster_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per cluster of the seeded five-cluster k-means, with its centre."""
    result = seeded_clustering(read_export(spark, base_dir))
    centres = [[float(v) for v in c] for c in result.model.clusterCenters()]
    table = spark.createDataFrame([(i, c) for i, c in enumerate(centres)],
                                  "prediction int, center array<double>")
    return F.broadcast(table).join(result.sizes, "prediction").select(
        F.col("prediction").alias("cluster"), "center", F.col("count").alias("size"))


def seeded_silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    """``rows, silhouette, centers`` of the seeded five-cluster k-means."""
    encoded = encoded_rows(read_export(spark, base_dir))
    model, _ = km.seeded_kmeans(encoded, FEATURES, 5, 1)
    centers = [[float(v) for v in c] for c in model.clusterCenters()]
    found = km.measure(encoded, FEATURES, [centers])[0]
    return spark.createDataFrame([(sum(found.sizes), found.silhouette, centers)],
                                 "rows bigint, silhouette double, centers array<array<double>>")


def run_seeded_exports(export: DataFrame, sizes_dir: str, records_dir: str, features_dir: str,
                       single_file: bool = False, mode: str = "errorifexists") -> float:
    """Write cluster sizes, labelled records and labelled features as three
    headed CSV folders; return the silhouette."""
    result = seeded_clustering(export)
    preds = write_scratch(result.predictions.drop("features"), "clustered")
    csv_sink(result.sizes, sizes_dir, single_file, mode)
    csv_sink(preds.select(*MODEL_COLUMNS, "prediction"), records_dir, single_file, mode)
    csv_sink(preds.select(*feature_columns(), "prediction"), features_dir, single_file, mode)
    return result.silhouette()
