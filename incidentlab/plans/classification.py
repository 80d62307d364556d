"""Encoding, Naive Bayes classification and regression jobs on incidents.

All jobs share one encoding: the eight text model columns are coded in
model order by sequential dictionaries (each column drops its null rows and is
coded over the rows left), the numeric model columns stay raw numbers, and the
keyed hash split on eventid decides train and test rows, so every result is
repeatable and independent of partitioning.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlab.functions import keyed_bucket
from incidentlab.operators import naive_bayes as nb
from incidentlab.operators import regression
from incidentlab.operators.encoding import (
    apply_dictionaries,
    decode,
    encode,
    feature_name,
    fit_dictionaries,
    keyed_split,
)
from incidentlab.plans.delivery import deliver, log
from incidentlab.schema import MODEL_COLUMNS, STRING_MODEL_COLUMNS
from incidentlab.session import write_scratch
from incidentlab.sources.sinks import csv_sink
from incidentlab.sources.tables import read_export

KEEP = ["eventid", "modified_at"]
SEED = 42
BUCKETS = 10000


def index_dictionaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sequential dictionaries of the eight text model columns."""
    return fit_dictionaries(read_export(spark, base_dir), STRING_MODEL_COLUMNS)


def encoded_features(export: DataFrame) -> DataFrame:
    """Every surviving export row as the 12 numeric model features."""
    encoded, _ = encode(export, MODEL_COLUMNS, STRING_MODEL_COLUMNS, keep=KEEP)
    numeric = [c for c in MODEL_COLUMNS if c not in STRING_MODEL_COLUMNS]
    return encoded.select(*KEEP, *numeric, *[c + "_indexed" for c in STRING_MODEL_COLUMNS])


def encode_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every export row as the 12 numeric model features (codes as doubles)."""
    return encoded_features(read_export(spark, base_dir))


def split_assignment(export: DataFrame, train_fraction: float = 0.7) -> DataFrame:
    """``eventid, bucket, split`` for every distinct eventid."""
    ids = export.select("eventid").distinct()
    return keyed_split(ids, "eventid", train_fraction, SEED, BUCKETS)


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeatable keyed 70/30 assignment of incidents."""
    return split_assignment(read_export(spark, base_dir), 0.7)


def label_features(label: str) -> tuple[list[str], list[str]]:
    """Coded columns and feature names (model order) for a label column."""
    coded = list(STRING_MODEL_COLUMNS)
    if label not in coded:
        coded.append(label)
    features = [feature_name(c, coded) for c in MODEL_COLUMNS if c != label]
    return coded, features


@dataclass
class ClassifierRun:
    """A fitted Naive Bayes job: its test predictions and what produced them."""

    label_column: str
    predictions: DataFrame  # eventid, label, prediction (test rows, repeats included)
    model: DataFrame  # label, log_prior, theta
    dictionaries: DataFrame
    features: list[str]

    def accuracy(self) -> DataFrame:
        return nb.accuracy(self.predictions)


def classify(export: DataFrame, label: str = "targtype1_txt", train_fraction: float = 0.7,
             dictionaries_from: str = "all", dictionaries: DataFrame | None = None) -> ClassifierRun:
    """Predict ``label`` from the other 11 model columns with Naive Bayes.

    ``dictionaries_from`` is ``"all"`` (codes fitted on every row, before the
    split) or ``"train"`` (fitted on training rows only; rows with values the
    training rows never coded are dropped). Jobs that classify several text
    labels of the same rows can pass the fitted ``dictionaries`` once.
    """
    model, rows, dictionaries, features = fit_classifier(
        export, label, train_fraction, dictionaries_from, dictionaries)
    predictions = nb.predict(model, rows.where("held_out"), features).select("eventid", "label", "prediction")
    return ClassifierRun(label, predictions, model, dictionaries, features)


def fit_classifier(export: DataFrame, label: str, train_fraction: float, dictionaries_from: str = "all",
                   dictionaries: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame, list[str]]:
    """The model of :func:`classify`, all encoded rows (``held_out``: not fitted
    on), the dictionaries and the feature names."""
    coded, features = label_features(label)
    cut = int(round(train_fraction * BUCKETS))
    bucket = keyed_bucket(F.col("eventid"), SEED, BUCKETS)
    order = [c for c in MODEL_COLUMNS if c in coded]
    if dictionaries_from == "train":
        dictionaries = write_scratch(fit_dictionaries(export.where(bucket < cut), order), "dictionaries")
    elif dictionaries_from != "all":
        raise ValueError("dictionaries_from must be 'all' or 'train'")
    encoded, dictionaries = encode(export, MODEL_COLUMNS, coded, keep=KEEP,
                                   dictionaries=dictionaries, label=label)
    encoded = write_scratch(encoded.withColumn("held_out", bucket >= cut), "encoded")
    return nb.fit(encoded.where("not held_out"), features), encoded, dictionaries, features


def _delivered(run: ClassifierRun) -> DataFrame:
    """Write the predictions as headed CSV, log the accuracy and return the predictions."""
    rows = write_scratch(run.predictions, "predictions")

    def write(folder: str):
        csv_sink(rows.select("label", "prediction"), folder)
        return nb.accuracy(rows).first()

    deliver(rows.sparkSession, f"predicted-{run.label_column}", write)
    return rows


def classify_target_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Target-category predictions for the 30% test rows."""
    return _delivered(classify(read_export(spark, base_dir), "targtype1_txt", 0.7))


def classify_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attributed-group predictions for the 10% test rows."""
    return _delivered(classify(read_export(spark, base_dir), "gname", 0.9))


def classify_column(spark: SparkSession, base_dir: str,
                    label: str = "targtype1_txt") -> DataFrame:
    """Predictions of a chosen model column (default target category), 70/30."""
    if label not in MODEL_COLUMNS:
        raise ValueError(f"label must be one of {MODEL_COLUMNS}")
    return _delivered(classify(read_export(spark, base_dir), label, 0.7))


def classify_target_type_train_dicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Target-category predictions with dictionaries fitted on training rows."""
    return _delivered(classify(read_export(spark, base_dir), "targtype1_txt", 0.7, "train"))


def run_classifier(export: DataFrame, label: str, train_fraction: float, output_dir: str,
                   single_file: bool = False, mode: str = "errorifexists") -> float:
    """Run a classifier job: write ``label, prediction`` as a headed CSV
    folder (failing if it exists) and return the accuracy in percent."""
    run = classify(export, label, train_fraction)
    preds = write_scratch(run.predictions, "predictions")
    csv_sink(preds.select("label", "prediction"), output_dir, single_file, mode)
    return run.accuracy().first()["accuracy_pct"]


def naive_bayes_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fitted target-category parameters: one row per class and feature."""
    model, *_ = fit_classifier(read_export(spark, base_dir), "targtype1_txt", 0.7)
    names = [c for c in MODEL_COLUMNS if c != "targtype1_txt"]
    return nb.model_table(model, names)


def decoded_predictions(run: ClassifierRun) -> DataFrame:
    """Predictions with the names their codes stand for."""
    named = decode(run.predictions, run.dictionaries, run.label_column, "label", "label_name")
    return decode(named, run.dictionaries, run.label_column, "prediction", "prediction_name")


def decode_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Target-category test predictions as category names."""
    run = classify(read_export(spark, base_dir), "targtype1_txt", 0.7)
    return decoded_predictions(run).select("eventid", "label_name", "prediction_name")


def confusion_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test rows per (true, predicted) target category name."""
    run = classify(read_export(spark, base_dir), "targtype1_txt", 0.7)
    return decoded_predictions(run).groupBy("label_name", "prediction_name").agg(
        F.count(F.lit(1)).alias("rows"))


def classification_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out accuracy of the target-category and group classifiers."""
    export = read_export(spark, base_dir)
    # Both labels are text model columns, so both jobs share one encoding.
    shared = write_scratch(fit_dictionaries(export, STRING_MODEL_COLUMNS), "dictionaries")
    parts = []
    for job, label, fraction in (("classify_target_type", "targtype1_txt", 0.7),
                                 ("classify_group", "gname", 0.9)):
        acc = classify(export, label, fraction, dictionaries=shared).accuracy()
        parts.append(acc.select(F.lit(job).alias("job"), "test_rows", "correct", "accuracy_pct"))
    return parts[0].unionByName(parts[1])


def classification_accuracy_all_splits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of the target-category classifier on training and held-out rows."""
    model, rows, _, features = fit_classifier(read_export(spark, base_dir), "targtype1_txt", 0.7)
    split = F.when(F.col("held_out"), "test").otherwise("train").alias("split")
    return nb.predict(model, rows, features).groupBy(split).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == F.col("prediction")).alias("correct"),
    ).withColumn("accuracy_pct", F.lit(100.0) * F.col("correct") / F.col("rows"))


def all_label_accuracy(export: DataFrame, train_fraction: float = 0.7) -> DataFrame:
    """Held-out accuracy with each of the 12 model columns as the label.

    All 12 columns are coded in one pass (numeric columns by their decimal
    text, each at its model position), the encoded rows are written
    once, and each label then costs one fit and one scoring pass.
    """
    dictionaries = write_scratch(fit_dictionaries(export, MODEL_COLUMNS), "dictionaries")
    base = export.select(*KEEP, *MODEL_COLUMNS)
    coded = apply_dictionaries(base, dictionaries, MODEL_COLUMNS)
    cut = int(round(train_fraction * BUCKETS))
    encoded = coded.select(
        *KEEP, *[F.col(c).cast("double").alias(c) for c in MODEL_COLUMNS
                 if c not in STRING_MODEL_COLUMNS],
        *[F.col(c + "_indexed") for c in MODEL_COLUMNS],
        keyed_bucket(F.col("eventid"), SEED, BUCKETS).alias("bucket"))
    encoded = write_scratch(encoded, "encoded")

    def one(label: str) -> DataFrame:
        _, features = label_features(label)
        rows = encoded.withColumn("label", F.col(label + "_indexed"))
        train = rows.where(F.col("bucket") < cut)
        test = rows.where(F.col("bucket") >= cut)
        model = nb.fit(train, features)
        preds = nb.predict(model, test, features)
        return nb.accuracy(preds).select(F.lit(label).alias("label_column"), "test_rows",
                                         "correct", "accuracy_pct")

    # The 12 models are independent: fit them from a few driver threads so
    # their small fitting jobs share the cluster instead of queueing.
    with ThreadPoolExecutor(max_workers=4) as pool:
        parts = list(pool.map(one, MODEL_COLUMNS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def classify_column_all_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of the chosen-label job for each of the 12 model columns."""
    return all_label_accuracy(read_export(spark, base_dir))


@dataclass
class RegressionRun:
    predictions: DataFrame  # eventid, label, prediction
    model: object
    features: list[str]

    def rmse(self) -> float:
        return regression.rmse(self.predictions).first()["rmse"]


def regress_code(export: DataFrame, label: str = "targtype1_txt",
                 train_fraction: float = 0.7) -> RegressionRun:
    """Least squares of a column's code on the other 11 encoded features."""
    coded, features = label_features(label)
    encoded, _ = encode(export, MODEL_COLUMNS, coded, keep=KEEP, label=label)
    cut = int(round(train_fraction * BUCKETS))
    encoded = write_scratch(encoded.withColumn("bucket", keyed_bucket(F.col("eventid"), SEED,
                                                                    BUCKETS)), "encoded")
    model = regression.fit_least_squares(encoded.where(F.col("bucket") < cut), features, "label")
    test = encoded.where(F.col("bucket") >= cut)
    preds = regression.predict(model, test, features).select("eventid", "label", "prediction")
    return RegressionRun(preds, model, features)


def regress_target_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out least-squares predictions of the target-category code."""
    run = regress_code(read_export(spark, base_dir))
    log.info("target code regression: test RMSE %s", run.rmse())
    return run.predictions


def regress_target_code_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test rows and root mean squared error of the target-code regression."""
    run = regress_code(read_export(spark, base_dir))
    return regression.rmse(run.predictions).withColumnRenamed("documents", "test_rows")


_BUCKET_SQL = "CAST(('0x' || substr(md5('42:' || CAST(eventid AS VARCHAR)), 1, 8)) AS BIGINT) % 10000"

# Keyed 70/30 split of distinct incidents (DuckDB).
TRAIN_TEST_SPLIT_SQL = f"""
SELECT eventid, CAST({_BUCKET_SQL} AS INT) AS bucket,
       CASE WHEN {_BUCKET_SQL} < 7000 THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT eventid FROM incident_export)
"""


def _dictionary_sql(columns: list[str], source: str = "incident_export") -> str:
    parts = []
    for i, c in enumerate(columns):
        alive = " AND ".join(f"{p} IS NOT NULL" for p in columns[:i]) or "TRUE"
        parts.append(f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value "
                     f"FROM {source} WHERE {alive} AND {c} IS NOT NULL")
    return f"""
WITH v AS ({' UNION ALL '.join(parts)}),
c AS (SELECT column_name, value, CAST(count(*) AS BIGINT) AS count FROM v
      GROUP BY column_name, value)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) - 1 AS INT)
         AS code, count
FROM c
"""


# Sequential dictionaries of the eight text model columns (DuckDB).
INDEX_DICTIONARIES_SQL = _dictionary_sql(STRING_MODEL_COLUMNS)


def _encoded_sql(dictionaries_sql: str | None = None) -> str:
    joins = " ".join(
        f"JOIN (SELECT value AS v{i}, code AS {c}_indexed FROM d WHERE column_name = '{c}') "
        f"ON e.{c} = v{i}" for i, c in enumerate(STRING_MODEL_COLUMNS))
    numeric = [c for c in MODEL_COLUMNS if c not in STRING_MODEL_COLUMNS]
    cols = ", ".join([f"CAST(e.{c} AS DOUBLE) AS {c}" for c in numeric]
                     + [f"CAST({c}_indexed AS DOUBLE) AS {c}_indexed" for c in STRING_MODEL_COLUMNS])
    return f"""
WITH d AS ({dictionaries_sql or INDEX_DICTIONARIES_SQL})
SELECT e.eventid, e.modified_at, {cols} FROM incident_export e {joins}
"""


# The 12 numeric model features of every surviving row (DuckDB).
ENCODE_FEATURES_SQL = _encoded_sql()


def _naive_bayes_ctes(label: str, train_below: int, encoded_sql: str | None) -> str:
    """CTEs up to ``p``: the keyed split of the encoded rows and the
    smoothed parameters per class (``prior``, ``t0..t10``)."""
    _, features = label_features(label)
    target = label + "_indexed"
    n = len(features)
    sums = ", ".join(f"sum({f}) AS s{j}" for j, f in enumerate(features))
    total = " + ".join(f"s{j}" for j in range(n))
    thetas = ", ".join(f"ln((s{j} + 1) / ({total} + {n})) AS t{j}" for j in range(n))
    return f"""
WITH e AS ({encoded_sql or ENCODE_FEATURES_SQL}),
s AS (SELECT *, {_BUCKET_SQL} AS bucket FROM e),
train AS (SELECT *, row_number() OVER () AS rid FROM s WHERE bucket < {train_below}),
test AS (SELECT *, row_number() OVER () AS rid FROM s WHERE bucket >= {train_below}),
cls AS (SELECT {target} AS c, count(*) AS n, {sums} FROM train GROUP BY {target}),
tot AS (SELECT sum(n) AS big_n, count(*) AS big_c FROM cls),
p AS (SELECT c, ln((n + 1) / (big_n + big_c)) AS prior, {thetas} FROM cls, tot)"""


def naive_bayes_sql(label: str = "targtype1_txt", train_below: int = 7000,
                    encoded_sql: str | None = None, rows: str = "test") -> str:
    """Reference SQL (DuckDB) for the predictions (of test or training rows) of the Naive Bayes job
    with a text label: the shared encoding, the keyed split, the smoothed
    parameters and an arg-max over classes (lowest class on ties)."""
    _, features = label_features(label)
    dot = " + ".join(f"x.{f} * p.t{j}" for j, f in enumerate(features))
    return _naive_bayes_ctes(label, train_below, encoded_sql) + f""",
scored AS (SELECT x.rid, x.eventid, x.{label}_indexed AS label, p.c, ({dot}) + p.prior AS score
           FROM {rows} x, p)
SELECT eventid, CAST(label AS DOUBLE) AS label,
       CAST(arg_max(c, (score, -c)) AS DOUBLE) AS prediction
FROM scored GROUP BY rid, eventid, label
"""


def naive_bayes_parameters_sql(label: str = "targtype1_txt", train_below: int = 7000) -> str:
    """Reference SQL (DuckDB) for the fitted parameters, one row per class
    and feature (features named by their model column)."""
    names = [c for c in MODEL_COLUMNS if c != label]
    rows = " UNION ALL ".join(
        f"SELECT CAST(c AS DOUBLE) AS label, '{name}' AS feature, prior AS log_prior, "
        f"t{j} AS log_theta FROM p" for j, name in enumerate(names))
    return _naive_bayes_ctes(label, train_below, None) + "\n" + rows + "\n"


# Test predictions of the target-category and group classifiers (DuckDB).
CLASSIFY_TARGET_TYPE_SQL = naive_bayes_sql("targtype1_txt", 7000)
CLASSIFY_GROUP_SQL = naive_bayes_sql("gname", 9000)

# Held-out accuracy of both classifier jobs (DuckDB).
CLASSIFICATION_ACCURACY_SQL = " UNION ALL ".join(
    f"SELECT '{job}' AS job, CAST(count(*) AS BIGINT) AS test_rows, "
    f"CAST(count(*) FILTER (WHERE label = prediction) AS BIGINT) AS correct, "
    f"100.0::DOUBLE * count(*) FILTER (WHERE label = prediction) / count(*) AS accuracy_pct "
    f"FROM ({sql})"
    for job, sql in (("classify_target_type", CLASSIFY_TARGET_TYPE_SQL),
                     ("classify_group", CLASSIFY_GROUP_SQL)))

# Accuracy of the target-category classifier on both splits (DuckDB).
ACCURACY_ALL_SPLITS_SQL = " UNION ALL ".join(
    f"SELECT '{rows}' AS split, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) FILTER (WHERE label = prediction) AS BIGINT) AS correct, "
    f"100.0::DOUBLE * count(*) FILTER (WHERE label = prediction) / count(*) AS accuracy_pct "
    f"FROM ({naive_bayes_sql('targtype1_txt', 7000, rows=rows)})" for rows in ("train", "test"))

_TARGET_NAMES_SQL = f"""
WITH p AS ({CLASSIFY_TARGET_TYPE_SQL}),
d AS (SELECT CAST(code AS DOUBLE) AS code, value FROM ({INDEX_DICTIONARIES_SQL})
      WHERE column_name = 'targtype1_txt')
SELECT p.eventid, l.value AS label_name, q.value AS prediction_name
FROM p LEFT JOIN d l ON p.label = l.code LEFT JOIN d q ON p.prediction = q.code
"""

# Target-category test predictions as names (DuckDB).
DECODE_PREDICTIONS_SQL = _TARGET_NAMES_SQL

# Test rows per (true, predicted) target category name (DuckDB).
CONFUSION_COUNTS_SQL = f"""
SELECT label_name, prediction_name, CAST(count(*) AS BIGINT) AS rows
FROM ({_TARGET_NAMES_SQL}) GROUP BY label_name, prediction_name
"""

_TRAIN_EXPORT_SQL = f"(SELECT * FROM incident_export WHERE {_BUCKET_SQL} < 7000)"

# Target-category predictions with dictionaries fitted on training rows (DuckDB).
CLASSIFY_TRAIN_DICTS_SQL = naive_bayes_sql(
    "targtype1_txt", 7000,
    encoded_sql=_encoded_sql(_dictionary_sql(STRING_MODEL_COLUMNS, _TRAIN_EXPORT_SQL)))

# Fitted target-category parameters, one row per class and feature (DuckDB).
NAIVE_BAYES_MODEL_SQL = naive_bayes_parameters_sql("targtype1_txt", 7000)
