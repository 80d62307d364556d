"""Ordinary least squares and its error measure, on MLlib.

``LinearRegression`` with the normal-equation solver and no penalty is exact
OLS: one distributed aggregate builds the (d+1) x (d+1) Gram matrix, which is
solved on the driver. Scoring is a JVM projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_least_squares(train: DataFrame, features: Sequence[str], label: str):
    """Fit OLS with an intercept and no penalty; returns the MLlib model."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    vectors = VectorAssembler(inputCols=list(features), outputCol="_features").transform(
        train.select(*features, label))
    lr = LinearRegression(featuresCol="_features", labelCol=label, predictionCol="prediction",
                          solver="normal", regParam=0.0, elasticNetParam=0.0,
                          fitIntercept=True, standardization=False)
    return lr.fit(vectors)


def predict(model, df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``prediction`` = intercept + sum of weighted features.

    Computed as a column expression from the fitted coefficients (d + 1
    numbers), so scoring stays inside code generation.
    """
    expr = F.lit(float(model.intercept))
    for f, w in zip(features, model.coefficients.toArray()):
        expr = expr + F.col(f).cast("double") * F.lit(float(w))
    return df.withColumn("prediction", expr)


def rmse(predictions: DataFrame, label: str = "label", prediction: str = "prediction",
         by: Sequence[str] = ()) -> DataFrame:
    """Root mean squared error (and row count), overall or per group."""
    err = F.col(prediction) - F.col(label)
    aggs = [F.count(F.lit(1)).alias("documents"), F.sqrt(F.avg(err * err)).alias("rmse")]
    return predictions.groupBy(*by).agg(*aggs) if by else predictions.agg(*aggs)
