"""k-means clustering and silhouette on Spark.

Two paths:

- ``seeded_kmeans``: MLlib's k-means (k-means|| initialisation, seeded) for
  the exploratory clustering jobs.
- ``lloyd``: a fixed number of Lloyd rounds from given starting centres, for
  results that must be repeatable exactly. Any number of models share each
  round's single pass: tasks add up their rows per model and cluster, and only
  those few sums travel.

The silhouette uses squared Euclidean distance and needs no pairwise join:
the mean squared distance from x to cluster C is
``sum_j (x_j^2 - 2 x_j mean_j + meansq_j)`` over C's per-feature mean and mean
of squares, so one more pass is enough.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _flat(centers: Sequence[Sequence[float]]) -> Column:
    """All centres as one array literal. Array literals are passed to
    generated code by reference, so successive rounds (new centres, same
    shape) reuse the compiled code instead of compiling it again."""
    return F.lit([float(v) for c in centers for v in c])


def _distances(features: Sequence[str], centers: Sequence[Sequence[float]]) -> Column:
    """Array of squared Euclidean distances from a row to every centre."""
    flat = _flat(centers)
    d = len(features)
    out = []
    for i in range(len(centers)):
        terms = [(F.col(f) - flat[i * d + j]) * (F.col(f) - flat[i * d + j])
                 for j, f in enumerate(features)]
        out.append(sum(terms[1:], terms[0]))
    return F.array(*out)


def nearest_center(features: Sequence[str], centers: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest centre (Euclidean), ties to the lower index."""
    dists = _distances(features, centers)
    return (F.array_position(dists, F.array_min(dists)) - 1).cast("int")


def assign(df: DataFrame, features: Sequence[str], centers: Sequence[Sequence[float]],
           name: str = "cluster") -> DataFrame:
    """Add ``name``: each row's nearest centre."""
    return df.withColumn(name, nearest_center(features, centers))


def first_rows_by_key(df: DataFrame, key: str, order: str, features: Sequence[str],
                      k: int) -> list[list[float]]:
    """Features of the ``k`` smallest distinct keys, each at its first row in ``order``."""
    keys = [r[0] for r in df.select(key).distinct().orderBy(key).limit(k).collect()]
    values = F.array(*[F.col(f).cast("double") for f in features])
    rows = df.where(F.col(key).isin(keys)).groupBy(key).agg(F.min_by(values, order).alias("first"))
    return [list(r["first"]) for r in rows.orderBy(key).collect()]


def _measure(features: Sequence[str], models: list[np.ndarray], moments: list | None):
    """Sums per model and cluster over a partition: rows, features, squares, errors, silhouettes."""
    def run(batches):
        totals = [np.zeros((len(m), 2 * len(features) + 3)) for m in models]
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]).astype(float)
            for i, centers in enumerate(models):
                apart = np.stack([((x - c) ** 2).sum(1) for c in centers], axis=1)
                nearest = apart.argmin(1)
                worth = silhouettes(x, nearest, *moments[i]) if moments else np.zeros(len(x))
                parts = np.column_stack([np.ones(len(x)), x, x * x, apart.min(1), worth])
                np.add.at(totals[i], nearest, parts)
        rows = [(i, c, list(t)) for i, table in enumerate(totals) for c, t in enumerate(table)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(v, t) for v, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.list_(pa.float64())))],
            ["model", "cluster", "sums"])

    return run


def silhouettes(x: np.ndarray, cluster: np.ndarray, n: np.ndarray, mean: np.ndarray,
                meansq: np.ndarray) -> np.ndarray:
    """Silhouette of each row from the clusters' sizes, means and means of squares."""
    apart = (x * x).sum(1)[:, None] - 2 * x @ mean.T + meansq.sum(1)
    own = apart[np.arange(len(x)), cluster] * n[cluster] / np.maximum(n[cluster] - 1, 1)
    apart[np.arange(len(x)), cluster] = np.inf
    other = np.where(n > 0, apart, np.inf).min(1)
    top = np.maximum(own, other)
    usable = (n[cluster] > 1) & np.isfinite(other) & (top != 0)
    return np.where(usable, (other - own) / np.where(usable, top, 1), 0.0)


def _totals(df: DataFrame, features: Sequence[str], models: list[np.ndarray],
            moments: list | None = None) -> list[np.ndarray]:
    """The sums of :func:`_measure` over all rows, in one pass for all models."""
    width = 2 * len(features) + 3
    parts = df.select(*features).mapInArrow(_measure(features, models, moments),
                                            "model int, cluster int, sums array<double>")
    totals = [np.zeros((len(m), width)) for m in models]
    for row in parts.groupBy("model", "cluster").agg(
            F.array(*[F.sum(F.col("sums")[j]) for j in range(width)]).alias("sums")).collect():
        totals[row.model][row.cluster] = row.sums
    return totals


def lloyd(df: DataFrame, features: Sequence[str], starts: Sequence[Sequence[Sequence[float]]],
          rounds: int = 3) -> list[np.ndarray]:
    """Centres of one k-means per entry of ``starts``, after ``rounds`` of assignment and mean update.

    A cluster without rows keeps its centre. ``df`` is read once per round;
    pass a written table.
    """
    models = [np.array(centers, dtype=float).reshape(-1, len(features)) for centers in starts]
    for _ in range(rounds):
        found = _totals(df, features, models)
        models = [np.where(t[:, :1] > 0, t[:, 1:len(features) + 1] / np.maximum(t[:, :1], 1), m)
                  for t, m in zip(found, models)]
    return models


@dataclass
class Fit:
    """How rows fall to given centres."""

    sizes: list[int]
    sse: float  # summed squared distances to the own centre
    silhouette: float | None  # mean over all rows


def measure(df: DataFrame, features: Sequence[str], models: Sequence[np.ndarray]) -> list[Fit]:
    """Cluster sizes, within-cluster error and mean silhouette of each model, in two passes.

    For a row in cluster A of n rows, a is its mean distance to A's other
    rows and b the least mean distance to another non-empty cluster;
    s = (b - a) / max(a, b), or 0 when n = 1 or max(a, b) = 0.
    """
    models = [np.array(centers, dtype=float) for centers in models]
    d = len(features)
    found = _totals(df, features, models)
    moments = [(t[:, 0], *np.split(t[:, 1:2 * d + 1] / np.maximum(t[:, :1], 1), 2, axis=1)) for t in found]
    worth = _totals(df, features, models, moments)
    return [Fit(t[:, 0].astype(int).tolist(), float(t[:, 2 * d + 1].sum()),
                float(w[:, -1].sum() / w[:, 0].sum()) if w[:, 0].sum() else None) for t, w in zip(found, worth)]


def seeded_kmeans(df: DataFrame, features: Sequence[str], k: int = 5, seed: int = 1,
                  max_iter: int = 20, tol: float = 1e-4):
    """MLlib k-means (k-means|| start, seeded) on the given feature columns.

    Returns the fitted model and ``df`` with ``features`` (vector) and
    ``prediction`` added.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(df)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol).fit(vectors)
    return model, model.transform(vectors)
