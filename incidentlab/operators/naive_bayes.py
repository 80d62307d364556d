"""Multinomial Naive Bayes with Laplace smoothing, fitted and scored on Spark.

Fitting is one grouped aggregate: per class, the row count and the sum of
every feature (partial aggregation on the map side, so a class holding a
third of the rows costs no more than any other). The parameters
``log_prior[c] = ln((n[c] + a) / (N + C a))`` and
``log_theta[c, j] = ln((s[c, j] + a) / (sum_j s[c, j] + D a))`` are column
expressions over that small per-class table.

Scoring needs, per row, the best of C class scores. Classes with similar
parameters form blocks, and the extremes of a block bound all its scores. A row
is scored against the block with the highest bound first, and then only against
blocks whose bound reaches the best score so far, which leaves most classes of
a large model out. The result is that of scoring every class.

A probability needs the sum over all classes, so there the work is rows times
classes, and more incidents also name more groups. Scores then come as matrix
products of a few rows and classes at a time, exponentials are taken only where
they reach the sum's last digit, and rows are dealt out so that more work makes
more tasks, not longer ones.

Models of any size are broadcast in groups of a fixed size. Each group is one
``mapInPandas`` pass without a shuffle. Between two groups the rows are written
out, so neither the driver nor a task ever holds more than one group. Predictions are class values, never positions, so classes absent from
training cannot shift them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlab.session import write_scratch

# Numbers (classes x features) in a broadcast group.
GROUP_CELLS = 8_000_000
# Most classes in a block that shares its bounds.
CLASS_BLOCK = 64
# Cells (rows x classes, and rows x blocks) handled at once inside a task.
SCORE_CELLS = 2_000_000
# Rows and classes in a matrix product; its scores stay in a core's cache.
TILE = 128
# Most cells (rows x classes) in a task when every class counts.
TASK_CELLS = 1_000_000_000


def class_statistics(train: DataFrame, features: Sequence[str], label: str = "label") -> DataFrame:
    """``label, n, s_0..s_{D-1}`` per class present in ``train``."""
    return train.groupBy(label).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.col(f).cast("double")).alias(f"s_{j}") for j, f in enumerate(features)])


def fit(train: DataFrame, features: Sequence[str], label: str = "label",
        smoothing: float = 1.0) -> DataFrame:
    """Fitted parameters, one row per class: ``label, log_prior, theta``
    (an array of ``log_theta`` in feature order)."""
    stats = write_scratch(class_statistics(train, features, label), "class-sums")
    totals = stats.agg(F.sum("n").alias("N"), F.count(F.lit(1)).alias("C")).first()
    n_rows, n_classes = (totals["N"] or 0), (totals["C"] or 0)
    d = len(features)
    a = float(smoothing)
    s_total = sum((F.col(f"s_{j}") for j in range(d)), F.lit(0.0))
    log_prior = F.log((F.col("n") + F.lit(a)) / F.lit(n_rows + n_classes * a))
    theta = F.array(*[F.log((F.col(f"s_{j}") + F.lit(a)) / (s_total + F.lit(d * a)))
                      for j in range(d)])
    return stats.select(F.col(label).cast("double").alias("label"),
                        log_prior.alias("log_prior"), theta.alias("theta"))


def model_table(model: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row per class and feature: ``label, feature, log_prior, log_theta``."""
    names = F.array(*[F.lit(f) for f in features])
    pairs = F.arrays_zip(names.alias("feature"), F.col("theta").alias("log_theta"))
    return model.select("label", "log_prior", F.explode(pairs).alias("p")).select(
        "label", F.col("p.feature").alias("feature"), "log_prior",
        F.col("p.log_theta").alias("log_theta"))


def _groups(model: DataFrame, d: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Labels, priors and thetas of the classes in label order, a group at a time."""
    size = max(1, GROUP_CELLS // (d + 2))
    left = model
    while True:
        group = left.orderBy("label").limit(size).toPandas()
        if len(group):
            yield (group["label"].to_numpy(), group["log_prior"].to_numpy(),
                   np.array(group["theta"].tolist(), dtype="float64").reshape(len(group), d))
        if len(group) < size:
            return
        left = model.where(F.col("label") > float(group["label"].iloc[-1]))


def _similar_classes(thetas: np.ndarray, size: int) -> list[np.ndarray]:
    """Split the classes in half along their widest parameter until blocks have at most ``size``."""
    blocks, left = [], [np.arange(len(thetas))]
    while left:
        block = left.pop()
        if len(block) <= size:
            blocks.append(np.sort(block))
            continue
        widest = np.argmax(np.ptp(thetas[block], axis=0)) if thetas.shape[1] else 0
        order = block[np.argsort(thetas[block, widest], kind="stable")] if thetas.shape[1] else block
        left += [order[:len(order) // 2], order[len(order) // 2:]]
    return blocks


def _weighted(x: np.ndarray, thetas: np.ndarray, priors: np.ndarray) -> np.ndarray:
    """Scores of rows ``x`` for classes, always added up in the same order."""
    scores = np.zeros((len(x), len(priors)))
    for j in range(x.shape[1]):
        scores += x[:, j:j + 1] * thetas[:, j][None, :]
    return scores + priors[None, :]


def _bounds(x: np.ndarray, low: np.ndarray, high: np.ndarray, priors: np.ndarray) -> np.ndarray:
    """No class of a block scores more than this, rounding included."""
    reach = _weighted(np.maximum(x, 0), high, priors) + _weighted(np.minimum(x, 0), low, 0 * priors)
    return reach + 1e-9 * (1 + _weighted(np.abs(x), np.maximum(np.abs(low), np.abs(high)), np.abs(priors)))


def _add_up(x: np.ndarray, labels: np.ndarray, priors: np.ndarray, thetas: np.ndarray, tiles: list[np.ndarray],
            best: np.ndarray, found: np.ndarray, mass: np.ndarray) -> None:
    """Take all classes into the best score, its label and the summed exponentials of a few rows.

    ``tiles`` hold ``thetas`` and ``priors`` as matrix columns. Products may
    round equal classes differently, so those next to the best are scored once
    more in a fixed order, and ties stay ties.
    """
    wide = np.hstack([x, np.ones((len(x), 1))])
    slack = 1e-12 * (1 + np.abs(x) @ np.abs(thetas).max(axis=0) + np.abs(priors).max())
    # All terms below this share of the best one add up to less than its rounding.
    faint = np.log(np.finfo(float).eps / 2 / len(priors))
    highest, near = best.copy(), []
    for i, tile in enumerate(tiles):
        scores = wide @ tile
        top = np.maximum(highest, scores.max(axis=1))
        mass *= np.exp(highest - top)
        highest = top
        scores -= top[:, None]
        cells = np.flatnonzero(scores > faint)
        rows, terms = cells // scores.shape[1], scores.ravel()[cells]
        mass += np.bincount(rows, np.exp(terms), minlength=len(x))
        close = terms >= -slack[rows]
        near.append((rows[close], cells[close] % scores.shape[1] + i * TILE))
    rows, classes = map(np.concatenate, zip(*near))
    exact = np.zeros(len(rows))
    for j in range(x.shape[1]):
        exact += x[rows, j] * thetas[classes, j]
    exact += priors[classes]
    order = np.lexsort((labels[classes], -exact, rows))
    rows, first = np.unique(rows[order], return_index=True)
    top, label = exact[order][first], labels[classes[order][first]]
    better = (top > best[rows]) | ((top == best[rows]) & (label < found[rows]))
    best[rows[better]], found[rows[better]] = top[better], label[better]
    mass *= np.exp(highest - best)


def _score_group(features: Sequence[str], group, block: int):
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        labels, priors, thetas = group.value
        matrix = np.vstack([thetas.T, priors])
        tiles = [np.ascontiguousarray(matrix[:, i:i + TILE]) for i in range(0, len(priors), TILE)]
        blocks = _similar_classes(thetas, block)
        low, high = (np.array([pick(thetas[b], axis=0) for b in blocks]) for pick in (np.min, np.max))
        top_priors = np.array([priors[b].max() for b in blocks])
        step = max(1, SCORE_CELLS // max(block, len(blocks)))
        for batch in batches:
            x = batch[list(features)].to_numpy(dtype="float64")
            best_score = batch["_nb_score"].to_numpy(dtype="float64", copy=True)
            best_label = batch["prediction"].to_numpy(dtype="float64", copy=True)
            mass = batch["_nb_mass"].to_numpy(dtype="float64", copy=True) if "_nb_mass" in batch else None

            def visit(rows: np.ndarray, classes: np.ndarray) -> None:
                scores = _weighted(x[rows], thetas[classes], priors[classes])
                pick = np.argmax(scores, axis=1)  # first maximum: lowest class wins ties
                top, found = scores[np.arange(len(scores)), pick], labels[classes][pick]
                better = (top > best_score[rows]) | ((top == best_score[rows]) & (found < best_label[rows]))
                best_score[rows[better]], best_label[rows[better]] = top[better], found[better]

            if mass is not None:
                for start in range(0, len(x), TILE):
                    few = slice(start, start + TILE)
                    _add_up(x[few], labels, priors, thetas, tiles, best_score[few], best_label[few], mass[few])
                yield batch.assign(_nb_score=best_score, prediction=best_label, _nb_mass=mass)
                continue
            for start in range(0, len(x), step):
                rows = np.arange(start, min(start + step, len(x)))
                if len(blocks) == 1:
                    visit(rows, blocks[0])
                    continue
                bounds = _bounds(x[rows], low, high, top_priors)
                first = np.argmax(bounds, axis=1)
                for i in np.unique(first):
                    visit(rows[first == i], blocks[i])
                for i, classes in enumerate(blocks):
                    open_rows = rows[(first != i) & (bounds[:, i] >= best_score[rows])]
                    if len(open_rows):
                        visit(open_rows, classes)
            yield batch.assign(_nb_score=best_score, prediction=best_label)

    return score


def share(model: DataFrame, features: Sequence[str]) -> list[Broadcast]:
    """The classes of a model, broadcast once for many calls of :func:`predict`."""
    return [model.sparkSession.sparkContext.broadcast(group) for group in _groups(model, len(features))]


def predict(model: DataFrame | list[Broadcast], df: DataFrame, features: Sequence[str],
            probability: bool = False) -> DataFrame:
    """Add ``prediction``: the class with the highest score, lowest class on
    ties (null without classes). The model is the output of :func:`fit`
    or of :func:`share`.

    With ``probability``, also add the predicted class's share of the summed
    exponentials of all class scores. The sum travels relative to the best
    score so far, so it neither overflows nor vanishes. The rows of ``df`` are
    counted first, to deal them out in tasks of limited work.
    """
    out = df.withColumn("_nb_score", F.lit(float("-inf"))).withColumn(
        "prediction", F.lit(None).cast("double"))
    n_rows = 0
    if probability:
        out, n_rows = out.withColumn("_nb_mass", F.lit(0.0)), df.count()
    schema = out.schema
    broadcast = df.sparkSession.sparkContext.broadcast
    groups = model if isinstance(model, list) else map(broadcast, _groups(model, len(features)))
    for i, shared in enumerate(groups):
        if i:
            out = write_scratch(out, "scored")
        tasks = math.ceil(n_rows * len(shared.value[0]) / TASK_CELLS)
        if tasks > 1:
            out = out.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism))
        out = out.mapInPandas(_score_group(features, shared, CLASS_BLOCK), schema)
    if probability:
        out = out.withColumn("probability", F.try_divide(F.lit(1.0), "_nb_mass")).drop("_nb_mass")
    return out.drop("_nb_score")


def accuracy(predictions: DataFrame, label: str = "label",
             prediction: str = "prediction") -> DataFrame:
    """One row: ``test_rows``, ``correct`` and ``accuracy_pct`` (x 100)."""
    return predictions.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col(label) == F.col(prediction)).alias("correct"),
    ).select("test_rows", "correct",
             (F.lit(100.0) * F.col("correct") / F.col("test_rows")).alias("accuracy_pct"))
