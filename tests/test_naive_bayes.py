import math
import random

import numpy as np

from incidentlab.operators import naive_bayes as nb


def test_missing_class_keeps_label_values(spark):
    rows = [(0.0, 3.0, 0.0), (0.0, 2.0, 1.0), (2.0, 0.0, 4.0)]
    df = spark.createDataFrame(rows, "label double, x1 double, x2 double")
    model = nb.fit(df, ["x1", "x2"])
    params = {r.label: r for r in model.collect()}
    assert math.isclose(math.exp(params[0.0].log_prior), 3 / 5)
    assert math.isclose(math.exp(params[2.0].log_prior), 2 / 5)
    assert np.allclose(np.exp(params[0.0].theta), [3 / 4, 1 / 4])
    assert np.allclose(np.exp(params[2.0].theta), [1 / 6, 5 / 6])
    preds = nb.predict(model, df, ["x1", "x2"])
    assert [r.prediction for r in preds.orderBy("x1").collect()] == [2.0, 0.0, 0.0]
    acc = nb.accuracy(preds).first()
    assert (acc.test_rows, acc.correct, acc.accuracy_pct) == (3, 3, 100.0)
    table = nb.model_table(model, ["x1", "x2"]).collect()
    assert len(table) == 4 and {r.feature for r in table} == {"x1", "x2"}


def brute_force(train, test, d):
    labels = sorted({r[0] for r in train})
    n = len(train)
    out = []
    stats = {}
    for c in labels:
        rows = [r for r in train if r[0] == c]
        s = [sum(r[1 + j] for r in rows) for j in range(d)]
        prior = math.log((len(rows) + 1) / (n + len(labels)))
        theta = [math.log((s[j] + 1) / (sum(s) + d)) for j in range(d)]
        stats[c] = (prior, theta)
    for r in test:
        best, best_c = None, None
        for c in labels:
            prior, theta = stats[c]
            score = sum(r[1 + j] * theta[j] for j in range(d)) + prior
            if best is None or score > best:
                best, best_c = score, c
        out.append(best_c)
    return out


def test_scoring_matches_brute_force_across_blocks(spark, monkeypatch):
    rng = random.Random(3)
    d = 4
    train = [(float(rng.randint(0, 40)), *[float(rng.randint(0, 9)) for _ in range(d)]) for _ in range(600)]
    test = [(float(i), *[float(rng.randint(0, 9)) for _ in range(d)]) for i in range(300)]
    cols = "label double, " + ", ".join(f"x{j} double" for j in range(d))
    feats = [f"x{j}" for j in range(d)]
    model = nb.fit(spark.createDataFrame(train, cols), feats)
    monkeypatch.setattr(nb, "CLASS_BLOCK", 7)
    preds = nb.predict(model, spark.createDataFrame(test, cols), feats).orderBy("label").collect()
    assert [r.prediction for r in preds] == brute_force(train, test, d)


def test_bounds_leave_predictions_and_ties_as_they_are(spark, monkeypatch):
    rng = np.random.default_rng(5)
    d, n_classes = 5, 300
    thetas = np.round(np.log(rng.dirichlet(np.ones(d) * 0.5, n_classes) + 0.01), 1)
    thetas[200:] = thetas[:100]  # ties between far apart labels
    priors = np.round(rng.normal(-3, 1, n_classes), 1)
    priors[200:] = priors[:100]
    x = np.vstack([rng.integers(-3, 40, (400, d)), rng.integers(0, 5, (200, d)) * 1000, np.zeros((2, d))]).astype(float)
    scores = np.zeros((len(x), n_classes))
    for j in range(d):
        scores += x[:, j:j + 1] * thetas[:, j]
    expected = np.argmax(scores + priors, axis=1)
    names = [f"x{j}" for j in range(d)]
    model = spark.createDataFrame([(float(c), float(priors[c]), thetas[c].tolist()) for c in range(n_classes)],
                                  "label double, log_prior double, theta array<double>")
    rows = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)] + [(-1, float("nan"), *[1.0] * (d - 1))],
                                 "id int, " + ", ".join(f"{c} double" for c in names))
    for block, cells in ((8, nb.GROUP_CELLS), (64, nb.GROUP_CELLS), (8, 100 * (d + 2))):
        monkeypatch.setattr(nb, "CLASS_BLOCK", block)
        monkeypatch.setattr(nb, "GROUP_CELLS", cells)
        found = {r.id: r.prediction for r in nb.predict(model, rows, names).collect()}
        assert found.pop(-1) is None
        assert [found[i] for i in range(len(x))] == expected.tolist()


def test_probabilities_count_every_class_in_tasks_of_limited_work(spark, monkeypatch):
    rng = np.random.default_rng(8)
    d, n_classes, n_rows = 4, 300, 500
    thetas = np.log(rng.dirichlet(np.ones(d), n_classes))
    priors = rng.normal(-3, 1, n_classes)
    thetas[200:], priors[200:] = thetas[:100], priors[:100]  # ties between far apart labels
    x = rng.integers(0, 60, (n_rows, d)).astype(float)
    scores = sum(x[:, j:j + 1] * thetas[:, j] for j in range(d)) + priors
    expected = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
    names = [f"x{j}" for j in range(d)]
    model = spark.createDataFrame([(float(c), float(priors[c]), thetas[c].tolist()) for c in range(n_classes)],
                                  "label double, log_prior double, theta array<double>")
    rows = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)],
                                 "id int, " + ", ".join(f"{c} double" for c in names)).coalesce(1)
    monkeypatch.setattr(nb, "TASK_CELLS", n_rows * n_classes // 10)
    for cells in (nb.GROUP_CELLS, 170 * (d + 2)):
        monkeypatch.setattr(nb, "GROUP_CELLS", cells)
        scored = nb.predict(model, rows, names, probability=True)
        if cells > n_classes * (d + 2):
            assert scored.rdd.getNumPartitions() == 10
        found = {r.id: r for r in scored.collect()}
        assert [found[i].prediction for i in range(n_rows)] == np.argmax(scores, axis=1).tolist()
        assert np.allclose([found[i].probability for i in range(n_rows)], expected, rtol=1e-12, atol=0)
