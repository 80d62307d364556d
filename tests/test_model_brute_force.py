"""Model jobs checked against numpy over sf0.01, with the encoding computed
independently by the reference SQL in DuckDB."""

import os

import duckdb
import numpy as np
import pytest

from incidentlab.plans import classification, clustering

FEATURES = clustering.FEATURES


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def encoded(folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW incident_export AS SELECT * FROM '{folder}/incident_export.parquet'")
    rows = con.execute(f"SELECT eventid, epoch_us(modified_at) AS m, {', '.join(FEATURES)} "
                       f"FROM ({classification.ENCODE_FEATURES_SQL})").fetchall()
    return rows


def lloyd(x, ids, mods, k, rounds=3):
    order = sorted(range(len(ids)), key=lambda i: (ids[i], mods[i]))
    starts, seen = [], set()
    for i in order:
        if ids[i] not in seen:
            seen.add(ids[i])
            starts.append(x[i])
        if len(starts) == k:
            break
    c = np.array(starts, dtype=float)
    for _ in range(rounds):
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        lab = d.argmin(axis=1)
        c = np.array([x[lab == j].mean(axis=0) if (lab == j).any() else c[j] for j in range(k)])
    d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    return c, d.argmin(axis=1), d.min(axis=1).sum()


def silhouette(x, lab):
    sq = (x ** 2).sum(axis=1)
    d = sq[:, None] + sq[None, :] - 2 * x @ x.T
    np.maximum(d, 0, out=d)
    clusters = sorted(set(lab))
    n = len(x)
    mean_to = np.stack([d[:, lab == c].mean(axis=1) for c in clusters], axis=1)
    sizes = np.array([(lab == c).sum() for c in clusters])
    s = np.zeros(n)
    for i in range(n):
        own = clusters.index(lab[i])
        if sizes[own] == 1:
            continue
        a = mean_to[i, own] * sizes[own] / (sizes[own] - 1)
        b = min(mean_to[i, j] for j in range(len(clusters)) if j != own)
        m = max(a, b)
        s[i] = 0 if m == 0 else (b - a) / m
    return s.mean()


def test_fixed_start_kmeans_and_silhouette(spark, folder, encoded):
    ids = [r[0] for r in encoded]
    mods = [r[1] for r in encoded]
    x = np.array([r[2:] for r in encoded], dtype=float)
    centers, labels, _ = lloyd(x, ids, mods, 5)
    got = {r.cluster: r for r in clustering.kmeans_fixed_init(spark, folder).collect()}
    for j in range(5):
        assert np.allclose(got[j].center, centers[j], rtol=1e-9, atol=1e-9)
        assert got[j].size == int((labels == j).sum())
    sil = clustering.silhouette_fixed_init(spark, folder).first().silhouette
    assert abs(sil - silhouette(x, labels)) < 1e-9


def test_k_sweep(spark, folder, encoded):
    ids = [r[0] for r in encoded]
    mods = [r[1] for r in encoded]
    x = np.array([r[2:] for r in encoded], dtype=float)
    got = {r.k: r for r in clustering.kmeans_k_sweep(spark, folder).collect()}
    for k in (2, 5, 8):
        _, labels, sse = lloyd(x, ids, mods, k)
        assert abs(got[k].sse - sse) <= 1e-9 * max(1.0, sse)
        assert abs(got[k].silhouette - silhouette(x, labels)) < 1e-9


def test_target_code_regression(spark, folder, encoded):
    import hashlib

    names = FEATURES
    label = names.index("targtype1_txt_indexed")
    x = np.array([r[2:] for r in encoded], dtype=float)
    bucket = np.array([int(hashlib.md5(f"42:{r[0]}".encode()).hexdigest()[:8], 16) % 10000
                       for r in encoded])
    feats = [i for i in range(len(names)) if i != label]
    train = bucket < 7000
    a = np.column_stack([np.ones(train.sum()), x[train][:, feats]])
    coef, *_ = np.linalg.lstsq(a, x[train][:, label], rcond=None)
    test = ~train
    expected = np.column_stack([np.ones(test.sum()), x[test][:, feats]]) @ coef
    got = classification.regress_target_code(spark, folder).collect()
    assert len(got) == test.sum()
    ids = [r[0] for r, kept in zip(encoded, test) if kept]
    assert np.allclose([p for _, p in sorted((r.eventid, r.prediction) for r in got)],
                       [p for _, p in sorted(zip(ids, expected))], rtol=1e-6, atol=1e-6)
