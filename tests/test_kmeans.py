import itertools
import math
import random

from incidentlab.operators import kmeans as km


def points(spark, pts):
    return spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)],
                                 "id long, x double, y double")


def test_fixed_start_and_silhouette(spark):
    df = points(spark, [(0, 0), (2, 0), (10, 0), (12, 0), (30, 0)])
    centers, other = km.lloyd(df, ["x", "y"], [[[0, 0], [10, 0], [30, 0]], [[1, 0]]], rounds=3)
    assert sorted(c[0] for c in centers) == [1.0, 11.0, 30.0] and other[0][0] == 10.8
    found, single = km.measure(df, ["x", "y"], [centers, other])
    assert found.sizes == [2, 2, 1] and single.sizes == [5] and math.isclose(found.sse, 4)
    assert math.isclose(found.silhouette, (2 * (1 - 4 / 122) + 2 * (1 - 4 / 82)) / 5, rel_tol=1e-9)
    assert single.silhouette == 0


def test_empty_cluster_keeps_center_and_ties_go_low(spark):
    df = points(spark, [(0, 0), (2, 0)])
    centers = km.lloyd(df, ["x", "y"], [[[1, 0], [1, 0], [100, 0]]], rounds=2)[0].tolist()
    assert centers[1] == [1.0, 0.0] and centers[2] == [100.0, 0.0]
    assert {r.cluster for r in km.assign(df, ["x", "y"], centers).collect()} == {0}
    assert km.measure(df, ["x", "y"], [centers])[0].sizes == [2, 0, 0]


def test_without_rows(spark):
    df = points(spark, [])
    centers = km.lloyd(df, ["x", "y"], [[[1, 0]], []])
    assert [fit.silhouette for fit in km.measure(df, ["x", "y"], centers)] == [None, None]


def brute_silhouette(pts, labels):
    total = 0.0
    for i, p in enumerate(pts):
        own = [q for j, q in enumerate(pts) if labels[j] == labels[i] and j != i]
        if not own:
            continue
        d = lambda a, b: sum((u - v) ** 2 for u, v in zip(a, b))
        a = sum(d(p, q) for q in own) / len(own)
        b = min(sum(d(p, q) for j, q in enumerate(pts) if labels[j] == c) /
                sum(1 for lab in labels if lab == c) for c in set(labels) if c != labels[i])
        m = max(a, b)
        total += 0 if m == 0 else (b - a) / m
    return total / len(pts)


def test_silhouette_matches_pairwise(spark):
    rng = random.Random(11)
    pts = [(rng.uniform(0, 10), rng.uniform(0, 10)) for _ in range(120)]
    df = points(spark, pts)
    centers = km.lloyd(df, ["x", "y"], [[list(p) for p in pts[:4]]], rounds=3)[0].tolist()
    assigned = km.assign(df, ["x", "y"], centers).orderBy("id").collect()
    labels = [r.cluster for r in assigned]
    ours = km.measure(df, ["x", "y"], [centers])[0].silhouette
    assert math.isclose(ours, brute_silhouette(pts, labels), rel_tol=1e-9, abs_tol=1e-12)


def test_first_rows_by_key_skips_repeats(spark):
    rows = [(1, 5, 1.0), (1, 3, 2.0), (1, 4, 3.0), (2, 1, 4.0), (3, 1, 5.0)] + \
        [(1, 9, 9.0)] * 30
    df = spark.createDataFrame(rows, "eventid long, modified_at long, x double")
    assert km.first_rows_by_key(df, "eventid", "modified_at", ["x"], 3) == [[2.0], [4.0], [5.0]]
    assert list(itertools.chain(*km.first_rows_by_key(df, "eventid", "modified_at", ["x"], 5))) == [2.0, 4.0, 5.0]
