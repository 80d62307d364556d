"""Queries without reference SQL, checked on sf0.01 against exact Python
computations, stated error bounds or the jobs they must agree with."""

import json
import math
import os

import pyarrow.parquet as pq
import pytest

from incidentlab.plans import classification, clustering, export_reports


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def export_rows(folder):
    return pq.read_table(os.path.join(folder, "incident_export.parquet")).to_pylist()


def latest(rows):
    best = {}
    for r in rows:
        cur = best.get(r["eventid"])
        if cur is None or r["modified_at"] > cur["modified_at"]:
            best[r["eventid"]] = r
    return list(best.values())


def test_sketches_within_stated_error(spark, folder, export_rows):
    groups = {}
    for r in export_rows:
        if r["gname"] is not None:
            groups[r["gname"]] = groups.get(r["gname"], 0) + 1
    n = sum(groups.values())
    top = {r.gname: r.estimated_count for r in export_reports.approx_top_groups(spark, folder).collect()}
    for g, c in groups.items():
        if c >= 0.01 * n:
            assert g in top
    for g, est in top.items():
        assert groups[g] >= 0.005 * n and abs(est - groups[g]) <= 0.001 * n

    distinct = {}
    rows_per = {}
    for r in export_rows:
        rows_per[r["country_txt"]] = rows_per.get(r["country_txt"], 0) + 1
        if r["gname"] is not None:
            distinct.setdefault(r["country_txt"], set()).add(r["gname"])
    for r in export_reports.approx_distinct_groups_by_country(spark, folder).collect():
        exact = len(distinct.get(r.country_txt, ()))
        assert r.rows == rows_per[r.country_txt]
        assert abs(r.groups_estimate - exact) <= 0.05 * exact

    values = {}
    for r in latest(export_rows):
        if r["nkill"] is not None and not math.isnan(r["nkill"]):
            values.setdefault(r["region_txt"], []).append(r["nkill"])
    for r in export_reports.approx_casualty_quantiles(spark, folder).collect():
        vals = sorted(values[r.region_txt])
        assert r.n == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - q * len(vals)) for k in ranks) <= 0.01 * len(vals)


def parse_doc(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def test_seeded_clustering_invariants(spark, folder):
    encoded = classification.encode_features(spark, folder).count()
    sizes = clustering.cluster_sizes(spark, folder).collect()
    assert sum(r.size for r in sizes) == encoded and len(sizes) <= 5
    records = clustering.cluster_records(spark, folder)
    assert records.count() == encoded
    assert {r.prediction for r in records.select("prediction").distinct().collect()} <= set(range(5))


def test_accuracy_reports_agree(spark, folder):
    all_labels = {r.label_column: r for r in classification.classify_column_all_labels(spark, folder).collect()}
    single = {r.job: r for r in classification.classification_accuracy(spark, folder).collect()}
    a, b = all_labels["targtype1_txt"], single["classify_target_type"]
    assert (a.test_rows, a.correct) == (b.test_rows, b.correct)
    assert len(all_labels) == 12 and all(r.test_rows > 0 for r in all_labels.values())
    err = classification.regress_target_code_rmse(spark, folder).first()
    assert err.test_rows == classification.regress_target_code(spark, folder).count()
