import datetime as dt
import random

from pyspark.sql import functions as F

from incidentlab.operators import sketches
from incidentlab.operators.versions import duplicate_report, latest_versions


def ts(day):
    return dt.datetime(2019, 1, day, tzinfo=dt.timezone.utc)


def test_latest_versions_and_duplicates(spark):
    rows = [(1, ts(1), "A"), (1, ts(3), None), (1, ts(2), "B"), (1, ts(3), None),
            (2, ts(1), "C"), (3, ts(5), "D"), (3, ts(5), "D")]
    df = spark.createDataFrame(rows, "eventid long, modified_at timestamp, gname string")
    latest = {r.eventid: r.gname for r in latest_versions(df).collect()}
    assert latest == {1: None, 2: "C", 3: "D"}
    dup = {r.eventid: (r.rows, r.versions, r.repeats) for r in duplicate_report(df).collect()}
    assert dup == {1: (4, 3, 1), 3: (2, 1, 1)}


def test_heavy_hitters_bounds(spark):
    rng = random.Random(5)
    values = ["Unknown"] * 3000 + [f"g{rng.randint(0, 3000)}" for _ in range(5000)] + \
        ["big"] * 200 + ["mid"] * 70 + [None] * 100
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "gname string").repartition(6)
    exact = {}
    for v in values:
        if v is not None:
            exact[v] = exact.get(v, 0) + 1
    n = sum(exact.values())
    got = {r.gname: r.estimated_count for r in sketches.heavy_hitters(df, "gname").collect()}
    for v, c in exact.items():
        if c >= 0.01 * n:
            assert v in got
        if v in got:
            assert c >= 0.005 * n and abs(got[v] - c) <= 0.001 * n


def test_approx_distinct_and_quantiles(spark):
    rows = [("A", f"g{i % 500}") for i in range(3000)] + [("B", None), ("C", "x")]
    df = spark.createDataFrame(rows, "country_txt string, gname string")
    est = {r.country_txt: (r.rows, r.estimate) for r in
           sketches.approx_distinct_by(df, "country_txt", "gname").collect()}
    assert est["B"] == (1, 0.0) and est["C"] == (1, 1.0)
    assert abs(est["A"][1] - 500) <= 25
    vals = [(float(i),) for i in range(1, 1001)] + [(float("nan"),), (None,)]
    q = spark.createDataFrame(vals, "nkill double").withColumn("r", F.lit("x"))
    out = sketches.approx_quantiles_by(q, "r", "nkill", [0.5, 0.9, 0.99], ["p50", "p90", "p99"]).first()
    assert out.n == 1000
    for got, p in ((out.p50, 0.5), (out.p90, 0.9), (out.p99, 0.99)):
        assert abs(got - p * 1000) <= 0.01 * 1000
