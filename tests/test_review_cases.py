"""Rows that are easy to get wrong: trailing text, number spellings, line ends, model blocks."""

import datetime as dt

from incidentlab.operators import naive_bayes as nb
from incidentlab.plans import line_counts
from incidentlab.schema import LINE_FIELDS


def docs(spark, bodies):
    at = dt.datetime(2020, 1, 1)
    return spark.createDataFrame([(str(i), b, at) for i, b in enumerate(bodies)],
                                 "doc_id string, body string, exported_at timestamp")


def test_only_one_carriage_return_ends_a_line(spark):
    value = ",".join(["1"] * 12 + ["x"])
    lines = spark.createDataFrame([("f", 1, value + "\r"), ("f", 2, value + "\r\r")],
                                  "file_name string, line_no bigint, value string")
    rows, _ = line_counts.parse_incident_lines(lines)
    assert [r[LINE_FIELDS[-1]] for r in rows.orderBy("line_no").collect()] == ["x", "x\r"]


def test_predictions_do_not_depend_on_blocks_and_groups(spark, monkeypatch):
    rows = [(i, float(i % 23), float(i % 7), float(i % 5), float(i % 3)) for i in range(200)]
    df = spark.createDataFrame(rows, "id int, label double, x double, y double, z double")
    model = nb.fit(df, ["x", "y", "z"])
    predicted = lambda: {r.id: r.prediction for r in nb.predict(model, df, ["x", "y", "z"]).collect()}
    whole = predicted()
    monkeypatch.setattr(nb, "CLASS_BLOCK", 2)
    monkeypatch.setattr(nb, "GROUP_CELLS", 25)
    assert predicted() == whole and len(whole) == 200
