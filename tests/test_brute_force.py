"""Jobs without reference SQL, checked against plain Python over sf0.01."""

import csv
import os

import pyarrow.parquet as pq
import pytest

from incidentlab.functions import csv_field, csv_tokens
from incidentlab.plans import line_counts as lc
from incidentlab.schema import HEADER_TEXT, LINE_FIELDS, LINE_INT_FIELDS, NA_TOKENS

WS = " \t\n\r\f\v"


@pytest.fixture(scope="module")
def lines(data_root):
    table = pq.read_table(os.path.join(data_root, "sf0.01", "incident_lines.parquet"))
    return table.to_pylist()


def parse(line):
    return next(csv.reader([line]), [""]) if line else [""]


def test_reconciliation_matches_python(spark, data_root, lines):
    text, parsed = {}, {}
    for row in lines:
        t = row["value"].strip(WS)
        fields = t.split(",")
        if len(fields) == 13 and t != HEADER_TEXT:
            key = fields[2].lstrip(WS)
            if key and "\t" not in key:
                text[key] = text.get(key, 0) + 1
        if t and t != HEADER_TEXT:
            f = parse(t)
            if len(f) <= 13 and len(f) > 2 and f[2] not in ("", "NA", "NULL", "n/a", "nan", "None"):
                parsed[f[2]] = parsed.get(f[2], 0) + 1
    expected = {k: (text.get(k, 0), parsed.get(k, 0), parsed.get(k, 0) - text.get(k, 0))
                for k in set(text) | set(parsed)}
    got = {r.country_txt: (r.text_count, r.csv_count, r.difference)
           for r in lc.compare_text_and_csv_counts(spark, os.path.join(data_root, "sf0.01")).collect()}
    assert got == expected


def to_int(x):
    try:
        return int(x.strip(WS)) if x.strip(WS).lstrip("+-").isdigit() else None
    except ValueError:
        return None


def test_typed_load_matches_python(spark, data_root, lines):
    expected, quarantined = {}, set()
    for row in lines:
        v = row["value"][:-1] if row["value"].endswith("\r") else row["value"]
        if not v.strip(WS) or v == HEADER_TEXT:
            continue
        f = parse(v)
        key = (row["file_name"], row["line_no"])
        if len(f) > 13:
            quarantined.add(key)
            continue
        f = f + [None] * (13 - len(f))
        out = []
        for name, x in zip(LINE_FIELDS, f):
            x = None if x is None or x in NA_TOKENS else x
            out.append(to_int(x) if (name in LINE_INT_FIELDS and x is not None) else x)
        expected[key] = tuple(out)
    rows, quarantine = lc.parse_incident_lines(lc.read_lines(spark, os.path.join(data_root, "sf0.01")))
    got = {(r.file_name, r.line_no): tuple(r[c] for c in LINE_FIELDS) for r in rows.collect()}
    assert got == expected
    assert {(r.file_name, r.line_no) for r in quarantine.collect()} == quarantined


def test_indexed_fields_match_python(spark, lines):
    sample = [r["value"] for r in lines[:500]]
    df = spark.createDataFrame([(v,) for v in sample], "value string")
    toks = csv_tokens("value")
    out = df.select("value", *[csv_field(toks, i).alias(f"f{i}") for i in range(14)]).collect()
    for r in out:
        f = parse(r.value)
        assert [r[f"f{i}"] for i in range(14)] == (f + [None] * 14)[:14]
