import csv
import hashlib

from pyspark.sql import functions as F

from incidentlab.functions import (
    csv_fields,
    keyed_bucket,
    parse_decimal,
    split_fields,
    strip_leading,
    strip_whitespace,
)

ODD_LINES = [
    'a,b,c', 'a,"b,c",d', 'x,"unclosed, more', 'p,"q""r",s', ' sp , x ,', 'a,,', 'ab"c,d',
    '"ab"c,d', ',a', ',', '""', '"a""', '"a"",x', '"a"b"c",d', ' "q",x', '"x"  ',
    'a,"b""c""d"e,f', 'Ünïcødé,"Port, Old"', '',
]


def test_csv_fields_match_python_csv(spark):
    df = spark.createDataFrame([(line,) for line in ODD_LINES], "value string")
    got = {r.value: list(r.f) for r in df.select("value", csv_fields("value").alias("f")).collect()}
    for line in ODD_LINES:
        expected = next(csv.reader([line]), None) or [""]
        assert got[line] == expected, line


def test_trim_split_and_numbers(spark):
    row = spark.range(1).select(
        strip_whitespace(F.lit(" \t\r\x0b\x0cab c \r")).alias("t"),
        strip_leading(F.lit(" \tA ")).alias("l"),
        split_fields(F.lit("a,b,,"), ",").alias("s"),
        split_fields(F.lit("a.b"), ".").alias("dot"),
        parse_decimal(F.lit("2.5")).alias("d1"),
        parse_decimal(F.lit("-1e3")).alias("d2"),
        parse_decimal(F.lit("one")).alias("d3"),
        parse_decimal(F.lit("1e999")).alias("d4"),
        parse_decimal(F.lit("nan")).alias("d5"),
        parse_decimal(F.lit(" 1")).alias("d6"),
    ).first()
    assert row.t == "ab c" and row.l == "A "
    assert row.s == ["a", "b", "", ""] and row.dot == ["a", "b"]
    assert (row.d1, row.d2, row.d3, row.d4, row.d5, row.d6) == (2.5, -1000.0, None, None, None, None)


def test_keyed_bucket_matches_md5(spark):
    keys = [0, 1, 42, 197001010001, 201712310099, -5]
    rows = spark.createDataFrame([(k,) for k in keys], "k long").select(
        "k", keyed_bucket(F.col("k")).alias("b")).collect()
    for r in rows:
        digest = hashlib.md5(f"42:{r.k}".encode()).hexdigest()[:8]
        assert r.b == int(digest, 16) % 10000
