import csv
import io
import os
import random

import pytest

from incidentlab.sources.csv import csv_scan_na
from incidentlab.sources.csv_records import csv_records


def write_files(folder, files, line_end="\n"):
    """Write rows per file and return what Python's own reader gives back, headers apart."""
    os.makedirs(folder)
    expected = []
    for name, rows in files.items():
        text = io.StringIO(newline="")
        csv.writer(text, lineterminator=line_end).writerows(rows)
        with open(f"{folder}/{name}.csv", "w", encoding="utf-8", newline="") as file:
            file.write(text.getvalue())
        expected += [tuple(row) for row in csv.reader(io.StringIO(text.getvalue(), newline=""))][1:]
    return sorted(expected)


def made_up_rows(seed, n):
    draw = random.Random(seed)
    bits = ["a", "é", "🙂", " ", ",", '"', '""', "\n", "\n\n", "x\ny", "\r\n", "'", "\\", "long text " * 20]
    return [["id", "text", "more, text"]] + [
        [str(i), "".join(draw.choices(bits, k=draw.randrange(8))) or "-", draw.choice([".", "\n", 'q"\n"q'])]
        for i in range(n)]


@pytest.mark.parametrize("split, line_end", [(97, "\n"), (1000, "\r\n"), (128 << 20, "\n")])
def test_any_split_gives_the_records_of_a_plain_reader(spark, tmp_dir, split, line_end):
    files = {"a": made_up_rows(1, 120), "b": made_up_rows(2, 40), "c": made_up_rows(3, 0)}
    expected = write_files(f"{tmp_dir}/in", files, line_end)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.set("spark.sql.files.openCostInBytes", 0)
        found = csv_scan_na(spark, f"{tmp_dir}/in", na_values=())
        assert found.columns == ["id", "text", "more, text"]
        assert sorted((str(row[0]), *row[1:]) for row in found.collect()) == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before[0])
        spark.conf.set("spark.sql.files.openCostInBytes", before[1])


def test_one_file_is_read_by_many_tasks(spark, tmp_dir):
    write_files(f"{tmp_dir}/in", {"a": [["v"]] + [["line\nbreak"]] * 5000})
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", 8000)
        assert spark.read.text(f"{tmp_dir}/in").rdd.getNumPartitions() > 5
        records = csv_records(spark, f"{tmp_dir}/in").where("not leads")
        assert records.groupBy("record").count().collect() == [('"line\nbreak"', 5000)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_tokens_types_and_odd_records(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/in")
    # Made up for the test: tokens with and without quotes, a short, a long, an empty and an unclosed record.
    with open(f"{tmp_dir}/in/a.csv", "w", encoding="utf-8") as file:
        file.write('﻿n,day,text\n1,2020-01-02,"NA"\nNULL,,"n/a\n"\n3\n\n4,x,y,z\n5,2020-01-03,"open\nto the end')
    found = csv_scan_na(spark, f"{tmp_dir}/in")
    assert dict(found.dtypes) == {"n": "bigint", "day": "string", "text": "string"}
    assert {tuple(row) for row in found.collect()} == {
        (1, "2020-01-02", None), (None, None, "n/a\n"), (3, None, None), (4, "x", "y"),
        (5, "2020-01-03", "open\nto the end")}
    schema = spark.createDataFrame([], "day date, n int").schema
    assert {(str(row.day), row.n) for row in csv_scan_na(spark, f"{tmp_dir}/in", schema=schema).collect()} == {
        ("2020-01-02", 1), ("None", None), ("None", 3), ("None", 4), ("2020-01-03", 5)}


def test_blank_lines_before_the_header(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/in")
    with open(f"{tmp_dir}/in/a.csv", "w", encoding="utf-8", newline="") as file:
        file.write("\r\n\nx,y\r\n1,2\r\n")
    assert [row.asDict() for row in csv_scan_na(spark, f"{tmp_dir}/in").collect()] == [{"x": 1, "y": 2}]


def test_other_header_and_no_file_content(spark, tmp_dir):
    write_files(f"{tmp_dir}/in", {"a": [["x", "y"], ["1", "2"]], "b": [["y", "x"], ["1", "2"]]})
    with pytest.raises(Exception, match="another header"):
        csv_scan_na(spark, f"{tmp_dir}/in").collect()
    write_files(f"{tmp_dir}/empty", {"a": []})
    assert csv_scan_na(spark, f"{tmp_dir}/empty").count() == 0
