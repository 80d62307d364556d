import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from incidentlab.operators import profiling as prof
from incidentlab.operators.ranking import ordered_rank


def sparse_table(spark):
    rows = [(1, "a", 1.0, None), (2, "a", float("nan"), None), (3, "Unknown", None, None),
            (4, None, 4.0, None)]
    return spark.createDataFrame(rows, "id int, edge string, half double, empty string")


def test_missing_counts_and_pruning(spark):
    df = sparse_table(spark)
    prof_rows = {r.column_name: r for r in prof.column_profile(df, 0.75).collect()}
    assert [prof_rows[c].missing for c in ["id", "edge", "half", "empty"]] == [0, 1, 2, 4]
    assert [prof_rows[c].kept for c in ["id", "edge", "half", "empty"]] == [True, True, False, False]
    assert prof_rows["half"].data_type == "double" and prof_rows["id"].position == 1
    assert prof.drop_sparse_columns(df, 0.75).columns == ["id", "edge"]
    # Six rows put the threshold at 4.5: four of six goes, five of six stays.
    six = df.unionByName(spark.createDataFrame([(5, "b", 1.0, "x"), (6, "c", 1.0, "y")],
                                               df.schema))
    assert prof.drop_sparse_columns(six, 0.75).columns == ["id", "edge"]
    shape = prof.table_shape(df).first()
    assert (shape.n_rows, shape.n_columns) == (4, 4)


def test_frequency_ranks_break_ties_by_bytes(spark):
    rows = [("b",), ("a",), ("B",), ("a",), ("b",), ("a ",), (None,), ("10",), ("2",)]
    df = spark.createDataFrame(rows, "v string")
    out = [(r.value, r["count"], r["rank"]) for r in
           prof.frequency_table(df, ["v"]).orderBy("rank").collect()]
    assert out == [("a", 2, 1), ("b", 2, 2), ("10", 1, 3), ("2", 1, 4), ("B", 1, 5), ("a ", 1, 6)]


def test_ordered_rank_matches_window(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["x", "y", "z", None]), rng.randint(0, 30), f"v{i}") for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, n int, v string")
    ours = ordered_rank(df, ["g"], [F.desc("n"), F.asc("v")], partitions=7)
    w = Window.partitionBy("g").orderBy(F.desc("n"), F.asc("v"))
    expected = df.withColumn("rank", F.row_number().over(w))
    assert sorted(map(repr, ours.collect())) == sorted(map(repr, expected.collect()))


def test_key_skew_and_histogram(spark):
    rows = [("u",), ("u",), ("u",), ("a",), ("b",), ("b",), (None,)]
    df = spark.createDataFrame(rows, "g string").withColumn("empty", F.lit(None).cast("string"))
    out = {r.column_name: r for r in prof.key_skew(df, ["g", "empty"]).collect()}
    g = out["g"]
    assert (g.non_null, g.distinct_values, g.singletons, g.top_value, g.top_count) == (6, 3, 1, "u", 3)
    assert math.isclose(g.share, 0.5)
    e = out["empty"]
    assert (e.non_null, e.distinct_values, e.top_value, e.share) == (0, 0, None, None)
    hist = {r.n: r.groups for r in prof.count_histogram(df, "g").collect()}
    assert hist == {3: 1, 1: 1, 2: 1}


def test_file_statistics_give_the_scanned_counts(spark, tmp_dir):
    rows = [(1, "a", 1.0, None, [1], (1,)), (None, None, float("nan"), None, [], (None,)), (3, "", None, None, None, None)]
    df = spark.createDataFrame(rows, "`an id` int, edge string, half double, none date, list array<int>, pair struct<x: int>")
    with_statistics, without, empty = (f"{tmp_dir}/{name}" for name in ("with", "without", "empty"))
    df.repartition(2).write.parquet(with_statistics)
    df.limit(0).write.parquet(empty)
    pq.write_table(pa.table({"n": [1, None, 3], "x": [1.0, None, float("nan")]}), without, write_statistics=False)
    for path in (with_statistics, without, empty):
        found, scanned = prof.stored_missing_counts(spark, path), prof.missing_counts(spark.read.parquet(path))
        assert found.columns == scanned.columns
        assert sorted(found.collect()) == sorted(scanned.collect())


def test_only_floating_columns_are_scanned(spark, tmp_dir):
    # A damaged page of a plain column would stop any scan of it; the statistics still answer.
    pq.write_table(pa.table({"text": ["abc" * 500] * 3, "x": [1.0, None, 2.0]}), f"{tmp_dir}/t.parquet",
                   compression="NONE", use_dictionary=False)
    with open(f"{tmp_dir}/t.parquet", "r+b") as file:
        file.seek(4)
        file.write(b"\xff" * 40)
    counts = {r.column_name: r.missing for r in prof.stored_missing_counts(spark, f"{tmp_dir}/t.parquet").collect()}
    assert counts == {"text": 0, "x": 1}
    with pytest.raises(Exception):
        spark.read.parquet(f"{tmp_dir}/t.parquet").select("text").collect()
