import random

from pyspark.sql import functions as F

from incidentlab.operators import encoding
from incidentlab.operators.encoding import apply_dictionaries, fit_dictionaries, keyed_split


def codes(dicts):
    return {(r.column_name, r.value): r.code for r in dicts.collect()}


def test_sequential_dictionaries_depend_on_order(spark):
    rows = [(1, "x", "p"), (2, "x", "p"), (3, "y", "q"), (4, None, "q"), (5, None, "q"),
            (6, "y", None), (7, "y", None)]
    df = spark.createDataFrame(rows, "id int, a string, b string")
    dicts = fit_dictionaries(df, ["a", "b"])
    c = codes(dicts)
    assert (c[("a", "x")], c[("a", "y")], c[("b", "p")], c[("b", "q")]) == (1, 0, 0, 1)
    counts = {(r.column_name, r.value): r["count"] for r in dicts.collect()}
    assert counts[("b", "q")] == 1 and counts[("a", "y")] == 3
    coded = apply_dictionaries(df, dicts, ["a", "b"])
    assert sorted(r.id for r in coded.collect()) == [1, 2, 3]


def test_numeric_ties_compare_as_text(spark):
    df = spark.createDataFrame([(2,), (10,), (1,)], "n int")
    c = codes(fit_dictionaries(df, ["n"]))
    assert [c[("n", v)] for v in ["1", "10", "2"]] == [0, 1, 2]


def test_keyed_split_is_stable(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "eventid")
    a = keyed_split(df, "eventid").collect()
    b = keyed_split(df.repartition(13), "eventid").collect()
    assert sorted(a) == sorted(b)
    share = sum(1 for r in a if r.split == "train") / len(a)
    assert 0.67 < share < 0.73
    assert all((r.bucket < 7000) == (r.split == "train") for r in a)
    assert df.count() == keyed_split(df, "eventid").where(F.col("split").isin("train", "test")).count()


def test_rare_values_are_coded_like_frequent_ones(spark, monkeypatch):
    draw = random.Random(8)
    values = ["Unknown"] * 300 + [f"city {draw.randrange(200)}" for _ in range(400)] + [None] * 5
    rows = spark.createDataFrame([(i, v, draw.choice("ab")) for i, v in enumerate(values)], "id int, city string, kind string")
    dictionaries = fit_dictionaries(rows, ["city", "kind"]).cache()
    extra = rows.unionByName(spark.createDataFrame([(900, "never seen", "a")], rows.schema))
    whole = apply_dictionaries(extra, dictionaries, ["city", "kind"])
    expected = sorted(whole.collect())
    monkeypatch.setattr(encoding, "FREQUENT_VALUES", 10)
    split = apply_dictionaries(extra, dictionaries, ["city", "kind"])
    assert split.columns == whole.columns and sorted(split.collect()) == expected and len(expected) == 700
