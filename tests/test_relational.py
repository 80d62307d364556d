from pyspark.sql import functions as F

from incidentlab.operators import relational
from incidentlab.operators.profiling import sort_by_frequency, value_counts


def test_relational_helpers(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("a", 0.5), (None, 3.0)], "k string, v double")
    assert {r.k: r.total for r in relational.sum_by_key(df, "k", "v").collect()} == {"a": 1.5, "b": 2.0, None: 3.0}
    assert relational.count_where(df, F.col("k") == "a").first()["count"] == 2
    assert relational.filter_in(df, "k", ["a", "b"]).count() == 3
    assert relational.filter_equals(df, "k", "A").count() == 0
    observed, obs = relational.observed_counts(df, {"as": F.col("k") == "a"})
    observed.write.format("noop").mode("overwrite").save()
    assert obs.get["as"] == 2 and obs.get["_rows"] == 4
    assert [r.k for r in relational.sort_by_key(df.where("k is not null"), "k").collect()] == ["a", "a", "b"]
    counts = sort_by_frequency(value_counts(df, "k"))
    assert [(r.value, r["count"]) for r in counts.collect()] == [("a", 2), ("b", 1)]
    top = relational.top_k(df, [F.desc("v")], 2)
    assert [(r.v, r.rank) for r in top.collect()] == [(3.0, 1), (2.0, 2)]
