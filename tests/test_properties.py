"""Properties over small generated inputs (few examples: each runs Spark jobs)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from incidentlab.operators.encoding import apply_dictionaries, decode, fit_dictionaries, keyed_split
from incidentlab.plans import line_counts as lc
from incidentlab.plans import pair_sums as ps

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

texts = st.text(alphabet=st.sampled_from(list("ab ,\"\t\r1.5x")), max_size=30)


@SETTINGS
@given(st.lists(texts, max_size=25))
def test_line_accounting_covers_every_line(spark, values):
    rows = [("f", i + 1, None, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, arrived_at timestamp, value string")
    if not values:
        return
    r = lc.rejection_by_file(df).first()
    assert r.header_lines + r.blank_lines + r.accepted_lines + r.rejected_lines == r.lines == len(values)
    p = {x.reason: x.lines for x in ps.rejection_reasons(
        df.select("file_name", "line_no", "value")).collect()}
    assert sum(p.values()) == len(values)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["x", "y", "z", None]),
                          st.sampled_from(["p", "q", None])), min_size=1, max_size=30))
def test_decoding_undoes_encoding(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    dicts = fit_dictionaries(df, ["a", "b"])
    coded = apply_dictionaries(df, dicts, ["a", "b"])
    back = decode(coded, dicts, "a", "a_indexed", "a_back")
    assert all(r.a == r.a_back for r in back.collect())
    assert coded.count() == sum(1 for a, b in pairs if a is not None and b is not None)


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=10**12), min_size=1, max_size=40), st.integers(1, 9))
def test_keyed_split_is_disjoint_complete_and_partition_free(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "eventid long")
    a = keyed_split(df, "eventid").collect()
    b = keyed_split(df.repartition(parts), "eventid").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert all(r.split in ("train", "test") for r in a) and len(a) == len(keys)
    assert keyed_split(df, "eventid").groupBy("eventid").agg(
        F.count_distinct("split").alias("n")).where("n > 1").count() == 0
