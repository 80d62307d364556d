from incidentlab.plans import pair_sums as ps


def tallies(spark, values, file_name="p1"):
    rows = [(file_name, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_name string, line_no long, value string")


PAIRS = ["a\t1", " a\t2.5", "b\t1", "\t1", "c\td\t1", "e", "", "f\tone", "g \t1e1\r", "h\tinf"]


def test_pair_totals_and_reasons(spark):
    df = tallies(spark, PAIRS)
    assert {r.key: r.total for r in ps.pair_totals(df).collect()} == {"a": 3.5, "b": 1.0, "g ": 10.0}
    reasons = {r.reason: r.lines for r in ps.rejection_reasons(df).collect()}
    assert reasons == {"ok": 4, "one_field": 2, "many_fields": 1, "blank": 1, "bad_number": 2}


def test_run_pair_sums(spark, tmp_dir):
    counts = ps.run_pair_sums(tallies(spark, PAIRS), tmp_dir + "/out", tmp_dir + "/rejects")
    assert counts == {"accepted": 4, "rejected": 6}
    assert [r.value for r in spark.read.text(tmp_dir + "/out").collect()] == [
        "a\t3.5", "b\t1.0", "g \t10.0"]
    assert spark.read.parquet(tmp_dir + "/rejects").count() == 6
