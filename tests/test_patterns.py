import datetime as dt
import math

from pyspark.sql import functions as F

from incidentlab.plans import patterns

EXPORT = """eventid bigint, modified_at int, gname string, iyear int, imonth int, iday int, nkill double,
            country int"""


def test_campaign_gaps_dates_and_spellings(spark):
    rows = [(1, 1, "Group", 2000, 2, 28, 1.0, 1), (2, 1, "group ", 2000, 3, 6, None, 1), (3, 1, "Group", 2000, 3, 14, 2.0, 1),
            (4, 1, "Group", 2000, 2, 30, 9.0, 1), (5, 1, "Group", 2000, 0, 1, 9.0, 1), (6, 1, " UNKNOWN", 2000, 1, 1, 9.0, 1),
            (7, 1, "Group", 2000, 3, 14, float("nan"), 1), (7, 1, "Group", 2000, 3, 14, float("nan"), 1)]
    found = patterns.campaigns(spark.createDataFrame(rows, EXPORT)).orderBy("first_day").collect()
    assert [tuple(r) for r in found] == [("Group", dt.date(2000, 2, 28), dt.date(2000, 3, 6), 2, 1.0),
                                         ("Group", dt.date(2000, 3, 14), dt.date(2000, 3, 14), 2, 2.0)]
    assert patterns.campaigns(spark.createDataFrame([], EXPORT)).count() == 0


def test_exactly_three_deviations_are_no_surge(spark):
    # Six months with one incident and six with three: mean 2, deviation 1.
    counts = [1, 3] * 6 + [5] + [0] * 11 + [6]
    rows = [(1000 * i + n, 1, "g", 2000 + i // 12, i % 12 + 1, 1, None, 7) for i, c in enumerate(counts) for n in range(c)]
    found = patterns.surges(spark.createDataFrame(rows + [(-1, 1, "g", 2000, 0, 1, None, 8)], EXPORT)).orderBy("month").collect()
    assert [r.incidents for r in found] == counts and {r.country for r in found} == {7}
    assert [r.surge for r in found] == [None] * 12 + [False] * 12 + [True]
    assert found[12].trailing_mean == 2.0 and found[11].trailing_mean is None
    assert patterns.surges(spark.createDataFrame([], EXPORT)).count() == 0


def test_association_of_equal_and_unrelated_columns(spark):
    df = spark.range(4000).select((F.col("id") % 8).alias("a"), (F.col("id") % 8 * 3).alias("same"),
                                  (F.floor(F.col("id") / 8) % 5).alias("other"), F.lit(1).alias("one"),
                                  F.lit(None).cast("int").alias("none"))
    found = {(r.column_a, r.column_b): r for r in patterns.associations(df, df.columns).collect()}
    assert len(found) == 10 and abs(found["a", "same"].association - 1) < 1e-9
    assert found["a", "other"].association == 0 and found["a", "one"].association is None
    assert found["a", "none"].n_rows == 0 and found["a", "none"].association is None


def test_keywords_ignore_case_and_repeats(spark):
    # Made-up summaries.
    rows = [(1, 1, "Bombing", "old text"), (1, 2, "Bombing", "Bomb, bomb! A CAFÉ"), (2, 1, "Bombing", "bomb2café"),
            (3, 1, "Hijacking", "a plane"), (3, 1, "Hijacking", "a plane"), (4, 1, "Hijacking", None), (5, 1, "Arson", "")]
    schema = "eventid bigint, modified_at int, attacktype1_txt string, summary string"
    found = patterns.keywords(spark.createDataFrame(rows, schema)).orderBy("category", "rank").collect()
    assert [tuple(r)[:4] for r in found] == [("Bombing", "bomb", 1, 2), ("Bombing", "café", 2, 2), ("Hijacking", "plane", 1, 1),
                                             ("Hijacking", "a", 2, 1)]
    assert abs(found[0].score - 4 * math.log(2)) < 1e-12
    assert patterns.keywords(spark.createDataFrame([], schema)).count() == 0
