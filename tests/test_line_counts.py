import datetime as dt

from pyspark.sql import functions as F

from incidentlab.plans import line_counts as lc
from incidentlab.schema import HEADER_TEXT

# Made-up delivered lines: a header, a quoted comma (14 text fields), a
# missing country, a short line, doubled quotes, blanks and CR endings.
DIRTY = [
    HEADER_TEXT,
    "1,2,Arden,North,P1,Alby,1,0,A,Arden,W1,Unknown,Business",
    "1,3,Arden,North,,Alby,1,0,A,Arden,W1,Unknown,Government (General)\r",
    '2,4,Arden,North,P1,"Port, Old",0,0,B,Arden,W2,Unknown,Government (Diplomatic)',
    '3,5,Brae,South,P2,Bury,1,1,B,Brae,W1,"The ""Quoted"" Group",Government (Diplomatic)',
    "4,6,,South,P2,Bury,1,0,A,Brae,W2,Group 1,Business",
    "5,7,Brae,South,P2,Bury,1,0,A,Brae,W2,Group 1,",
    "6,8,Brae",
    "",
    "   ",
    "7,1,  Brae ,South,P2,Bury,1,0,A,Brae,W2,NA,Business",
    "7,1,Cl\tay,South,P2,Bury,1,0,A,Brae,W2,NA,Business",
]


def lines_df(spark, values, file_name="f1.csv"):
    when = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(file_name, i + 1, when, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_name string, line_no long, arrived_at timestamp, value string")


def as_dict(df, key):
    return {r[key]: r["total"] for r in df.collect()}


def test_country_and_group_counts(spark):
    lines = lines_df(spark, DIRTY)
    countries = as_dict(lc.key_line_counts(lines, lc.COUNTRY_FIELD, "country_txt"), "country_txt")
    assert countries == {"Arden": 2.0, "Brae": 2.0, "Brae ": 1.0}
    groups = as_dict(lc.key_line_counts(lines, lc.GROUP_FIELD, "gname"), "gname")
    assert groups == {'"The ""Quoted"" Group"': 1.0, "Group 1": 2.0, "Unknown": 2.0, "NA": 2.0}


def test_line_accounting_adds_up(spark):
    report = lc.rejection_by_file(lines_df(spark, DIRTY)).first()
    assert report.lines == len(DIRTY)
    assert (report.header_lines, report.blank_lines) == (1, 2)
    assert report.accepted_lines == 7 and report.rejected_lines == 2
    assert report.header_lines + report.blank_lines + report.accepted_lines + report.rejected_lines == report.lines


def test_run_key_count_writes_sorted_pairs(spark, tmp_dir):
    out = tmp_dir + "/totals"
    report = lc.run_key_count(lines_df(spark, DIRTY), lc.COUNTRY_FIELD, "country_txt", out)
    assert report.rejected == 4 and report.headers == 1 and report.keys_written == 3
    text = [r.value for r in spark.read.text(out).collect()]
    assert text == ["Arden\t2.0", "Brae\t2.0", "Brae \t1.0"]


def test_parse_incident_lines(spark):
    rows, quarantine = lc.parse_incident_lines(lines_df(spark, DIRTY))
    parsed = {r.line_no: r for r in rows.collect()}
    assert set(parsed) == {2, 3, 4, 5, 6, 7, 8, 11, 12}
    assert parsed[4].city == "Port, Old" and parsed[3].targtype1_txt == "Government (General)"
    assert parsed[3].provstate is None and parsed[6].country_txt is None
    assert parsed[5].gname == 'The "Quoted" Group' and parsed[11].gname is None
    assert parsed[8].region_txt is None and parsed[8].iday == 8
    assert parsed[11].country_txt == "  Brae "
    assert quarantine.count() == 0
    wide = lines_df(spark, ["1,2,3,4,5,6,7,8,9,10,11,12,13,14"])
    _, q = lc.parse_incident_lines(wide)
    assert q.first().reason == "more than 13 fields: 14"


def test_reconcile_counts(spark):
    out = {r.country_txt: (r.text_count, r.csv_count, r.difference)
           for r in lc.reconcile_counts(lines_df(spark, DIRTY)).collect()}
    assert out["Arden"] == (2, 3, 1)
    assert out["Brae"] == (2, 3, 1)
    assert out["  Brae "] == (0, 1, 1) and out["Brae "] == (1, 0, -1)
    # The text path drops empty keys and keys with tabs; the CSV path reads an
    # empty field as missing and keeps tabs.
    assert "" not in out and out["Cl\tay"] == (0, 1, 1)


def test_resent_files_exact(spark):
    a = lines_df(spark, ["x", "y"], "a.csv")
    when = dt.datetime(2018, 1, 2, tzinfo=dt.timezone.utc)
    b = lines_df(spark, ["x", "y"], "b.csv").withColumn("arrived_at", F.lit(when))
    c = lines_df(spark, ["y", "x"], "c.csv").withColumn("arrived_at", F.lit(when))
    out = lc.resent_files(a.unionByName(b).unionByName(c)).collect()
    assert [(r.file_name, r.original, r.lines) for r in out] == [("b.csv", "a.csv", 2)]
