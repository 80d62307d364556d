import os


from incidentlab.sources import csv as csvsrc
from incidentlab.sources import sinks, text


def write(path, lines, newline="\n"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(newline.join(lines) + newline)


# Made-up delivered CSV with doubled quotes, missing-value tokens and a short row.
CSV_LINES = [
    "imonth,iday,country_txt,gname,nkill",
    '1,2,Arden,"The ""Quoted"" Group",3',
    "2,NA,Brae,Unknown,n/a",
    '3,4,"Port, Old",,1.5',
    "4,5,Brae",
]


def test_csv_scan_na_decodes_quotes_and_tokens(spark, tmp_dir):
    write(f"{tmp_dir}/in/a.csv", CSV_LINES)
    df = csvsrc.csv_scan_na(spark, f"{tmp_dir}/in")
    assert dict(df.dtypes) == {"imonth": "bigint", "iday": "bigint", "country_txt": "string",
                               "gname": "string", "nkill": "double"}
    rows = {r.imonth: r for r in df.collect()}
    assert rows[1].gname == 'The "Quoted" Group' and rows[2].iday is None
    assert rows[2].nkill is None and rows[3].country_txt == "Port, Old"
    assert rows[3].gname is None and rows[4].gname is None and len(rows) == 4


def test_csv_scan_defaults(spark, tmp_dir):
    write(f"{tmp_dir}/in/a.csv", CSV_LINES)
    df = csvsrc.csv_scan(spark, f"{tmp_dir}/in")
    assert df.columns == ["imonth", "iday", "country_txt", "gname", "nkill"]
    assert df.count() == 4


def test_text_and_kv_scans(spark, tmp_dir):
    write(f"{tmp_dir}/lines/a.txt", ["x,y", "z"])
    lines = text.text_scan(spark, f"{tmp_dir}/lines")
    assert sorted(r.value for r in lines.collect()) == ["x,y", "z"]
    assert all(r.file_name.endswith("a.txt") for r in lines.collect())
    write(f"{tmp_dir}/kv/a.txt", ["a\t1", " a\t2.5", "b\tone", "c\td\t1", "e"])
    pairs = text.kv_scan(spark, f"{tmp_dir}/kv")
    assert sorted((r.key, r.value) for r in pairs.collect()) == [("a", 1.0), ("a", 2.5)]


def test_sinks_round_trip(spark, tmp_dir):
    df = spark.createDataFrame([("b", 1.0), ("a", 2.5), ("a ", None)], "key string, total double")
    sinks.kv_sink(df, "key", "total", f"{tmp_dir}/kv")
    assert [r.value for r in spark.read.text(f"{tmp_dir}/kv").collect()] == ["a\t2.5", "a \t", "b\t1.0"]
    rows = spark.createDataFrame([('x, "y"', None, " pad "), ("", "q", "z")], "a string, b string, c string")
    sinks.csv_sink(rows, f"{tmp_dir}/csv", single_file=True)
    files = [f for f in os.listdir(f"{tmp_dir}/csv") if f.endswith(".csv")]
    with open(f"{tmp_dir}/csv/{files[0]}", encoding="utf-8") as fh:
        content = fh.read().splitlines()
    assert content[0] == "a,b,c"
    assert '"x, ""y""",, pad ' in content
    back = spark.read.csv(f"{tmp_dir}/csv", header=True, escape='"')
    assert sorted(r.c for r in back.collect()) == [" pad ", "z"]
    try:
        sinks.csv_sink(rows, f"{tmp_dir}/csv")
        raise AssertionError("a second write must fail")
    except Exception as exc:
        assert "already exists" in str(exc).lower() or "path" in str(exc).lower()
