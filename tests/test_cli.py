import json
import os

import pytest

from incidentlab import cli
from incidentlab.schema import HEADER_TEXT


def run(capsys, *args):
    cli.main(list(args))
    return json.loads(capsys.readouterr().out.strip().splitlines()[-1])


def test_cli_jobs_write_and_report(spark, data_root, tmp_dir, capsys):
    tables = os.path.join(data_root, "sf0.001")
    report = run(capsys, "count-by-country", "--tables", tables, "--output", f"{tmp_dir}/countries")
    assert report["accepted"] + report["rejected"] + report["headers"] <= report["lines"]
    lines = [r.value for r in spark.read.text(f"{tmp_dir}/countries").collect()]
    assert lines == sorted(lines, key=lambda v: v.split("\t")[0].encode()) and len(lines) == report["keys_written"]
    counts = run(capsys, "government-rows", "--tables", tables, "--output", f"{tmp_dir}/gov")
    assert counts["written"] == counts["government"] == spark.read.parquet(f"{tmp_dir}/gov").count()
    acc = run(capsys, "classify", "--tables", tables, "--output", f"{tmp_dir}/cls", "--single-file")
    assert 0 <= acc["accuracy_pct"] <= 100
    assert spark.read.csv(f"{tmp_dir}/cls", header=True).columns == ["label", "prediction"]


@pytest.mark.parametrize("job, outputs", [
    ("count-by-group", [""]), ("sum-pairs", ["totals", "rejects"]),
    ("load-incident-csv", ["incidents", "quarantine"]), ("profile-and-prune", [""]),
    ("frequency-report", [""]), ("extract-model-table", [""]), ("latest-incidents", [""]),
    ("cluster", ["sizes", "records", "features"]), ("cluster-fixed-start", ["records", "features"]),
    ("load-admissions", ["documents", "quarantine"])])
def test_every_job_completes_its_outputs(spark, data_root, tmp_dir, capsys, job, outputs):
    run(capsys, job, "--tables", os.path.join(data_root, "sf0.001"), "--output", f"{tmp_dir}/out")
    for name in outputs:
        assert os.path.exists(os.path.join(tmp_dir, "out", name, "_SUCCESS"))


def test_jobs_read_raw_files(spark, tmp_dir, capsys):
    # Made-up delivered files: a header, two good lines and a short one; pair lines; an export with gaps.
    good = "1,2,Arden,North,P1,Alby,1,0,A,Arden,W1,Unknown,Business"
    files = {"lines": [HEADER_TEXT, good, good, "1,2"], "pairs": ["a\t1", " a\t2.5", "b\tone"],
             "export": ["country,city,note", 'Arden,"Al ""by""",', "Arden,,", "Brae,x,"]}
    for name, lines in files.items():
        os.makedirs(f"{tmp_dir}/{name}")
        with open(f"{tmp_dir}/{name}/a.txt", "w", encoding="utf-8") as out:
            out.write("\n".join(lines) + "\n")

    report = run(capsys, "count-by-country", "--files", f"{tmp_dir}/lines", "--output", f"{tmp_dir}/counts")
    assert (report["accepted"], report["rejected"], report["headers"]) == (2, 1, 1)
    assert [r.value for r in spark.read.text(f"{tmp_dir}/counts").collect()] == ["Arden\t2.0"]
    report = run(capsys, "sum-pairs", "--files", f"{tmp_dir}/pairs", "--output", f"{tmp_dir}/sums")
    assert report == {"accepted": 2, "rejected": 1}
    assert [r.value for r in spark.read.text(f"{tmp_dir}/sums/totals").collect()] == ["a\t3.5"]
    assert [r.value for r in spark.read.parquet(f"{tmp_dir}/sums/rejects").collect()] == ["b\tone"]
    report = run(capsys, "profile-and-prune", "--files", f"{tmp_dir}/export", "--output", f"{tmp_dir}/pruned")
    assert report["kept"] == ["country"] and report["rows_after"] == 3
    report = run(capsys, "frequency-report", "--files", f"{tmp_dir}/export", "--columns", "country", "city",
                 "--output", f"{tmp_dir}/frequencies")
    assert report == {"country": 2, "city": 2}
    with pytest.raises(SystemExit):
        cli.main(["classify", "--files", f"{tmp_dir}/export", "--output", f"{tmp_dir}/none"])
