"""Command-line runner for the jobs that write outputs.

    python -m incidentlab <job> --tables DIR --output DIR [options]

``--tables`` holds the input tables as ``<name>.parquet``. Jobs over delivered
lines, key/number lines and columns also read raw files: ``--files`` names a
folder of text files, or of headed CSV files for the column jobs. Outputs go under
``--output`` (one folder per output); existing outputs make the job fail
unless ``--overwrite`` is given. Each job prints a one-line JSON report.
"""

from __future__ import annotations

import argparse
import dataclasses
import json

from incidentlab.session import build_session


def _report(value) -> str:
    if dataclasses.is_dataclass(value):
        value = dataclasses.asdict(value)
    return json.dumps(value, default=str)


def main(argv: list[str] | None = None) -> None:
    from incidentlab.plans import (
        admissions,
        classification,
        clustering,
        export_reports,
        line_counts,
        pair_sums,
        profiling,
    )
    from incidentlab.sources.csv import csv_scan_na
    from incidentlab.sources.tables import read_admission_docs, read_export, read_lines, read_tallies
    from incidentlab.sources.text import text_scan

    jobs = {
        "count-by-country": "accepted delivered lines per country, key-sorted text",
        "count-by-group": "accepted delivered lines per group, key-sorted text",
        "sum-pairs": "per-key sums of key/number lines, key-sorted text, rejects kept",
        "load-incident-csv": "typed incident table from delivered lines, with quarantine",
        "profile-and-prune": "column profile and the table without sparse columns",
        "frequency-report": "rows per value of each column in --columns, as parquet",
        "extract-model-table": "current 13-column model table as headed CSV",
        "latest-incidents": "current row per incident as parquet",
        "government-rows": "government-target rows plus counts from the same run",
        "classify": "Naive Bayes predictions of --label as headed CSV, with accuracy",
        "cluster": "seeded k-means: sizes, labelled records and features as CSV",
        "cluster-fixed-start": "fixed-start k-means labelled records and features as CSV",
        "load-admissions": "admission documents as a table, with quarantine",
    }
    parser = argparse.ArgumentParser(prog="incidentlab", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(jobs), help="; ".join(f"{k}: {v}" for k, v in jobs.items()))
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder holding <name>.parquet tables")
    source.add_argument("--files", help="folder of raw text or CSV files")
    parser.add_argument("--output", required=True, help="folder for this job's outputs")
    parser.add_argument("--label", default="targtype1_txt", help="label column for classify")
    parser.add_argument("--columns", nargs="+", default=profiling.FREQUENCY_COLUMNS,
                        help="columns for frequency-report")
    parser.add_argument("--train-fraction", type=float, default=0.7)
    parser.add_argument("--single-file", action="store_true", help="one part file per CSV output")
    parser.add_argument("--overwrite", action="store_true")
    parser.add_argument("--master", default=None, help="Spark master (default: from the launcher)")
    args = parser.parse_args(argv)
    file_jobs = {"count-by-country": text_scan, "count-by-group": text_scan, "sum-pairs": text_scan,
                 "profile-and-prune": csv_scan_na, "frequency-report": csv_scan_na}
    if args.files and args.job not in file_jobs:
        parser.error(f"{args.job} reads tables only")

    spark = build_session(master=args.master)
    mode = "overwrite" if args.overwrite else "errorifexists"
    out = args.output.rstrip("/")
    t = args.tables

    def rows(read_table):
        return file_jobs[args.job](spark, args.files) if args.files else read_table(spark, t)

    if args.job == "count-by-country":
        result = line_counts.run_key_count(rows(read_lines), line_counts.COUNTRY_FIELD,
                                           "country_txt", out, mode)
    elif args.job == "count-by-group":
        result = line_counts.run_key_count(rows(read_lines), line_counts.GROUP_FIELD,
                                           "gname", out, mode)
    elif args.job == "sum-pairs":
        result = pair_sums.run_pair_sums(rows(read_tallies), f"{out}/totals",
                                         f"{out}/rejects", mode)
    elif args.job == "load-incident-csv":
        line_counts.run_load_incident_csv(read_lines(spark, t), f"{out}/incidents",
                                          f"{out}/quarantine", mode)
        result = {"written": f"{out}/incidents"}
    elif args.job == "profile-and-prune":
        result = profiling.run_profile_and_prune(rows(read_export), out, 0.75, mode)
    elif args.job == "frequency-report":
        result = profiling.run_frequency_report(rows(read_export), args.columns, out, mode)
    elif args.job == "extract-model-table":
        export_reports.run_extract_model_table(read_export(spark, t), out, args.single_file, mode)
        result = {"written": out}
    elif args.job == "latest-incidents":
        export_reports.run_latest_incident_version(read_export(spark, t), out, mode)
        result = {"written": out}
    elif args.job == "government-rows":
        result = export_reports.write_government_rows(read_export(spark, t), out, mode)
    elif args.job == "classify":
        accuracy = classification.run_classifier(read_export(spark, t), args.label,
                                                 args.train_fraction, out, args.single_file, mode)
        result = {"label": args.label, "accuracy_pct": accuracy}
    elif args.job == "cluster":
        sil = clustering.run_seeded_exports(read_export(spark, t), f"{out}/sizes",
                                            f"{out}/records", f"{out}/features",
                                            args.single_file, mode)
        result = {"silhouette": sil}
    elif args.job == "cluster-fixed-start":
        clustering.run_fixed_start_exports(read_export(spark, t), f"{out}/records",
                                           f"{out}/features", args.single_file, mode)
        result = {"written": out}
    else:
        result = admissions.run_load_admission_docs(read_admission_docs(spark, t),
                                                    f"{out}/documents", f"{out}/quarantine", mode)
    print(_report(result))


if __name__ == "__main__":
    main()
