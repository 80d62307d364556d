import math
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from incidentlab.plans import clustering, delivered_csv, line_counts, names, revisions
from incidentlab.schema import HEADER_TEXT, LINE_FIELDS
from incidentlab.sources.tables import read_export, read_lines


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_change_log_compares_neighbouring_versions(spark):
    nan = float("nan")
    rows = [(1, 1, "a", 1.0, None), (1, 1, "a", 1.0, None), (1, 3, "b", nan, None), (1, 2, "a", None, None),
            (1, 4, "b", nan, None), (2, 1, "z", 1.0, "x")]
    df = spark.createDataFrame(rows, "eventid long, modified_at int, gname string, nkill double, city string")
    found = {(r.eventid, r.modified_at, r.column_name, r.previous_modified_at, r.old_value, r.new_value)
             for r in revisions.version_changes(df).collect()}
    assert found == {(1, 2, "nkill", 1, "1.0", None), (1, 3, "gname", 2, "a", "b"), (1, 3, "nkill", 2, None, "NaN")}


def test_change_log_matches_brute_force(spark, folder):
    versions = {}
    for r in pq.read_table(os.path.join(folder, "incident_export.parquet")).to_pylist():
        versions.setdefault(r["eventid"], {})[r["modified_at"]] = r
    same = lambda a, b: a == b or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b))
    expected = Counter()
    for eventid, by_time in versions.items():
        ordered = [by_time[t] for t in sorted(by_time)]
        for old, new in zip(ordered, ordered[1:]):
            expected.update((eventid, c) for c in new if c not in ("eventid", "modified_at") and not same(old[c], new[c]))
    log = revisions.incident_change_log(spark, folder).collect()
    assert expected and Counter((r.eventid, r.column_name) for r in log) == expected


def test_respelling_keeps_rows_and_is_stable(spark):
    df = spark.createDataFrame([(1, "Ébo"), (2, " ébo "), (3, "Ébo"), (4, None), (5, "ÉBO"), (6, "Ebo")],
                               "id int, gname string")
    spelled = names.name_spellings(df, ["gname"])
    out = names.respell(df, spelled)
    assert {r.id: r.gname for r in out.collect()} == {1: "Ébo", 2: "Ébo", 3: "Ébo", 4: None, 5: "Ébo", 6: "Ebo"}
    assert names.name_spellings(out, ["gname"]).where("value <> spelling").isEmpty()


def test_delivered_files_are_profiled_and_counted(spark, folder):
    lines = spark.createDataFrame(
        [(HEADER_TEXT + "\r",), (" \t",), ('1,2,"Arden, East",North\r',), ("1,x,Arden,NA",), (",".join("abcdefghijklmn"),)],
        "value string")
    profile = {r.column_name: (r.n_rows, r.missing, r.kept) for r in delivered_csv.delivered_profile(lines).collect()}
    assert profile["iday"] == (2, 0, True) and profile["region_txt"] == (2, 1, False)
    assert profile["gname"] == (2, 2, False) and list(profile) != [] and set(profile) == set(LINE_FIELDS)
    assert [r.value for r in delivered_csv.overlong_lines(lines).collect()] == [",".join("abcdefghijklmn")]
    counts = {(r.column_name, r.value): (r["count"], r["rank"])
              for r in delivered_csv.delivered_frequencies(lines).collect()}
    assert counts == {("country_txt", "Arden"): (1, 1), ("country_txt", "Arden, East"): (1, 2),
                      ("region_txt", "North"): (1, 1)}

    typed = line_counts.load_incident_csv(spark, folder)
    found = delivered_csv.delivered_frequencies(read_lines(spark, folder))
    expected = Counter(r.country_txt for r in typed.collect() if r.country_txt is not None)
    assert {r.value: r["count"] for r in found.where("column_name = 'country_txt'").collect()} == expected


def test_cluster_composition_adds_up(spark, folder):
    labelled = clustering.fixed_start_labels(read_export(spark, folder)).cache()
    rows = labelled.collect()
    found = clustering.composition(labelled, ["gname", "region_txt"]).collect()
    sizes = Counter(r.cluster for r in rows)
    for column in ("gname", "region_txt"):
        held = Counter((r.cluster, r[column]) for r in rows)
        total = Counter(r[column] for r in rows)
        part = {(r.cluster, r.value): r for r in found if r.column_name == column}
        assert {k: r.rows for k, r in part.items()} == held
        for (cluster, value), r in part.items():
            assert math.isclose(r.share, r.rows / sizes[cluster])
            assert math.isclose(r.lift, r.share * len(rows) / total[value])


def test_seeded_clusters_fit_as_well_as_fixed_ones(spark, folder):
    found = clustering.seeded_silhouette(spark, folder).first()
    encoded = clustering.encoded_rows(read_export(spark, folder))
    fixed = clustering.fixed_start_centers(encoded)
    points = [r[2:] for r in encoded.collect()]
    error = lambda centers: sum(min(sum((a - b) ** 2 for a, b in zip(p, c)) for c in centers) for p in points)
    assert found.rows == len(points) and -1 <= found.silhouette <= 1
    assert error(found.centers) <= 1.3 * error(fixed)
