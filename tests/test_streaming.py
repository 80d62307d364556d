import datetime as dt
import os

from pyspark.sql import functions as F

from incidentlab.schema import EXPORT_SCHEMA, HEADER_TEXT
from incidentlab.streaming import deliveries, scoring
from incidentlab.streaming import incidents as inc
from incidentlab.streaming import line_counts as lc

LINE_COLS = "file_name string, line_no long, arrived_at timestamp, value string"


def land(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)


def test_key_counts_survive_restarts(spark, tmp_dir):
    day1 = dt.datetime(2018, 1, 1, 23, 0, tzinfo=dt.timezone.utc)
    day3 = dt.datetime(2018, 1, 3, 1, 0, tzinfo=dt.timezone.utc)
    good = "1,2,Arden,North,P1,Alby,1,0,A,Arden,W1,Unknown,Business"
    wave1 = [("a.csv", 1, day1, HEADER_TEXT), ("a.csv", 2, day1, good), ("a.csv", 3, day1, "x,y")]
    wave2 = [("b.csv", 1, day3, good.replace("Arden", "Brae", 1)), ("b.csv", 2, day3, good)]
    landing = f"{tmp_dir}/landing"
    glob = f"{landing}/*/*.parquet"
    run = lambda: lc.start_key_counts(spark, glob, 2, "country_txt", f"{tmp_dir}/t", f"{tmp_dir}/c")
    daily = lambda: lc.start_daily_counts(spark, glob, 2, "country_txt", f"{tmp_dir}/d", f"{tmp_dir}/dc")
    land(spark, wave1, LINE_COLS, f"{landing}/w1")
    run().awaitTermination()
    daily().awaitTermination()
    assert {r.country_txt: r.total for r in lc.current_key_totals(spark, f"{tmp_dir}/t", "country_txt").collect()} == {"Arden": 1.0}
    run().awaitTermination()  # a restart with nothing new changes nothing
    land(spark, wave2, LINE_COLS, f"{landing}/w2")
    run().awaitTermination()
    daily().awaitTermination()
    totals = {r.country_txt: r.total for r in lc.current_key_totals(spark, f"{tmp_dir}/t", "country_txt").collect()}
    assert totals == {"Arden": 2.0, "Brae": 1.0}
    days = {(str(r.arrival_date), r.country_txt): r.lines for r in
            lc.current_daily_counts(spark, f"{tmp_dir}/d", "country_txt").collect()}
    assert days == {("2018-01-01", "Arden"): 1, ("2018-01-03", "Arden"): 1, ("2018-01-03", "Brae"): 1}


def test_pair_sums_keep_rejects_apart(spark, tmp_dir):
    landing = f"{tmp_dir}/landing"
    land(spark, [("p1", 1, "a\t1"), ("p1", 2, "a\tone"), ("p1", 3, " a\t2")],
         "file_name string, line_no long, value string", f"{landing}/w1")
    totals, rejects = lc.start_pair_sums(spark, f"{landing}/*/*.parquet", f"{tmp_dir}/t",
                                         f"{tmp_dir}/r", f"{tmp_dir}/c")
    totals.awaitTermination()
    rejects.awaitTermination()
    assert [(r.key, r.total) for r in lc.current_key_totals(spark, f"{tmp_dir}/t", "key").collect()] == [("a", 3.0)]
    assert [r.reason for r in spark.read.parquet(f"{tmp_dir}/r").collect()] == ["bad_number"]


def export_rows(spark, specs):
    base = {f.name: None for f in EXPORT_SCHEMA.fields}
    rows = []
    for eventid, day, gname, target in specs:
        row = dict(base, eventid=eventid, gname=gname, targtype1_txt=target,
                   modified_at=dt.datetime(2019, 1, day, tzinfo=dt.timezone.utc))
        rows.append(tuple(row[f.name] for f in EXPORT_SCHEMA.fields))
    return spark.createDataFrame(rows, EXPORT_SCHEMA)


def test_latest_incidents_ignore_late_older_rows(spark, tmp_dir):
    landing = f"{tmp_dir}/landing"
    glob = f"{landing}/*/*.parquet"
    export_rows(spark, [(1, 5, "new", "Government (General)"), (2, 1, "x", None)]).write.parquet(f"{landing}/w1")
    inc.start_latest_incidents(spark, glob, f"{tmp_dir}/changes", f"{tmp_dir}/c").awaitTermination()
    inc.start_government_counts(spark, glob, f"{tmp_dir}/g", f"{tmp_dir}/gc").awaitTermination()
    export_rows(spark, [(1, 2, "old", "Government (Diplomatic)"), (2, 3, "y", None)]).write.parquet(f"{landing}/w2")
    inc.start_latest_incidents(spark, glob, f"{tmp_dir}/changes", f"{tmp_dir}/c").awaitTermination()
    inc.start_government_counts(spark, glob, f"{tmp_dir}/g", f"{tmp_dir}/gc").awaitTermination()
    cur = {r.eventid: r.gname for r in inc.current_incidents(spark, f"{tmp_dir}/changes").collect()}
    assert cur == {1: "new", 2: "y"}
    g = inc.current_government_counts(spark, f"{tmp_dir}/g").first()
    assert (g.diplomatic, g.government) == (1, 2)


def test_snapshot_upserts_are_idempotent(spark, tmp_dir):
    table = inc.SnapshotTable(spark, f"{tmp_dir}/snap")
    b1 = export_rows(spark, [(1, 5, "new", None), (2, 1, "x", None)])
    b2 = export_rows(spark, [(1, 2, "old", None), (3, 1, "z", None), (3, 1, "z", None)])
    assert table.apply("b2", b2) and table.apply("b1", b1)
    first = sorted((r.eventid, r.gname) for r in table.current().collect())
    assert not table.apply("b2", b2)
    assert first == [(1, "new"), (2, "x"), (3, "z")]
    assert sorted((r.eventid, r.gname) for r in table.current().collect()) == first
    assert table.ledger().count() == 2
    assert table.current().where(F.col("eventid") == 3).count() == 1


def test_repeated_deliveries_are_taken_once(spark, tmp_dir):
    day = lambda d: dt.datetime(2018, 1, d, tzinfo=dt.timezone.utc)
    line = "1,2,Arden,North,P1,Alby,1,0,A,Arden,W1,Unknown,Business"
    landing, root = f"{tmp_dir}/landing", f"{tmp_dir}/tables"
    run = lambda: deliveries.start_ingestion(spark, f"{landing}/*/*.parquet", root,
                                             f"{tmp_dir}/c").awaitTermination()
    land(spark, [("b.csv", 1, day(2), HEADER_TEXT), ("b.csv", 2, day(2), line), ("b.csv", 3, day(2), line),
                 ("a.csv", 1, day(3), HEADER_TEXT), ("a.csv", 2, day(3), line), ("a.csv", 3, day(3), line)],
         LINE_COLS, f"{landing}/w1")
    run()
    run()  # a restart with nothing new changes nothing
    land(spark, [("c.csv", 1, day(4), HEADER_TEXT), ("c.csv", 2, day(4), line), ("c.csv", 3, day(4), line),
                 ("d.csv", 1, day(4), line), ("d.csv", 2, day(4), line + ",14th")], LINE_COLS, f"{landing}/w2")
    run()
    rows = deliveries.ingested_incidents(spark, root).collect()
    assert sorted((r.file_name, r.line_no) for r in rows) == [("b.csv", 2), ("b.csv", 3), ("d.csv", 1)]
    assert {r.file_name: r.original for r in deliveries.register(spark, root).collect()} == {
        "a.csv": "b.csv", "b.csv": None, "c.csv": "b.csv", "d.csv": None}
    assert [(r.file_name, r.line_no) for r in deliveries.quarantined_lines(spark, root).collect()] == [("d.csv", 2)]


def test_equal_hashes_alone_make_no_repeat(spark, tmp_dir, monkeypatch):
    # A made-up hash that is the same for all files of one length.
    weak = lambda lines: lines.groupBy("file_name").agg(
        F.count("*").alias("lines"), F.max("arrived_at").alias("arrived_at"),
        F.lit(1).cast("bigint").alias("h1"), F.lit(1).cast("bigint").alias("h2"))
    monkeypatch.setattr(deliveries, "file_fingerprints", weak)
    day = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)
    line = "1,2,Arden,North,P1,Alby,1,0,A,Arden,W1,Unknown,Business"
    landing, root = f"{tmp_dir}/landing", f"{tmp_dir}/tables"
    for wave, value in (("w1", line), ("w2", line.replace("Arden", "Brae")), ("w3", line)):
        land(spark, [(f"{wave}.csv", 1, day, value)], LINE_COLS, f"{landing}/{wave}")
        deliveries.start_ingestion(spark, f"{landing}/*/*.parquet", root, f"{tmp_dir}/c").awaitTermination()
    assert {r.file_name: r.original for r in deliveries.register(spark, root).collect()} == {
        "w1.csv": None, "w2.csv": None, "w3.csv": "w1.csv"}
    assert sorted(r.file_name for r in deliveries.ingested_incidents(spark, root).collect()) == ["w1.csv", "w2.csv"]


def test_micro_batches_leave_no_intermediate_tables(spark, tmp_dir):
    shared = spark.conf.get("spark.checkpoint.dir")
    before = set(os.listdir(shared)) if os.path.exists(shared) else set()
    landing = f"{tmp_dir}/landing"
    land(spark, [("a", 1, dt.datetime(2018, 1, 1), "x")], LINE_COLS, f"{landing}/w1")
    deliveries.start_ingestion(spark, f"{landing}/*/*.parquet", f"{tmp_dir}/t", f"{tmp_dir}/c").awaitTermination()
    assert set(os.listdir(shared)) == before


def test_scoring_uses_the_saved_model(spark, tmp_dir):
    def incidents(specs):
        base = {f.name: 1 if f.dataType.typeName() in ("integer", "long") else None for f in EXPORT_SCHEMA.fields}
        text = dict.fromkeys(["country_txt", "region_txt", "city", "attacktype1_txt", "natlty1_txt", "gname"], "x")
        rows = [{**base, **text, "eventid": i, "weaptype1_txt": weapon, "targtype1_txt": target,
                 "modified_at": dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)}
                for i, weapon, target in specs]
        return spark.createDataFrame([tuple(r[f.name] for f in EXPORT_SCHEMA.fields) for r in rows], EXPORT_SCHEMA)

    past = incidents([(i, "bomb", "Military") for i in range(6)] + [(9 + i, "arms", "Business") for i in range(5)])
    scoring.save_classifier(past, f"{tmp_dir}/model")
    landing = f"{tmp_dir}/landing"
    run = lambda: scoring.start_scoring(spark, f"{landing}/*/*.parquet", f"{tmp_dir}/model", f"{tmp_dir}/s",
                                        f"{tmp_dir}/c").awaitTermination()
    incidents([(20, "bomb", None), (21, "unseen", "Military"), (22, None, "Military")]).write.parquet(f"{landing}/w1")
    run()
    run()
    incidents([(23, "arms", "unseen"), (23, "arms", "unseen")]).write.parquet(f"{landing}/w2")
    run()
    found = sorted((r.eventid, r.predicted_target) for r in scoring.scored_incidents(spark, f"{tmp_dir}/s").collect())
    assert found == [(20, "Military"), (23, "Business"), (23, "Business")]
