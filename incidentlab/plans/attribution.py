"""Likely groups for incidents that nobody has attributed.

Every current incident is encoded once. Naive Bayes learns from those with a
named group and scores the others, so a suggestion rests on incidents that
resemble it in place, time, method and target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlab.functions import strip_whitespace
from incidentlab.operators import naive_bayes as nb
from incidentlab.operators.encoding import decode, encode, feature_name
from incidentlab.operators.ranking import ordered_rank
from incidentlab.operators.versions import latest_versions
from incidentlab.schema import MODEL_COLUMNS, STRING_MODEL_COLUMNS
from incidentlab.session import write_scratch
from incidentlab.sources.tables import read_export

#: What an incident without a known group says, in any case.
UNATTRIBUTED = "unknown"
EVIDENCE = [c for c in MODEL_COLUMNS if c != "gname"]
CODED_EVIDENCE = [c for c in STRING_MODEL_COLUMNS if c != "gname"]


def is_unattributed(group: Column) -> Column:
    return strip_whitespace(group).rlike(rf"(?i)\A{UNATTRIBUTED}\z")


def suggest_groups(export: DataFrame) -> DataFrame:
    """``eventid, predicted_group, probability`` of the unattributed current incidents.

    Incidents with a null among the coded columns or without any group text
    are left out. Equal scores go to the first group in byte order.
    """
    current = write_scratch(latest_versions(export, columns=["eventid", "gname", *EVIDENCE]), "current")
    encoded, _ = encode(current, EVIDENCE, CODED_EVIDENCE, keep=["eventid", "gname"])
    encoded = write_scratch(encoded.withColumn("unattributed", is_unattributed(F.col("gname"))), "encoded")
    features = [feature_name(c, CODED_EVIDENCE) for c in EVIDENCE]

    known = encoded.where("not unattributed")
    # Codes in byte order: the lowest code wins a tie.
    groups = ordered_rank(known.select("gname").distinct(), [], [F.asc("gname")], "code")
    groups = write_scratch(groups.select(F.lit("gname").alias("column_name"), F.col("gname").alias("value"),
                                         "code"), "groups")
    labelled = known.join(groups.select(F.col("value").alias("gname"), F.col("code").alias("label")), "gname")
    model = nb.fit(labelled, features)
    scored = nb.predict(model, encoded.where("unattributed"), features, probability=True)
    return decode(scored, groups, "gname", "prediction", "predicted_group").select(
        "eventid", "predicted_group", "probability")


def attribute_unknown_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The likeliest group of every unattributed incident, with its probability."""
    return suggest_groups(read_export(spark, base_dir))


def _suggestion_sql() -> str:
    alive, coded = [], []
    for i, c in enumerate(CODED_EVIDENCE):
        alive.append(f"{c} IS NOT NULL")
        coded.append(f"d{i} AS (SELECT {c} AS v{i}, row_number() OVER (ORDER BY count(*) DESC, {c}) - 1 AS {c}_indexed"
                     f" FROM cur WHERE {' AND '.join(alive)} GROUP BY {c})")
    joins = " ".join(f"JOIN d{i} ON {c} = v{i}" for i, c in enumerate(CODED_EVIDENCE))
    features = [feature_name(c, CODED_EVIDENCE) for c in EVIDENCE]
    sums = ", ".join(f"sum({f}) AS s{j}" for j, f in enumerate(features))
    total = " + ".join(f"s{j}" for j in range(len(features)))
    score = " + ".join(f"{f} * ln((s{j} + 1) / ({total} + {len(features)}))" for j, f in enumerate(features))
    return f"""
WITH cur AS (SELECT * FROM incident_export
             QUALIFY row_number() OVER (PARTITION BY eventid ORDER BY modified_at DESC) = 1),
{', '.join(coded)},
e AS (SELECT *, lower(trim(gname, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = '{UNATTRIBUTED}'
             AS open FROM cur {joins}),
cls AS (SELECT gname AS g, count(*) AS n, {sums} FROM e WHERE NOT open GROUP BY gname),
scored AS (SELECT eventid, g, ln((n + 1) / ((SELECT sum(n) + count(*) FROM cls))) + {score} AS score
           FROM e, cls WHERE open),
best AS (SELECT *, max(score) OVER (PARTITION BY eventid) AS top FROM scored)
SELECT eventid, arg_max(g, (score, -r)) AS predicted_group, 1 / sum(exp(score - top)) AS probability
FROM best JOIN (SELECT g, row_number() OVER (ORDER BY g) AS r FROM cls) USING (g) GROUP BY eventid
"""


# Suggested group of every unattributed incident (DuckDB).
SUGGESTED_GROUPS_SQL = _suggestion_sql()
