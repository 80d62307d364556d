"""Jobs over key/number pair lines handed over by a counting map step.

A line is trimmed and split at every tab. It is accepted with exactly two
fields and a finite decimal number in the second; everything else is
rejected with a reason and never fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlab.operators.relational import observed_counts
from incidentlab.plans.delivery import deliver
from incidentlab.session import write_scratch
from incidentlab.sources.sinks import kv_sink, table_sink
from incidentlab.sources.tables import read_tallies
from incidentlab.sources.text import classify_pairs


def pair_totals(tallies: DataFrame) -> DataFrame:
    """``key, total``: the sum of accepted numbers per exact key."""
    return (classify_pairs(tallies).where(F.col("reason") == "ok")
            .groupBy("key").agg(F.sum("number").alias("total")))


def sum_pairs_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-key sums of the accepted key/number lines."""
    found = []

    def write(folder: str) -> dict[str, int]:
        totals, counts = _write_pair_sums(read_tallies(spark, base_dir), f"{folder}/totals",
                                          f"{folder}/rejects")
        found.append(totals)
        return counts

    deliver(spark, "pair-sums", write)
    return found[0]


def rejection_reasons(tallies: DataFrame) -> DataFrame:
    """``file_name, reason, lines`` for every reason that occurs in a file."""
    return classify_pairs(tallies).groupBy("file_name", "reason").agg(
        F.count(F.lit(1)).alias("lines"))


def pair_rejection_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key/number lines per file and acceptance reason."""
    return rejection_reasons(read_tallies(spark, base_dir))


def run_pair_sums(tallies: DataFrame, output_dir: str, rejects_dir: str | None = None,
                  mode: str = "errorifexists") -> dict[str, int]:
    """Write key-sorted ``key<TAB>total`` lines; optionally keep rejected lines.

    Returns the accepted and rejected line counts observed during the write.
    """
    return _write_pair_sums(tallies, output_dir, rejects_dir, mode)[1]


def _write_pair_sums(tallies: DataFrame, output_dir: str, rejects_dir: str | None,
                     mode: str = "errorifexists") -> tuple[DataFrame, dict[str, int]]:
    classified = classify_pairs(tallies)
    observed, obs = observed_counts(classified, {
        "accepted": F.col("reason") == "ok", "rejected": F.col("reason") != "ok"})
    totals = write_scratch(observed.where(F.col("reason") == "ok").groupBy("key").agg(
        F.sum("number").alias("total")), "pair-sums")
    kv_sink(totals, "key", "total", output_dir, mode)
    counts = obs.get
    if rejects_dir:
        table_sink(classified.where(F.col("reason") != "ok").drop("key", "number"), rejects_dir, mode)
    return totals, {"accepted": counts["accepted"], "rejected": counts["rejected"]}


_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Pair lines with their reason, key and number (DuckDB).
_CLASSIFIED_SQL = f"""
WITH l AS (SELECT file_name, trim(value, {_WS}) AS t FROM tally_lines),
p AS (SELECT file_name, t, string_split(t, chr(9)) AS p FROM l),
c AS (SELECT file_name, p[1] AS key,
             CASE WHEN regexp_full_match(coalesce(p[2], ''), '{_NUMBER}')
                  THEN TRY_CAST(p[2] AS DOUBLE) END AS number,
             t, len(p) AS n FROM p),
r AS (SELECT *, CASE WHEN t = '' THEN 'blank' WHEN n = 1 THEN 'one_field'
                     WHEN n > 2 THEN 'many_fields'
                     WHEN number IS NULL OR NOT isfinite(number) THEN 'bad_number'
                     ELSE 'ok' END AS reason FROM c)
"""

# Per-key sums of accepted pair lines (DuckDB).
SUM_PAIRS_SQL = _CLASSIFIED_SQL + """
SELECT key, sum(number) AS total FROM r WHERE reason = 'ok' GROUP BY key
"""

# Pair lines per file and reason (DuckDB).
PAIR_REJECTION_SQL = _CLASSIFIED_SQL + """
SELECT file_name, reason, CAST(count(*) AS BIGINT) AS lines FROM r GROUP BY file_name, reason
"""
