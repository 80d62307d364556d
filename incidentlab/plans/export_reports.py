"""Reports over the wide incident export.

Counting reports run as one aggregate over a pruned scan (the parquet reader
only decodes the columns a report names). Reports over *current* incidents
first keep the latest version of each eventid, shuffling only the columns
they need.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlab.functions import is_missing
from incidentlab.operators import relational as rel
from incidentlab.operators import sketches
from incidentlab.operators.profiling import count_histogram, value_counts
from incidentlab.operators.versions import duplicate_report, latest_versions
from incidentlab.plans.delivery import deliver
from incidentlab.schema import DIPLOMATIC, EXPORT_COLUMNS, GOVERNMENT_GENERAL, LINE_FIELDS
from incidentlab.session import scratch_dir, write_scratch
from incidentlab.sources.sinks import csv_sink, table_sink
from incidentlab.sources.tables import default_format_scan, read_export, table_path


def government_predicates() -> dict:
    """Exact, case-sensitive target matches; null matches nothing."""
    return {
        "diplomatic": rel.equals("targtype1_txt", DIPLOMATIC),
        "government": rel.one_of("targtype1_txt", [DIPLOMATIC, GOVERNMENT_GENERAL]),
    }


def government_totals(export: DataFrame) -> DataFrame:
    """One row: diplomatic and government row counts, from one read."""
    return rel.conditional_counts(export, government_predicates())


def government_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Diplomatic and general-or-diplomatic government-target records."""
    return government_totals(read_export(spark, base_dir))


def government_counts_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two government-target counts, and all rows, per world region."""
    out = rel.conditional_counts(read_export(spark, base_dir), government_predicates(),
                                 by=["region_txt"], total="rows")
    return out.select("region_txt", "rows", "diplomatic", "government")


@dataclass
class ObservedGovernmentCounts:
    diplomatic: int
    government: int
    written: int


def write_government_rows(export: DataFrame, output_dir: str,
                          mode: str = "errorifexists") -> ObservedGovernmentCounts:
    """Write every government-target row (all columns) and report both
    counts from the same run as the write, with no separate counting job."""
    observed, totals = rel.observed_counts(export, government_predicates(), name="government")
    rows = observed.where(government_predicates()["government"])
    counted, written = rel.observed_counts(rows, {"written": F.lit(True)}, name="written")
    table_sink(counted, output_dir, mode)
    t, w = totals.get, written.get
    return ObservedGovernmentCounts(t["diplomatic"], t["government"], w["written"])


def government_counts_observed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the government-target rows to a new folder under the shared
    checkpoint folder and return the two counts and the rows written, all
    observed during that one write."""
    counts = write_government_rows(read_export(spark, base_dir),
                                   scratch_dir(spark, "government-rows"))
    return spark.createDataFrame([(counts.diplomatic, counts.government, counts.written)],
                                 "diplomatic bigint, government bigint, written bigint")


def conditional_counts_by_attack_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per incident category: rows, successes, suicide attacks and both."""
    s, k = F.col("success") == 1, F.col("suicide") == 1
    out = rel.conditional_counts(read_export(spark, base_dir),
                                 {"successes": s, "suicides": k, "both": s & k},
                                 by=["attacktype1_txt"], total="rows")
    return out.select("attacktype1_txt", "rows", "successes", "suicides", "both")


def extract_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every export row's attributed group, as one ``value`` column."""
    return rel.extract_column(read_export(spark, base_dir), "gname")


def add_constant_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every export row tagged with the constant source label."""
    tagged = rel.add_constant_column(read_export(spark, base_dir), "source_label",
                                     "incident_export")
    return tagged.select("eventid", "modified_at", "source_label")


def country_group_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and distinct incidents per (country, group) pair."""
    export = read_export(spark, base_dir)
    pairs = export.where(F.col("country_txt").isNotNull() & F.col("gname").isNotNull())
    return pairs.groupBy("country_txt", "gname").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("eventid").alias("incidents"))


def current_incidents(export: DataFrame, columns=None) -> DataFrame:
    """The latest version of every incident (all columns unless named)."""
    return latest_versions(export, "eventid", "modified_at", columns)


def casualty_totals(export: DataFrame) -> DataFrame:
    """Killed and wounded totals per country over current versions."""
    cur = current_incidents(export, ["country_txt", "nkill", "nwound"])
    known_k = ~is_missing("nkill", export.schema["nkill"].dataType)
    known_w = ~is_missing("nwound", export.schema["nwound"].dataType)
    return cur.groupBy("country_txt").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.coalesce(F.sum(F.when(known_k, F.col("nkill"))), F.lit(0.0)).alias("killed"),
        F.coalesce(F.sum(F.when(known_w, F.col("nwound"))), F.lit(0.0)).alias("wounded"),
        F.count_if(~known_k).alias("unknown_killed"))


def casualty_totals_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Killed and wounded totals per country over current incident versions."""
    return casualty_totals(read_export(spark, base_dir))


def incidents_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event year over current incident versions: incidents, successful
    ones, and the killed total (null and NaN skipped)."""
    export = read_export(spark, base_dir)
    cur = current_incidents(export, ["iyear", "success", "nkill"])
    known = ~is_missing("nkill", export.schema["nkill"].dataType)
    return cur.groupBy("iyear").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_if(F.col("success") == 1).alias("successes"),
        F.coalesce(F.sum(F.when(known, F.col("nkill"))), F.lit(0.0)).alias("killed"))


def group_count_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many groups have each number of records."""
    return count_histogram(read_export(spark, base_dir), "gname")


def top_groups(export: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-null groups: rank, gname, count."""
    counts = value_counts(export, "gname").withColumnRenamed("value", "gname")
    top = rel.top_k(counts, [F.desc("count"), F.asc("gname")], k)
    return top.select("rank", "gname", "count")


def top_k_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most frequently attributed groups, largest first."""
    return top_groups(read_export(spark, base_dir), 20)


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 20 export rows in (eventid, modified_at) order, numbered."""
    export = read_export(spark, base_dir)
    top = rel.top_k(export, [F.asc("eventid"), F.asc("modified_at")], 20, rank="row_number")
    return top.select("row_number", *export.columns)


def duplicate_incident_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents delivered more than once: repeats and revisions."""
    return duplicate_report(read_export(spark, base_dir))


def latest_incident_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current row per incident, all columns unchanged."""
    export = read_export(spark, base_dir)
    folder = deliver(spark, "current-incidents", lambda out: run_latest_incident_version(export, out))
    return spark.read.parquet(folder)


def model_table(export: DataFrame) -> DataFrame:
    """Current incidents reduced to eventid and the 13 line fields."""
    return current_incidents(export, ["eventid", *LINE_FIELDS])


def extract_model_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 13-column incident model table at each incident's latest version."""
    table = write_scratch(model_table(read_export(spark, base_dir)), "model-table")
    deliver(spark, "model-csv", lambda folder: csv_sink(table.select(*LINE_FIELDS), folder))
    return table


def run_extract_model_table(export: DataFrame, output_dir: str, single_file: bool = False,
                            mode: str = "errorifexists") -> None:
    """Write the model table as headed CSV: the 13 fields, without eventid."""
    csv_sink(model_table(export).select(*LINE_FIELDS), output_dir, single_file, mode)


def run_latest_incident_version(export: DataFrame, output_dir: str,
                                mode: str = "errorifexists") -> None:
    """Write the current-incident table keyed by eventid, clustered by key."""
    current = current_incidents(export).select(*export.columns)
    table_sink(current.sortWithinPartitions("eventid"), output_dir, mode)


def default_format_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The export loaded through the default table format with no options."""
    return default_format_scan(spark, table_path(base_dir, "incident_export"))


def approx_distinct_groups_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per country: rows, and its number of distinct groups within 5%.

    Counted exactly: the bound must hold for every country, including ones
    with a handful of groups, where a HyperLogLog sketch can miss a value.
    """
    return sketches.distinct_count_by(read_export(spark, base_dir), "country_txt", "gname",
                                      rows="rows", estimate="groups_estimate")


def approx_top_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups holding at least 1% of attributed records, estimated counts."""
    return sketches.heavy_hitters(read_export(spark, base_dir), "gname",
                                  support=0.01, error=0.001)


def approx_casualty_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of deaths per region,
    over current incident versions."""
    cur = current_incidents(read_export(spark, base_dir), ["region_txt", "nkill"])
    return sketches.approx_quantiles_by(cur, "region_txt", "nkill", [0.5, 0.9, 0.99],
                                        ["p50", "p90", "p99"], accuracy=10000)


# Shared pieces of the reference SQL below (DuckDB).
_LATEST_SQL = """(SELECT * FROM incident_export
 QUALIFY row_number() OVER (PARTITION BY eventid ORDER BY modified_at DESC) = 1)"""

GOVERNMENT_COUNTS_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE targtype1_txt = '{DIPLOMATIC}') AS BIGINT) AS diplomatic,
       CAST(count(*) FILTER (WHERE targtype1_txt IN ('{DIPLOMATIC}', '{GOVERNMENT_GENERAL}'))
            AS BIGINT) AS government
FROM incident_export
"""

GOVERNMENT_OBSERVED_SQL = f"""
SELECT diplomatic, government, government AS written FROM ({GOVERNMENT_COUNTS_SQL})
"""

GOVERNMENT_BY_REGION_SQL = f"""
SELECT region_txt, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE targtype1_txt = '{DIPLOMATIC}') AS BIGINT) AS diplomatic,
       CAST(count(*) FILTER (WHERE targtype1_txt IN ('{DIPLOMATIC}', '{GOVERNMENT_GENERAL}'))
            AS BIGINT) AS government
FROM incident_export GROUP BY region_txt
"""

ATTACK_TYPE_COUNTS_SQL = """
SELECT attacktype1_txt, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE success = 1) AS BIGINT) AS successes,
       CAST(count(*) FILTER (WHERE suicide = 1) AS BIGINT) AS suicides,
       CAST(count(*) FILTER (WHERE success = 1 AND suicide = 1) AS BIGINT) AS both
FROM incident_export GROUP BY attacktype1_txt
"""

EXTRACT_COLUMN_SQL = "SELECT gname AS value FROM incident_export"

ADD_CONSTANT_SQL = """
SELECT eventid, modified_at, 'incident_export' AS source_label FROM incident_export
"""

COUNTRY_GROUP_SQL = """
SELECT country_txt, gname, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT eventid) AS BIGINT) AS incidents
FROM incident_export WHERE country_txt IS NOT NULL AND gname IS NOT NULL
GROUP BY country_txt, gname
"""

CASUALTY_TOTALS_SQL = f"""
SELECT country_txt, CAST(count(*) AS BIGINT) AS incidents,
       coalesce(sum(nkill) FILTER (WHERE NOT isnan(nkill)), 0) AS killed,
       coalesce(sum(nwound) FILTER (WHERE NOT isnan(nwound)), 0) AS wounded,
       CAST(count(*) FILTER (WHERE nkill IS NULL OR isnan(nkill)) AS BIGINT) AS unknown_killed
FROM {_LATEST_SQL} GROUP BY country_txt
"""

DISTINCT_GROUPS_SQL = """
SELECT country_txt, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT gname) AS DOUBLE) AS groups_estimate
FROM incident_export GROUP BY country_txt
"""

INCIDENTS_BY_YEAR_SQL = f"""
SELECT iyear, CAST(count(*) AS BIGINT) AS incidents,
       CAST(count(*) FILTER (WHERE success = 1) AS BIGINT) AS successes,
       coalesce(sum(nkill) FILTER (WHERE NOT isnan(nkill)), 0) AS killed
FROM {_LATEST_SQL} GROUP BY iyear
"""

GROUP_HISTOGRAM_SQL = """
SELECT n, CAST(count(*) AS BIGINT) AS groups FROM
 (SELECT gname, CAST(count(*) AS BIGINT) AS n FROM incident_export
  WHERE gname IS NOT NULL GROUP BY gname)
GROUP BY n
"""

TOP_GROUPS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, gname) AS INT) AS rank, gname,
       CAST(count(*) AS BIGINT) AS count
FROM incident_export WHERE gname IS NOT NULL GROUP BY gname
ORDER BY rank LIMIT 20
"""

PREVIEW_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY eventid, modified_at) AS INT) AS row_number, *
FROM incident_export ORDER BY eventid, modified_at LIMIT 20
"""

DUPLICATE_REPORT_SQL = """
SELECT eventid, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT modified_at) AS BIGINT) AS versions,
       CAST(count(*) - count(DISTINCT modified_at) AS BIGINT) AS repeats,
       min(modified_at) AS first_modified, max(modified_at) AS last_modified
FROM incident_export GROUP BY eventid HAVING count(*) > 1
"""

LATEST_VERSION_SQL = f"SELECT * FROM {_LATEST_SQL}"

MODEL_TABLE_SQL = f"SELECT eventid, {', '.join(LINE_FIELDS)} FROM {_LATEST_SQL}"

DEFAULT_FORMAT_SQL = f"SELECT {', '.join(EXPORT_COLUMNS)} FROM incident_export"
