"""Jobs over delivered incident lines (one row per physical line of a file).

The text path treats a line the way a streaming map step does: trim it,
split it at every comma (quotes are not special), accept it when it has
exactly 13 fields and is not the header, and emit one field as the key. The
CSV path parses each line as quote-aware CSV instead. Both are column
expressions, so a job is one scan followed by one partially aggregated
shuffle keyed by the (low-cardinality) output key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentlab.functions import (
    csv_field,
    csv_tokens,
    field_count,
    null_if_token,
    split_fields,
    strip_leading,
    strip_whitespace,
)
from incidentlab.plans.delivery import deliver
from incidentlab.operators.relational import observed_counts
from incidentlab.schema import HEADER_TEXT, LINE_FIELDS, LINE_INT_FIELDS, NA_TOKENS
from incidentlab.session import write_scratch
from incidentlab.sources.csv import typed_fields
from incidentlab.sources.sinks import kv_sink, table_sink
from incidentlab.sources.tables import read_lines

COUNTRY_FIELD = LINE_FIELDS.index("country_txt")
GROUP_FIELD = LINE_FIELDS.index("gname")

# Missing-value tokens of the CSV reconciliation path.
RECONCILE_NA_TOKENS = ["", "NA", "NULL", "n/a", "nan", "None"]


def _trimmed() -> Column:
    return strip_whitespace(F.col("value"))


def text_fields() -> Column:
    """The trimmed line split at every comma, empty fields kept."""
    return split_fields(_trimmed(), ",")


def is_header() -> Column:
    return _trimmed() == F.lit(HEADER_TEXT)


def is_blank() -> Column:
    return _trimmed() == F.lit("")


def is_well_formed() -> Column:
    """Exactly 13 comma fields and not the header line."""
    return (field_count(text_fields()) == F.lit(len(LINE_FIELDS))) & ~is_header()


def text_key(field_index: int) -> Column:
    """Field ``field_index`` (0-based) as written, leading whitespace removed."""
    return strip_leading(F.get(text_fields(), field_index))


def usable_key(key: Column) -> Column:
    """A key survives unless it is empty or holds a tab."""
    return (key != F.lit("")) & ~key.contains("\t")


def accepted_keys(lines: DataFrame, field_index: int, name: str,
                  carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per accepted line: its key as ``name`` (plus ``carry`` columns)."""
    key = text_key(field_index)
    return lines.where(is_well_formed() & usable_key(key)).select(*carry, key.alias(name))


def key_line_counts(lines: DataFrame, field_index: int, name: str) -> DataFrame:
    """``name, total``: accepted lines per key, as a double."""
    return accepted_keys(lines, field_index, name).groupBy(name).agg(
        F.count(F.lit(1)).cast("double").alias("total"))


def count_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted delivered lines per country (field 3), as doubles."""
    return _counted(read_lines(spark, base_dir), COUNTRY_FIELD, "country_txt")


def count_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted delivered lines per attributed group (field 12), as doubles."""
    return _counted(read_lines(spark, base_dir), GROUP_FIELD, "gname")


def _counted(lines: DataFrame, field_index: int, name: str) -> DataFrame:
    """Count, write the key-sorted totals, log the line accounting and return the totals."""
    found = []

    def write(folder: str) -> LineCountReport:
        totals, report = _write_key_count(lines, field_index, name, folder)
        found.append(totals)
        return report

    deliver(lines.sparkSession, f"totals-{name}", write)
    return found[0]


@dataclass
class LineCountReport:
    """What a counting run saw, observed during its write."""

    lines: int
    accepted: int
    rejected: int
    headers: int
    keys_written: int


def run_key_count(lines: DataFrame, field_index: int, name: str, output_dir: str,
                  mode: str = "errorifexists") -> LineCountReport:
    """Count accepted lines per key and write ``key<TAB>total`` lines sorted
    by key to ``output_dir``; the line accounting comes from the same run."""
    return _write_key_count(lines, field_index, name, output_dir, mode)[1]


def _write_key_count(lines: DataFrame, field_index: int, name: str, output_dir: str,
                     mode: str = "errorifexists") -> tuple[DataFrame, LineCountReport]:
    wrong_arity = field_count(text_fields()) != F.lit(len(LINE_FIELDS))
    observed, obs = observed_counts(lines, {
        "rejected": wrong_arity,
        "headers": is_header(),
        "accepted": is_well_formed() & usable_key(text_key(field_index)),
    })
    totals = write_scratch(key_line_counts(observed, field_index, name), "key-counts")
    keys = kv_sink(totals, name, "total", output_dir, mode)
    seen = obs.get
    return totals, LineCountReport(lines=seen["_rows"], accepted=seen["accepted"],
                                   rejected=seen["rejected"], headers=seen["headers"],
                                   keys_written=keys)


def rejection_by_file(lines: DataFrame) -> DataFrame:
    """Per file: all lines split into header, blank, accepted and rejected."""
    header, blank = is_header(), is_blank()
    ok = ~header & ~blank & (field_count(text_fields()) == F.lit(len(LINE_FIELDS)))
    return lines.groupBy("file_name").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(header).alias("header_lines"),
        F.count_if(blank).alias("blank_lines"),
        F.count_if(ok).alias("accepted_lines"),
        F.count_if(~header & ~blank & ~ok).alias("rejected_lines"),
    )


def line_rejection_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered file, account for every line."""
    return rejection_by_file(read_lines(spark, base_dir))


def csv_key_counts(lines: DataFrame, field_index: int, name: str,
                   na_values=tuple(RECONCILE_NA_TOKENS)) -> DataFrame:
    """Quote-aware count: non-blank, non-header trimmed lines parsed as CSV,
    at most 13 fields, key field with missing tokens read as null."""
    t = _trimmed()
    parsed = lines.where((t != F.lit("")) & (t != F.lit(HEADER_TEXT))).select(
        csv_tokens(t).alias("f"))
    key = null_if_token(csv_field(F.col("f"), field_index), list(na_values))
    return (parsed.where(F.size("f") <= len(LINE_FIELDS)).select(key.alias(name))
            .where(F.col(name).isNotNull())
            .groupBy(name).agg(F.count(F.lit(1)).alias("csv_count")))


def reconcile_counts(lines: DataFrame, field_index: int = COUNTRY_FIELD,
                     name: str = "country_txt") -> DataFrame:
    """Per key: text-path count, CSV-path count and their difference.

    Both sides are aggregated before the (small) outer join. The text path
    counts the same lines as :func:`key_line_counts`.
    """
    text = accepted_keys(lines, field_index, name).groupBy(name).agg(
        F.count(F.lit(1)).alias("text_count"))
    csv = csv_key_counts(lines, field_index, name)
    both = text.join(csv, name, "full_outer")
    text_count = F.coalesce("text_count", F.lit(0)).cast("bigint")
    csv_count = F.coalesce("csv_count", F.lit(0)).cast("bigint")
    return both.select(name, text_count.alias("text_count"), csv_count.alias("csv_count"),
                       (csv_count - text_count).alias("difference"))


def compare_text_and_csv_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reconcile per-country counts of the text and CSV readings."""
    return reconcile_counts(read_lines(spark, base_dir))


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """Per file: line count, arrival and two independent 64-bit content
    hashes (XOR of per-line hashes of (line_no, value)), so order matters and
    no file's lines are ever gathered in one place."""
    h1 = F.xxhash64(F.col("line_no"), F.col("value"))
    h2 = F.xxhash64(F.lit("content"), F.col("value"), F.col("line_no"))
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max("arrived_at").alias("arrived_at"),
        F.bit_xor(h1).alias("h1"),
        F.bit_xor(h2).alias("h2"),
    )


def resent_files(lines: DataFrame) -> DataFrame:
    """Files whose content repeats an earlier file (by arrival, then name).

    Candidates share a content fingerprint; each candidate pair is then
    checked line by line with a join on line number, so the result is exact.
    """
    prints = file_fingerprints(lines)
    first = Window.partitionBy("lines", "h1", "h2").orderBy("arrived_at", "file_name")
    pairs = prints.withColumn("original", F.first("file_name").over(first)).where(
        F.col("original") != F.col("file_name")).select("file_name", "original", "lines")
    pairs = write_scratch(pairs, "resent-candidates")
    named = pairs.select("file_name").union(pairs.select("original")).distinct()
    lines = lines.join(named, "file_name", "left_semi")
    return same_content(pairs, lines, lines)


def same_content(pairs: DataFrame, copies: DataFrame, originals: DataFrame) -> DataFrame:
    """The ``file_name, original, lines`` pairs whose files agree in every line."""
    copy = copies.select(F.col("file_name").alias("c_file"), F.col("line_no").alias("c_line"),
                         F.col("value").alias("c_value"))
    orig = originals.select(F.col("file_name").alias("o_file"), F.col("line_no").alias("o_line"),
                            F.col("value").alias("o_value"))
    checked = (pairs.join(copy, F.col("file_name") == F.col("c_file"))
               .join(orig, (F.col("original") == F.col("o_file"))
                     & (F.col("c_line") == F.col("o_line")), "left")
               .groupBy("file_name", "original", "lines")
               .agg(F.count_if(F.col("c_value").eqNullSafe(F.col("o_value"))).alias("same")))
    return checked.where(F.col("same") == F.col("lines")).select(
        "file_name", "original", F.col("lines").cast("bigint"))


def resent_file_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered files that repeat an earlier file's content."""
    return resent_files(read_lines(spark, base_dir))


def csv_records(lines: DataFrame) -> DataFrame:
    """Delivered lines with their raw CSV fields as ``fields``.

    One trailing carriage return is dropped; blank lines (nothing but
    whitespace) and header lines are skipped; every other line is parsed alone.
    """
    line = F.regexp_replace(F.col("value"), r"\r\z", "")
    return lines.where(~is_blank() & (line != F.lit(HEADER_TEXT))).withColumn("fields", csv_tokens(line))


def parse_incident_lines(lines: DataFrame, na_values=tuple(NA_TOKENS)):
    """Parse delivered lines into typed incident rows (see :func:`csv_records`).

    Lines with more than 13 fields go to the quarantine (file, line, text,
    reason); shorter lines are padded with nulls. Returns ``(rows, quarantine)``
    from one pass over the lines.
    """
    n = F.size("fields")
    too_long = n > len(LINE_FIELDS)
    parsed = write_scratch(csv_records(lines).select(
        "file_name", "line_no", *typed_fields(F.col("fields"), LINE_FIELDS, LINE_INT_FIELDS, list(na_values)),
        F.when(too_long, F.col("value")).alias("value"),
        F.when(too_long, F.concat(F.lit("more than 13 fields: "), n.cast("string"))).alias("reason")), "parsed-lines")
    return (parsed.where("reason is null").drop("value", "reason"),
            parsed.where("reason is not null").select("file_name", "line_no", "value", "reason"))


def load_incident_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed incident rows parsed from the delivered CSV lines."""
    lines = read_lines(spark, base_dir)
    folder = deliver(spark, "incident-csv", lambda out: run_load_incident_csv(
        lines, f"{out}/incidents", f"{out}/quarantine"))
    return spark.read.parquet(f"{folder}/incidents")


def run_load_incident_csv(lines: DataFrame, output_dir: str, quarantine_dir: str,
                          mode: str = "errorifexists") -> None:
    """Write the typed table and the quarantined lines as parquet."""
    rows, quarantine = parse_incident_lines(lines)
    table_sink(rows, output_dir, mode)
    table_sink(quarantine, quarantine_dir, mode)


_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"

# Accepted delivered lines per key (DuckDB), for the country (field 3) and
# group (field 12) counts.
KEY_LINE_COUNT_SQL = f"""
WITH l AS (SELECT trim(value, {_WS}) AS t FROM incident_lines),
f AS (SELECT t, string_split(t, ',') AS p FROM l),
k AS (SELECT ltrim(p[{{field}}], {_WS}) AS k FROM f
      WHERE len(p) = 13 AND t <> '{HEADER_TEXT}')
SELECT k AS {{name}}, CAST(count(*) AS DOUBLE) AS total FROM k
WHERE k <> '' AND strpos(k, chr(9)) = 0 GROUP BY k
"""

COUNT_BY_COUNTRY_SQL = KEY_LINE_COUNT_SQL.format(field=COUNTRY_FIELD + 1, name="country_txt")
COUNT_BY_GROUP_SQL = KEY_LINE_COUNT_SQL.format(field=GROUP_FIELD + 1, name="gname")

# Per-file line accounting (DuckDB).
LINE_REJECTION_SQL = f"""
WITH l AS (SELECT file_name, arrived_at, trim(value, {_WS}) AS t FROM incident_lines),
c AS (SELECT *, t = '{HEADER_TEXT}' AS h, t = '' AS b,
             len(string_split(t, ',')) = 13 AS ok FROM l)
SELECT file_name, max(arrived_at) AS arrived_at, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE h) AS BIGINT) AS header_lines,
       CAST(count(*) FILTER (WHERE b) AS BIGINT) AS blank_lines,
       CAST(count(*) FILTER (WHERE NOT h AND NOT b AND ok) AS BIGINT) AS accepted_lines,
       CAST(count(*) FILTER (WHERE NOT h AND NOT b AND NOT ok) AS BIGINT) AS rejected_lines
FROM c GROUP BY file_name
"""

# Files repeating an earlier file's content (DuckDB; content compared as the
# whole ordered list of lines).
RESENT_FILE_SQL = """
WITH c AS (SELECT file_name, max(arrived_at) AS arrived_at, count(*) AS lines,
                  list(value ORDER BY line_no) AS content
           FROM incident_lines GROUP BY file_name),
r AS (SELECT file_name, lines,
             first_value(file_name) OVER (PARTITION BY content ORDER BY arrived_at, file_name)
               AS original
      FROM c)
SELECT file_name, original, CAST(lines AS BIGINT) AS lines FROM r WHERE original <> file_name
"""
