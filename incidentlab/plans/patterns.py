"""Patterns over current incidents: campaigns, monthly surges, related columns and telling words."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentlab.operators.versions import latest_versions
from incidentlab.plans.attribution import is_unattributed
from incidentlab.plans.names import name_spellings, respell
from incidentlab.schema import MODEL_COLUMNS
from incidentlab.session import write_scratch
from incidentlab.sources.tables import read_export


def campaigns(export: DataFrame, gap_days: int = 7) -> DataFrame:
    """``gname, first_day, last_day, incidents, deaths`` of every run of attacks by one group.

    An incident continues its group's campaign if it falls at most
    ``gap_days`` after the one before. Incidents without a calendar date or a
    named group are left out; spellings of a group count as one. Incidents are
    first added up per group and day, so even the busiest group is a short
    series.
    """
    current = latest_versions(export, columns=["gname", "iyear", "imonth", "iday", "nkill"])
    day = F.concat_ws("-", F.lpad(F.col("iyear").cast("string"), 4, "0"), "imonth", "iday").try_cast("date")
    dated = current.where(~is_unattributed(F.col("gname"))).withColumn("day", day).where("day is not null")
    named = respell(dated, name_spellings(export.select("gname"), ["gname"]))
    days = named.groupBy("gname", "day").agg(
        F.count(F.lit(1)).alias("incidents"), F.sum(F.nanvl(F.coalesce("nkill", F.lit(0.0)), F.lit(0.0))).alias("deaths"))
    order = Window.partitionBy("gname").orderBy("day")
    begins = F.coalesce(F.date_diff("day", F.lag("day").over(order)) > gap_days, F.lit(True))
    runs = days.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(order))
    return runs.groupBy("gname", "run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("incidents").alias("incidents"),
        F.sum("deaths").alias("deaths")).drop("run")


def attack_campaigns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaigns of every attributed group, with their length and death toll."""
    return campaigns(read_export(spark, base_dir))


def surges(export: DataFrame, months: int = 12, least: int = 5, deviations: int = 3) -> DataFrame:
    """``country, month, incidents, trailing_mean, surge`` for every month between the first and the last.

    A month surges if it has at least ``least`` incidents and lies more than
    ``deviations`` population standard deviations above the mean of the
    ``months`` before it. The comparison is made in whole numbers, so exactly
    that many deviations are no surge. Both values are null in the first
    ``months`` months.
    """
    current = latest_versions(export, columns=["country", "iyear", "imonth"]).where("imonth between 1 and 12")
    index = F.col("iyear").cast("bigint") * 12 + F.col("imonth") - 1
    counts = write_scratch(current.groupBy("country", index.alias("index")).agg(F.count(F.lit(1)).alias("incidents")),
                           "monthly-counts")
    low, high = counts.agg(F.min("index"), F.max("index")).first()
    if low is None:
        low, high = 0, -1
    every = counts.select("country").distinct().select(
        "country", F.explode(F.array([F.lit(i).cast("bigint") for i in range(low, high + 1)])).alias("index"))
    series = every.join(counts, ["country", "index"], "left").select(
        "country", "index", F.coalesce("incidents", F.lit(0)).alias("incidents"))
    before = Window.partitionBy("country").orderBy("index").rowsBetween(-months, -1)
    total, squares = F.sum("incidents").over(before), F.sum(F.col("incidents") * F.col("incidents")).over(before)
    series = series.select("*", total.alias("total"), squares.alias("squares"))
    known = F.col("index") >= low + months
    above = months * F.col("incidents") - F.col("total")
    variance = months * F.col("squares") - F.col("total") * F.col("total")
    surge = (F.col("incidents") >= least) & (above > 0) & (above * above > deviations ** 2 * variance)
    return series.select(
        "country", F.make_date(F.floor(F.col("index") / 12).cast("int"), (F.col("index") % 12 + 1).cast("int"), F.lit(1)
                               ).alias("month"), "incidents",
        F.when(known, F.col("total") / months).alias("trailing_mean"), F.when(known, surge).alias("surge"))


def monthly_surges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly incidents per country without gaps, with the months far above the recent level marked."""
    return surges(read_export(spark, base_dir))


def associations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_a, column_b, n_rows, association`` for each pair of ``columns``.

    Cramer's V with the correction for chance: 0 means no more relation than
    independent columns would show, 1 that one column follows from the other.
    Rows with a null in either column are left out of a pair. Null where a
    pair has fewer than two rows or a column that never varies. Equal rows are
    added up before they are spread over the pairs.
    """
    rows = df.groupBy(*[F.col(c).cast("string").alias(c) for c in columns]).agg(F.count(F.lit(1)).alias("n"))
    pairs = F.array(*[F.struct(F.lit(i).alias("pair"), F.col(a).alias("a"), F.col(b).alias("b"))
                      for i, (a, b) in enumerate(combinations(columns, 2))])
    both = rows.select("n", F.explode(pairs).alias("p")).select("n", "p.*").where("a is not null and b is not null")
    cells = write_scratch(both.groupBy("pair", "a", "b").agg(F.sum("n").cast("double").alias("n")), "value-pairs")
    sides = {c: cells.groupBy("pair", c).agg(F.sum("n").alias(f"n_{c}")) for c in "ab"}
    values = sides["a"].groupBy("pair").agg(F.count(F.lit(1)).alias("r"), F.sum("n_a").alias("rows")).join(
        sides["b"].groupBy("pair").agg(F.count(F.lit(1)).alias("k")), "pair")
    chi = cells.join(sides["a"], ["pair", "a"]).join(sides["b"], ["pair", "b"]).groupBy("pair").agg(
        (F.sum(F.col("n") * F.col("n") / (F.col("n_a") * F.col("n_b"))) - 1).alias("p"))
    names = df.sparkSession.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate(combinations(columns, 2))], "pair int, column_a string, column_b string")
    r, k, free = F.col("r") - 1, F.col("k") - 1, F.col("rows") - 1
    room = F.least(r - F.try_divide(r * r, free), k - F.try_divide(k * k, free))
    strength = F.sqrt(F.try_divide(F.greatest(F.lit(0.0), F.col("p") - F.try_divide(r * k, free)), room))
    return F.broadcast(names).join(values.join(chi, "pair"), "pair", "left").select(
        "column_a", "column_b", F.coalesce(F.col("rows").cast("bigint"), F.lit(0)).alias("n_rows"),
        F.when((F.col("rows") >= 2) & (room > 0), strength).alias("association"))


def column_associations(spark: SparkSession, base_dir: str) -> DataFrame:
    """How strongly each pair of the 12 model columns is related beyond chance."""
    return associations(latest_versions(read_export(spark, base_dir), columns=MODEL_COLUMNS), MODEL_COLUMNS)


def keywords(export: DataFrame, count: int = 20) -> DataFrame:
    """``category, word, rank, incidents, score``: the words that set each category's summaries apart.

    A word is a run of letters in lower case and counts once per incident.
    Only words that a category has more often than its share of all incidents
    are ranked, by the log-likelihood ratio of having and lacking the word.
    Incidents without a summary do not count.
    """
    current = latest_versions(export, columns=["attacktype1_txt", "summary"]).where("summary is not null")
    words = F.array_distinct(F.transform(F.regexp_extract_all("summary", F.lit(r"(\p{L}+)"), F.lit(1)), F.lower))
    # The empty word stands for all incidents of a category.
    counts = write_scratch(current.select(
        F.col("attacktype1_txt").alias("category"), F.explode(F.array_append(words, F.lit(""))).alias("word")).groupBy(
        "category", "word").agg(F.count(F.lit(1)).alias("incidents")), "word-counts")
    sizes = counts.where("word = ''").select("category", F.col("incidents").alias("size"))
    whole = F.lit(sizes.agg(F.sum("size")).first()[0] or 0)
    a, everywhere = F.col("incidents"), F.col("everywhere")
    known = counts.where("word <> ''").withColumn("everywhere", F.sum("incidents").over(Window.partitionBy("word"))).join(
        sizes, "category").where(a * whole > everywhere * F.col("size"))
    expected = everywhere * F.col("size") / whole
    others = F.when(a < everywhere, (everywhere - a) * F.log((everywhere - a) / (everywhere - expected))).otherwise(0.0)
    scored = known.select("category", "word", "incidents", (2 * (a * F.log(a / expected) + others)).alias("score"))
    place = F.row_number().over(Window.partitionBy("category").orderBy(F.desc("score"), "word"))
    return scored.withColumn("rank", place).where(F.col("rank") <= count).select(
        "category", "word", "rank", "incidents", "score")


def summary_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 words that set the summaries of each incident category apart from all others."""
    return keywords(read_export(spark, base_dir))


_CURRENT = "(SELECT * FROM incident_export QUALIFY row_number() OVER (PARTITION BY eventid ORDER BY modified_at DESC) = 1)"
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"

# Campaigns with gaps of up to 7 days (DuckDB).
CAMPAIGNS_SQL = f"""
WITH t AS (SELECT trim(gname, {_WS}) AS text, count(*) AS n FROM incident_export GROUP BY ALL),
s AS (SELECT lower(text) AS name, text AS spelling FROM t
      QUALIFY row_number() OVER (PARTITION BY lower(text) ORDER BY n DESC, text) = 1),
d AS (SELECT spelling AS gname, TRY_CAST(printf('%04d-%02d-%02d', iyear, imonth, iday) AS DATE) AS day,
             CASE WHEN nkill IS NULL OR isnan(nkill) THEN 0 ELSE nkill END AS deaths
      FROM {_CURRENT} JOIN s ON lower(trim(gname, {_WS})) = name WHERE name <> 'unknown'),
b AS (SELECT *, coalesce(day - lag(day) OVER (PARTITION BY gname ORDER BY day) > 7, true) AS begins
      FROM d WHERE day IS NOT NULL),
r AS (SELECT *, sum(begins::INT) OVER (PARTITION BY gname ORDER BY day ROWS UNBOUNDED PRECEDING) AS run FROM b)
SELECT gname, min(day) AS first_day, max(day) AS last_day, count(*) AS incidents, sum(deaths)::DOUBLE AS deaths
FROM r GROUP BY gname, run
"""

# Monthly series per country with surges (DuckDB).
MONTHLY_SURGES_SQL = f"""
WITH c AS (SELECT country, iyear * 12 + imonth - 1 AS i FROM {_CURRENT} WHERE imonth BETWEEN 1 AND 12),
m AS (SELECT unnest(range(min(i), max(i) + 1)) AS i FROM c),
s AS (SELECT g.country, g.i, count(c.i) AS incidents
      FROM (SELECT * FROM (SELECT DISTINCT country FROM c), m) g LEFT JOIN c ON c.country = g.country AND c.i = g.i
      GROUP BY ALL),
w AS (SELECT *, count(*) OVER p AS months, sum(incidents) OVER p AS total, sum(incidents * incidents) OVER p AS squares
      FROM s WINDOW p AS (PARTITION BY country ORDER BY i ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING))
SELECT country, make_date((i // 12)::INT, (i % 12 + 1)::INT, 1) AS month, incidents,
       CASE WHEN months = 12 THEN total / 12 END AS trailing_mean,
       CASE WHEN months = 12 THEN incidents >= 5 AND 12 * incidents > total
            AND (12 * incidents - total) * (12 * incidents - total) > 9 * (12 * squares - total * total) END AS surge
FROM w
"""


def _association_sql(a: str, b: str) -> str:
    return f"""
SELECT '{a}' AS column_a, '{b}' AS column_b, coalesce(sum(n), 0)::BIGINT AS n_rows,
       CASE WHEN sum(n) >= 2 AND least(max(r) - max(r) ** 2 / (sum(n) - 1), max(k) - max(k) ** 2 / (sum(n) - 1)) > 0
       THEN sqrt(greatest(0, sum(n * n / (na * nb)) - 1 - max(r) * max(k) / (sum(n) - 1))
                 / least(max(r) - max(r) ** 2 / (sum(n) - 1), max(k) - max(k) ** 2 / (sum(n) - 1))) END AS association
FROM (SELECT n, sum(n) OVER (PARTITION BY a) AS na, sum(n) OVER (PARTITION BY b) AS nb,
             dense_rank() OVER (ORDER BY a) - 1.0 AS r, dense_rank() OVER (ORDER BY b) - 1.0 AS k
      FROM (SELECT {a} AS a, {b} AS b, count(*)::DOUBLE AS n FROM {_CURRENT}
            WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY ALL))"""


# Corrected Cramer's V of every pair of model columns (DuckDB).
COLUMN_ASSOCIATIONS_SQL = " UNION ALL ".join(_association_sql(a, b) for a, b in combinations(MODEL_COLUMNS, 2))

# Log-likelihood ratio of every word and category (DuckDB).
SUMMARY_KEYWORDS_SQL = f"""
WITH i AS (SELECT eventid, attacktype1_txt AS category, summary FROM {_CURRENT} WHERE summary IS NOT NULL),
w AS (SELECT DISTINCT eventid, category, lower(unnest(regexp_extract_all(summary, '\\p{{L}}+'))) AS word FROM i),
c AS (SELECT category, word, count(*) AS a, sum(count(*)) OVER (PARTITION BY word) AS t FROM w GROUP BY category, word),
n AS (SELECT category, count(*) AS n, sum(count(*)) OVER () AS whole FROM i GROUP BY category),
s AS (SELECT category, word, a, 2 * (a * ln(a / (t * n / whole))
             + CASE WHEN a = t THEN 0 ELSE (t - a) * ln((t - a) / (t - t * n / whole)) END) AS score
      FROM c JOIN n USING (category) WHERE a * whole > t * n)
SELECT category, word, (row_number() OVER (PARTITION BY category ORDER BY score DESC, word))::INT AS rank,
       a AS incidents, score FROM s QUALIFY rank <= 20
"""
