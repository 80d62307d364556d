"""Year-by-year test of the target-category classifier against simpler rules."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlab.operators.encoding import encode
from incidentlab.plans.classification import ENCODE_FEATURES_SQL, label_features
from incidentlab.schema import MODEL_COLUMNS
from incidentlab.session import write_scratch
from incidentlab.sources.tables import read_export

#: Scores this close count as equal; the lowest code wins.
CLOSE = 1e-9
#: Most numbers (values x classes) that are broadcast.
FREQUENT_CELLS = 2_000_000
#: Scores (rows x classes) handled at once inside a task.
SCORE_CELLS = 1_000_000


def _score_years(models: Broadcast, frequent: Broadcast, width: int, rare: list[int]):
    """Count the correct answers of every method in each batch of rows.

    ``models`` holds labels, row counts and thetas of a year's classes, and
    ``frequent`` the classes' shares for the sorted values of a year and
    feature. The shares of other values come with the rows.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            years, truth, n = (batch[c].to_numpy() for c in ("year", "label", "n"))
            x = batch[[f"x{j}" for j in range(width)]].to_numpy(dtype="float64")
            found = []
            for year in np.unique(years):
                labels, sizes, thetas = models.value[year]
                total = int(sizes.sum())
                prior = np.log((sizes + 1) / (total + len(sizes)))
                of_year, step = np.flatnonzero(years == year), max(1, SCORE_CELLS // len(labels))
                for start in range(0, len(of_year), step):
                    rows = of_year[start:start + step]
                    categories = np.tile(prior, (len(rows), 1))
                    for j in range(width):
                        if (year, j) in frequent.value:
                            values, shares = frequent.value[year, j]
                            at = np.minimum(np.searchsorted(values, x[rows, j]), len(values) - 1)
                            known = values[at] == x[rows, j]
                            categories[known] += shares[at[known]]
                    for j in rare:
                        given = batch[f"rare{j}"].iloc[rows]
                        known = given.notna().to_numpy()
                        if known.any():
                            categories[known] += np.stack(given[known].tolist())
                    scores = {"codes": prior + x[rows] @ thetas.T, "categories": categories,
                              "commonest": np.tile(sizes.astype("float64"), (len(rows), 1))}
                    for method, of_class in scores.items():
                        top = of_class >= of_class.max(axis=1, keepdims=True) - CLOSE
                        right = top.any(axis=1) & (labels[top.argmax(axis=1)] == truth[rows])
                        found.append((year, method, total, n[rows].sum(), n[rows][right].sum()))
            yield pd.DataFrame(found, columns=["iyear", "method", "train_rows", "test_rows", "correct"])

    return score


def backtest(export: DataFrame, label: str = "targtype1_txt") -> DataFrame:
    """``iyear, method, train_rows, test_rows, correct, accuracy_pct`` for every year with earlier rows.

    Each method learns from all earlier years and predicts the year's rows:
    ``codes`` is the Naive Bayes classifier over numeric codes, ``categories``
    the one that counts how often a class had the same value, and ``commonest``
    always answers the most frequent class.

    Equal rows are added up first. What the methods learn is kept per year and
    summed over the years before each tested one, so no year is read again.
    What the classes make of a frequent value is broadcast; only rows with a
    rare value, if there are too many to broadcast, meet it in a shuffle.
    """
    coded, features = label_features(label)
    encoded, _ = encode(export, MODEL_COLUMNS, coded, keep=["iyear"], label=label)
    values = F.array(*[F.col(f).cast("double") for f in features])
    rows = write_scratch(encoded.groupBy("iyear", "label", values.alias("x")).agg(
        F.count(F.lit(1)).alias("n")), "rows-by-year")
    width = range(len(features))
    cells = write_scratch(rows.select("iyear", "label", "n", F.posexplode("x").alias("j", "value")).groupBy(
        "iyear", "label", "j", "value").agg(F.sum("n").alias("n")), "values-by-year")
    distinct = {r.j: r.d for r in cells.groupBy("j").agg(F.count_distinct("value").alias("d")).collect()}
    years = sorted(r.iyear for r in rows.select("iyear").distinct().collect())
    tested = F.array(*map(F.lit, years[1:])).cast("array<int>")

    yearly = rows.groupBy("iyear", "label").agg(
        F.sum("n").alias("n"), *[F.sum(F.col("n") * F.col("x")[j]).alias(f"s{j}") for j in width])
    past = yearly.select("*", F.explode(F.filter(tested, lambda year: year > F.col("iyear"))).alias("year")).groupBy(
        "year", "label").agg(F.sum("n").alias("n"), F.array(*[F.sum(f"s{j}") for j in width]).alias("sums"))
    weight = F.aggregate("sums", F.lit(float(len(features))), lambda total, s: total + s)
    thetas = past.withColumn("weight", weight).select("year", F.struct("label", "n", F.transform(
        "sums", lambda s: F.log((s + 1) / F.col("weight"))).alias("theta")).alias("class"))
    models = write_scratch(thetas.groupBy("year").agg(
        F.sum("class.n").alias("train_rows"), F.sort_array(F.collect_list("class")).alias("classes")), "models-by-year")

    # How often each class had a tested value in the years before.
    wanted = cells.where(F.col("iyear") > F.lit(years[0] if years else 0)).select(
        F.col("iyear").alias("year"), "j", "value", "n").groupBy("year", "j", "value").agg(F.sum("n").alias("rows"))
    seen = wanted.join(cells, ["j", "value"]).where("iyear < year").groupBy("year", "j", "value", "label").agg(
        F.sum("n").alias("n")).groupBy("year", "j", "value").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "n"))).alias("seen"))
    kinds = F.element_at(F.array(*[F.lit(distinct.get(j, 0)) for j in width]), F.col("j") + 1)
    shares = write_scratch(wanted.join(seen, ["year", "j", "value"], "left").join(models, "year").select(
        "year", "j", "value", "rows", F.transform("classes", lambda c: F.log(
            (F.coalesce(F.try_element_at("seen", c["label"]), F.lit(0)) + 1) / (c["n"] + kinds))).alias("shares")), "shares-by-year")

    known = {r.year: (np.array([c.label for c in r.classes]), np.array([c.n for c in r.classes]),
                      np.array([c.theta for c in r.classes])) for r in models.collect()}
    room = FREQUENT_CELLS // max((len(labels) for labels, *_ in known.values()), default=1)
    least = 0  # rows that a frequent value has
    for r in shares.groupBy("rows").agg(F.count(F.lit(1)).alias("values")).orderBy(F.desc("rows")).toLocalIterator():
        room -= r["values"]
        if room < 0:
            least = r["rows"] + 1
            break
    frequent = {key: (part["value"].to_numpy(), np.stack(part["shares"].tolist())) for key, part in shares.where(
        F.col("rows") >= least).toPandas().sort_values("value").groupby(["year", "j"])}
    others = shares.where(F.col("rows") < least)
    rare = sorted(r.j for r in others.select("j").distinct().collect())

    tests = rows.where(F.col("iyear").isin(list(known))).select(
        F.col("iyear").alias("year"), "label", "n", *[F.col("x")[j].alias(f"x{j}") for j in width])
    for j in rare:
        tests = tests.join(others.where(F.col("j") == j).select(
            "year", F.col("value").alias(f"x{j}"), F.col("shares").alias(f"rare{j}")), ["year", f"x{j}"], "left")
    share = export.sparkSession.sparkContext.broadcast
    return tests.mapInPandas(
        _score_years(share(known), share(frequent), len(features), rare),
        "iyear int, method string, train_rows bigint, test_rows bigint, correct bigint").groupBy(
        "iyear", "method", "train_rows").agg(F.sum("test_rows").alias("test_rows"), F.sum("correct").alias("correct")).select(
        "*", (100.0 * F.col("correct") / F.col("test_rows")).alias("accuracy_pct"))


def backtest_target_classifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy per year of the target-category classifier and simpler rules, each trained on the past only."""
    return backtest(read_export(spark, base_dir))


_FEATURES = label_features("targtype1_txt")[1]

# Every class of every earlier year scored for every row (DuckDB).
BACKTEST_SQL = f"""
WITH e AS ({ENCODE_FEATURES_SQL}),
r AS (SELECT iyear, targtype1_txt_indexed AS label, row_number() OVER () AS id, [{', '.join(_FEATURES)}] AS x
      FROM e JOIN (SELECT DISTINCT eventid, modified_at, iyear FROM incident_export) USING (eventid, modified_at)),
l AS (SELECT iyear, label, id, unnest(range(len(x))) AS j, unnest(x) AS v FROM r),
y AS (SELECT DISTINCT iyear AS y FROM r WHERE iyear > (SELECT min(iyear) FROM r)),
c AS (SELECT y, label AS c, count(*) AS n FROM y JOIN r ON iyear < y GROUP BY ALL),
p AS (SELECT *, ln((n + 1) / (sum(n) OVER (PARTITION BY y) + count(*) OVER (PARTITION BY y))) AS prior,
             sum(n) OVER (PARTITION BY y) AS train_rows FROM c),
s AS (SELECT y, label AS c, j, sum(v) AS s FROM y JOIN l ON iyear < y GROUP BY ALL),
t AS (SELECT y, c, j, ln((s + 1) / (sum(s) OVER (PARTITION BY y, c) + {len(_FEATURES)})) AS theta FROM s),
m AS (SELECT y, label AS c, j, v, count(*) AS m FROM y JOIN l ON iyear < y GROUP BY ALL),
d AS (SELECT j, count(DISTINCT v) AS d FROM l GROUP BY j),
a AS (SELECT l.id, p.y, p.train_rows, l.label, p.c, p.prior + sum(l.v * theta) AS codes,
             p.prior + sum(ln((coalesce(m, 0) + 1) / (p.n + d))) AS categories, p.n::DOUBLE AS commonest
      FROM l JOIN p ON p.y = l.iyear JOIN t ON t.y = p.y AND t.c = p.c AND t.j = l.j JOIN d ON d.j = l.j
      LEFT JOIN m ON m.y = p.y AND m.c = p.c AND m.j = l.j AND m.v = l.v
      GROUP BY l.id, p.y, p.train_rows, l.label, p.c, p.prior, p.n),
u AS (UNPIVOT a ON codes, categories, commonest INTO NAME method VALUE score),
b AS (SELECT *, max(score) OVER (PARTITION BY id, method) AS top FROM u),
g AS (SELECT y, train_rows, method, id, label, min(c) AS c FROM b WHERE score >= top - 1e-9 GROUP BY ALL)
SELECT y AS iyear, method, train_rows::BIGINT AS train_rows, count(*) AS test_rows, count_if(c = label)::BIGINT AS correct,
       100.0::DOUBLE * count_if(c = label) / count(*) AS accuracy_pct
FROM g GROUP BY y, method, train_rows
"""
