"""Category dictionaries, feature encoding, decoding and keyed splits.

Dictionaries are fitted *sequentially*: each column in turn drops the rows
where it is null, and the next column is counted over the rows left. Codes are
0, 1, ... by descending count, ties by value in byte order. Fitting all columns
needs one scan: column ``i`` is masked to null wherever an earlier column is
null, the masked columns are unpivoted and counted together (partial
aggregation absorbs hot values), and the counts are ranked per column with the
distributed ranking operator.

Applying the dictionaries is an inner join per column on the value. Codes follow
frequency, so the lowest ones are the values that most rows hold. A fixed number
of them is broadcast, and those rows are coded where they stand. Only rows with
a rarer value, if the dictionary has more, meet it in a shuffle; no value there
is frequent enough to burden one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlab.functions import keyed_bucket
from incidentlab.operators.profiling import long_values
from incidentlab.operators.ranking import ordered_rank
from incidentlab.session import write_scratch

#: Most values of a dictionary that are broadcast.
FREQUENT_VALUES = 50_000

DICTIONARY_SCHEMA = "column_name string, value string, code int, count bigint"


def masked_sequential(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The ``columns`` with each one nulled where any earlier one is null."""
    masked = []
    alive = F.lit(True)
    for c in columns:
        masked.append(F.when(alive, F.col(c).cast("string")).alias(c))
        alive = alive & F.col(c).isNotNull()
    return df.select(*masked)


def fit_dictionaries(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sequential dictionaries of ``columns``: ``column_name, value, code, count``.

    ``count`` is the value's rows among those left when its column was coded.
    Numeric columns are coded by their decimal text.
    """
    long = long_values(masked_sequential(df, columns), list(columns))
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    ranked = ordered_rank(counts, ["column_name"], [F.desc("count"), F.asc("value")])
    return ranked.select("column_name", "value", (F.col("rank") - 1).cast("int").alias("code"),
                         "count")


def apply_dictionaries(df: DataFrame, dictionaries: DataFrame, columns: Sequence[str],
                       suffix: str = "_indexed", names: dict[str, str] | None = None) -> DataFrame:
    """Add ``<column><suffix>`` codes (double), dropping rows whose value is
    null or missing from the column's dictionary.

    ``names`` overrides the output name per column (``{"gname": "label"}``).
    """
    sizes = {r.column_name: r.values for r in dictionaries.groupBy("column_name").agg(
        (F.max("code") + 1).alias("values")).collect()}
    out = df
    for c in columns:
        target = (names or {}).get(c, c + suffix)
        value = F.col(c).cast("string")
        entries = dictionaries.where(F.col("column_name") == c).select(
            F.col("value").alias("_dict_value"), F.col("code").cast("double").alias(target))
        if sizes.get(c, 0) <= FREQUENT_VALUES:
            out = out.join(F.broadcast(entries), value == F.col("_dict_value")).drop("_dict_value")
            continue
        frequent = entries.where(F.col(target) < FREQUENT_VALUES).toDF("_frequent_value", "_frequent_code")
        rare = entries.where(F.col(target) >= FREQUENT_VALUES)
        out = out.join(F.broadcast(frequent), value == F.col("_frequent_value"), "left")
        # Rows that have their code match nothing here; their keys spread them over all tasks.
        coded = F.col("_frequent_code").isNotNull()
        key = F.when(coded, F.concat(F.lit("\0"), F.xxhash64(*df.columns).cast("string"))).otherwise(value)
        out = out.join(rare, key == F.col("_dict_value"), "left").withColumn(
            target, F.coalesce("_frequent_code", target)).where(F.col(target).isNotNull()).drop(
            "_dict_value", "_frequent_value", "_frequent_code")
    return out


def decode(df: DataFrame, dictionaries: DataFrame, column: str, code_col: str,
           name_col: str) -> DataFrame:
    """Add ``name_col``: the value whose code in ``column``'s dictionary is
    ``code_col`` (left join, so unknown codes give null)."""
    entries = dictionaries.where(F.col("column_name") == column).select(
        F.col("code").cast("double").alias("_dict_code"), F.col("value").alias(name_col))
    joined = df.join(entries, F.col(code_col) == F.col("_dict_code"), "left")
    return joined.drop("_dict_code")


def keyed_split(df: DataFrame, key: str, train_fraction: float = 0.7, seed: int = 42,
                buckets: int = 10000) -> DataFrame:
    """Add ``bucket`` and ``split`` ('train'/'test') from a hash of ``key``.

    Every row of a key lands in the same split, whatever the partitioning or
    row order, and the split is repeatable across runs and engines.
    """
    bucket = keyed_bucket(F.col(key), seed, buckets)
    cut = int(round(train_fraction * buckets))
    return df.withColumn("bucket", bucket).withColumn(
        "split", F.when(F.col("bucket") < cut, F.lit("train")).otherwise(F.lit("test")))


def train_test_split(df: DataFrame, weights: Sequence[float] = (0.7, 0.3), seed: int = 42,
                     key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Split rows into training and test sets.

    With ``key`` the split is a keyed hash bucket (repeatable, every row of a
    key on one side); without it, Spark's seeded ``randomSplit``, which
    depends on partitioning.
    """
    fraction = weights[0] / float(sum(weights))
    if key is None:
        train, test = df.randomSplit([fraction, 1 - fraction], seed)
        return train, test
    split = keyed_split(df, key, fraction, seed)
    return (split.where(F.col("split") == "train").drop("bucket", "split"),
            split.where(F.col("split") == "test").drop("bucket", "split"))


def encode(df: DataFrame, model_columns: Sequence[str], coded_columns: Sequence[str],
           keep: Sequence[str] = (), dictionaries: DataFrame | None = None,
           label: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Encode rows for the models.

    Columns in ``coded_columns`` are replaced by their dictionary codes (in
    model order, each fitted on the rows left); the other model columns
    become doubles. With ``label``, that column's code is named ``label``.
    Returns the encoded rows (``keep`` columns first, then one double column
    per model column, ``<name>_indexed`` for coded ones) and the
    dictionaries, written once because every later step reads them.
    """
    order = [c for c in model_columns if c in coded_columns]
    if dictionaries is None:
        dictionaries = write_scratch(fit_dictionaries(df, order), "dictionaries")
    names = {label: "label"} if label else None
    coded = apply_dictionaries(df.select(*keep, *model_columns), dictionaries, order,
                               names=names)
    out_cols = [F.col(c) for c in keep]
    for c in model_columns:
        if c == label:
            continue
        if c in coded_columns:
            out_cols.append(F.col(c + "_indexed"))
        else:
            out_cols.append(F.col(c).cast("double").alias(c))
    if label:
        out_cols.append(F.col("label"))
    return coded.select(*out_cols), dictionaries


def feature_name(column: str, coded_columns: Sequence[str]) -> str:
    """Name of a model column's feature in the encoded rows."""
    return column + "_indexed" if column in coded_columns else column
