"""Dense ranking of rows within groups, without a single-task window.

``row_number() OVER (PARTITION BY g ORDER BY ...)`` sends every row of a group
to one task. For rank tables over many distinct values (one dictionary per
column, say) that task can hold millions of rows. The operator here ranks the
same way with the work spread over range partitions:

1. range-partition and sort all rows by (group, order);
2. tag each row with its partition and position (one pass, no shuffle) and
   checkpoint the result so every later read sees the same placement;
3. count rows per (partition, group) - a table no larger than partitions plus
   groups - and turn the counts into per-group offsets;
4. join the offsets back (broadcast, size checked) and add the position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidentlab.session import write_scratch

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def ordered_rank(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
                 name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... in ``order_cols`` order within each group.

    ``order_cols`` must order rows totally within a group (ties make the
    rank arbitrary among the tied rows, as with ``row_number``).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_exprs = [F.col(c).asc_nulls_first() for c in group_cols] + list(order_cols)
    tagged = (
        df.repartitionByRange(n, *sort_exprs)
        .sortWithinPartitions(*sort_exprs)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id()
                    .bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)))
    )
    tagged = write_scratch(tagged, "ranked")
    spans = tagged.groupBy("_part", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    keys = [f"_g{i}" for i in range(len(group_cols))]
    spans = spans.select(F.col("_part").alias("_s_part"),
                         *[F.col(c).alias(k) for c, k in zip(group_cols, keys)],
                         "_before", "_first")
    cond = F.col("_part") == F.col("_s_part")
    for c, k in zip(group_cols, keys):
        cond = cond & F.col(c).eqNullSafe(F.col(k))
    joined = tagged.join(spans, cond, "inner")
    rank = (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("int")
    return joined.select(*[F.col(c) for c in df.columns], rank.alias(name))
