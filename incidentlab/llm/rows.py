"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def text_key(text: Column) -> Column:
    """128-bit key of a text; rows that share it hold the same text (null: null)."""
    return F.md5(text.cast("binary"))


def boxed(df: DataFrame, **columns: Column) -> DataFrame:
    """The whole row as ``row``, beside the named columns.

    Packing the row keeps an operator's own columns apart from whatever
    columns the table has; ``select("row.*")`` restores it.
    """
    return df.select(F.struct("*").alias("row"), *[c.alias(n) for n, c in columns.items()])


def map_rows(df: DataFrame, function: Callable[..., Iterator[tuple]], schema: str) -> DataFrame:
    """Rows that ``function`` yields for an Arrow batch, given as one list per column.

    Batches are handled one after the other, so a task holds one batch at a
    time; its rows leave in pieces of at most ``PIECE``.
    """
    return map_stream(df, lambda batches: (
        row for batch in batches for row in function(*batch)), schema, whole_batches=True)


def map_stream(df: DataFrame, function: Callable[[Iterator], Iterator[tuple]], schema: str,
               whole_batches: bool = False) -> DataFrame:
    """Rows that ``function`` yields for the stream of a partition's rows.

    The stream gives row tuples in the partition's order, or with
    ``whole_batches`` one list per column of each Arrow batch.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        columns = ([c.to_pylist() for c in batch.columns] for batch in batches)
        stream = columns if whole_batches else (row for lists in columns for row in zip(*lists))
        for piece in batched(function(stream), PIECE):
            yield _batch(piece, arrow)

    return df.mapInArrow(run, schema)


#: Rows that leave a Python worker at a time.
PIECE = 50_000


def _batch(rows: tuple[tuple, ...], schema: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)]
    return pa.RecordBatch.from_arrays(columns, names=schema.names)
