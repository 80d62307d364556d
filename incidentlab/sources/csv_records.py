"""Records of CSV files whose quoted fields hold line breaks, read by many tasks.

Whether a line break ends a record depends on all quotes before it in its file,
which seems to force one task to read a file from its start. It depends on
their number alone, though: inside a quoted field that number is odd. So one
pass counts the quotes of every split; running sums tell how each split begins;
and a second pass puts the lines of each split together to records. Only a
record that lies across splits is joined afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentlab.session import write_scratch

#: ``opens`` and ``closes`` are false where a record goes on in a neighbouring split.
PARTS = "file bigint, start bigint, leads boolean, opens boolean, closes boolean, record string"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Physical lines in file order within each split; ``file`` is a key of the file's path."""
    return spark.read.text(path, lineSep="\n").select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")


def _splits_inside_quotes(lines: DataFrame) -> dict[tuple[int, int], bool]:
    """For every split, named by file and first byte, whether it begins inside a quoted field."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes")).select(
        "file", "start", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)).alias("before"))
    return {(row.file, row.start): row.before % 2 == 1 for row in splits.collect()}


def _parts(batches: Iterator[pa.RecordBatch], inside_quotes: dict[tuple[int, int], bool]) -> Iterator[pa.RecordBatch]:
    """Records of the splits that a task reads, one split after the other."""
    split, held, inside, opens, leads = None, [], False, True, False

    def rows(records: pa.Array | list[str], closes: bool = True) -> pa.RecordBatch:
        nonlocal leads
        n = len(records)
        flags = [np.zeros(n, bool), np.ones(n, bool), np.full(n, closes)]
        flags[1][:1] = opens
        filled = next((i for i, record in enumerate(records) if str(record).strip("\r")), n) if leads else n
        if filled < n:
            flags[0][filled], leads = True, False
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(n, key)) for key in split] + [pa.array(f) for f in flags]
            + [pa.array(records, pa.string())], ["file", "start", "leads", "opens", "closes", "record"])

    for batch in batches:
        keys = np.stack([batch["file"].to_numpy(), batch["start"].to_numpy()], axis=1)
        turns = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for begin, end in zip([0, *turns], [*turns, len(keys)]):
            if begin == end:
                continue
            if split != (here := tuple(map(int, keys[begin]))):
                if held:
                    yield rows(["\n".join(held)], closes=False)
                if here not in inside_quotes:
                    raise RuntimeError("The files were split anew between two passes; "
                                       "set spark.sql.files.minPartitionNum to keep the splits")
                split, held, inside = here, [], inside_quotes[here]
                opens, leads = not inside, here[1] == 0
            lines = batch["value"].slice(begin, end - begin)
            after = (np.cumsum(pc.count_substring(lines, '"').to_numpy()) + inside) % 2 == 1
            # A record ends with each line after which no quoted field is open.
            stops = np.flatnonzero(~after) + 1
            rest = lines.slice(stops[-1] if len(stops) else 0).to_pylist()
            if len(stops):
                records = pc.binary_join(pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], stops]), pa.int32()), lines.slice(0, stops[-1])), "\n")
                if held:
                    whole = "\n".join([*held, records[0].as_py()])
                    records = pa.concat_arrays([pa.array([whole], records.type), records.slice(1)])
                yield rows(records)
                held, opens = [], True
            held += rest
            inside = bool(after[-1])
    if held:
        yield rows(["\n".join(held)], closes=False)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``leads, record`` for every record of the files under ``path``.

    ``leads`` marks the first record of a file, blank lines aside. A record ends at the first
    line feed (or carriage return and line feed) outside quotes; one that the
    file leaves open ends with the file. Quotes stand only around fields and,
    doubled, inside them, as CSV writers put them. Empty lines are no records.
    The records are written once to the shared folder, so later steps do not
    read the files again.
    """
    lines = _lines(spark, path)
    inside_quotes = _splits_inside_quotes(lines)
    parts = write_scratch(lines.mapInArrow(lambda batches: _parts(batches, inside_quotes), PARTS), "csv-records")
    whole = parts.where("opens and closes").select("leads", "record")
    # At most two parts per split are left; each run of them up to a closing one is a record.
    later = Window.partitionBy("file").orderBy(F.desc("start"), F.desc("opens")).rowsBetween(Window.unboundedPreceding, 0)
    broken = parts.where("not (opens and closes)").withColumn("place", F.count_if("closes").over(later))
    joined = broken.groupBy("file", "place").agg(
        F.sort_array(F.collect_list(F.struct("start", "leads", "record"))).alias("parts")).select(
        F.exists("parts.leads", lambda leads: leads).alias("leads"), F.array_join("parts.record", "\n").alias("record"))
    record = F.regexp_replace("record", r"\r\z", "")
    return whole.unionByName(joined).select("leads", record.alias("record")).where("record <> ''")
