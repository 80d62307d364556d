"""Alignment of two tokenizers over a corpus: which tokens cover the same bytes.

Distillation and vocabulary transfer need to know how the tokens of one
tokenizer map to those of another. Both cut a text into consecutive byte
ranges; merging the two lists of range ends in order shows every overlap.

The documents of a batch form one long merge. Diagonal binary searches cut it
into pieces of equal work, however long the single documents are. A piece
emits its overlaps on its own; the only thing it needs from its neighbour is
whether an end at the seam is shared. Groups of tokens between shared ends are
then numbered over all pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from incidentlab.llm.byte_tokens import ByteTokens, load
from incidentlab.session import write_scratch
from incidentlab.sources.tables import read_table

#: Ends that one piece of a merge works through.
PIECE = 1 << 18
#: Bytes of text that are aligned in one merge; a longer text has one of its own.
RUN = 1_000_000
#: More id pairs than this are never broadcast.
FREQUENT = 200_000

ALIGNED = """doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups string,
             links array<struct<a: int, b: int, times: int>>"""


def crossing(a: np.ndarray, b: np.ndarray, diagonal: int) -> int:
    """How many of the first ``diagonal`` merged ends come from ``a``, which leads at ties."""
    low, high = max(0, diagonal - len(b)), min(diagonal, len(a))
    while low < high:
        middle = (low + high) // 2
        if a[middle] <= b[diagonal - middle - 1]:
            low = middle + 1
        else:
            high = middle
    return low


def merge(a: np.ndarray, b: np.ndarray, piece: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge two rising lists of range ends that stop at the same byte.

    Returns, for each end of ``a``, the range of ``b`` it lies in; for each end
    of ``b``, the range of ``a`` it lies in; and whether that end is shared.
    """
    inside_b, inside_a = np.empty(len(a), np.int64), np.empty(len(b), np.int64)
    shared = np.empty(len(b), bool)
    i = j = 0
    for diagonal in range(piece, len(a) + len(b) + piece, piece):
        diagonal = min(diagonal, len(a) + len(b))
        next_i = crossing(a, b, diagonal)
        next_j = diagonal - next_i
        inside_b[i:next_i] = j + np.searchsorted(b[j:next_j], a[i:next_i], "left")
        passed = i + np.searchsorted(a[i:next_i], b[j:next_j], "right")
        # The end passed last may belong to the piece before: the seam of the two.
        shared[j:next_j] = (passed > 0) & (a[passed - 1] == b[j:next_j])
        inside_a[j:next_j] = passed - shared[j:next_j]
        i, j = next_i, next_j
    return inside_b, inside_a, shared


def _written(ids: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decimal ids, each followed by its mark, as bytes; and the length of each."""
    width = len(str(ids.max(initial=0)))
    cells = np.full((len(ids), width + 1), ord(" "), np.uint8)
    rest, lengths = ids.copy(), np.ones(len(ids), np.int64)
    for column in range(width - 1, -1, -1):
        used = (rest > 0) | (column == width - 1)
        cells[used, column] = rest[used] % 10 + ord("0")
        lengths += used
        rest //= 10
    cells[:, width] = marks
    flat = cells.reshape(-1)
    return flat[flat != ord(" ")], lengths


def _align(texts: list[str | None], first: ByteTokens, second: ByteTokens, piece: int) -> list[pa.Array]:
    """Columns of ``ALIGNED`` after ``doc_id`` for some texts."""
    given = [text or "" for text in texts]
    a_ids, b_ids = first.encode(given), second.encode(given)
    for n, text in enumerate(given):
        if not text or not first.cover(text, a_ids[n]) or not second.cover(text, b_ids[n]):
            a_ids[n] = b_ids[n] = []
    n_a, n_b = (np.array([len(ids) for ids in lists], np.int64) for lists in (a_ids, b_ids))
    a, b = (np.fromiter((i for ids in lists for i in ids), np.int64, n.sum())
            for lists, n in ((a_ids, n_a), (b_ids, n_b)))
    inside_b, inside_a, shared = merge(np.cumsum(first.lengths[a]), np.cumsum(second.lengths[b]), piece)

    # Groups end at shared ends; in writing, a group's tokens of a stand before those of b.
    ends_b = np.flatnonzero(shared) + 1
    ends_a = inside_a[ends_b - 1] + 1
    closed = np.concatenate([[0], np.cumsum(shared)])
    group_a, group_b = closed[inside_b], closed[:-1]
    place_a = np.arange(len(a)) + np.concatenate([[0], ends_b])[group_a]
    place_b = np.arange(len(b)) + ends_a[group_b]
    ids, marks = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[place_a], ids[place_b] = a, b
    marks[place_a[ends_a - 1]], marks[place_b[ends_b - 1]] = ord("|"), ord(";")
    written, lengths = _written(ids, marks)
    stops = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(n_a + n_b)])]
    groups = [written[start:max(start, stop - 1)].tobytes().decode() for start, stop in zip(stops, stops[1:])]

    # One overlap per different end: all those of a, and those of b that are not shared.
    owner_a, owner_b = (np.repeat(np.arange(len(given)), n) for n in (n_a, n_b))
    own = ~shared
    owners = np.concatenate([owner_a, owner_b[own]])
    pairs = np.concatenate([a * len(second.spelling) + b[inside_b],
                            a[inside_a[own]] * len(second.spelling) + b[own]])
    span = len(first.spelling) * len(second.spelling)
    keys, times = np.unique(owners * span + pairs, return_counts=True)
    left, right = np.divmod(keys % span, len(second.spelling))
    offsets = np.searchsorted(keys, np.arange(len(given) + 1) * span)
    links = pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(values, pa.int32()) for values in (left, right, times)], ["a", "b", "times"]))
    n_groups = np.bincount(owner_b[shared], minlength=len(given))
    return [pa.array(n_a), pa.array(n_b), pa.array(n_groups), pa.array(groups, pa.string()), links]


def align_tokens(docs: DataFrame, first: str, second: str, piece: int = PIECE) -> DataFrame:
    """Token groups and overlaps of each document under two tokenizer files.

    Reads ``doc_id, text`` and returns a row per input row: the number of
    tokens of each side, the groups between shared ends as text
    (``a1,a2|b1;a3|b2,b3``, ids in order), and every pair of ids that overlaps
    with the number of times it does. A text that is null or empty, or that a
    tokenizer does not give back byte for byte, has no tokens.
    """
    schema = to_arrow_schema(StructType.fromDDL(ALIGNED))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = load(first), load(second)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
            turns = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // RUN)) + 1
            for start, stop in zip([0, *turns], [*turns, batch.num_rows]):
                part = batch.slice(start, stop - start)
                columns = _align(part["text"].to_pylist(), *tokens, piece)
                yield pa.RecordBatch.from_arrays(
                    [c.cast(f.type) for c, f in zip([part["doc_id"], *columns], schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, ALIGNED)


def weigh_links(aligned: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Replace ``links`` by how common they are in the corpus.

    The count of an id pair is the number of documents (rows) that hold it
    linked. Adds ``n_links``; ``n_best``, the links whose count is the highest
    that their ``a`` id has with any ``b`` id, ties included; and
    ``count_sum``, the counts summed over the links.

    Of all links of documents, fewer than ``frequent`` different pairs can
    each hold more than one part in ``frequent``. Those are looked up in place
    by broadcast; the links of all other pairs meet their counts by shuffle.
    """
    aligned = write_scratch(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    links = aligned.select("row", F.inline("links"))
    counts = links.groupBy("a", "b").agg(F.count("*").alias("docs"))
    most = F.max("docs").over(Window.partitionBy("a"))  # at most a row per b id
    counts = write_scratch(counts.select("a", "b", "docs", (F.col("docs") == most).cast("int").alias("best")),
                           "link-counts")
    total = counts.agg(F.sum("docs")).first()[0] or 0
    often = F.broadcast(counts.where(F.col("docs") * frequent > total))
    seldom = counts.where(F.col("docs") * frequent <= total)
    sums = [F.sum(F.col("times").cast("bigint") * F.col(c)).alias(n)
            for c, n in (("best", "n_best"), ("docs", "count_sum"))]
    found = links.join(often, ["a", "b"]).groupBy("row").agg(*sums).unionByName(
        links.join(often, ["a", "b"], "left_anti").join(seldom, ["a", "b"]).groupBy("row").agg(*sums))
    found = found.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    zero = lambda name: F.coalesce(name, F.lit(0).cast("bigint")).alias(name)
    return aligned.join(found, "row", "left").select(
        *[c for c in aligned.columns if c not in ("row", "links")],
        (F.col("n_a") + F.col("n_b") - F.col("n_groups")).alias("n_links"), zero("n_best"), zero("count_sum"))


def document_alignment(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of a byte-level and a piece tokenizer over all documents.

    ``tokenizers`` is the folder with ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model``, by default the one TOKENIZER_DIR names. Returns
    ``doc_id, n_a, n_b, n_groups, groups_sha256, n_links, n_best, count_sum``,
    a row per input row; the groups are given as a digest of their text form,
    empty for documents without tokens.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(read_table(spark, base_dir, "documents"),
                           f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return weigh_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links"))
