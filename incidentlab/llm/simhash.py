"""Near-duplicate documents by SimHash, searched through a Gray-order index.

Similar texts have fingerprints that differ in few bits. To find all pairs
within ``distance`` bits without comparing everything, the 64 bits are cut
into ``distance + 2`` blocks: two such fingerprints agree on at least two
whole blocks, so they meet in one of the tables keyed by a pair of blocks.
Inside a table the fingerprints are sorted by Gray rank, which puts
neighbours with long shared bit patterns next to each other. Shared patterns
move into upper index nodes; a search adds up the differences from the top
and leaves a whole group once they exceed the limit.

Only distinct fingerprints are compared, and a group of linked ones leaves
the index as a star around its first member, never as all its pairs.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from incidentlab.llm.components import connected
from incidentlab.llm.rows import boxed, text_key
from incidentlab.session import write_scratch
from incidentlab.sources.tables import read_table

#: Pairs of a fingerprint and an index node that are examined at a time.
FRONTIER = 2_000_000
#: Fingerprints that are gathered before an index is built over their groups.
GATHER = 200_000


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash over ``shingle``-word runs: a bit is set if over half the hashes have it."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*[words[i:] for i in range(min(shingle, len(words)))])
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(42)), ">u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[start:start + 65536].view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """Signed 64-bit fingerprint of a text column (null or no words: zero)."""
    @F.arrow_udf("bigint")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return run(text)


def _tables(fp: Column, distance: int) -> Column:
    """One ``(table, code)`` per pair of blocks, with the two blocks in the top bits of the code."""
    edges = [64 * i // (distance + 2) for i in range(distance + 3)]
    blocks = list(zip(edges, edges[1:]))
    entries = []
    for number, (i, j) in enumerate(combinations(range(len(blocks)), 2)):
        order = [blocks[i], blocks[j]] + [b for k, b in enumerate(blocks) if k not in (i, j)]
        code, left = F.lit(0).cast("bigint"), 64
        for low, high in order:
            left -= high - low
            bits = F.shiftrightunsigned(fp, low).bitwiseAND((1 << (high - low)) - 1)
            code = code.bitwiseOR(F.shiftleft(bits, left))
        entries.append(F.struct(F.lit(number).alias("table"), code.alias("code")))
    return F.explode(F.array(*entries))


def _gray_rank(code: Column) -> Column:
    """Position of a 64-bit code in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def close_pairs(ranks: np.ndarray, codes: np.ndarray, key_bits: int, distance: int):
    """Pairs ``i, j`` of rows within ``distance`` bits that agree on the first ``key_bits``.

    Rows come in Gray order. A node of the index is a run of rows that agree
    on a prefix of the rank; it holds the bits all its rows share and its
    parent does not, so that a search counts each shared bit once.
    """
    levels = []
    for prefix in [*range(key_bits, 64, 10), 64]:
        top = ranks >> np.uint64(64 - prefix)
        starts = np.flatnonzero(np.concatenate([[True], top[1:] != top[:-1]]))
        both = np.bitwise_and.reduceat(codes, starts)
        none = np.bitwise_or.reduceat(codes, starts)
        levels.append((starts, both, both | ~none))
    nodes = []
    for depth, (starts, pattern, shared) in enumerate(levels):
        if depth:
            above = np.searchsorted(levels[depth - 1][0], starts, "right") - 1
            nodes.append((pattern, shared & ~levels[depth - 1][2][above]))
        else:
            nodes.append((pattern, shared))
    below = [np.append(np.searchsorted(low[0], high[0]), len(low[0]))
             for high, low in zip(levels, levels[1:])]

    root = np.searchsorted(levels[0][0], np.arange(len(codes)), "right") - 1
    sizes = np.diff(np.append(levels[0][0], len(codes)))[root]
    cuts = np.searchsorted(np.cumsum(sizes), np.arange(0, sizes.sum(), FRONTIER), "right")
    for low, high in zip(cuts, [*cuts[1:], len(codes)]):
        query = np.arange(low, high)[sizes[low:high] > 1]
        node = root[query]
        apart = np.zeros(len(query), np.uint8)
        for depth, (pattern, fresh) in enumerate(nodes):
            if depth:
                first = below[depth - 1][node]
                width = below[depth - 1][node + 1] - first
                ends = np.cumsum(width)
                node = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + width, width)
                query, apart = np.repeat(query, width), np.repeat(apart, width)
            apart = apart + np.bitwise_count((codes[query] ^ pattern[node]) & fresh[node])
            near = apart <= distance
            query, node, apart = query[near], node[near], apart[near]
        yield query[node < query], node[node < query]


def _stars(first: np.ndarray, second: np.ndarray, root: np.ndarray) -> None:
    """Merge the groups of linked rows; ``root`` names the first row of each group."""
    while True:
        a, b = root[first], root[second]
        apart = a != b
        if not apart.any():
            return
        first, second, a, b = first[apart], second[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Edges ``a, b`` that connect all fingerprints ``fp`` within ``distance`` bits of another.

    ``prints`` holds distinct fingerprints. Linked fingerprints may be joined
    through a third one rather than by an edge of their own.
    """
    blocks = distance + 2
    key_bits = 2 * (64 // blocks)

    def search(batches):
        held: list[np.ndarray] = []

        def index(rows):
            table, fps, codes, ranks = rows
            root = np.arange(len(fps))
            for start, end in _runs(table):
                for query, other in close_pairs(ranks[start:end].view(np.uint64),
                                                codes[start:end].view(np.uint64), key_bits, distance):
                    _stars(query + start, other + start, root)
            joined = np.flatnonzero(root != np.arange(len(root)))
            return pa.RecordBatch.from_pydict({"a": fps[joined], "b": fps[root[joined]]})

        for batch in batches:
            held.append(np.stack([c.to_numpy().astype(np.int64) for c in batch.columns]))
            if sum(rows.shape[1] for rows in held) >= GATHER:
                rows = np.concatenate(held, axis=1)
                keys = rows[3].view(np.uint64) >> np.uint64(64 - key_bits)
                whole = np.flatnonzero((keys[1:] != keys[:-1]) | (rows[0, 1:] != rows[0, :-1]))
                if len(whole):
                    yield index(rows[:, :whole[-1] + 1])
                    rows = rows[:, whole[-1] + 1:]
                held = [rows]
        if held:
            yield index(np.concatenate(held, axis=1))

    coded = prints.select("fp", _tables(F.col("fp"), distance).alias("t")).select(
        F.col("t.table").alias("table"), "fp", "t.code", _gray_rank(F.col("t.code")).alias("rank"))
    key = F.shiftrightunsigned("rank", 64 - key_bits)
    return (coded.repartition("table", key).sortWithinPartitions("table", key, "rank")
            .mapInArrow(search, "a bigint, b bigint").distinct())


def _runs(values: np.ndarray):
    """Bounds of the runs of equal values."""
    cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
    return zip([0, *cuts], [*cuts, len(values)]) if len(values) else ()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Fingerprint and component of each row of ``doc_id, text``.

    Returns ``doc_id, text_key, fp, group, component_id``, a row per input row.
    Rows linked by steps of at most ``distance`` bits share a ``group``;
    ``component_id`` is its smallest ``doc_id``, null if none of its rows has
    an id. Rows without words share the fingerprint zero.
    """
    rows = write_scratch(docs.select("doc_id", text_key(F.col("text")).alias("text_key"),
                                     fingerprints(F.col("text"), shingle).alias("fp")), "fingerprints")
    prints = write_scratch(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-prints")
    groups = connected(links(prints.select("fp"), distance))
    grouped = prints.join(groups, prints.fp == groups.node, "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("group"))
    smallest = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return rows.join(grouped.join(smallest, "group").drop("first_id"), "fp").select(
        "doc_id", "text_key", "fp", "group", "component_id")


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate component of every document: three-word shingles, at most 3 bits apart.

    Returns ``doc_id, fingerprint`` (16 hex digits) and ``component_id``.
    """
    docs = read_table(spark, base_dir, "documents")
    return near_duplicates(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Of rows that repeat that id, one with the smallest text key stays. A group
    whose rows have no ids also keeps one row.
    """
    found = near_duplicates(docs.select("doc_id", "text"))
    rank = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")
    kept = found.groupBy("group").agg(F.min(rank).alias("best")).select("best.*")
    rows = boxed(docs, id=F.col("doc_id"), key=text_key(F.col("text")))
    same = rows.id.eqNullSafe(kept.doc_id) & rows.key.eqNullSafe(kept.text_key)
    return rows.join(kept, same, "left_semi").dropDuplicates(["id", "key"]).select("row.*")
