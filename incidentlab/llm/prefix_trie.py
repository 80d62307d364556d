"""Trie of conversation beginnings, with totals over everything below a node.

Conversations that start with the same turns share their work: a cache keeps
the common part once. A node of the trie is one such beginning. It is named by
the smallest conversation that has it and by its number of turns, so the nodes
above it are simply the shorter beginnings of that same conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlab.llm.forest import subtree_totals
from incidentlab.llm.rows import map_stream
from incidentlab.operators.ranking import ordered_rank
from incidentlab.session import write_scratch

#: Turns of one conversation whose keys are chained in one task.
STRETCH = 100_000


def beginnings(turns: DataFrame) -> DataFrame:
    """Key of every beginning: ``conv_id, depth, chars, k1, k2`` for the first ``depth`` turns.

    Turns follow ``turn`` (null first), equal ones role and text. Two
    beginnings have the same 128-bit key if all their roles and texts agree.
    The key combines one hash per turn and place, so long conversations are
    chained in stretches that do not wait for each other.
    """
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    content = F.md5(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"))
    placed = ordered_rank(turns, ["conv_id"], [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")], "depth")
    placed = placed.select("conv_id", F.col("depth").cast("bigint"), F.char_length("text").alias("chars"),
                           content.alias("content")).select(
        "conv_id", "depth", "chars", F.floor((F.col("depth") - 1) / STRETCH).alias("stretch"),
        *[F.xxhash64(F.lit(i), "depth", "content").alias(k) for i, k in ((1, "k1"), (2, "k2"))])
    combined = lambda window: [F.bit_xor(k).over(window).alias(k) for k in ("k1", "k2")]
    within = Window.partitionBy("conv_id", "stretch").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("conv_id", "stretch").agg(F.bit_xor("k1").alias("k1"), F.bit_xor("k2").alias("k2"))
    before = before.select("conv_id", "stretch", *combined(earlier)).where("stretch > 0").toDF(
        "conv_id", "stretch", "b1", "b2")
    chained = lambda k, b: F.col(k).bitwiseXOR(F.coalesce(b, F.lit(0))).alias(k)
    return placed.select("conv_id", "depth", "chars", "stretch", *combined(within)).join(
        before, ["conv_id", "stretch"], "left").select(
        "conv_id", "depth", "chars", chained("k1", "b1"), chained("k2", "b2"))


def _digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Digest of the comma-joined ids of each node, from rows sorted by node and id."""
    for (top, depth), members in groupby(rows, lambda row: row[:2]):
        digest = sha256(str(next(members)[2]).encode())
        for member in members:
            digest.update(b",%d" % member[2])
        yield top, depth, digest.hexdigest()


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """All nodes of the trie over ``turns`` (``conv_id, turn, role, text``).

    ``conversations`` lists every ``conv_id``; one without turns belongs to the
    root alone. Null roles and texts count as empty, rows without ``conv_id``
    are left out, a repeated turn counts each time, and other columns are
    ignored. Without conversations there are no nodes. Returns per node:

    * ``conv_id, depth``: smallest conversation with this beginning, and its turns;
    * ``parent_conv_id``: the same of the node above (root: null);
    * ``n_convs``, ``n_children``, and ``n_leaves``, the childless nodes from here down;
    * ``saved_tokens``: characters that need no second reading, from here down;
    * ``ends_sha256``: digest of the ids, in order, of the conversations that end here.
    """
    ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint")).distinct()
    first, n_convs = ids.agg(F.min("conv_id"), F.count("*")).first()
    rows = write_scratch(beginnings(turns), "beginnings")
    lengths = rows.groupBy("conv_id").agg(F.max("depth").alias("length"))
    rows = rows.join(lengths, "conv_id")
    key = ["depth", "k1", "k2"]
    nodes = rows.groupBy(*key).agg(
        F.min("conv_id").alias("node"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("size"))
    nodes = write_scratch(nodes, "nodes")
    passed = write_scratch(rows.join(nodes.select(*key, "node"), key).select(
        "conv_id", "depth", "node", "length"), "passed")

    # The way from the root to a node, read off the conversation that names it.
    above = passed.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    ways = passed.join(passed.where("node = conv_id").select("conv_id").distinct(), "conv_id", "left_semi")
    ways = write_scratch(ways.select("conv_id", "depth", "node").join(above, ["conv_id", "depth"], "left"), "ways")
    parents = ways.where("node = conv_id").select("node", "depth", F.coalesce("parent", F.lit(first)).alias("parent"))
    children = parents.groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"))
    none = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    nodes = write_scratch(nodes.join(parents, ["node", "depth"]).join(children, ["node", "depth"], "left").select(
        "node", "depth", "parent", "n_convs", none("n_children").alias("n_children"), "size",
        F.isnull("n_children").cast("bigint").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")), "trie")
    totals = subtree_totals(nodes, ways, ["n_leaves", "saved_tokens"])

    whole = nodes.agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"),
                      F.count_if(F.col("depth") == 1).alias("n_children")).where(F.lit(n_convs > 0))
    root = whole.select(
        F.lit(first).cast("bigint").alias("node"), F.lit(0).cast("bigint").alias("depth"),
        F.lit(None).cast("bigint").alias("parent"), F.lit(n_convs).cast("bigint").alias("n_convs"), "n_children",
        F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), none("saved_tokens").alias("saved_tokens"))
    every = nodes.drop("n_leaves", "saved_tokens", "size").join(totals, ["node", "depth"]).unionByName(root)

    silent = ids.join(lengths, "conv_id", "left_anti").select(
        F.lit(first).cast("bigint").alias("node"), F.lit(0).cast("bigint").alias("depth"), "conv_id")
    ends = passed.where("depth = length").select("node", "depth", "conv_id").unionByName(silent)
    ends = ends.repartition("node", "depth").sortWithinPartitions("node", "depth", "conv_id")
    digests = map_stream(ends, _digests, "node bigint, depth bigint, digest string")
    return every.join(digests, ["node", "depth"], "left").select(
        F.col("node").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("digest", F.lit(sha256().hexdigest())).alias("ends_sha256"))
