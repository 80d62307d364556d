"""Removal of long passages that an earlier document already contains.

Suffix automata hold reference passages; later texts stream through them and
lose every word inside a match of at least ``WINDOW`` words. One automaton of
the whole corpus would outgrow any machine, so the corpus is cut into shards
that hold all copies of a passage: every window of ``WINDOW`` words belongs to
the shard named by the smallest hash among its runs of ``GRAM`` words, its
anchor. Consecutive windows with one anchor travel as one passage, and only
passages whose anchor occurs in several documents travel at all. Each shard's
automaton meets exactly the passages that can match it. A wording that stands
in very many different surroundings would make one large shard, so its windows
are dealt out again by the anchor of a second hash.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from incidentlab.llm.rows import map_rows, map_stream
from incidentlab.llm.suffix_automaton import SuffixAutomaton
from incidentlab.session import write_scratch
from incidentlab.sources.tables import read_table

WINDOW = 50
GRAM = 20
#: Different passages from which on a shard is dealt out by a second hash.
SHARD = 2000
#: Most windows of a passage; longer runs travel in pieces, which share no window.
PIECE = 1000
_BASE = 0x9E3779B97F4A7C15
_MIX, _SECOND = 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, unchanged."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def anchored_runs(words: list[bytes], order: int = _MIX) -> np.ndarray:
    """Runs of windows with one anchor: rows ``anchor, content, first, count``.

    ``content`` hashes the words from the first window of the run to its last.
    Another odd number as ``order`` ranks the hashes anew and gives other anchors.
    """
    places = len(words) - WINDOW + 1
    if places < 1:
        return np.zeros((4, 0), np.int64)
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    rise = np.cumprod(np.full(len(words), _BASE, np.uint64))
    fall = np.cumprod(np.full(len(words), pow(_BASE, -1, 1 << 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * rise)])

    def span(first, end):
        value = (sums[end] - sums[first]) * fall[first]
        value ^= value >> np.uint64(32)
        return value * np.uint64(order)

    starts = np.arange(len(words) - GRAM + 1)
    least, width, whole = span(starts, starts + GRAM), 1, WINDOW - GRAM + 1
    while width < whole:
        step = min(width, whole - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    count = np.diff(np.append(first, places))
    pieces = -(-count // PIECE)
    within = (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * PIECE
    first, count = np.repeat(first, pieces) + within, np.minimum(np.repeat(count, pieces) - within, PIECE)
    return np.stack([least[first].view(np.int64),
                     span(first, first + count + WINDOW - 1).view(np.int64), first, count])


def _find_runs(batches):
    names = ["doc_id", "text_id", "anchor", "content", "first", "count"]
    for batch in batches:
        ids, keys, texts = batch.columns
        runs = [anchored_runs(words_of(text.as_py())) for text in texts]
        owner = np.repeat(np.arange(len(runs)), [r.shape[1] for r in runs])
        found = np.concatenate(runs, axis=1) if runs else np.zeros((4, 0), np.int64)
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(owner)), keys.take(pa.array(owner)),
                                          *map(pa.array, found)], names)


def _deal_out(ids, keys, texts, wanted):
    """The wanted runs, cut where the anchor by a second hash changes, which joins the first one."""
    for doc, key, text, runs in zip(ids, keys, texts, wanted):
        words = words_of(text)
        for run in runs:
            passage = words[run["first"]:run["first"] + run["count"] + WINDOW - 1]
            for second, content, first, count in anchored_runs(passage, _SECOND).T.tolist():
                yield doc, key, run["anchor"] ^ second, content, run["first"] + first, count


def _cut_passages(ids, keys, texts, wanted):
    """Words of the wanted runs."""
    for doc, key, text, runs in zip(ids, keys, texts, wanted):
        words = words_of(text)
        for run in runs:
            first = run["first"]
            yield doc, key, run["anchor"], first, b" ".join(words[first:first + run["count"] + WINDOW - 1])


def _match_shards(rows):
    """Stream each shard's passages, in order of ``doc_id``, through the automaton of the earlier ones."""
    for _, shard in groupby(rows, key=lambda row: row[0]):
        known, waiting = SuffixAutomaton(), []
        for doc, passages in groupby(shard, key=lambda row: row[1]):
            for words in waiting:
                known.add(words)
            waiting = []
            for _, _, key, first, joined in passages:
                words = joined.split()
                ends = [i for i, n in enumerate(known.matching_statistics(words)) if n >= WINDOW]
                if len(ends) < len(words) - WINDOW + 1:
                    waiting.append(words)
                for low, high in _stretches(ends):
                    yield doc, key, first + low - WINDOW + 1, high - low + WINDOW


def _stretches(numbers: list[int]):
    """First and last of each run of consecutive numbers."""
    for _, run in groupby(enumerate(numbers), key=lambda pair: pair[1] - pair[0]):
        run = [number for _, number in run]
        yield run[0], run[-1]


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Words to remove from ``doc_id, text_id, text``: rows ``doc_id, text_id, first, length``.

    A word goes if it lies in ``WINDOW`` consecutive words that also start in
    a document with a smaller ``doc_id``. Spans may overlap. Documents without
    an id keep all their words and serve as no reference.
    """
    source = docs.where("doc_id is not null and text is not null").select("doc_id", "text_id", "text")
    columns = "doc_id bigint, text_id bigint, anchor bigint, content bigint, first bigint, count bigint"
    runs = _shared(write_scratch(source.mapInArrow(_find_runs, columns), "anchored-runs"))
    sizes = write_scratch(_passages(runs).groupBy("anchor").agg(F.count("*").alias("size")).where("size > 1"),
                          "shard-sizes")
    large = sizes.where(F.col("size") > SHARD)
    if not large.isEmpty():
        dealt = map_rows(_beside(source, runs.join(large, "anchor")), _deal_out, columns)
        runs = runs.join(large, "anchor", "left_anti").unionByName(_shared(write_scratch(dealt, "dealt-runs")))
        runs = write_scratch(runs, "shard-runs")

    # Equal passages are matched once, in their first document; in later ones they go whole.
    owners = write_scratch(_passages(runs), "passage-owners")
    held = runs.join(owners, ["anchor", "content"])
    copies = held.where("doc_id > owner").select(
        "doc_id", "text_id", "first", (F.col("count") + WINDOW - 1).alias("length"))
    several = owners.groupBy("anchor").agg(F.count("*").alias("size")).where("size > 1")
    cut = map_rows(_beside(source, held.where("doc_id = owner").join(several, "anchor")), _cut_passages,
                   "doc_id bigint, text_id bigint, anchor bigint, first bigint, words binary")
    matched = map_stream(
        cut.repartition("anchor").sortWithinPartitions("anchor", "doc_id").select(
            "anchor", "doc_id", "text_id", "first", "words"),
        _match_shards, "doc_id bigint, text_id bigint, first bigint, length bigint")
    return copies.unionAll(matched)


def _shared(runs: DataFrame) -> DataFrame:
    """The runs whose anchor occurs in several documents."""
    shared = runs.groupBy("anchor").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    return write_scratch(runs.join(shared, "anchor", "left_semi"), "shared-runs")


def _passages(runs: DataFrame) -> DataFrame:
    """Different passages with the first document that holds each."""
    return runs.groupBy("anchor", "content").agg(F.min("doc_id").alias("owner"))


def _beside(source: DataFrame, runs: DataFrame) -> DataFrame:
    """Each text with its runs in one array."""
    wanted = runs.groupBy("doc_id", "text_id").agg(F.collect_list(F.struct("anchor", "first", "count")).alias("runs"))
    return source.join(wanted, ["doc_id", "text_id"]).select("doc_id", "text_id", "text", "runs")


def _digest(ids, texts, spans):
    for doc, text, found in zip(ids, texts, spans):
        words = words_of(text)
        kept = bytearray(b"\1") * len(words)
        for span in found or []:
            kept[span["first"]:span["first"] + span["length"]] = bytes(span["length"])
        left = [word for word, keep in zip(words, kept) if keep] if found else words
        yield doc, len(words), len(words) - len(left), b" ".join(left)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each row of ``doc_id, text`` without repeated passages: ``doc_id, n_words, n_removed, kept``.

    ``kept`` holds the remaining words, joined by one space, as UTF-8. A null
    text has no words. Rows that repeat an id are neither earlier nor later
    than one another.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    spans = repeated_spans(docs).groupBy("doc_id", "text_id").agg(
        F.collect_set(F.struct("first", "length")).alias("spans"))
    return map_rows(docs.join(spans, ["doc_id", "text_id"], "left").select("doc_id", "text", "spans"),
                    _digest, "doc_id bigint, n_words bigint, n_removed bigint, kept binary")


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What passage removal leaves of every document.

    Returns ``doc_id, n_words, n_removed`` and ``kept_sha256`` of the kept words.
    """
    return remove_repeats(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
