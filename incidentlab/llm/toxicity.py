"""Toxicity scores from a sparse linear model over hashed word sequences.

The features of a text are its words, their stems, and pairs of words up to
three places apart, so a phrase counts although another word stands in its
middle. Each is hashed to a slot and counts once. A text is as toxic as its most
toxic passage, so one insult weighs as much in a book as in a comment. Logistic regression is trained with the
follow-the-regularised-leader rule. Every slot has a learning rate of its own,
which falls as the slot is used, and a slot whose pull stays under a bound
keeps the weight zero. The few other weights are all that scoring needs.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlab.sources.tables import read_table

SLOT_BITS = 20
WORD = re.compile(r"\w+")
#: Letters of a word that serve as its stem, so that its other endings are known too.
STEM = 5
#: Farthest distance between the two words of a pair.
REACH = 3
#: Words that are scored together.
PASSAGE = 2000


@lru_cache(1 << 17)
def _hashes(word: str) -> int:
    """Hash of a word and hash of its stem, in one number."""
    return crc32(word.encode()) << 32 | crc32(word[:STEM].encode())


def features(text: str | None) -> list[np.ndarray]:
    """Sorted slots of the words, stems and word pairs of each passage of a text, each slot once."""
    both = np.fromiter((_hashes(m.group()) for m in WORD.finditer((text or "").lower())), np.uint64)
    return [_slots(both[start:start + PASSAGE + REACH]) for start in range(0, max(1, len(both)), PASSAGE)]


def _slots(both: np.ndarray) -> np.ndarray:
    words, stems = (both >> np.uint64(32)).astype(np.uint32), both.astype(np.uint32)
    found = [words, stems * np.uint32(0x85EBCA77) + np.uint32(1)]
    found += [words[:-gap] * np.uint32(0xC2B2AE3D) + words[gap:] * np.uint32(0x27D4EB2F) + np.uint32(gap)
              for gap in range(1, REACH + 1)]
    return np.unique(np.concatenate(found) * np.uint32(0x9E3779B1) >> np.uint32(32 - SLOT_BITS)).astype(np.int32)


def train(rows: list[tuple[np.ndarray, int]], passes: int = 5, rate: float = 0.5, smoothing: float = 1.0,
          sparsity: float = 6.0) -> tuple[np.ndarray, np.ndarray, float]:
    """Slots with their weights, and the log odds of a text without any, from ``(slots, label)`` rows.

    ``rate`` and ``smoothing`` set the learning rate of a slot, which falls
    with the gradients it has seen; ``sparsity`` is the pull under which a
    weight is zero. A text adds less than one to the pull of a slot in each
    pass, so slots of too few texts could never get a weight and are left out.
    """
    uses = np.bincount(np.concatenate([slots for slots, _ in rows]), minlength=1)
    used = np.flatnonzero(uses * passes > sparsity)
    place = np.full(len(uses), -1)
    place[used] = np.arange(len(used))
    rows = [(slots[slots >= 0], label) for slots, label in ((place[slots], label) for slots, label in rows)]
    pull, seen = np.zeros(len(used)), np.zeros(len(used))
    toxic = sum(label for _, label in rows)
    base, base_seen = math.log((toxic + 0.5) / (len(rows) - toxic + 0.5)), 1.0

    def weigh(pull: np.ndarray, seen: np.ndarray) -> np.ndarray:
        return -np.sign(pull) * np.maximum(np.abs(pull) - sparsity, 0) * rate / (smoothing + np.sqrt(seen))

    for _ in range(passes):
        for slots, label in rows:
            before = seen[slots]
            weights = weigh(pull[slots], before)
            error = 1 / (1 + math.exp(-max(-50.0, min(50.0, base + weights.sum())))) - label
            after = before + error * error
            pull[slots] += error - (np.sqrt(after) - np.sqrt(before)) / rate * weights
            seen[slots] = after
            base_seen += error * error
            base -= 0.1 * error / math.sqrt(base_seen)
    weights = weigh(pull, seen)
    return used[weights != 0], weights[weights != 0], base


@dataclass
class ToxicityModel:
    """The slots with a weight, and the log odds of a text that has none of them."""

    slots: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    base: float = -math.inf

    def score(self, text: Column) -> Column:
        """Probability (0 to 1) that a text is toxic, by its most toxic passage; null counts as empty."""
        slots, weights, base = self.slots, self.weights, self.base

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            table = np.zeros(1 << SLOT_BITS)
            table[slots] = weights
            odds = base + np.array([max(table[found].sum() for found in features(text.as_py())) for text in texts])
            return pa.array(np.exp(-np.logaddexp(0, -odds)))

        return toxicity(text)


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 5000) -> ToxicityModel:
    """Train on about ``per_class`` documents of each label.

    ``docs`` has ``doc_id, text`` and ``labels`` has ``doc_id, toxic`` (0 or 1;
    other rows teach nothing, and a document labelled more than once is toxic
    if any of its labels says so). The sample is drawn by a hash of
    ``doc_id``; where it thins out one label more than the other, the base odds
    are set right again. One task trains, since each step needs the one
    before; it holds the sample's slots only. Without labels every score is 0.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic"))
    sizes = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if not sizes:
        return ToxicityModel()
    rates = {label: min(1.0, per_class / n) for label, n in sizes.items()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    drawn = labels.where(draw < F.when(F.col("toxic") == 1, rates.get(1, 1.0)).otherwise(rates.get(0, 1.0)) * (1 << 30))

    @F.arrow_udf("array<int>")
    def slots_of(texts: pa.Array) -> pa.Array:
        return pa.array([np.unique(np.concatenate(features(text.as_py()))) for text in texts], pa.list_(pa.int32()))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(slots.values.to_numpy(), label) for batch in batches
                for slots, label in zip(batch["slots"], batch["toxic"].to_pylist())]
        if rows:
            slots, weights, base = train(rows)
            yield pa.RecordBatch.from_pydict({"slot": pa.array([-1, *slots], pa.int64()),
                                              "weight": pa.array([base, *weights], pa.float64())})

    # The draw keeps at most about per_class rows of each label: small enough to broadcast.
    sample = docs.join(F.broadcast(drawn), "doc_id").select(
        "doc_id", "toxic", slots_of("text").alias("slots"))
    found = sample.repartition(1).sortWithinPartitions(F.xxhash64("doc_id", F.lit(1)), "slots").select(
        "toxic", "slots").mapInArrow(learn, "slot bigint, weight double").toArrow()
    if not found.num_rows:
        return ToxicityModel()
    slots, weights = (found[c].to_numpy() for c in ("slot", "weight"))
    thinned = math.log(rates.get(1, 1.0) / rates.get(0, 1.0))
    return ToxicityModel(slots[1:], weights[1:], float(weights[0]) - thinned)


def held_out() -> Column:
    """True for the quarter of the documents (by a checksum of ``doc_id``) kept for testing."""
    quarter = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4))
    return F.coalesce(quarter == 2, F.lit(False))


def document_toxicity(spark: SparkSession, base_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, learned from labels of documents that are not held out.

    Returns ``doc_id, held_out, score, predicted``, a row per input row;
    ``predicted`` is 1 from ``threshold`` on.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = fit(docs, read_table(spark, base_dir, "labels").where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), model.score(F.col("text")).alias("score")).select(
        "*", (F.col("score") >= threshold).cast("int").alias("predicted"))
