"""Training documents that contain benchmark passages, found through spaced seeds.

A seed is a fixed mask over neighbouring words: some positions count, the
others may differ. Hashes of the masked words of benchmark items and of
training documents are joined; around each hit the two texts are laid side by
side and compared word by word, so a passage with replaced words is still
found, and a chance hit is not.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from incidentlab.llm.rows import boxed, map_rows, text_key
from incidentlab.session import write_scratch
from incidentlab.sources.tables import read_table

#: Seeds by the least number of words of an item; word positions that count are 1. However the
#: replaced words lie, a stretch with four fifths of its words equal keeps a hit of its item's seeds.
MASKS = {
    13: ("111111", "11010111", "11100010011", "1011000001011"),
    10: ("11111", "110111", "110001011"),
    5: ("1111", "11101", "11011", "10111"),
    4: ("1111",), 3: ("111",), 2: ("11",), 1: ("1",),
}
SPAN = max(len(mask) for masks in MASKS.values() for mask in masks)
#: Slots of the filter that drops document positions no benchmark hash can match.
SLOTS = 1 << 24
#: ASCII punctuation and capitals: separators and lower case.
_PLAIN = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of letters and digits."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(_PLAIN).split()


def seed_hashes(words: list[bytes], masks: Iterable[str]) -> Iterator[np.ndarray]:
    """For each mask, the signed hash of its seed at every position."""
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    for mask in masks:
        places = max(0, len(words) - len(mask) + 1)
        row = np.full(places, int(mask, 2), np.uint64)
        for offset, counts in enumerate(mask):
            if counts == "1":
                row ^= hashes[offset:offset + places]
                row *= np.uint64(0x9E3779B97F4A7C15)
                row ^= row >> np.uint64(29)
        yield row.view(np.int64)


def _item_seeds(ids, texts):
    for item, text in zip(ids, texts):
        words = words_of(text)
        masks = next((masks for least, masks in MASKS.items() if len(words) >= least), ())
        for mask, row in zip(masks, seed_hashes(words, masks)):
            for place, value in enumerate(row.tolist()):
                yield item, mask, place, value


def _filter(seeds: DataFrame) -> np.ndarray:
    """Which of ``SLOTS`` hash slots the benchmark uses; its size does not depend on the data."""
    slot = F.pmod("seed", F.lit(SLOTS))
    words = seeds.groupBy(F.shiftright(slot, 5).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"),
                                 slot.bitwiseAND(31).cast("int"))).alias("bits"))
    found = words.toArrow()
    packed = np.zeros(SLOTS // 32, np.uint32)
    packed[found["word"].to_numpy()] = found["bits"].to_numpy()
    return packed


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = 13,
                       min_equal: float = 0.8) -> DataFrame:
    """Benchmark passages inside documents.

    ``docs`` has ``doc_id, text``, ``benchmark`` has ``item_id, text``.
    Returns ``doc_id, text_key, item_id, first_word, n_words, n_equal``: for
    each document and item the aligned stretch of most equal words, of at
    least ``min_words`` words, of which at least the share ``min_equal`` is
    the same. Items shorter than that are looked for as a whole, down to a
    single word; texts without words, or null, match nothing. Items with the
    same text are compared once, and each of them is reported; a repeated
    ``item_id`` (or a null one) of one text is reported once.
    """
    benchmark = benchmark.where("text is not null").select("item_id", "text")
    items = write_scratch(benchmark.select("text").distinct().withColumn("item", text_key(F.col("text"))),
                          "benchmark-items")
    seeds = write_scratch(map_rows(items.select("item", "text"), _item_seeds,
                                   "item string, mask string, place int, seed bigint"), "benchmark-seeds")
    used = _filter(seeds)
    masks = sorted(row.mask for row in seeds.select("mask").distinct().collect())

    def suspects(ids, keys, texts):
        """Positions whose seed may be in the benchmark, with the words around them."""
        for doc, key, text in zip(ids, keys, texts):
            words = words_of(text)
            hits = []
            for hashes in seed_hashes(words, masks):
                slots = (hashes & (SLOTS - 1)).astype(np.uint32)
                at = np.flatnonzero(used[slots >> np.uint32(5)] >> (slots & np.uint32(31)) & np.uint32(1))
                hits += zip(at.tolist(), hashes[at].tolist())
            if not hits:
                continue
            hits.sort()
            places = np.array([place for place, _ in hits])
            breaks = np.flatnonzero(np.diff(places) > 2 * REACH) + 1
            for low, high in pairwise([0, *breaks.tolist(), len(hits)]):
                start = max(0, hits[low][0] - REACH)
                near = words[start:hits[high - 1][0] + SPAN + REACH]
                marked = [(place - start, seed) for place, seed in hits[low:high]]
                yield doc, key, start, b" ".join(near).decode("utf-8", "surrogatepass"), marked

    found = write_scratch(map_rows(
        docs.select("doc_id", text_key(F.col("text")), "text"), suspects,
        "doc_id bigint, text_key string, start int, words string, "
        "hits array<struct<place: int, seed: bigint>>"), "suspect-passages")
    passage = [F.col("doc_id"), F.col("text_key"), F.col("start")]
    aligned = (found.select(*passage, F.explode("hits").alias("hit"))
               .select(*passage, "hit.seed", F.col("hit.place").alias("at"))
               .join(seeds, "seed")
               .select(*passage, "item", (F.col("at") - F.col("place")).alias("shift")).distinct())
    beside = found.select(F.struct(*passage).alias("passage"), "words")
    pairs = (aligned.select(F.struct(*passage).alias("passage"), "item", "shift")
             .join(beside, "passage").join(items, "item"))

    def verify(ids, keys, starts, items, shifts, doc_words, texts):
        for doc, key, start, item, shift, near, text in zip(
                ids, keys, starts, items, shifts, doc_words, texts):
            first, length, equal = best_stretch(near.encode("utf-8", "surrogatepass").split(),
                                                words_of(text), shift, min_words, min_equal)
            if length:
                yield doc, key, item, start + first, length, equal

    overlaps = map_rows(pairs.select("passage.*", "item", "shift", "words", "text"), verify,
                        "doc_id bigint, text_key string, item string, first_word int, "
                        "n_words int, n_equal int")
    best = F.max(F.struct("n_equal", -F.col("first_word"), "n_words")).alias("best")
    named = benchmark.select(text_key(F.col("text")).alias("item"), "item_id").distinct()
    return overlaps.groupBy("doc_id", "text_key", "item").agg(best).join(named, "item").select(
        "doc_id", "text_key", "item_id", (-F.col("best.col2")).alias("first_word"),
        "best.n_words", "best.n_equal")


#: Words that are kept on either side of the hits of a passage.
REACH = 40


def best_stretch(words: list[bytes], item: list[bytes], shift: int, min_words: int,
                 min_equal: float) -> tuple[int, int, int]:
    """Longest good stretch of ``words`` against ``item`` laid at ``shift``.

    Returns its first word, length and number of equal words; zeros if no
    stretch of ``min_words`` words (or the whole item, if shorter) has a share
    of ``min_equal`` equal words. Differing words at its ends are left off as
    long as it keeps that many words.
    """
    low, high = max(0, shift), min(len(words), shift + len(item))
    same = np.array([words[i] == item[i - shift] for i in range(low, high)], np.int64)
    least = min(min_words, len(item))
    total = np.concatenate([[0], np.cumsum(same)])
    ends = np.flatnonzero(same)
    for length in range(len(same), least - 1, -1):
        equal = total[length:] - total[:-length]
        good = np.flatnonzero(equal >= min_equal * length)
        if len(good):
            first = good[np.argmax(equal[good])]
            inner = ends[(ends >= first) & (ends < first + length)]
            stop = max(int(inner[-1]) + 1, int(first) + least)
            begin = min(int(inner[0]), stop - least)
            return low + begin, stop - begin, len(inner)
    return 0, 0, 0


def document_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item that a document contains: ``doc_id, item_id`` and the place in words."""
    return benchmark_overlaps(read_table(spark, base_dir, "documents").select("doc_id", "text"),
                              read_table(spark, base_dir, "benchmark")).drop("text_key")


def drop_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that contain no benchmark passage.

    Items of up to three words occur in any text by chance, so they drop no document.
    """
    leaks = benchmark_overlaps(docs.select("doc_id", "text"), read_table(spark, base_dir, "benchmark"))
    leaks = write_scratch(leaks.where("n_equal > 3").select("doc_id", "text_key").distinct(), "leaks")
    rows = boxed(docs, id=F.col("doc_id"), key=text_key(F.col("text")))
    same = rows.id.eqNullSafe(leaks.doc_id) & (rows.key == leaks.text_key)
    return rows.join(leaks, same, "left_anti").select("row.*")
