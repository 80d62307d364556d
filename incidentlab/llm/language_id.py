"""Language identification in two steps: language family, then language.

Related languages share most of their letter sequences, so one model for all
of them spends its weights on easy contrasts. Here linear support vector
machines first tell the families apart; inside a family, one machine per pair
of its languages decides. The features of a text are the frequencies of its
letter trigrams, hashed into a fixed number of slots.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from incidentlab.llm.rows import map_rows
from incidentlab.sources.tables import read_table

#: Families of languages; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "pl", "ru", "sk", "uk"),
}
UNDETERMINED = "und"
SLOTS = 4096
#: Letters that are turned into features at a time; longer texts go in slices.
SLICE = 1_000_000
#: Texts whose trigram counts are multiplied by the weights at a time.
TEXTS = 256


@cache
def _letters() -> np.ndarray:
    """Lower-case code point of every letter; a space for everything else."""
    table = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def trigrams(texts: list[str | None]):
    """``(owners, starts, slots, inside)`` for about ``SLICE`` letters at a time.

    Every character yields the slot of its trigram (its two neighbours
    included, non-letters read as spaces); ``inside`` is false where the
    character itself is no letter. Slice ``i`` belongs to text ``owners[i]``
    and begins at ``starts[i]``.
    """
    def features(owners, parts):
        joined = " " + " ".join(parts) + "  "
        codes = _letters()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")]
        mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77)
        slots = ((mixed + codes[2:]) * np.uint32(0xC2B2AE3D)) >> np.uint32(20)
        starts = np.cumsum([0] + [len(part) + 1 for part in parts[:-1]])
        return owners, starts, slots, codes[1:-1] != 32

    owners, parts, size = [], [], 0
    for i, text in enumerate(texts):
        for start in range(0, len(text or ""), SLICE):
            owners.append(i)
            parts.append(text[start:start + SLICE])
            size += len(parts[-1])
            if size >= SLICE:
                yield features(owners, parts)
                owners, parts, size = [], [], 0
    if parts:
        yield features(owners, parts)


def _histograms(names, texts):
    for name, text in zip(names, texts):
        counts = np.zeros(SLOTS)
        for _, _, slots, inside in trigrams([text]):
            counts += np.bincount(slots[inside], minlength=SLOTS)
        if counts.any():
            used = np.flatnonzero(counts)
            yield name, used, counts[used] / counts.sum()


@dataclass
class LanguageModel:
    """Pairwise machines: family against family, and language against language."""

    families: dict[str, list[str]] = field(default_factory=dict)
    pairs: list[tuple[str, str]] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros((SLOTS, 0)))
    offsets: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def _shares(self, classes: list[str], wins: np.ndarray) -> np.ndarray:
        """Mean probability of each class over its duels; a class without rivals has 1."""
        shares = np.zeros((len(wins), len(classes)))
        for column, (first, second) in enumerate(self.pairs):
            if first in classes and second in classes:
                shares[:, classes.index(first)] += wins[:, column]
                shares[:, classes.index(second)] += 1 - wins[:, column]
        return shares / (len(classes) - 1) if len(classes) > 1 else shares + 1

    def predict(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Language and score (0 to 1) of each text."""
        sums, counts = np.zeros((len(texts), len(self.pairs))), np.zeros(len(texts))
        for owners, starts, slots, inside in trigrams(texts):
            bounds = np.append(starts, len(slots))
            for low in range(0, len(owners), TEXTS):
                ends = bounds[low:low + TEXTS + 1]
                part = slice(ends[0], ends[-1])
                cells = np.repeat(np.arange(len(ends) - 1) * SLOTS, np.diff(ends)) + slots[part]
                seen = np.bincount(cells[inside[part]], minlength=(len(ends) - 1) * SLOTS).reshape(-1, SLOTS)
                np.add.at(sums, owners[low:low + TEXTS], seen @ self.weights)
                np.add.at(counts, owners[low:low + TEXTS], seen.sum(1))
        margins = sums / np.maximum(counts, 1)[:, None] + self.offsets
        wins = 1 / (1 + np.exp(-2 * np.clip(margins, -50, 50)))
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        names = sorted(self.families)
        if names:
            family = self._shares(names, wins)
            for i, name in enumerate(names):
                inner = self._shares(self.families[name], wins)
                chosen = (family.argmax(1) == i) & (counts > 0)
                languages[chosen] = np.array(self.families[name], object)[inner.argmax(1)][chosen]
                scores[chosen] = (family[:, i] * inner.max(1))[chosen]
        return languages, scores


def fit(labelled: DataFrame, per_language: int = 1000) -> LanguageModel:
    """Fit the machines on about ``per_language`` rows of each ``lang`` in ``doc_id, text, lang``.

    The rows are picked by a hash of ``doc_id``, so a repeated run picks the
    same ones; only their trigram frequencies reach the driver. Rows without
    text, letters or language teach nothing; without any other row the model
    answers ``und``.
    """
    labelled = labelled.where("lang is not null and text is not null and doc_id is not null")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel()
    share = F.create_map(*[F.lit(x) for name, n in sizes.items()
                           for x in (name, min(1.0, per_language / n))])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)
    rows = map_rows(labelled.where(drawn).select("lang", "text"), _histograms,
                    "lang string, slots array<int>, shares array<float>").toArrow()
    languages = np.array(rows["lang"].to_pylist(), object)
    features = np.zeros((len(languages), SLOTS), np.float32)
    for row, slots, shares in zip(features, rows["slots"], rows["shares"]):
        row[slots.values.to_numpy()] = shares.values.to_numpy()

    family_of = {name: family for family, names in FAMILIES.items() for name in names}
    families: dict[str, list[str]] = {}
    for name in sorted(set(languages)):
        families.setdefault(family_of.get(name, f"only {name}"), []).append(name)
    duels = [(pair, families[pair[0]], families[pair[1]]) for pair in combinations(sorted(families), 2)]
    duels += [(pair, [pair[0]], [pair[1]]) for names in families.values()
              for pair in combinations(names, 2)]
    machines = [separate(features[np.isin(languages, first)], features[np.isin(languages, second)])
                for _, first, second in duels]
    return LanguageModel(families, [pair for pair, _, _ in duels],
                         np.array([w[:-1] for w in machines]).reshape(-1, SLOTS).T.copy(),
                         np.array([w[-1] for w in machines]))


def separate(first: np.ndarray, second: np.ndarray, cost: float = 10.0, passes: int = 15) -> np.ndarray:
    """Linear support vector machine with ``first`` on its positive side.

    Dual coordinate descent on the squared hinge loss; returns the weights of
    the features, then the offset.
    """
    scale = np.sqrt(SLOTS)
    rows = np.vstack([first, second]) * np.float32(scale)
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    sides = np.repeat([1.0, -1.0], [len(first), len(second)])
    norms = np.einsum("ij,ij->i", rows, rows) + 0.5 / cost
    weights, pull = np.zeros(rows.shape[1], np.float32), np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            slope = sides[i] * float(rows[i] @ weights) - 1 + pull[i] * 0.5 / cost
            step = max(pull[i] - slope / norms[i], 0.0) - pull[i]
            if step:
                pull[i] += step
                weights += np.float32(step * sides[i]) * rows[i]
    return np.append(weights[:-1] * scale, weights[-1]).astype(np.float64)


def identify(model: LanguageModel, text: Column) -> Column:
    """Struct ``lang_pred, score`` for a text column; null or letterless text gives ``und``, 0."""
    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        languages, scores = model.predict(texts.to_pylist())
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    return predict(text)


def held_out() -> Column:
    """True for the third of the documents (by a checksum of ``doc_id``) kept for testing."""
    third = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3))
    return F.coalesce(third == 1, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out.

    Returns ``doc_id, held_out, lang_pred, score``, a row per input row. A
    document without an id teaches nothing and is not held out.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    model = fit(docs.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"),
                       identify(model, F.col("text")).alias("found")).select(
        "doc_id", "held_out", "found.*")


@F.arrow_udf(BooleanType())
def has_letters(texts: pa.Array) -> pa.Array:
    """True for texts with at least one letter (null: false)."""
    return pa.array([any(map(str.isalpha, text or "")) for text in texts.to_pylist()], pa.bool_())


def keep_identified(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with letters in their text, with ``lang`` filled in where it is null.

    Documents without text, or without a letter in it, go. If no row teaches
    a language, the others stay as they are.
    """
    model = fit(docs.select("doc_id", "text", "lang").where(F.col("lang") != UNDETERMINED))
    if not model.families:
        return docs.where(has_letters("text"))
    rows = docs.select(F.struct("*").alias("row"), identify(model, F.col("text")).alias("found"))
    return rows.where(F.col("found.lang_pred") != UNDETERMINED).select(
        F.col("row").withField("lang", F.coalesce("row.lang", "found.lang_pred")).alias("row")
    ).select("row.*")
