"""Secrets in documents, judged by who else owns the same value.

Patterns find assignments, access keys and hexadecimal keys. Many real
credentials stand alone in a text, without a telling name beside them, and
many random-looking values are examples that everybody copies. The scan
therefore hashes every key-like value of the corpus and counts the
repositories and owners that hold it: a random-looking value that few owners
hold is a live credential, a widely copied one an example.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from hashlib import md5
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from incidentlab.llm.rows import boxed, map_rows, text_key
from incidentlab.session import write_scratch
from incidentlab.sources.tables import read_table

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "token")
_ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"([A-Za-z0-9+/_.=-]+)")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: A bare value; a name and equals sign before it do not belong to it.
_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
_ADDRESS = re.compile(r"(?i)\b(?:[a-z][a-z0-9+.-]{1,20}://|www\.)[^\s<>\"']+")
_UUID = re.compile(r"(?i)(?<![0-9a-z])[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}(?![0-9a-z])")
_SEPARATORS = re.compile(r"[/_-]+")
#: Least share of the bits a character that the length and the alphabet of a value allow.
MIN_ENTROPY = 0.55
_ALPHABETS = [frozenset(part) for part in (
    "0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", "+/_=-")]
#: The letter pairs that most of the text in European languages consists of.
_PAIRS = frozenset("""
    th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro
    ic ne ea ra ce li ch ll be ma si om ur ca el ta la ns di fo ho pe ec pr no ct us ac ot il tr ly nc et ut ss so
    rs un lo wa ge ie wh ee wi em ad ol rt po we na ul ni ts mo ow pa im mi ai sh ir su id os iv ia am fi ci vi pl
    ig tu ev ld ry mp fe bl ab gh ty op wo sa ay ex ke fr oo av ag if ap gr od bo sp rd do uc bu ei ov by rm ep tt
    sc ff ft ck au ru ue ui qu ug du ga ls ah hr
    """.split())
#: Letter pairs that are judged together, and by how many the usual ones prevail in words.
STRETCH, LEAD = 15, 3


def _reads_as_words(value: str) -> bool:
    """Whether usual letter pairs prevail in every stretch, as in names, paths and long words."""
    text = value.lower()
    leads = [0, *accumulate((1 if a + b in _PAIRS else -1) if a.isalpha() and b.isalpha() else 0
                            for a, b in zip(text, text[1:]))]
    return all(end - start >= LEAD for start, end in zip(leads, leads[STRETCH:]))


def _random_looking(value: str) -> bool:
    """Whether a value may have been drawn at random; numbers and repeated characters were not."""
    digits = sum(c.isdigit() for c in value)
    if not any(c.isalpha() for c in value):
        return False
    counts = Counter(value)
    allowed = min(len(value), sum(len(part) for part in _ALPHABETS if not part.isdisjoint(counts)))
    shares = [n / len(value) for n in counts.values()]
    if -sum(p * math.log2(p) for p in shares) < MIN_ENTROPY * math.log2(allowed):
        return False
    # Words with a number among them can be credentials too; their owners decide. Parts of a path
    # or of a long name are short, or words, or numbers.
    parts = _SEPARATORS.split(value)
    if len(parts) > 3 and all(len(p) < 12 or p.isdigit() or _reads_as_words(p) for p in parts):
        return False
    return digits >= 3 or not _reads_as_words(value)


def candidates(text: str) -> list[tuple[str, int, int, str]]:
    """``(kind, start, end, value)`` of every key-like value; positions count characters.

    A ``token`` is a random-looking value outside the matches of the patterns,
    and no part of a web address or a UUID.
    """
    found = [("assign", m.start(), m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
        found += [(kind, m.start(), m.end(), m[0]) for m in pattern.finditer(text)]
    named = [(start, end) for _, start, end, _ in found]
    named += [m.span() for pattern in (_ADDRESS, _UUID) for m in pattern.finditer(text)]
    named.sort()
    reach = list(accumulate((end for _, end in named), max))
    for m in _TOKEN.finditer(text):
        if _random_looking(m[0]):
            before = bisect_left(named, (m.end(),))
            if not before or reach[before - 1] <= m.start():
                found.append(("token", m.start(), m.end(), m[0]))
    return found


def _scan(keys, owners, repositories, texts):
    for key, owner, repository, text in zip(keys, owners, repositories, texts):
        for kind, start, end, value in candidates(text):
            yield key, owner, repository, kind, start, end, md5(value.encode()).hexdigest()


def secret_spans(docs: DataFrame, owner: Column, repository: Column, max_owners: int = 2) -> DataFrame:
    """Secrets of each distinct text: ``text_key, spans``.

    ``spans`` is an array of ``start, order, kind, end, owners, repositories``
    in text order; ``order`` is the place of the kind in ``KINDS``. Values
    that a pattern names a secret are always listed. A bare ``token`` is
    listed if at most ``max_owners`` owners hold its value. Texts without
    secrets have no row. A null owner or repository is not counted.
    """
    found = write_scratch(map_rows(
        docs.where("text is not null").select(
            text_key(F.col("text")), owner.cast("string"), repository.cast("string"), "text"),
        _scan, "text_key string, owner string, repository string, kind string, first int, last int, "
               "value string"), "secret-candidates")
    # One row per value and owner, then one per value: a value that fills a
    # third of the corpus is reduced before each exchange.
    held = (found.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
            .groupBy("value", "owner").agg(F.count("repository").alias("repositories"))
            .groupBy("value").agg(F.count("owner").alias("owners"),
                                  F.sum("repositories").alias("repositories")))
    spans = found.select("text_key", "kind", "first", "last", "value").distinct().join(held, "value")
    listed = spans.where((F.col("kind") != "token") | (F.col("owners") <= max_owners))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    return listed.groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct(
        F.col("first").alias("start"), order.alias("order"), "kind", F.col("last").alias("end"),
        "owners", "repositories"))).alias("spans"))


def _listing(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document, a row per input row.

    Returns ``doc_id``, the counts ``n_assign, n_access, n_hex`` of pattern
    matches, ``base_sha256`` over their ``kind:start:end`` list, ``spans``
    (that list with the live bare tokens added), and ``n_owner_specific`` and
    ``n_copied``: spans whose value one owner holds, and spans whose value
    more owners hold. The source of a document is its owner, and the document
    its repository. A null text counts as empty.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "source")
    found = secret_spans(docs, F.col("source"), F.col("doc_id"))
    rows = docs.select("doc_id", text_key(F.col("text")).alias("text_key")).join(
        found, "text_key", "left").select("doc_id", "spans")
    spans = F.coalesce("spans", F.array().cast(found.schema["spans"].dataType))
    base = F.filter(spans, lambda s: s["kind"] != "token")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
    return rows.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"), F.sha2(_listing(base), 256).alias("base_sha256"),
        _listing(spans).alias("spans"),
        F.size(F.filter(spans, lambda s: s["owners"] <= 1)).cast("bigint").alias("n_owner_specific"),
        F.size(F.filter(spans, lambda s: s["owners"] > 1)).cast("bigint").alias("n_copied"))


@F.arrow_udf(StringType())
def _mask(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts with every span replaced by the name of its kind; overlapping spans merge."""
    masked = []
    for text, found in zip(texts.to_pylist(), spans.to_pylist()):
        parts, done = [], 0
        for span in found or []:
            if span["start"] >= done:
                parts += [text[done:span["start"]], f"<{span['kind']}>"]
            done = max(done, span["end"])
        masked.append("".join(parts) + text[done:] if parts else text)
    return pa.array(masked, pa.string())


def mask_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The same documents with secrets masked in ``text``, and ``n_chars`` to match."""
    found = secret_spans(docs.select("doc_id", "text", "source"), F.col("source"), F.col("doc_id"))
    found = write_scratch(found, "secret-spans")
    rows = boxed(docs, key=text_key(F.col("text"))).join(
        found.select(F.col("text_key").alias("key"), "spans"), "key", "left")
    hit = F.col("spans").isNotNull()
    clean = rows.where(~hit).select("row.*")
    masked = rows.where(hit).select("row", _mask("row.text", "spans").alias("text")).select(
        F.col("row").withField("text", F.col("text")).withField(
            "n_chars", F.length("text").cast("bigint")).alias("row")).select("row.*")
    return clean.unionByName(masked)
