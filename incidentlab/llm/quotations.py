"""Conversations rebuilt from the quotations in their messages.

Replies quote what they answer, each level behind one more ``>``. The quoted
passages are hashed and joined to the messages that first said them, which
gives every reply its parent. The quotations themselves are then left out, so
no text appears twice in the conversation. Everything here is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidentlab.llm.rows import text_key
from incidentlab.session import write_scratch

_QUOTE = r"^(?:[ \t]?>)+"
_SENTENCE_END = r"(?<=[.!?])\s+"
#: Message ids that are searched together for the source of a quotation.
SPAN = 1024
_ATTRIBUTION = r"^\s*(On|Am|Le|El)\b.*:\s*$"


def _depth(line: Column) -> Column:
    """Number of ``>`` marks at the start of a line."""
    return F.length(F.regexp_replace(F.regexp_extract(line, _QUOTE, 0), "[^>]", ""))


def own_words(text: Column) -> Column:
    """A message without its quotations and the lines that introduce them (null: empty)."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    introduces = lambda line, i: line.rlike(_ATTRIBUTION) & F.coalesce(
        _depth(F.get(lines, i + 1)) > 0, F.lit(False))
    kept = F.filter(lines, lambda line, i: (_depth(line) == 0) & ~introduces(line, i))
    return F.regexp_replace(F.array_join(kept, "\n"), r"^\s+|\s+$", "")


def _passages(messages: DataFrame) -> DataFrame:
    """``thread, message, depth, passage, pieces`` for each run of lines of one quote level.

    An empty line ends a passage. Case and white space do not count.
    ``pieces`` are hashes of its lines and of its sentences.
    """
    key = ["thread", "message", "key"]
    lines = messages.select("thread", "message", text_key(F.col("text")).alias("key"), "text").distinct().select(
        *key, F.posexplode(F.split("text", "\n")).alias("place", "line"))
    lines = lines.select(*key, "place", _depth(F.col("line")).alias("depth"), F.lower(F.trim(
        F.regexp_replace(F.regexp_replace("line", _QUOTE, ""), r"\s+", " "))).alias("words"))
    order = Window.partitionBy(*key).orderBy("place")
    begins = (F.col("words") == "") | (F.col("depth") != F.lag("depth", 1, -1).over(order))
    runs = lines.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(order))
    texts = runs.where("words <> ''").groupBy(*key, "run", "depth").agg(
        F.sort_array(F.collect_list(F.struct("place", "words")))["words"].alias("lines"))
    whole = F.array_join("lines", " ")
    pieces = F.filter(F.array_union("lines", F.split(whole, _SENTENCE_END)), lambda piece: piece.rlike(r"[\p{L}\p{N}]"))
    return texts.select("thread", "message", "depth", F.md5(whole.cast("binary")).alias("passage"),
                        F.transform(pieces, lambda piece: F.xxhash64(piece)).alias("pieces"))


def _with_source(quoted: DataFrame, said: DataFrame, words: str) -> DataFrame:
    """``quoted`` with ``source``: the latest earlier message of the thread that said the same ``words``.

    Both tables have ``thread, message`` and ``words``. Messages are searched
    in spans of ``SPAN`` ids, then span by span, so a phrase that a busy
    thread repeats all the time is no single group.
    """
    key = ["thread", words, "span"]
    span = F.floor(F.col("message") / SPAN).alias("span")
    asked = quoted.select("*", span)
    rows = asked.select(*key, "message").distinct().withColumn("source", F.lit(None).cast("bigint")).unionByName(
        said.select(*key[:2], span, "message", F.col("message").cast("bigint").alias("source")).distinct())
    # At equal ids the question comes first: no message is its own source.
    within = Window.partitionBy(*key).orderBy("message", F.col("source").asc_nulls_first())
    near = rows.withColumn("near", F.last("source", ignorenulls=True).over(within)).where("source is null")
    earlier = Window.partitionBy(*key[:2]).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    far = rows.groupBy(*key).agg(F.max("source").alias("last")).select(
        *key, F.last("last", ignorenulls=True).over(earlier).alias("far"))
    return asked.join(near.drop("source"), [*key, "message"], "left").join(far, key, "left").withColumn(
        "source", F.coalesce("near", "far")).drop("near", "far", "span")


def reply_links(messages: DataFrame) -> DataFrame:
    """The earlier message each reply answers: ``thread, message, parent``.

    ``messages`` has ``thread, message, text``; message ids are whole numbers
    that rise with time within a thread. The parent is the source of the
    outermost quotation that has one, and of several sources the latest. The
    source of a passage is the last message before the reply that said it. One
    that nobody said as a whole is looked up by its lines and sentences, so a
    reply may quote a part of a paragraph or answer between its lines.
    Messages without a known source have no row.
    """
    passages = write_scratch(_passages(messages), "passages")
    own = passages.where("depth = 0")
    quoted = passages.where("depth > 0").groupBy("thread", "message", "passage", "pieces").agg(
        F.min("depth").alias("depth"))
    quoted = write_scratch(_with_source(quoted, own, "passage"), "quotations")
    parts = quoted.where("source is null").select(
        "thread", "message", "depth", F.explode("pieces").alias("piece")).groupBy(
        "thread", "message", "piece").agg(F.min("depth").alias("depth"))
    said = own.select("thread", "message", F.explode("pieces").alias("piece"))
    parts = _with_source(parts, said.join(parts.select("thread", "piece").distinct(), ["thread", "piece"], "left_semi"),
                         "piece").where("source is not null")
    columns = ["thread", "message", "depth", "source"]
    sources = quoted.where("source is not null").select(*columns, F.lit(0).alias("part")).unionAll(
        parts.select(*columns, F.lit(1).alias("part")))
    best = F.min_by("source", F.struct("depth", "part", -F.col("source")))
    return sources.groupBy("thread", "message").agg(best.alias("parent"))


def reply_levels(links: DataFrame) -> DataFrame:
    """First message and distance to it for each reply: ``thread, message, root, level``.

    Every round doubles the distance that a message looks up, so the number
    of rounds is the logarithm of the longest chain of replies. Messages that
    have reached their first message leave the rounds.
    """
    replies = links.select("thread", F.col("message").alias("parent"), F.lit(True).alias("answers"))
    found = write_scratch(links.join(replies, ["thread", "parent"], "left").select(
        "thread", "message", F.col("parent").alias("root"), F.lit(1).cast("bigint").alias("level"),
        F.coalesce("answers", F.lit(False)).alias("moving")), "levels")
    arrived = found.where("not moving")
    while not (moving := found.where("moving")).isEmpty():
        above = arrived.unionAll(moving).select(
            "thread", F.col("message").alias("root"), F.col("root").alias("next"),
            F.col("level").alias("more"), F.col("moving").alias("on"))
        found = write_scratch(moving.join(above, ["thread", "root"]).select(
            "thread", "message", F.col("next").alias("root"), (F.col("level") + F.col("more")).alias("level"),
            F.col("on").alias("moving")), "levels")
        arrived = arrived.unionAll(found.where("not moving"))
    return arrived.drop("moving")


def conversations(messages: DataFrame) -> DataFrame:
    """Messages in reply order without quotations, a row per input row.

    ``messages`` has ``thread, message, role, text``. Returns ``thread, root,
    level, message, parent, role, text, chat``: sorted by the first four
    columns, each message comes after the one it answers. ``chat`` is the
    message as a turn of a chat transcript. A message that quotes nothing
    known begins a conversation of its own (``root`` is itself, ``level`` 0).
    """
    links = write_scratch(reply_links(messages), "reply-links")
    placed = links.join(reply_levels(links), ["thread", "message"])
    text = own_words(F.col("text"))
    return messages.select("thread", "message", "role", text.alias("text")).join(
        placed, ["thread", "message"], "left").select(
        "thread", F.coalesce("root", "message").alias("root"), F.coalesce("level", F.lit(0)).alias("level"),
        "message", "parent", "role", "text",
        F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"), "text").alias("chat"))
