"""Conversations rebuilt from messages that quote what they answer.

A reply repeats the message it answers behind ``>`` marks, with that message's
own quotes one level deeper. Each level's text is normalised and hashed. What a
reply quotes, level by level, is then how the answered message's own levels
begin. Of equal messages the latest one before the reply is the answered one.
Following the answers back gives the conversation.

Only DataFrame expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelake.operators.relational import materialize

# Spans of ids in which equal messages are looked through separately.
SPANS = 64

_MARKS = r"^[ \t]*>[> \t]*"


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), r"[ \t]", ""))


def _digest(lines: Column, level: Column) -> Column:
    """A hash of one level's words, whatever their case, marks and line breaks."""
    words = F.array_join(F.transform(F.filter(lines, lambda x: _level(x) == level),
                                     lambda x: F.regexp_replace(x, _MARKS, "")), " ")
    return F.md5(F.lower(F.trim(F.regexp_replace(words, r"\s+", " "))).cast("binary"))


def quote_levels(messages: DataFrame) -> DataFrame:
    """``message_id, author, own, levels``: text without quotes, and a digest per level from 0."""
    lines = messages.select("message_id", "author", F.split(F.coalesce("text", F.lit("")), r"\r?\n").alias("lines"))
    deepest = F.array_max(F.transform("lines", _level))
    own = F.array_join(F.filter("lines", lambda x: _level(x) == 0), "\n")
    return lines.select("message_id", "author", F.trim(F.regexp_replace(own, r"^\s+|\s+$", "")).alias("own"),
                        F.transform(F.sequence(F.lit(0), deepest), lambda k: _digest(F.col("lines"), k)).alias("levels"))


def _beginnings(levels: Column) -> Column:
    """``depth, key`` of the first level, the first two and so on, and last of all levels as a whole."""
    size = F.size(levels)
    parts = F.transform(F.sequence(F.lit(1), F.greatest(size, F.lit(1))), lambda k: F.struct(
        k.alias("depth"), F.xxhash64(F.slice(levels, 1, k)).alias("key")))
    whole = F.struct((size + 1).alias("depth"), F.xxhash64(F.lit("whole"), levels).alias("key"))
    return F.when(size > 0, F.concat(parts, F.array(whole)))


def answered(levels: DataFrame) -> DataFrame:
    """``message_id, reply_to``: the earlier message whose text and quotes each message quotes.

    The message that agrees on most quoted levels counts, first of all one that
    has no others; of several, the latest before the reply. Where replies
    shorten older quotes, the levels above decide. Ids are searched in spans,
    whose latest messages are then carried on, so a text that very many
    messages share is spread over tasks.
    """
    borders = levels.approxQuantile("message_id", [i / SPANS for i in range(1, SPANS)], 0.001)
    span = F.size(F.filter(F.array(*[F.lit(int(b)) for b in sorted(set(borders))]).cast("array<bigint>"),
                           lambda b: b <= F.col("message_id")))
    quoted = F.slice("levels", 2, F.greatest(F.size("levels") - 1, F.lit(0)))
    texts = levels.where("own != ''").select("message_id", F.lit(True).alias("written"), _beginnings(F.col("levels")).alias("k"))
    quotes = levels.select("message_id", F.lit(False).alias("written"), _beginnings(quoted).alias("k"))
    keys = texts.union(quotes).withColumn("span", span).select("message_id", "written", "span", F.inline("k"))
    text_id = F.when(F.col("written"), F.col("message_id"))
    within = Window.partitionBy("key", "span").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    spans = Window.partitionBy("key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    keys = materialize(keys.withColumn("here", F.max(text_id).over(within)))
    before = keys.groupBy("key", "span").agg(F.max(text_id).alias("latest")).withColumn("before", F.max("latest").over(spans))
    found = (keys.where("NOT written").join(before.where("before IS NOT NULL"), ["key", "span"], "left")
             .withColumn("reply_to", F.coalesce("here", "before")).where("reply_to IS NOT NULL")
             .groupBy("message_id").agg(F.max(F.struct("depth", "reply_to"))["reply_to"].alias("reply_to")))
    return levels.select("message_id").distinct().join(found, "message_id", "left")


def conversations(messages: DataFrame) -> DataFrame:
    """``conversation_id, depth, message_id, reply_to, author, text`` without quotes.

    ``messages`` has ``message_id, author, text``, numbered as they were sent.
    Ordered by depth and id, a conversation reads from its first message to the
    last replies. Messages that quote nothing known begin their own; so do
    empty ones. Rows without an id are left out; exact repeated rows count once.
    """
    messages = messages.where("message_id IS NOT NULL").select("message_id", "author", "text").distinct()
    levels = materialize(quote_levels(messages))
    links = materialize(answered(levels))
    # each step follows the answers twice as far back
    paths = links.select("message_id", F.coalesce("reply_to", "message_id").alias("top"),
                         F.when(F.col("reply_to").isNull(), 0).otherwise(1).alias("depth"))
    while True:
        further = paths.select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        paths = materialize(paths.join(further, "top").select(
            "message_id", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"),
            (F.col("next") != F.col("top")).alias("moved")))
        if paths.where("moved").isEmpty():
            break
    return levels.join(links, "message_id").join(paths, "message_id").select(
        F.col("top").alias("conversation_id"), "depth", "message_id", "reply_to", "author", F.col("own").alias("text"))
