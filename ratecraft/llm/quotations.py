"""Link messages by what they quote, and put conversations in reply order without quotes.

Mail and forum messages repeat what they answer in lines that start with ``>``, once per
level. A quoted line is found again as an unquoted line of an earlier message, which is
then what the quoting message answers.

A message is known by its place ``at``: its turn and a hash of its role and text, since
several messages of a conversation can have the same turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.llm import inputs

#: Quote marks at the start of a line, with or without spaces between them.
MARKS = r"^(?:[ \t]*>)+"


def quoted_lines(messages: DataFrame) -> DataFrame:
    """Every line of every message: conv_id, at, line, level (0: not quoted), text and passage.

    ``passage`` is a hash of the line in lower case with single spaces, null if it is blank.
    """
    marks = F.regexp_extract("raw", MARKS, 0)
    text = F.regexp_replace("raw", MARKS, "")
    plain = F.trim(F.regexp_replace(F.lower("text"), r"\s+", " "))
    return (messages.select("conv_id", "at", F.posexplode(F.split("text", "\n")).alias("line", "raw"))
            .select("conv_id", "at", "line", F.length(F.regexp_replace(marks, "[^>]", "")).alias("level"),
                    F.when(F.length(marks) > 0, F.ltrim(text)).otherwise(F.col("raw")).alias("text"))
            .withColumn("passage", F.when(plain != "", F.xxhash64(plain))))


def same(left: list[Column], right: list[Column]) -> Column:
    """Equal in every column, null like any other value."""
    result = F.lit(True)
    for a, b in zip(left, right):
        result = result & a.eqNullSafe(b)
    return result


def link_quotations(messages: DataFrame) -> DataFrame:
    """What each quoted line of ``messages`` (conv_id, at, text) repeats: conv_id, at, line, level, and origin.

    The origin is the place of the first message of the conversation that has the passage without a
    quote mark. Each passage has one origin, so a line that everyone writes or quotes makes
    no more links than there are quotes. Quotes of unknown origin are left out, and
    so are messages without a turn, which are neither before nor after others.
    """
    lines = inputs.stored(quoted_lines(messages.filter("at.turn IS NOT NULL")).drop("text").filter("passage IS NOT NULL"), "lines")
    origins = lines.filter("level = 0").groupBy(F.col("conv_id").alias("of"), F.col("passage").alias("said")).agg(
        F.min("at").alias("origin"))
    return (lines.filter("level > 0").join(origins, same([F.col("conv_id"), F.col("passage")],
                                                         [F.col("of"), F.col("said")]))
            .filter("origin.turn < at.turn").select("conv_id", "at", "line", "level", "origin"))


def reply_threads(messages: DataFrame) -> DataFrame:
    """Put ``messages`` (conv_id, turn, role, text) into reply order, without quotes.

    A message answers the one that most of its outermost quotes with a known origin come
    from, the later one if two are equal. Messages that answer nothing start a thread.
    Returns a row for each message: conv_id, thread (its first turn), depth (answers above
    it), turn, reply_to (a turn), role, text without quoted lines, and n_quoted. Where turns
    are shared, message, thread_message and reply_to_message tell messages apart; they are
    hashes of role and text. Ordering by thread, thread_message, depth and turn puts every
    answer after its question.

    A null text is empty. A null conv_id is a conversation of its own. Messages without a
    turn cannot be placed and are threads of their own. Exact repeats of a message stand
    beside it, numbered by copy from 1. An empty table gives an empty result.
    """
    # Hashes skip nulls, so these are marked.
    message = F.xxhash64(F.col("role").isNull(), "role", F.col("text").isNull(), "text")
    unique = (messages.groupBy("conv_id", F.struct("turn", message.alias("message")).alias("at"))
              .agg(F.first("role").alias("role"), F.first("text").alias("text"), F.count("*").alias("copies")))
    unique = inputs.stored(unique, "messages")
    outer = (link_quotations(unique).groupBy("conv_id", "at", "level", "origin").agg(F.count("*").alias("n"))
             .groupBy("conv_id", "at")
             .agg(F.max(F.struct(-F.col("level"), "n", "origin")).alias("best"))
             .select(F.col("conv_id").alias("of"), F.col("at").alias("answer"), F.col("best.origin").alias("reply_to")))
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    own = F.filter(lines, lambda line: ~line.rlike(MARKS))
    placed = inputs.stored(
        unique.join(outer, same([F.col("conv_id"), F.col("at")], [F.col("of"), F.col("answer")]), "left")
        .select("conv_id", "at", "reply_to", "role", F.trim(F.array_join(own, "\n"), F.lit(" \n")).alias("text"),
                (F.size(lines) - F.size(own)).alias("n_quoted"), "copies"), "placed")

    # Every message looks up where its current top answers to; the distance doubles each time.
    tops = placed.select("conv_id", "at", F.coalesce("reply_to", "at").alias("top"),
                         F.col("reply_to").isNotNull().cast("int").alias("depth"))
    while True:
        tops = inputs.stored(tops, "tops")
        above = tops.select(F.col("conv_id").alias("of"), F.col("at").alias("there"), F.col("top").alias("next"),
                            F.col("depth").alias("more")).filter("more > 0")
        moved = tops.join(above, same([F.col("conv_id"), F.col("top")], [F.col("of"), F.col("there")]), "left")
        if moved.filter("next IS NOT NULL").isEmpty():
            break
        tops = moved.select("conv_id", "at", F.coalesce("next", "top").alias("top"),
                            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))
    tops = tops.select(F.col("conv_id").alias("of"), F.col("at").alias("there"), "top", "depth")
    return (placed.join(tops, same([F.col("conv_id"), F.col("at")], [F.col("of"), F.col("there")]))
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies"))))
            .select("conv_id", F.col("top.turn").alias("thread"), "depth", "at.turn", F.col("reply_to.turn").alias("reply_to"),
                    "role", "text", "n_quoted", "at.message", F.col("top.message").alias("thread_message"),
                    F.col("reply_to.message").alias("reply_to_message"), "copy"))
