"""Reject documents that are too short, repeat themselves, or consist of boilerplate.

Boilerplate shows across documents: a line that several documents of one host share.
Such lines do not count as content, and a document that they deplete is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm import inputs

#: A word is a run of characters other than the space and the control characters 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
#: A line is boilerplate if more than this many documents of its host hold it, however many
#: the host has.
LINE_DOCUMENTS = 5
#: A document is depleted if less than this share of its words is left.
CONTENT_SHARE = 0.5


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many of ``words`` lie in a run of ``window`` words that occurs twice or more."""
    def covered(runs: Column) -> Column:
        # Sorted by content, equal runs are neighbours.
        placed = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        return let(placed, lambda p: let(F.sort_array(F.transform(F.filter(
            F.transform(p, lambda x, i: F.struct(x["at"].alias("at"), (
                x["run"].eqNullSafe(F.get(p, i - 1)["run"]) | x["run"].eqNullSafe(F.get(p, i + 1)["run"])
            ).alias("twice"))), lambda x: x["twice"]), lambda x: x["at"])), spread))

    def spread(starts: Column) -> Column:
        new = F.transform(starts, lambda at, i: F.least(
            F.lit(window), F.coalesce(at - F.get(starts, i - 1), F.lit(window))))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    runs = F.transform(F.sequence(F.lit(1), F.size(words) - window + 1),
                       lambda i: F.xxhash64(F.slice(words, i, F.lit(window))))
    return F.when(F.size(words) < window, 0).otherwise(let(
        runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r))))


def text_measures(text: Column) -> Column:
    """What a text shows by itself; all zero for null."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def measures(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
            repeated_words(words).cast("bigint").alias("n_repeat_words"))

    return let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), measures)


def plain(line: Column) -> Column:
    """``line`` in lower case with single spaces, as lines are compared."""
    return F.trim(F.regexp_replace(F.lower(line), r"[\x20\x09-\x0D]+", " "))


def boilerplate_words(docs: DataFrame, line_documents: int = LINE_DOCUMENTS) -> DataFrame:
    """Which lines of each document its host (``source``) overuses, as hashes, and how many words they have.

    Only hashes and counts of lines are
    shuffled, and a line counts once per document.
    """
    lines = inputs.stored(
        docs.select("doc_id", F.xxhash64("source").alias("host"), F.explode(F.split("text", "\n")).alias("line"))
        .select("doc_id", "host", plain(F.col("line")).alias("line")).filter("line <> ''")
        .select("doc_id", "host", F.xxhash64("line").alias("line"),
                (F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1).alias("words")), "lines")
    overused = (lines.select("host", "line", "doc_id").distinct().groupBy("host", "line")
                .agg(F.count("*").alias("documents")).filter(F.col("documents") > line_documents).select("host", "line"))
    return (lines.join(inputs.stored(overused, "overused"), ["host", "line"])
            .groupBy("doc_id").agg(F.sum("words").alias("boilerplate_words"), F.collect_set("line").alias("boilerplate")))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Measure each row of ``docs`` (doc_id, text, source) and decide whether to keep it.

    ``base_failed`` marks texts with fewer than 20 words or with over 30% of their words in
    repeated runs. Of the others, ``kept`` is false if boilerplate leaves less than half of
    the words. ``content`` is the text without its boilerplate lines. Null and empty texts fail; a null source is a host of its own. Rows that
    share a doc_id share their boilerplate. An empty table gives an empty result.
    """
    measured = docs.select("doc_id", "text", F.explode(F.array(text_measures(F.col("text")))).alias("m")).select(
        "doc_id", "text", "m.*")
    left = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("boilerplate", F.xxhash64(plain(line))))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    content = F.col("n_words") - F.coalesce("boilerplate_words", F.lit(0))
    return (measured.join(boilerplate_words(docs), "doc_id", "left")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (content >= CONTENT_SHARE * F.col("n_words")))
            .withColumn("content", F.when(F.col("boilerplate").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
            .drop("text", "boilerplate"))


def kept_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have enough content of their own?"""
    return judge_documents(inputs.read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
