"""Parsing raw rating deliveries into typed rows, with a quarantine for bad lines.

A delivered line is identified by (source_file, line_no); a file may be re-delivered,
and only the earliest received copy of each line counts. Keeping that copy is a
grouped ``min`` of (received_at, value), a partial aggregate, so a file delivered
many times is reduced inside each task before the shuffle.

Parsing is all column expressions (regular expressions and ``try_cast``) and never
raises on bad text; each counted line is either accepted or quarantined with the
first rule it breaks, in this order: blank, field_count, bad_number, rating_range,
time_range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELD_SEPARATOR = "::"
INTEGER = r"^[0-9]+\z"
SIGNED_INTEGER = r"^[+-]?[0-9]+\z"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def earliest_copies(lines: DataFrame) -> DataFrame:
    """One row per (source_file, line_no): the copy with the earliest ``received_at``."""
    first = F.min(F.struct("received_at", "value")).alias("c")
    return (lines.groupBy("source_file", "line_no").agg(first)
            .select("source_file", "line_no", F.col("c.value").alias("value"),
                    F.col("c.received_at").alias("received_at")))


def _strip_spaces(c: Column) -> Column:
    return F.regexp_replace(c, r"^ +| +\z", "")


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Counted lines with parsed fields and ``reason`` (null when the line is accepted)."""
    body = F.regexp_replace(F.regexp_replace(F.col("value"), r"^\x{FEFF}", ""), r"\r\z", "")
    df = lines.withColumn("__body", body).withColumn(
        "__f", F.split(F.col("__body"), FIELD_SEPARATOR, -1))
    fields = [_strip_spaces(F.get(F.col("__f"), i)) for i in range(4)]
    df = df.select("*", *[f.alias(f"__f{i}") for i, f in enumerate(fields)])
    user, item, rating, epoch = (F.col(f"__f{i}") for i in range(4))
    df = df.select(
        "*",
        F.when(user.rlike(INTEGER), user.try_cast("bigint")).alias("user_id"),
        F.when(item.rlike(INTEGER), item.try_cast("bigint")).alias("item_id"),
        F.when(rating.rlike(DECIMAL), rating.try_cast("double")).alias("rating"),
        F.when(epoch.rlike(SIGNED_INTEGER), epoch.try_cast("bigint")).alias("epoch_s"),
        F.coalesce(epoch.rlike(SIGNED_INTEGER), F.lit(False)).alias("__is_time"))
    numbers_ok = (F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
                  & F.col("rating").isNotNull() & F.col("__is_time"))
    twice = F.col("rating") * 2
    on_scale = (twice == F.floor(twice)) & (twice >= 1) & (twice <= 10)
    # A time beyond 64 bits is a number, but lies outside every range.
    in_time = F.coalesce(F.col("epoch_s").between(0, F.unix_seconds("received_at")), F.lit(False))
    reason = (F.when(F.col("__body").rlike(r"^ *\z"), "blank")
              .when(F.size("__f") != 4, "field_count")
              .when(~numbers_ok, "bad_number")
              .when(~on_scale, "rating_range")
              .when(~in_time, "time_range"))
    return df.withColumn("reason", reason).drop("__body", "__f", "__is_time", "__f0", "__f1", "__f2", "__f3")


def accepted_ratings(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).select(
        "source_file", "line_no", "user_id", "item_id", "rating", "epoch_s", "received_at")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "value", "received_at", "reason")


def parse_title_lines(lines: DataFrame) -> DataFrame:
    """Counted catalogue lines as ``item_id``, ``title`` and ``genres``; no item_id: rejected.

    The first two separators count, so genres may contain more of them. Missing fields are
    empty, and text is kept as it is.
    """
    body = F.regexp_replace(F.regexp_replace("value", r"^\x{FEFF}", ""), r"\r\z", "")
    fields = F.split(body, FIELD_SEPARATOR, 3)
    item = _strip_spaces(F.get(fields, 0))
    return lines.select(
        "*", F.when(item.rlike(INTEGER), item.try_cast("bigint")).alias("item_id"),
        F.coalesce(F.get(fields, 1), F.lit("")).alias("title"), F.coalesce(F.get(fields, 2), F.lit("")).alias("genres"))


def upsert_titles(titles: DataFrame, accepted: DataFrame) -> DataFrame:
    """``titles`` with each item's latest accepted catalogue line in place of its row.

    The choice depends only on the lines, so applying them again changes nothing.
    """
    latest = accepted.groupBy("item_id").agg(
        F.max(F.struct("received_at", "line_no", "source_file", "title", "genres")).alias("last"))
    kept = titles.join(latest.select("item_id"), "item_id", "left_anti").select("item_id", "title", "genres")
    return kept.unionByName(latest.select("item_id", "last.title", "last.genres"))
