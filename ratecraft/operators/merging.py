"""Bring the clean rating snapshot and its item statistics up to date from rating lines.

A batch of lines is reduced to one line per pair and matched with the snapshot in one join.
Its result holds the new snapshot and, beside each line in place, what was there before, so
statistics are refreshed from the few pairs that change without another look at the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.operators.joins import deal

PAIR = ["user_id", "item_id"]


def newest_lines(lines: DataFrame) -> DataFrame:
    """The newest of the accepted ``lines`` of each pair: by time rated, then received, file and line number."""
    order = F.struct("epoch_s", "received_at", "source_file", "line_no", "rating")
    return lines.groupBy(*PAIR).agg(F.max(order).alias("w")).select(*PAIR, "w.rating", "w.epoch_s")


def merged_ratings(snapshot: DataFrame, newest: DataFrame, with_old: bool = False) -> DataFrame:
    """``snapshot`` with the ``newest`` line of each pair in place, unless it is late: one row per pair, and its origin.

    Merging the same lines again gives the same rows. ``with_old`` adds what the snapshot had,
    old_rating and old_epoch_s, null for a new pair.
    """
    old = snapshot.select(*PAIR, F.col("rating").alias("old_rating"), F.col("epoch_s").alias("old_epoch_s"))
    both = deal(old, snapshot.count(), *PAIR).join(
        newest.select(*PAIR, F.struct("rating", "epoch_s", F.lit("line").alias("origin")).alias("line")), PAIR, "full")
    wins = F.col("line").isNotNull() & (F.col("old_epoch_s").isNull() | (F.col("line.epoch_s") >= F.col("old_epoch_s")))
    kept = F.struct(F.col("old_rating").alias("rating"), F.col("old_epoch_s").alias("epoch_s"), F.lit("snapshot").alias("origin"))
    return both.withColumn("now", F.when(wins, F.col("line")).otherwise(kept)).select(
        *PAIR, "now.rating", "now.epoch_s", "now.origin", *(["old_rating", "old_epoch_s"] if with_old else []))


def winners(merged: DataFrame) -> DataFrame:
    """The lines in place in ``merged`` (see :func:`merged_ratings`, with old ratings). Late lines are not among them."""
    return merged.filter("origin = 'line'").drop("origin")


def winning_lines(snapshot: DataFrame, lines: DataFrame) -> DataFrame:
    """The newest line of each pair that is at least as new as the snapshot's rating, and what the snapshot had."""
    return winners(merged_ratings(snapshot, newest_lines(lines), with_old=True))


def item_stats(ratings: DataFrame) -> DataFrame:
    """Per item: n ratings and their total."""
    return ratings.groupBy("item_id").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))


def refreshed_item_stats(stats: DataFrame, winners: DataFrame) -> DataFrame:
    """``stats`` (item_id, n, total) after ``winners`` are merged, from the changed pairs alone.

    ``changed`` tells whether any pair of the item is new or has another rating or time.
    Ratings are half stars, so totals are exact however often they are refreshed.
    """
    is_new = F.col("old_epoch_s").isNull()
    other = is_new | (F.col("rating") != F.col("old_rating")) | (F.col("epoch_s") != F.col("old_epoch_s"))
    deltas = winners.groupBy("item_id").agg(
        F.count_if(is_new).alias("more"), F.sum(F.col("rating") - F.coalesce("old_rating", F.lit(0.0))).alias("added"),
        F.bool_or(other).alias("other"))
    zero = F.lit(0)
    return stats.select("item_id", "n", "total").join(deltas, "item_id", "full").select(
        "item_id", (F.coalesce("n", zero) + F.coalesce("more", zero)).alias("n"),
        (F.coalesce("total", zero) + F.coalesce("added", zero)).alias("total"),
        F.coalesce("other", F.lit(False)).alias("changed"))
