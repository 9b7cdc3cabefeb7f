"""Validation and de-duplication of the rating snapshot, and audits of what it holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.operators.joins import deal

# The rating scale: half stars from 0.5 to 5.
VALID_RATINGS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

#: An item with more rows than this is spread over several tasks.
ITEM_ROWS = 250_000


def rating_on_scale(rating: Column) -> Column:
    """True when ``rating`` is one of the half-star values 0.5 .. 5 (NaN and null are not)."""
    return rating.isin(*VALID_RATINGS)


def rating_reject_reason(rating: Column, epoch_s: Column) -> Column:
    """First rule a snapshot row breaks: null_rating, off_scale or bad_time; null if valid."""
    return (F.when(rating.isNull(), F.lit("null_rating"))
            .when(~rating_on_scale(rating), F.lit("off_scale"))
            .when(epoch_s.isNull() | (epoch_s < 0), F.lit("bad_time")))


def validate_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rating rows into (valid rows, quarantined rows with a ``reason``)."""
    checked = ratings.withColumn("reason", rating_reject_reason(F.col("rating"), F.col("epoch_s")))
    valid = checked.filter(F.col("reason").isNull()).drop("reason")
    quarantined = checked.filter(F.col("reason").isNotNull())
    return valid, quarantined


def newest_per_pair(valid: DataFrame, item_rows: int = ITEM_ROWS) -> DataFrame:
    """One row per user and item: the greatest ``epoch_s``, ties broken by the larger rating.

    Rows are dealt out and sorted by item, so that tables made from them hold an item's title
    and genres in one place, where they take next to no room. An item with more than
    ``item_rows`` rows is spread over several tasks by user.
    """
    # A few items at most: each has more than item_rows rows.
    large = valid.groupBy("item_id").agg(F.ceil(F.count("*") / item_rows).alias("parts")).filter("parts > 1")
    part = F.pmod(F.xxhash64("user_id"), F.coalesce("parts", F.lit(1)))
    dealt = deal(valid.join(F.broadcast(large), "item_id", "left").withColumn("part", part), valid.count(),
                 "item_id", "part", task_rows=item_rows)
    return (dealt.groupBy("item_id", "part", "user_id")
            .agg(F.max(F.struct("epoch_s", "rating")).alias("w"))
            .select("user_id", "item_id", F.col("w.rating").alias("rating"), F.col("w.epoch_s").alias("epoch_s")))


def clean_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validated snapshot R with one current rating per (user, item), and the quarantine."""
    valid, quarantined = validate_ratings(ratings)
    return newest_per_pair(valid), quarantined


def duplicate_pairs(ratings: DataFrame) -> DataFrame:
    """(user, item) pairs stored more than once, with how their rows differ.

    ``n_versions`` counts distinct (rating, epoch_s) combinations with null equal to
    null; 1 means the pair holds exact repeats only.
    """
    versions = F.count_distinct(F.struct(
        F.col("rating").isNull(), F.coalesce(F.col("rating"), F.lit(0.0)),
        F.col("epoch_s").isNull(), F.coalesce(F.col("epoch_s"), F.lit(0))))
    return (ratings.groupBy("user_id", "item_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), versions.alias("n_versions"),
                 F.min("epoch_s").alias("min_epoch_s"), F.max("epoch_s").alias("max_epoch_s"))
            .filter(F.col("n_rows") > 1))


def orphan_items(clean: DataFrame, titles: DataFrame) -> DataFrame:
    """Items rated in ``clean`` but absent from the catalogue, with their rating volume.

    ``clean`` holds one row per (user, item), so an item's distinct users equal its
    rows and no distinct-count shuffle is needed.
    """
    known = titles.select("item_id")
    return (clean.join(known, "item_id", "left_anti")
            .groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("n"), F.count(F.lit(1)).alias("n_users"),
                 F.min("epoch_s").alias("first_epoch_s"), F.max("epoch_s").alias("last_epoch_s")))
