"""Enrichment of ratings with the catalogue and the 28-column feature table.

Title-level features (release year, twenty genre flags) are computed once per
catalogue row and then joined, so the per-rating work is only the rating time and
the review lag.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.time import epoch_to_timestamp
from ratecraft.functions.titles import clean_review_lag, genre_flag, release_year, review_lag
from ratecraft.operators.joins import DEFAULT_BROADCAST_LIMIT, join_dimension

RATING_COLUMNS = ["user_id", "item_id", "rating", "epoch_s"]
BASE_COLUMNS = ["user_id", "item_id", "rating", "rated_at", "title", "genres",
                "release_year", "review_lag"]


def vocabulary(genre_vocab: DataFrame) -> list[tuple[str, str, str]]:
    """(flag_name, pattern, token) in flag order.

    The vocabulary is a fixed table of twenty rows that defines output columns, so it
    is read to the driver; its size does not grow with the data.
    """
    rows = genre_vocab.orderBy("position").select("flag_name", "pattern", "token").collect()
    return [(r["flag_name"], r["pattern"], r["token"]) for r in rows]


def enrich_ratings(clean: DataFrame, titles: DataFrame,
                   limit_bytes: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Attach title and genres to every rating; ratings of unknown items keep null text."""
    return join_dimension(clean.select(*RATING_COLUMNS),
                          titles.select("item_id", "title", "genres"), "item_id", "left",
                          limit_bytes).select(*RATING_COLUMNS, "title", "genres")


def title_features(titles: DataFrame, vocab: list[tuple[str, str, str]]) -> DataFrame:
    """Per catalogue row: release year and ``flags``, a number with bit i set if the i-th vocabulary entry occurs.

    One number instead of a column for each entry keeps the catalogue small enough to send
    it to every task for longer. Null genres give null flags.
    """
    bits = [genre_flag("genres", pattern).cast("bigint") * F.lit(1 << i) for i, (_, pattern, _) in enumerate(vocab)]
    return titles.select("item_id", "title", "genres", release_year("title").alias("release_year"),
                         reduce(Column.bitwiseOR, bits, F.lit(0).cast("bigint")).alias("flags"))


def feature_table(clean: DataFrame, titles: DataFrame, vocab: list[tuple[str, str, str]],
                  limit_bytes: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """The feature table F: one row per clean rating, 8 base columns and one flag per genre.

    ``rated_at`` is the UTC wall-clock time of ``epoch_s``; ``review_lag`` is null when
    the title has no readable year or the rating predates the release year. A flag is 0 or
    1, and null without genres.
    """
    enriched = join_dimension(clean.select(*RATING_COLUMNS), title_features(titles, vocab),
                              "item_id", "left", limit_bytes)
    rated_at = epoch_to_timestamp("epoch_s")
    return enriched.select(
        "user_id", "item_id", "rating", rated_at.alias("rated_at"), "title", "genres",
        "release_year",
        clean_review_lag(review_lag(rated_at, F.col("release_year"))).alias("review_lag"),
        *[F.getbit("flags", F.lit(i)).cast("int").alias(name) for i, (name, _, _) in enumerate(vocab)])


def with_raw_lag(features: DataFrame) -> DataFrame:
    """Add ``raw_lag``: year of rating minus release year before negatives are nulled."""
    return features.withColumn("raw_lag", review_lag("rated_at", "release_year"))
