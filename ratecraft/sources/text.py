"""Plain-text exchange formats: 'user item rating' triplets.

Triplet files are what matrix-factorization tools read and write: one rating per
line, three fields separated by single spaces, no header. Writing and reading are
ordinary distributed text sinks and sources, one file per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRIPLET_SCHEMA = "user_id bigint, item_id bigint, rating double"


def write_triplets(df: DataFrame, path: str) -> None:
    """Write ``user_id item_id rating`` lines to the folder ``path`` (which must not exist).

    Ids are written as plain integers and ratings in the shortest decimal form that
    reads back to the same double.
    """
    line = F.concat_ws(" ", F.col("user_id").cast("bigint").cast("string"),
                       F.col("item_id").cast("bigint").cast("string"),
                       F.col("rating").cast("double").cast("string"))
    df.select(line.alias("value")).write.text(path)


def parse_triplets(lines: DataFrame, column: str = "value") -> DataFrame:
    """Typed triplets from text lines; lines without exactly three parsable fields are dropped.

    The schema is fixed (no inference) and ids are read as they are written.
    """
    parts = F.split(F.col(column), " ")
    typed = lines.select(
        F.size(parts).alias("__n"),
        F.get(parts, 0).try_cast("bigint").alias("user_id"),
        F.get(parts, 1).try_cast("bigint").alias("item_id"),
        F.when(F.get(parts, 2).rlike(r"^[-+0-9.eE]+\z"), F.get(parts, 2)).try_cast("double").alias("rating"))
    ok = ((F.col("__n") == 3) & F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
          & F.col("rating").isNotNull())
    return typed.filter(ok).select("user_id", "item_id", "rating")


def read_triplets(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of triplet lines as ``user_id bigint, item_id bigint, rating double``."""
    return parse_triplets(spark.read.text(path))


def write_predictions(df: DataFrame, path: str) -> None:
    """Write keyed predictions ``user_id, item_id, prediction`` as Parquet (nulls kept).

    Keys travel with every score, so reading back and matching to labels is a join on
    (user_id, item_id) and never depends on the order of lines or files.
    """
    (df.select(F.col("user_id").cast("bigint"), F.col("item_id").cast("bigint"),
               F.col("prediction").cast("double"))
     .write.parquet(path))


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("user_id bigint, item_id bigint, prediction double").parquet(path)
