"""Follow deliveries of rating lines as they arrive.

Files may be delivered again and lines may come late, in any order. What counts is the
earliest received copy of each line, as in a run over the whole table. No job depends on
that copy arriving first, so results do not change with the borders between batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.functions.time import utc_day
from ratecraft.operators import ingest
from ratecraft.sources.tables import SCHEMAS
from ratecraft.streaming.log import BatchLog

PARSED = ("source_file string, line_no bigint, value string, received_at timestamp, user_id bigint, item_id bigint, "
          "rating double, epoch_s bigint, reason string")
CHANGES = "item_id bigint, more bigint, added double"
DAYS = "day date, n bigint, mean_rating double"


def arriving(spark: SparkSession, source: str, files: int | None = None) -> DataFrame:
    """The rating lines of ``source``, a Parquet file or a folder of them, as a stream of ``files`` files a batch.

    By default a batch has all files that are new.
    """
    folder, _, name = source.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(SCHEMAS["rating_lines"])
    # As a plain path a stream takes only a folder; a pattern may match either.
    return (reader.option("maxFilesPerTrigger", files) if files else reader).parquet(f"{folder}/{{{name}}}")


def follow(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    """Run ``sink`` over what has arrived since the last run with this ``checkpoint``, then return."""
    query = stream.writeStream.foreachBatch(sink).outputMode(mode).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()


# -- typed lines --------------------------------------------------------------------------
def ingest_lines(spark: SparkSession, source: str, folder: str, files: int | None = None) -> BatchLog:
    """Parse newly arrived lines and append them to the log in ``folder``.

    A batch costs as much as its own lines, however many came before.
    """
    log = BatchLog(spark, f"{folder}/lines", PARSED)

    def parsed(batch: DataFrame, number: int) -> None:
        columns = [c.split()[0] for c in PARSED.split(", ")]
        log.append(ingest.parse_rating_lines(ingest.earliest_copies(batch)).select(*columns), number)

    follow(arriving(spark, source, files), f"{folder}/checkpoint", parsed)
    return log


def counted_lines(log: BatchLog) -> DataFrame:
    """One row for each delivered line in ``log``: its earliest received copy."""
    rest = ["value", "user_id", "item_id", "rating", "epoch_s", "reason"]
    first = log.read().groupBy("source_file", "line_no").agg(F.min(F.struct("received_at", *rest)).alias("c"))
    return first.select("source_file", "line_no", "c.*")


def daily_volume(accepted: DataFrame) -> DataFrame:
    """Ratings and their mean per UTC day on which they were given."""
    return accepted.groupBy(utc_day("epoch_s").alias("day")).agg(F.count("*").alias("n"), F.avg("rating").alias("mean_rating"))


# -- item statistics ----------------------------------------------------------------------
def newest_rating(lines: Column) -> Column:
    """The rating that counts among ``lines`` of one user and item; null if none was valid when first received."""
    def first_copy(x: Column) -> Column:
        return ~F.exists(lines, lambda y: (y["source_file"] == x["source_file"]) & (y["line_no"] == x["line_no"])
                         & (y["received_at"] < x["received_at"]))

    valid = F.filter(lines, lambda x: (x["epoch_s"] <= F.unix_seconds(x["received_at"])) & first_copy(x))
    order = ["epoch_s", "received_at", "source_file", "line_no", "rating"]
    return F.array_max(F.transform(valid, lambda x: F.struct(*[x[c].alias(c) for c in order])))["rating"]


def rating_changes(pairs: DataFrame) -> DataFrame:
    """How the latest batch changes each item's number of ratings and their total: item_id, more, added.

    ``pairs`` has item_id and all ``lines`` so far of one user and item, which are few, each
    with the time of the batch in which it ``arrived``. An older rating is taken back when a
    newer one comes, and a late or repeated line changes nothing.
    """
    latest = F.array_max(F.transform("lines", lambda x: x["arrived"]))
    known = F.filter("lines", lambda x: x["arrived"] < F.col("latest"))
    rated = pairs.withColumn("latest", latest).withColumn("known", known).select(
        "item_id", newest_rating(F.col("lines")).alias("after"), newest_rating(F.col("known")).alias("before"))
    return rated.groupBy("item_id").agg(
        (F.count("after") - F.count("before")).alias("more"),
        F.sum(F.coalesce("after", F.lit(0.0)) - F.coalesce("before", F.lit(0.0))).alias("added"))


def follow_item_stats(spark: SparkSession, source: str, folder: str, files: int | None = None) -> BatchLog:
    """Keep the changes that newly arrived lines make to each item's ratings, in ``folder``.

    Only the newest rating of each user and item counts. The stream's state holds the lines
    of every pair. Items are summed up within a batch before they are written, so a title
    that everybody rates takes one row.
    """
    log = BatchLog(spark, f"{folder}/changes", CHANGES)
    parsed = ingest.parse_rating_lines(arriving(spark, source, files))
    # A line may be too early for its first copy and not for a later one, so both take part.
    typed = parsed.filter("reason IS NULL OR reason = 'time_range' AND epoch_s >= 0").withColumn("arrived", F.current_timestamp())
    line = F.struct("epoch_s", "received_at", "source_file", "line_no", "rating", "arrived")
    pairs = typed.groupBy("user_id", "item_id").agg(F.collect_set(line).alias("lines"))
    follow(pairs, f"{folder}/checkpoint", lambda batch, number: log.append(rating_changes(batch), number), "update")
    return log


def item_stats(log: BatchLog) -> DataFrame:
    """Users and mean rating of each item now."""
    totals = log.read().groupBy("item_id").agg(F.sum("more").alias("n_users"), F.sum("added").alias("total"))
    return totals.filter("n_users > 0").select("item_id", "n_users", (F.col("total") / F.col("n_users")).alias("mean_rating"))


# -- daily volume -------------------------------------------------------------------------
def follow_daily_volume(spark: SparkSession, source: str, folder: str, lateness: str = "30 days",
                        files: int | None = None) -> BatchLog:
    """Append each UTC day's number of ratings and their mean to the log in ``folder``, once the day is closed.

    A day is closed when a line rated ``lateness`` after its end has arrived. Lines that come
    later are dropped, so the state holds only open days. Of a line delivered again within
    that time, one copy counts.
    """
    log = BatchLog(spark, f"{folder}/days", DAYS)
    parsed = ingest.parse_rating_lines(arriving(spark, source, files)).filter("reason IS NULL")
    # Whole days since 1970 in UTC, whatever the zone of the session.
    rated = parsed.select("source_file", "line_no", "rating", F.timestamp_seconds("epoch_s").alias("rated_at"))
    once = rated.withWatermark("rated_at", lateness).dropDuplicatesWithinWatermark(["source_file", "line_no"])
    days = once.groupBy(F.window("rated_at", "1 day")).agg(F.count("*").alias("n"), F.avg("rating").alias("mean_rating"))
    day = utc_day(F.unix_seconds("window.start"))
    follow(days.select(day.alias("day"), "n", "mean_rating"), f"{folder}/checkpoint", log.append)
    return log
