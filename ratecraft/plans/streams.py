"""Jobs that follow the rating lines of a data folder as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators import effects, features, ingest
from ratecraft.plans.study import EFFECT_KEYS, study_for
from ratecraft.sources.tables import table_path
from ratecraft.streaming import ratings, titles


def stream_rating_lines_restartable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rating lines, ingested as a stream; the rejected ones go to a table of their own."""
    ws = study_for(spark, data_dir).ws
    log = ratings.ingest_lines(spark, table_path(data_dir, "rating_lines"), ws.table_path("line_stream"))
    counted = ws.write(ratings.counted_lines(log), "streamed_lines")
    ws.write(ingest.rejected_lines(counted), "streamed_rejects")
    return ws.write(ingest.accepted_ratings(counted), "streamed_ratings")


def stream_item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's number of users and mean rating, kept up to date by the stream of rating lines."""
    folder = study_for(spark, data_dir).ws.table_path("item_stream")
    return ratings.item_stats(ratings.follow_item_stats(spark, table_path(data_dir, "rating_lines"), folder))


def stream_daily_volume_with_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per UTC day of all closed days, without lines that came more than 30 days after their day."""
    folder = study_for(spark, data_dir).ws.table_path("day_stream")
    log = ratings.follow_daily_volume(spark, table_path(data_dir, "rating_lines"), folder)
    return log.read().select("day", "n", "mean_rating")


def stream_title_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue, kept current by the stream of catalogue lines."""
    st = study_for(spark, data_dir)
    return titles.follow_titles(spark, table_path(data_dir, "title_lines"), st.table("titles"),
                                st.ws.table_path("title_stream")).read()


def _accepted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rating lines from the stream's own log, which is brought up to date first."""
    st = study_for(spark, data_dir)
    folder = st.__dict__.setdefault("_line_stream", st.ws.table_path("line_stream"))
    log = ratings.ingest_lines(spark, table_path(data_dir, "rating_lines"), folder)
    return ingest.accepted_ratings(ratings.counted_lines(log))


def stream_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings and their mean per UTC day so far; late lines update their own day."""
    return ratings.daily_volume(_accepted_lines(spark, data_dir))


def stream_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well does the lag model predict the ratings that have arrived since?

    Lines whose item, user or lag the model does not know are counted, but not scored.
    """
    st = study_for(spark, data_dir)
    lines = features.feature_table(_accepted_lines(spark, data_dir), st.table("titles"), st.vocab)
    scored = effects.predict_additive(lines.select("rating", *EFFECT_KEYS), st.lag_model)
    error = F.pow(F.col("rating") - F.col("pred")[0], 2)
    return scored.agg(F.count("*").alias("n_lines"), F.count(error).alias("n_scored"), F.sqrt(F.avg(error)).alias("rmse"))
