"""Profiles of the development set (and the feature table): the tables behind the charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators import features, histogram, profile
from ratecraft.plans.study import study_for

SUMMARY_NUMERIC = ["user_id", "item_id", "rating", "rated_at", "release_year", "review_lag"]
SUMMARY_TEXT = ["title", "genres"]

def _dev(spark: SparkSession, data_dir: str) -> DataFrame:
    return study_for(spark, data_dir).development

def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct users and distinct rated items of the development set."""
    return profile.distinct_counts(_dev(spark, data_dir))

def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and mean rating of the development set."""
    return profile.global_mean(_dev(spark, data_dir))

def tag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean rating per exact genre token of the development set."""
    return profile.tag_stats(_dev(spark, data_dir))

def tags_by_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre tokens ranked by mean rating, with sqrt(count) as a size weight."""
    return profile.tags_by_mean_rating(profile.tag_stats(_dev(spark, data_dir)))

def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Development ratings per rating value."""
    return profile.rating_distribution(_dev(spark, data_dir))

def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Development ratings per user."""
    return profile.user_activity(_dev(spark, data_dir))

def reviews_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Development ratings per release year (null year is its own row)."""
    return profile.reviews_by_release_year(_dev(spark, data_dir))

def release_year_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the ten latest and ten earliest release years."""
    return profile.release_year_extremes(profile.reviews_by_release_year(_dev(spark, data_dir)))

def lag_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and sqrt(count) per review lag, missing lags left out."""
    return profile.lag_trend(_dev(spark, data_dir))

def tag_flag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of each genre flag over the development set."""
    st = study_for(spark, data_dir)
    return profile.flag_totals(st.development, st.flags)

def reconcile_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Substring flag totals against exact token counts, per vocabulary token."""
    st = study_for(spark, data_dir)
    return profile.reconcile_tag_counts(profile.flag_totals(st.development, st.flags),
                                        profile.tag_stats(st.development), st.table("genre_vocab"))

APPROX_SUMMARY_NUMERIC = ["user_id", "item_id", "rating", "rated_at"]


def summarize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and exact six-number summary per column of the development set."""
    st = study_for(spark, data_dir)
    return profile.summarize_columns(st.development, SUMMARY_NUMERIC, SUMMARY_TEXT, materialize=st.ws.write)

def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name and type of each feature-table column, with its row count."""
    return profile.table_overview(study_for(spark, data_dir).features)

def activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users binned by log10 of their development rating count, 20 bins."""
    per_user = profile.user_activity(_dev(spark, data_dir))
    return histogram.histogram(per_user.select(F.log10("n").alias("x")), "x", 20)

def effect_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-bin histograms of the fitted item, user and lag effects (lag model on train)."""
    model = study_for(spark, data_dir).lag_model
    values = None
    for key, name in (("item_id", "item"), ("user_id", "user"), ("review_lag", "lag")):
        part = model.effect(key).select(F.lit(name).alias("effect"), F.col("effect").alias("x"))
        values = part if values is None else values.unionByName(part)
    return histogram.histogram(values, "x", 20, group="effect")

def top_reviewed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most rated title texts of the development set (equal titles merged)."""
    return profile.top_titles(_dev(spark, data_dir), 10)

def negative_lag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten development ratings dated furthest before their title's release year."""
    return profile.negative_lags(features.with_raw_lag(_dev(spark, data_dir)), 10)

def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First six development rows in key order."""
    return profile.preview_rows(_dev(spark, data_dir), 6)


def approx_distinct_users_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based estimates of the distinct users and items of the clean ratings."""
    return profile.approx_distinct_users_items(study_for(spark, data_dir).clean)


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item of the clean ratings: rating count and approximate quartiles."""
    return profile.approx_quartiles_by(study_for(spark, data_dir).clean, "item_id")


def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most rated items of the clean ratings with their counts."""
    return profile.top_items(study_for(spark, data_dir).clean, 100)


def approx_summarize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing counts, exact extremes and approximate quartiles of the development set.

    The quartiles come from mergeable quantile summaries with rank error at most
    m / 10000, so the pass needs no sort of the whole column.
    """
    summary = profile.summarize_columns(_dev(spark, data_dir), APPROX_SUMMARY_NUMERIC, accuracy=10000)
    return summary.select("column_name", "n", "n_null", "min", "q1", "median", "q3", "max")
