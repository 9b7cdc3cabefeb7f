"""Jobs that keep stored ratings up to date as new rating lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators import merging
from ratecraft.plans.preparation import ingest_rating_lines
from ratecraft.plans.study import study_for
from ratecraft.sources.snapshots import Snapshot


def _merged(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The merged ratings and the refreshed item statistics, each in place of its former version."""
    st = study_for(spark, data_dir)
    if "_merged" not in st.__dict__:
        ratings, items = (Snapshot(spark, st.ws.table_path(name)) for name in ("ratings", "item_stats"))
        before, stats = ratings.replace(st.clean), items.replace(merging.item_stats(st.clean))
        newest = merging.newest_lines(ingest_rating_lines(spark, data_dir))
        merged = ratings.replace(merging.merged_ratings(before, newest, with_old=True))
        st.__dict__["_merged"] = (merged.drop("old_rating", "old_epoch_s"),
                                  items.replace(merging.refreshed_item_stats(stats, merging.winners(merged))))
    return st.__dict__["_merged"]


def merge_rating_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean ratings with every pair's newest accepted line in place, stored as the new snapshot."""
    return _merged(spark, data_dir)[0]


def refresh_item_stats_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings and mean per item after the merge, refreshed from the pairs that changed."""
    return _merged(spark, data_dir)[1].select(
        "item_id", "n", (F.col("total") / F.col("n")).alias("mean_rating"), "changed")
