"""Jobs that clean the snapshot, build the feature table and make the splits, plus
audits of the raw snapshot and the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.functions.titles import genre_tokens, release_year
from ratecraft.operators import cleaning, features, ingest, splits
from ratecraft.sources import archives, text
from ratecraft.plans.study import HOLDOUT_FRACTION, OUTER_SEED, RatingStudy, study_for


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """R: valid snapshot rows reduced to the newest rating per (user, item).

    Invalid rows (null rating, off the half-star scale, missing or negative time) are
    written to a quarantine table with their reason.
    """
    return study_for(spark, data_dir).clean


def build_enriched_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """R with title and genres attached; ratings of items missing from the catalogue keep nulls."""
    st = study_for(spark, data_dir)
    return features.enrich_ratings(st.clean, st.table("titles"))


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """F: rating time, release year, review lag and one flag per vocabulary genre (28 columns)."""
    return study_for(spark, data_dir).features


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seed-1, ten-percent, rating-stratified hold-out of R, flagged per row."""
    st = study_for(spark, data_dir)
    flagged = splits.stratified_holdout(st.clean, OUTER_SEED, HOLDOUT_FRACTION)
    return flagged.select("user_id", "item_id", "rating", "stratum", "is_holdout")


def split_development_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """F labelled development or validation; cold hold-out rows return to development."""
    return study_for(spark, data_dir).outer_split.select("user_id", "item_id", "rating", "split")


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Development labelled train or test; test rows with an unseen user or item are dropped."""
    return study_for(spark, data_dir).inner_split.select("user_id", "item_id", "rating", "split")


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten seeded folds (seed 17) over the development rows."""
    dev = study_for(spark, data_dir).development
    return splits.assign_folds(dev, 10, 17).select("user_id", "item_id", "fold")


def cold_start_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows whose user or item never occurs outside the hold-out."""
    st = study_for(spark, data_dir)
    return splits.cold_start_rows(st.features, OUTER_SEED, HOLDOUT_FRACTION).select(
        "user_id", "item_id", "rating", "unseen_user", "unseen_item")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct users and items, missing lags and mean rating of the four split sets."""
    st = study_for(spark, data_dir)
    both = st.outer_split.unionByName(st.inner_split)
    return both.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
        F.sum(F.when(F.col("review_lag").isNull(), 1).otherwise(0)).cast("bigint").alias("n_null_lag"),
        F.avg("rating").alias("mean_rating"))


def duplicate_ratings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user, item) pairs stored more than once in the raw snapshot and how their rows differ."""
    return cleaning.duplicate_pairs(study_for(spark, data_dir).table("ratings"))


def orphan_ratings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated items missing from the catalogue, with their volume and time range."""
    st = study_for(spark, data_dir)
    return cleaning.orphan_items(st.clean, st.table("titles"))


def shared_title_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact title texts held by two or more catalogue items, with the ids in order."""
    titles = study_for(spark, data_dir).table("titles")
    return (titles.groupBy("title")
            .agg(F.count(F.lit(1)).alias("n_items"), F.sort_array(F.collect_list("item_id")).alias("item_ids"))
            .filter(F.col("n_items") > 1))


def unknown_genre_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue genre tokens that equal no vocabulary token, with how many titles use them."""
    st = study_for(spark, data_dir)
    titles = st.table("titles").filter(F.col("genres").isNotNull())
    tokens = titles.select("item_id", F.explode(F.array_distinct(genre_tokens("genres"))).alias("token"))
    known = st.table("genre_vocab").select("token")
    return (tokens.join(F.broadcast(known), "token", "left_anti")
            .groupBy("token").agg(F.count(F.lit(1)).alias("n_items")))


def unparsed_title_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue titles whose release year cannot be read from the end of the title."""
    titles = study_for(spark, data_dir).table("titles")
    return titles.filter(release_year("title").isNull()).select("item_id", "title")


def export_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write train and test as 'user item rating' text folders and return the lines read back."""
    st = study_for(spark, data_dir)
    parts = []
    for name, rows in (("train", st.train), ("test", st.test)):
        path = st.ws.table_path(f"triplets_{name}")
        text.write_triplets(rows, path)
        parts.append(text.read_triplets(spark, path).select(F.lit(name).alias("set"), "*"))
    return parts[0].unionByName(parts[1])



def _rating_lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected rating lines, both written as tables from the same parsed lines."""
    st = study_for(spark, data_dir)
    if "_rating_lines" not in st.__dict__:
        parsed = st.ws.write(ingest.parse_rating_lines(ingest.earliest_copies(st.table("rating_lines"))), "parsed")
        st.__dict__["_rating_lines"] = (st.ws.write(ingest.accepted_ratings(parsed), "rating_lines_accepted"),
                                        st.ws.write(ingest.rejected_lines(parsed), "rating_lines_rejected"))
    return st.__dict__["_rating_lines"]


def ingest_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rating lines (earliest copy of each delivered line), written as a table."""
    return _rating_lines(spark, data_dir)[0]


def rating_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of counted rating lines that fail parsing, with the first rule broken."""
    return _rating_lines(spark, data_dir)[1]


TITLE_LINE = ["source_file", "line_no", "item_id", "title", "genres", "received_at"]


def _title_lines(st: RatingStudy, lines: DataFrame, name: str) -> DataFrame:
    """Write accepted and rejected catalogue lines as tables and return the accepted ones."""
    parsed = st.ws.write(ingest.parse_title_lines(lines), f"{name}_parsed")
    st.ws.write(parsed.filter("item_id IS NULL").select("source_file", "line_no", "value", "received_at"),
                f"{name}_rejected")
    return st.ws.write(parsed.filter("item_id IS NOT NULL").select(*TITLE_LINE), f"{name}_accepted")


def ingest_title_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted catalogue lines (earliest copy of each delivered line), written as a table."""
    st = study_for(spark, data_dir)
    return _title_lines(st, ingest.earliest_copies(st.table("title_lines")), "title_lines")


def upsert_title_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue with each item's latest delivered title and genres, written as a table."""
    st = study_for(spark, data_dir)
    return st.ws.write(ingest.upsert_titles(st.table("titles"), ingest_title_lines(spark, data_dir)), "catalogue")


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which uploaded bundles open, and what is in them?"""
    return archives.archive_members(study_for(spark, data_dir).table("archives"))


def ingest_archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted ratings of all uploaded bundles.

    Also writes tables of the bundles and members that cannot be read, and of the catalogue
    lines inside the others.
    """
    st = study_for(spark, data_dir)
    bundles = st.table("archives")
    st.ws.write(archives.archive_members(bundles).filter("NOT readable").select("archive_name", "member"),
                "unreadable_archives")
    lines = st.ws.write(archives.archive_lines(bundles, "/ratings.dat", "/movies.dat"), "archive_lines").withColumnRenamed(
        "uploaded_at", "received_at")
    titles = lines.filter(F.col("member").endswith("/movies.dat")).withColumn(
        "source_file", F.concat_ws("/", "archive_name", "member"))
    _title_lines(st, titles.select("source_file", "line_no", "value", "received_at"), "archive_titles")
    parsed = ingest.parse_rating_lines(lines.filter(F.col("member").endswith("/ratings.dat")))
    return st.ws.write(parsed.filter("reason IS NULL").select(
        "archive_name", "member", "line_no", "user_id", "item_id", "rating", "epoch_s"), "archive_ratings")
