"""Profiling aggregates over a rating or feature table (the tables behind the charts)."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.functions.time import timestamp_to_epoch
from ratecraft.functions.titles import genre_tokens
from ratecraft.operators.running import exact_quantiles

QUARTILES = [0.25, 0.5, 0.75]


def distinct_counts(df: DataFrame) -> DataFrame:
    """Rows, distinct users and distinct items (including items missing from the catalogue)."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  F.count_distinct("user_id").alias("n_users"),
                  F.count_distinct("item_id").alias("n_items"))


def global_mean(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))


def genre_sums(df: DataFrame) -> DataFrame:
    """Count and rating sum per distinct genres string: the pre-aggregate for token stats.

    Ratings share a few thousand genre strings, so exploding tokens after this
    aggregate touches one row per string rather than one per rating.
    """
    return df.groupBy("genres").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))


def tag_stats(df: DataFrame) -> DataFrame:
    """Count and mean rating per exact genre token; a rating counts once per token occurrence.

    The empty string is a token; null genres form a null-token group.
    """
    per_string = genre_sums(df)
    exploded = per_string.select(F.explode_outer(genre_tokens("genres")).alias("tag"), "n", "s")
    return (exploded.groupBy("tag").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
            .select("tag", F.col("n").cast("bigint").alias("n"),
                    (F.col("s") / F.col("n")).alias("mean_rating")))


def tags_by_mean_rating(stats: DataFrame) -> DataFrame:
    """Tokens ranked by mean rating (ties by tag, null last) with sqrt(n) as a size weight.

    The ranking runs over the per-token table, whose size is the number of tokens.
    """
    order = Window.orderBy(F.desc("mean_rating"), F.asc_nulls_last("tag"))
    return stats.select("tag", "mean_rating", F.sqrt("n").alias("sqrt_n"),
                        F.row_number().over(order).cast("int").alias("rank"))


def rating_distribution(df: DataFrame) -> DataFrame:
    return df.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


def user_activity(df: DataFrame) -> DataFrame:
    return df.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))


def reviews_by_release_year(df: DataFrame) -> DataFrame:
    return df.groupBy("release_year").agg(F.count(F.lit(1)).alias("n"))


def release_year_extremes(by_year: DataFrame, k: int = 10) -> DataFrame:
    """The k latest and k earliest release years with their counts; null years sort last."""
    latest = by_year.orderBy(F.desc_nulls_last("release_year")).limit(k)
    earliest = by_year.orderBy(F.asc_nulls_last("release_year")).limit(k)
    return (latest.select(F.lit("latest").alias("side"), "release_year", "n")
            .unionByName(earliest.select(F.lit("earliest").alias("side"), "release_year", "n")))


def lag_trend(df: DataFrame) -> DataFrame:
    return (df.filter(F.col("review_lag").isNotNull()).groupBy("review_lag")
            .agg(F.avg("rating").alias("mean_rating"), F.sqrt(F.count(F.lit(1))).alias("sqrt_n")))


def flag_totals(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Sum of each flag column (one aggregate pass), one row per flag in order."""
    wide = df.agg(*[F.coalesce(F.sum(f), F.lit(0)).cast("bigint").alias(f) for f in flags])
    entries = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f).alias("flag_name"),
                                 F.col(f).alias("flag_total")) for i, f in enumerate(flags)])
    return wide.select(F.explode(entries).alias("x")).select("x.*")


def reconcile_tag_counts(totals: DataFrame, stats: DataFrame, vocab: DataFrame) -> DataFrame:
    """Substring flag totals against whole-token counts, paired through the vocabulary.

    Tokens that are no vocabulary token get a row with null flag; vocabulary tokens
    that never occur get null n. ``matches`` is null when either side is null.
    """
    flags = totals.join(vocab.select("flag_name", "token"), "flag_name", "inner")
    joined = flags.join(stats.select("tag", "n").withColumnRenamed("tag", "token"), "token", "full")
    return joined.select("token", "flag_name", "flag_total", "n",
                         (F.col("flag_total") == F.col("n")).alias("matches"))


def top_titles(df: DataFrame, k: int = 10) -> DataFrame:
    """The k most rated title texts with their mean rating; equal titles are merged."""
    per_title = df.groupBy("title").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))
    top = per_title.orderBy(F.desc("n"), F.asc_nulls_last("title")).limit(k)
    order = Window.orderBy(F.desc("n"), F.asc_nulls_last("title"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "title", "n", "mean_rating")


def negative_lags(df_with_raw_lag: DataFrame, k: int = 10) -> DataFrame:
    """The k rows rated furthest before their release year (raw lag < 0)."""
    return (df_with_raw_lag.filter(F.col("raw_lag") < 0)
            .orderBy("raw_lag", "user_id", "item_id").limit(k)
            .select("user_id", "item_id", "title", "rated_at", "release_year",
                    F.col("raw_lag").alias("review_lag")))


def _numeric(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, T.TimestampNTZType):
        return timestamp_to_epoch(col).cast("double")
    if isinstance(dtype, T.TimestampType):
        return F.unix_seconds(col).cast("double")
    return col.cast("double")


def summarize_columns(df: DataFrame, numeric: Sequence[str], text: Sequence[str] = (),
                      accuracy: int = 10000, materialize: Callable[[DataFrame, str], DataFrame] | None = None) -> DataFrame:
    """Missing count and six-number summary per column.

    Numbers and times (as epoch seconds) get min, quartiles, mean and max; text columns get
    only n and n_null. With ``materialize``, which writes a table and reads it back, the
    quartiles are exact: they come from running counts over ranges of values. Otherwise
    they are approximate, from mergeable summaries with a rank error of n / ``accuracy``.
    """
    aggs = [F.count(F.lit(1)).alias("__n")]
    for c in [*numeric, *text]:
        aggs.append(F.count(F.col(c)).alias(f"{c}__nn"))
    for c in numeric:
        x = _numeric(df, c)
        aggs += [F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"), F.avg(x).alias(f"{c}__mean")]
        if not materialize:
            aggs.append(F.percentile_approx(x, QUARTILES, accuracy).alias(f"{c}__q"))
    nothing = F.lit(None).cast("double")

    def entry(c: str) -> Column:
        known = {k: F.col(f"{c}__{k}") if c in numeric else nothing for k in ("min", "mean", "max")}
        quartiles = F.col(f"{c}__q") if c in numeric and not materialize else F.lit(None).cast("array<double>")
        return F.struct(F.lit(c).alias("column_name"), F.col("__n").alias("n"), (F.col("__n") - F.col(f"{c}__nn")).alias("n_null"),
                        *[v.alias(k) for k, v in known.items()], quartiles.cast("array<double>").alias("q"))

    rows = df.agg(*aggs).select(F.explode(F.array(*map(entry, [*numeric, *text]))).alias("x")).select("x.*")
    if materialize:
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), _numeric(df, c).alias("x")) for c in numeric])
        values = df.select(F.explode(cells).alias("v")).select("v.*")
        rows = rows.drop("q").join(exact_quantiles(values, "column_name", "x", QUARTILES, materialize), "column_name", "left")
    q1, median, q3 = (F.col("q")[i].alias(name) for i, name in enumerate(("q1", "median", "q3")))
    return rows.select("column_name", "n", "n_null", "min", q1, median, "mean", q3, "max")


def table_overview(df: DataFrame) -> DataFrame:
    """Position, name and SQL type of every column, with the row count on each row."""
    n = df.count()
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString(), n) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, n_rows bigint")


def preview_rows(df: DataFrame, n: int = 6) -> DataFrame:
    return (df.orderBy("user_id", "item_id").limit(n)
            .select("user_id", "item_id", "rating", "rated_at", "title", "genres"))


def approx_distinct_users_items(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of the distinct users and items, one aggregate pass.

    Each task keeps a fixed-size sketch per column and the sketches merge, so memory
    stays constant however many ids there are. ``rsd`` is the relative standard
    deviation of the estimate.
    """
    return df.agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("n_users_est"),
                  F.approx_count_distinct("item_id", rsd).cast("double").alias("n_items_est"))


def approx_quartiles_by(df: DataFrame, key: str, value: str = "rating",
                        accuracy: int = 10000) -> DataFrame:
    """Per ``key``: exact count and approximate quartiles of ``value``.

    ``percentile_approx`` is a mergeable summary (partial aggregate), so a key that
    holds a large share of the rows is summarized in every task before the shuffle
    rather than collected into one; the rank error is at most n / ``accuracy``.
    """
    q = F.percentile_approx(F.col(value).cast("double"), [0.25, 0.5, 0.75], accuracy)
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select(key, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("q3")))


def top_items(df: DataFrame, k: int = 100, key: str = "item_id") -> DataFrame:
    """The ``k`` most rated keys with their counts, ranked by count then key.

    Counting is a distributed partial aggregate (one row per key per task, then one
    per key after the shuffle) and the final order-and-limit keeps only ``k`` rows
    per task, so no task or the driver ever holds more than ``k`` candidates. The
    counts are exact, which meets any error bound on an estimate.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_est"))
    top = counts.orderBy(F.desc("n_est"), F.asc(key)).limit(k)
    order = Window.orderBy(F.desc("n_est"), F.asc(key))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), key, "n_est")
