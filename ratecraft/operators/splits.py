"""Seeded, rating-stratified hold-out samples and the splits built on them.

Hold-out rule for seed s and fraction p:

* Cut points are the distinct values among the 0, 25, 50, 75 and 100% quantiles of
  the rating (linear interpolation). With distinct cut points c1 < ... < cm the
  strata are [c1, c2], then (cj, cj+1]; a single cut point gives one stratum.
* Within a stratum of n rows, the ceil(n * p) rows first in ascending order of
  md5('<s>:<user_id>:<item_id>') (ties by the keys) are held out.

A window over each stratum would put every row of a stratum in one task. Instead
rows are counted per (stratum, hash prefix); running totals over that small table
locate, per stratum, the one prefix bucket that straddles the quota; a row-number
is taken only inside that bucket to find the stratum's threshold key. The final
flag is a comparison against a one-row-per-stratum table, so the work is one scan
per step and the result does not depend on row order or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.functions.hashing import seeded_fold, seeded_md5
from ratecraft.operators.joins import fits_broadcast, null_safe_join

KEYS = ("user_id", "item_id")
_PREFIX_TARGET_ROWS = 20_000


def strata_cut_points(df: DataFrame, label: str = "rating") -> tuple[list[float], int]:
    """Distinct quartile cut points of ``label`` (exact, interpolated) and the row count."""
    row = df.agg(F.percentile(F.col(label), F.array(*[F.lit(q) for q in (0.0, 0.25, 0.5, 0.75, 1.0)]))
                 .alias("q"), F.count(F.lit(1)).alias("n")).first()
    cuts = sorted(set(row["q"] or []))
    return cuts, int(row["n"])


def stratum_of(label: Column, cuts: list[float]) -> Column:
    """Stratum number 1..m-1 of each value: [c1, c2] is 1, (cj, cj+1] is j."""
    s: Column = F.lit(1)
    for c in cuts[1:-1]:
        s = s + F.when(label > F.lit(c), 1).otherwise(0)
    return s.cast("int")


def _quota(n: str, p: Fraction) -> Column:
    """ceil(n * p) in exact integer arithmetic (n * 0.1 in floating point can round up)."""
    return F.expr(f"({n} * {p.numerator} + {p.denominator - 1}) div {p.denominator}")


def _prefix_digits(n_rows: int) -> int:
    """Hex digits of the hash prefix so that a bucket holds about 20,000 rows (1 to 6)."""
    if n_rows <= _PREFIX_TARGET_ROWS:
        return 1
    return max(1, min(6, math.ceil(math.log(n_rows / _PREFIX_TARGET_ROWS, 16))))


def stratified_holdout(df: DataFrame, seed: int, p: float | str | Fraction = "0.1",
                       label: str = "rating", keys: tuple[str, ...] = KEYS) -> DataFrame:
    """``df`` plus ``stratum`` (int) and ``is_holdout`` (bool) under the hold-out rule.

    ``keys`` must identify a row. ``p`` is read as a decimal fraction.
    """
    frac = Fraction(str(p)) if not isinstance(p, Fraction) else p
    cuts, n_rows = strata_cut_points(df, label)
    if not cuts:
        return df.withColumn("stratum", F.lit(None).cast("int")).withColumn(
            "is_holdout", F.lit(None).cast("boolean"))
    digits = _prefix_digits(n_rows)
    h = seeded_md5(seed, *keys)
    keyed = df.withColumn("stratum", stratum_of(F.col(label), cuts)) \
              .withColumn("__h", h).withColumn("__b", F.col("__h").substr(1, digits))

    counts = keyed.groupBy("stratum", "__b").agg(F.count(F.lit(1)).alias("c"))
    by_stratum = Window.partitionBy("stratum")
    running = by_stratum.orderBy("__b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    straddle = (counts
                .withColumn("cum", F.sum("c").over(running))
                .withColumn("n", F.sum("c").over(by_stratum))
                .withColumn("quota", _quota("n", frac))
                .filter((F.col("cum") - F.col("c") < F.col("quota")) & (F.col("quota") <= F.col("cum")))
                .select("stratum", "__b", (F.col("quota") - (F.col("cum") - F.col("c"))).alias("need")))

    # Rows of the straddling bucket only (about n / 16**digits per stratum).
    in_bucket = keyed.join(F.broadcast(straddle), ["stratum", "__b"], "inner")
    order = Window.partitionBy("stratum").orderBy("__h", *keys)
    thresholds = (in_bucket.withColumn("rn", F.row_number().over(order))
                  .filter(F.col("rn") == F.col("need"))
                  .select("stratum", F.col("__h").alias("__th"),
                          *[F.col(k).alias(f"__t_{k}") for k in keys]))

    # A row is held out when its (hash, keys) sorts at or before its stratum's threshold.
    mine = F.struct(F.col("__h"), *[F.col(k) for k in keys])
    theirs = F.struct(F.col("__th"), *[F.col(f"__t_{k}") for k in keys])
    flagged = keyed.join(F.broadcast(thresholds), "stratum", "left")
    return flagged.withColumn("is_holdout", F.coalesce(mine <= theirs, F.lit(False))).drop(
        "__h", "__b", "__th", *[f"__t_{k}" for k in keys])


def _seen_flags(held: DataFrame, kept: DataFrame, user: str, item: str) -> DataFrame:
    """Add ``seen_user`` / ``seen_item``: whether the held-out row's user (item) occurs in ``kept``."""
    users = kept.select(F.col(user)).distinct().withColumn("seen_user", F.lit(True))
    items = kept.select(F.col(item)).distinct().withColumn("seen_item", F.lit(True))
    return (held.join(users, user, "left").join(items, item, "left")
            .withColumn("seen_user", F.coalesce("seen_user", F.lit(False)))
            .withColumn("seen_item", F.coalesce("seen_item", F.lit(False))))


def _identity(df: DataFrame, _name: str) -> DataFrame:
    return df


def holdout_with_seen_flags(df: DataFrame, seed: int, p="0.1", label: str = "rating", keys: tuple[str, str] = KEYS,
                            materialize: Callable[[DataFrame, str], DataFrame] = _identity) -> DataFrame:
    """Hold-out flag plus, for held-out rows, whether their user and item occur outside it.

    Rows that are not held out get ``seen_user`` and ``seen_item`` true. Only keys are
    shuffled to find the few pairs with an unseen user or item, which ``materialize``
    receives (for example to write them and read them back).
    """
    flagged = stratified_holdout(df, seed, p, label, keys)
    kept, held = flagged.filter(~F.col("is_holdout")), flagged.filter(F.col("is_holdout"))
    unseen = materialize(_seen_flags(held.select(*keys), kept, keys[0], keys[1])
                         .filter(~(F.col("seen_user") & F.col("seen_item"))).distinct(), "unseen_pairs")
    held = null_safe_join(held, unseen, list(keys), "left", fits_broadcast(unseen))
    held = held.fillna(True, ["seen_user", "seen_item"])
    return kept.withColumn("seen_user", F.lit(True)).withColumn("seen_item", F.lit(True)) \
               .unionByName(held)


def split_return_cold(df: DataFrame, seed: int = 1, p="0.1", label: str = "rating",
                      keys: tuple[str, str] = KEYS, inside: str = "development", outside: str = "validation",
                      materialize: Callable[[DataFrame, str], DataFrame] = _identity) -> DataFrame:
    """Label every row ``inside`` or ``outside``; held-out rows with an unseen user or
    item go back ``inside``, so no row is lost."""
    flagged = holdout_with_seen_flags(df, seed, p, label, keys, materialize)
    known = F.col("is_holdout") & F.col("seen_user") & F.col("seen_item")
    return flagged.withColumn("split", F.when(known, F.lit(outside)).otherwise(F.lit(inside))) \
                  .drop("seen_user", "seen_item", "stratum", "is_holdout")


def split_drop_cold(df: DataFrame, seed: int = 17, p="0.1", label: str = "rating",
                    keys: tuple[str, str] = KEYS, inside: str = "train", outside: str = "test",
                    materialize: Callable[[DataFrame, str], DataFrame] = _identity) -> DataFrame:
    """Label rows ``inside`` or ``outside``; held-out rows with an unseen user or item are dropped."""
    flagged = holdout_with_seen_flags(df, seed, p, label, keys, materialize)
    known = F.col("seen_user") & F.col("seen_item")
    return (flagged.filter(~F.col("is_holdout") | known)
            .withColumn("split", F.when(F.col("is_holdout"), F.lit(outside)).otherwise(F.lit(inside)))
            .drop("seen_user", "seen_item", "stratum", "is_holdout"))


def cold_start_rows(df: DataFrame, seed: int = 1, p="0.1", label: str = "rating",
                    keys: tuple[str, str] = KEYS) -> DataFrame:
    """Held-out rows whose user or item never occurs outside the hold-out."""
    flagged = holdout_with_seen_flags(df, seed, p, label, keys)
    return (flagged.filter(F.col("is_holdout") & ~(F.col("seen_user") & F.col("seen_item")))
            .withColumn("unseen_user", ~F.col("seen_user"))
            .withColumn("unseen_item", ~F.col("seen_item")))


def assign_folds(df: DataFrame, k: int = 10, seed: int = 17, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """Add ``fold`` in 1..k from the seeded md5 of the keys; disjoint, covering, order-free."""
    return df.withColumn("fold", seeded_fold(seed, k, *keys))
