"""Test an additive rating model year by year, each time fitted on all earlier years.

All years are fitted in the same jobs. A row carries its residual as an array with one slot
for each year that may learn from it, and every effect is an array too. So the number of
shuffles does not depend on how many years there are, and no row is copied for each.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.operators.joins import fits_broadcast, null_safe_join


def yearly_backtest(rows: DataFrame, keys: Sequence[str], lam: float,
                    materialize: Callable[[DataFrame, str], DataFrame],
                    known: Sequence[str] = ("user_id", "item_id")) -> DataFrame:
    """Errors of predicting each year's ratings from all earlier ones: one row per ``year``.

    ``rows`` has year, rating and ``keys``, whose effects are fitted in that order with
    penalty ``lam`` (above 0); a key that no earlier row has adds nothing. Columns: n rows,
    n_known (rows of which every key in ``known`` occurs earlier), and the RMSE of the
    earlier mean, of the model, and of the model on known rows. The first year has none.
    """
    totals = rows.groupBy("year").agg(F.count("*").alias("n"), F.sum("rating").alias("s")).orderBy("year").collect()
    years = [r["year"] for r in totals]
    means: list[float | None] = [None]
    n, s = 0, 0.0
    for r in totals[:-1]:
        n, s = n + r["n"], s + r["s"]
        means.append(s / n)
    slots = range(1, len(years))
    # Slot 0 stands for the first year, which has nothing to learn from.
    mu = F.array(*[F.lit(m).cast("double") for m in means or [None]])

    def at(values: str, i: int) -> Column:
        return F.get(F.col(values), F.lit(i))

    place = F.array_position(F.array(*[F.lit(y) for y in years or [0]]), F.col("year"))
    data = rows.withColumn("slot", place.cast("int") - 1)
    # Rows get their residuals once the first effect is joined: all rows of a popular item may meet in one task.
    plain_res = F.transform(mu, lambda m: F.col("rating") - m)
    for key in keys:
        first = "res" not in data.columns
        # What a year adds counts in all later slots, so years are summed up first.
        earlier = [F.col("slot") < i for i in slots]
        sums = (data.withColumn("res", plain_res) if first else data).groupBy(key).agg(
            *[F.sum(F.when(e, at("res", i))).alias(f"s{i}") for i, e in zip(slots, earlier)],
            *[F.count_if(e).alias(f"n{i}") for i, e in zip(slots, earlier)])
        zero = F.lit(0.0)
        effect = materialize(sums.select(
            key, F.array(zero, *[F.coalesce(F.col(f"s{i}"), zero) / (F.col(f"n{i}") + F.lit(lam)) for i in slots]).alias("b"),
            F.array(F.lit(False), *[F.col(f"n{i}") > 0 for i in slots]).alias("seen")), f"yearly_{key}")
        data = null_safe_join(data, effect, [key], "inner", broadcast_right=fits_broadcast(effect))
        data = data.withColumn("res", F.zip_with(plain_res if first else F.col("res"), "b", lambda r, e: r - e)).withColumn(
            f"seen_{key}", F.get("seen", F.col("slot"))).drop("b", "seen")

    error = F.get("res", F.col("slot"))
    all_known = F.lit(True)
    for key in known:
        all_known &= F.col(f"seen_{key}")
    plain = F.col("rating") - F.get(mu, F.col("slot"))
    scored = data.select("year", plain.alias("plain"), error.alias("error"), all_known.alias("known"))

    def rmse(x: Column) -> Column:
        return F.sqrt(F.avg(x * x))

    return scored.groupBy("year").agg(
        F.count("*").alias("n"), F.count_if("known").alias("n_known"), rmse(F.col("plain")).alias("mean_rmse"),
        rmse(F.col("error")).alias("rmse"), rmse(F.when(F.col("known"), F.col("error"))).alias("known_rmse"))
