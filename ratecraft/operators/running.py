"""Running totals and exact quantiles over columns that no single task could sort."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, groups: Sequence[str], order: Sequence[str], weight: str,
                   materialize: Callable[[DataFrame, str], DataFrame], name: str = "before") -> DataFrame:
    """``df`` plus ``name``: the sum of ``weight`` over the rows of its group that sort before it.

    Rows are dealt into ranges of (groups, order). Each range is summed up by itself and
    counts on from the ranges before it, so a group may be spread over all tasks.
    ``materialize`` writes the ranges and reads them back, as both steps must see the same.
    ``order`` must identify a row within its group.
    """
    ranged = materialize(df.repartitionByRange(*groups, *order).withColumn("__range", F.spark_partition_id()), "ranged")
    earlier = Window.partitionBy(*groups).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("__range", *groups).agg(F.sum(weight).alias("__sum")).select(
        F.col("__range"), *[F.col(g).alias(f"__{g}") for g in groups],
        F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__start"))
    within = Window.partitionBy("__range", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = ranged.withColumn("__within", F.coalesce(F.sum(weight).over(within), F.lit(0))).alias("r")
    same = F.col("r.__range") == F.col("s.__range")
    for g in groups:
        same &= F.col(f"r.{g}").eqNullSafe(F.col(f"s.__{g}"))
    return summed.join(starts.alias("s"), same).select(
        *[F.col(f"r.{c}") for c in df.columns], (F.col("__start") + F.col("__within")).alias(name))


def exact_quantiles(values: DataFrame, key: str, value: str, shares: Sequence[float],
                    materialize: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """For each ``key``, the quantiles of ``value`` (double) at ``shares``, by linear interpolation: key and ``q``.

    Equal values are counted before they are shuffled. Running totals of the counts then
    tell which value stands at each place, so no task holds or sorts all values of a key.
    Nulls are left out; a key without other values has no row.
    """
    counts = materialize(values.filter(F.col(value).isNotNull()).groupBy(key, value).agg(F.count("*").alias("n")), "counts")
    ranked = running_totals(counts, [key], [value], "n", materialize)
    # One row for each key.
    sizes = F.broadcast(counts.groupBy(key).agg(F.sum("n").alias("size")))
    at = F.array(*[(F.col("size") - 1) * F.lit(float(s)) for s in shares])
    end = F.col("before") + F.col("n")
    low, high = (F.transform(at, lambda p: F.when((f(p) >= F.col("before")) & (f(p) < end), F.col(value)))
                 for f in (F.floor, F.ceil))
    placed = ranked.join(sizes, key).select(key, "size", low.alias("low"), high.alias("high"))
    found = placed.groupBy(key, "size").agg(
        *[F.max(F.col(side)[i]).alias(f"{side}{i}") for i in range(len(shares)) for side in ("low", "high")])

    def between(i: int, share: float):
        place = (F.col("size") - 1) * F.lit(float(share))
        part = place - F.floor(place)
        return (1 - part) * F.col(f"low{i}") + part * F.col(f"high{i}")

    return found.select(key, F.array(*[between(i, s) for i, s in enumerate(shares)]).alias("q"))
