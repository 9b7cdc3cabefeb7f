"""Compare predictors over the same rows: is one really better, or was it luck?"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def paired_gains(scored: DataFrame, label: str, models: Sequence[str], cluster: str,
                 materialize: Callable[[DataFrame, str], DataFrame], digits: int = 9) -> DataFrame:
    """Mean drop in squared error from each of ``models`` to each later one, with its standard error.

    ``scored`` has the ``label`` and one column of predictions per model. Only rows that both
    models of a pair predict count. Errors of one ``cluster`` (such as a user) are alike, so the
    standard error is taken over the totals of clusters, not over rows:

        sqrt(sum over clusters of (sum of (drop - gain)) ^ 2) / n

    Returns step and other_step (places in ``models``, from 1), n rows, n_users clusters, gain
    and std_error, both null without rows. Rows are reduced to one per cluster before the
    shuffle, and the gain is taken off before squaring, so small errors keep their digits.
    """
    pairs = list(combinations(range(len(models)), 2))
    error = [F.pow(F.col(label) - F.col(m), 2) for m in models]
    drops = {(i, j): error[i] - error[j] for i, j in pairs}
    sums = [f(drop).alias(f"{name}_{i}_{j}") for (i, j), drop in drops.items() for name, f in (("n", F.count), ("drop", F.sum))]
    entries = F.array(*[F.struct(F.lit(i + 1).alias("step"), F.lit(j + 1).alias("other_step"),
                                 F.col(f"n_{i}_{j}").alias("n"), F.col(f"drop_{i}_{j}").alias("drop")) for i, j in pairs])
    clusters = materialize(scored.groupBy(cluster).agg(*sums).select(entries.alias("pairs")), "error_drops").select(F.inline("pairs"))
    key = ["step", "other_step"]
    gains = clusters.groupBy(*key).agg(F.try_divide(F.sum("drop"), F.sum("n")).alias("gain"))
    # One row per pair of models.
    joined = clusters.join(F.broadcast(gains), key)
    spread = F.sqrt(F.sum(F.pow(F.col("drop") - F.col("gain") * F.col("n"), 2)))
    return joined.groupBy(*key).agg(
        F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("n_users"), F.round(F.first("gain"), digits).alias("gain"),
        F.round(F.try_divide(spread, F.sum("n")), digits).alias("std_error"))
