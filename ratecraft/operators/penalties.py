"""Errors of the penalized item, user and lag model for many penalties at once.

An item's effect follows from its number of ratings and their sum, whatever the penalty. So
ratings carry just these two numbers when they are dealt out by user, and not a value for
each penalty. All ratings of a user then lie in one group, where the effects and residuals
for every penalty are worked out, and only sums per review lag leave it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.operators.joins import deal, join_dimension

#: About so many ratings are worked on at a time.
GROUP_ROWS = 100_000

_SUMS = "fit int, review_lag int, lam double, n bigint, total double, scored bigint, error double, squares double, unseen bigint"


def penalty_sweep(rows: DataFrame, lambdas: Sequence[float], materialize: Callable[[DataFrame, str], DataFrame],
                  fits: Sequence[int] = (1,), mu: float | None = None, drop_unseen: bool = False,
                  group_rows: int = GROUP_ROWS) -> DataFrame:
    """Error for each of ``fits`` and ``lambdas``: fit, lam, n, n_missing and rmse.

    ``rows`` has item_id, user_id, review_lag, rating and ``part``. Each fit learns from the rows
    of all other parts and is scored on the part of its own number. It is centred on ``mu``, or
    on the mean of what it learns from. Effects of item, user and lag are fitted in this order,
    each as sum(residual) / (n + lambda). A scored row has no prediction if its item, user or lag
    is unknown to the fit; the error is then null, but with ``drop_unseen`` rows of unknown items
    and users are left out. A missing lag is a lag of its own.
    """
    fits, lams = list(fits), np.array(lambdas, dtype=float)
    learns = {f: F.col("part") != f for f in fits}
    whole = rows.agg(F.count("*"), *[F.avg(F.when(learns[f], F.col("rating"))) for f in fits]).first()
    means = [mu if mu is not None else np.nan if m is None else m for m in whole[1:]]
    items = materialize(rows.groupBy("item_id").agg(
        *[F.count_if(learns[f]).cast("int").alias(f"n{f}") for f in fits],
        *[F.coalesce(F.sum(F.when(learns[f], F.col("rating"))), F.lit(0.0)).alias(f"s{f}") for f in fits]), "item_sums")
    groups = max(1, -(-whole[0] // group_rows))
    dealt = join_dimension(rows.select("item_id", "user_id", "review_lag", "rating", "part"), items, "item_id").drop(
        "item_id").withColumn("group", F.pmod(F.xxhash64("user_id"), F.lit(groups)).cast("int"))

    def lag_sums(table: pa.Table) -> pa.Table:
        user = np.unique(table["user_id"].to_numpy(), return_inverse=True)[1]
        lags = table["review_lag"].combine_chunks().dictionary_encode(null_encoding="encode")
        lag, n_lags = lags.indices.to_numpy(), len(lags.dictionary)
        rating, part = table["rating"].to_numpy(), table["part"].to_numpy()
        found = []
        for f, mean in zip(fits, means):
            n_item = np.nan_to_num(table[f"n{f}"].to_numpy())
            item_total = table[f"s{f}"].to_numpy() - n_item * mean
            old = np.flatnonzero((part != f) & (n_item > 0))
            n_user = np.bincount(user[old], minlength=user.max() + 1)
            own = part == f
            known = own & (n_item > 0) & (n_user[user] > 0)
            new = np.flatnonzero(known)
            counts = [np.bincount(lag[x], minlength=n_lags) for x in (old, new, own & ~known)]
            (u, v), (k, m) = (user[old], user[new]), (lag[old], lag[new])
            for lam in lams:
                left = rating[old] - mean - item_total[old] / (n_item[old] + lam)
                effect = np.bincount(u, left, len(n_user)) / np.maximum(n_user + lam, 1e-300)
                error = rating[new] - mean - item_total[new] / (n_item[new] + lam) - effect[v]
                found.append((np.full(n_lags, f), np.arange(n_lags), np.full(n_lags, lam), counts[0],
                              np.bincount(k, left - effect[u], n_lags), counts[1], np.bincount(m, error, n_lags),
                              np.bincount(m, error * error, n_lags), counts[2]))
        columns = [np.concatenate(x) for x in zip(*found)]
        columns[1] = lags.dictionary.take(pa.array(columns[1]))
        return pa.table([pa.array(x, t) for x, t in zip(columns, schema.types)], schema=schema)

    schema = pa.schema([("fit", pa.int32()), ("review_lag", pa.int32()), ("lam", pa.float64()), ("n", pa.int64()),
                        ("total", pa.float64()), ("scored", pa.int64()), ("error", pa.float64()),
                        ("squares", pa.float64()), ("unseen", pa.int64())])
    sums = deal(dealt, whole[0], "group").groupBy("group").applyInArrow(lag_sums, _SUMS).groupBy("fit", "review_lag", "lam").agg(
        *[F.sum(c).alias(c) for c in ("n", "total", "scored", "error", "squares", "unseen")])
    effect = F.when(F.col("n") > 0, F.try_divide("total", F.col("n") + F.col("lam")))
    # The sum of (error - effect) ^ 2 over the scored rows of a lag.
    squares = F.col("squares") - 2 * effect * F.col("error") + F.col("scored") * effect * effect
    unknown = F.when(F.col("n") == 0, F.col("scored")).otherwise(0)
    n, missing = F.col("scored"), unknown
    if not drop_unseen:
        n, missing = n + F.col("unseen"), missing + F.col("unseen")
    return sums.groupBy("fit", "lam").agg(F.sum(n).alias("n"), F.sum(missing).alias("n_missing"),
                                          F.sum(squares).alias("sse")).select(
        "fit", "lam", "n", "n_missing", F.when(F.col("n_missing") == 0, F.sqrt(F.try_divide("sse", "n"))).alias("rmse"))
