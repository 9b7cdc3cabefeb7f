"""Additive rating models: a mean plus effects fitted one key at a time.

Effects are fitted once each, in order (for example item, then user, then review
lag), each on the residual the earlier ones leave:

    b_key = sum(residual) / (n + lambda)        (lambda = 0 gives the plain mean)

Many penalties are fitted in one pass: every row carries its residual as an array
with one slot per lambda, each stage is one grouped aggregate of those slots, and
the resulting effect arrays are joined back and subtracted with ``zip_with``. A
sweep over 41 penalties therefore costs the same number of shuffles as one fit.

``group_cols`` run independent fits side by side (for example one per
cross-validation fold) in the same jobs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.functions.metrics import is_missing
from ratecraft.operators.joins import DEFAULT_BROADCAST_LIMIT, deal, fits_broadcast, null_safe_join

NULLABLE_KEYS = ("review_lag",)

#: Keys with few rows for each value, so that their effects take about as much room as the rows.
#: Rows are put together by such a key once, and written with its effects instead of joined to them.
NARROW_KEYS = ("user_id",)


@dataclass
class AdditiveModel:
    """A fitted additive model.

    ``mu`` is either a float or a DataFrame of ``group_cols + [mu]``. Each effect table
    holds ``group_cols + [key, n, b]`` where ``b`` is an array with one value per lambda.
    ``residuals`` are the training rows with ``res``, the residual after every effect,
    ``flags``, a number with bit i set if the i-th carried column is 1, and any keys kept.
    """
    lambdas: list[float]
    keys: list[str]
    group_cols: list[str]
    mu: float | DataFrame
    effects: dict[str, DataFrame] = field(default_factory=dict)
    residuals: DataFrame | None = None

    def effect(self, key: str, lam_index: int = 0, name: str = "effect") -> DataFrame:
        """One lambda's effect table: ``group_cols + [key, n, name]``."""
        return self.effects[key].select(*self.group_cols, key, "n",
                                        F.col("b")[lam_index].alias(name))


def _identity(df: DataFrame, _name: str) -> DataFrame:
    return df


def _repeat(value: Column, n: int) -> Column:
    return F.array(*[value for _ in range(n)])


def _join_effect(rows: DataFrame, effect: DataFrame, group_cols: list[str], key: str,
                 how: str, broadcast: bool) -> DataFrame:
    if key in NULLABLE_KEYS:
        return null_safe_join(rows, effect, group_cols + [key], how, broadcast_right=broadcast)
    return rows.join(F.broadcast(effect) if broadcast else effect, group_cols + [key], how)


def _with_mu(rows: DataFrame, mu: float | DataFrame, group_cols: list[str]) -> DataFrame:
    if isinstance(mu, DataFrame):
        # One row per independent fit: a handful of rows, safe to broadcast.
        return rows.join(F.broadcast(mu), group_cols, "inner") if group_cols else \
            rows.crossJoin(F.broadcast(mu))
    return rows.withColumn("mu", F.lit(float(mu)))


def _without_effect(rows: DataFrame, *done: str) -> DataFrame:
    return rows.withColumn("res", F.zip_with("res", "b", lambda r, e: r - e)).drop("b", *done)


def flag_bits(flags: Sequence[str]) -> Column:
    """The columns ``flags``, at most 63, as one number: bit i is set if the i-th is 1."""
    return reduce(Column.bitwiseOR, [F.when(F.col(f) == 1, F.lit(1 << i).cast("bigint")).otherwise(0)
                                     for i, f in enumerate(flags)])


def flags_of(bits: str, flags: Sequence[str]) -> list[Column]:
    """The columns ``flags``, each 0 or 1, from a number made by :func:`flag_bits`."""
    return [F.getbit(bits, F.lit(i)).cast("int").alias(f) for i, f in enumerate(flags)]


def _narrow_effect(rows: DataFrame, n_rows: int, groups: list[str], key: str, lams: list[float], done: list[str],
                   materialize: Callable[[DataFrame, str], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The effect table of a narrow ``key``, and the rows with its effect taken off, from one shuffle."""
    same = Window.partitionBy(*groups, key)
    n = F.count(F.lit(1)).over(same)
    b = F.array(*[F.sum(F.col("res")[i]).over(same) / (n + F.lit(lam)) for i, lam in enumerate(lams)])
    # The numbered window comes first: its order also serves the other one, so rows are sorted once.
    numbered = deal(rows, n_rows, *groups, key).withColumn("place", F.row_number().over(same.orderBy(key)))
    table = materialize(numbered.select("*", n.alias("n"), b.alias("b")).withColumn("is_first", F.col("place") == 1)
                        .drop("place"), f"effect_{key}")
    effect = table.filter("is_first").select(*groups, key, "n", "b")
    return effect, _without_effect(table.dropna(subset=[*groups, key]).drop("n", "is_first"), *done)


def fit_additive(train: DataFrame, keys: Sequence[str] = ("item_id", "user_id", "review_lag"),
                 lambdas: Sequence[float] = (0.0,), label: str = "rating",
                 group_cols: Sequence[str] = (), mu: float | None = None,
                 carry: Sequence[str] = (), keep: Sequence[str] = (),
                 materialize: Callable[[DataFrame, str], DataFrame] = _identity,
                 broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> AdditiveModel:
    """Fit the mean and the effects of ``keys`` in order, for every lambda at once.

    ``mu`` overrides the mean the model is centred on (default: the mean of
    ``label`` over ``train`` per group). ``carry`` columns, at most 63 flags, ride along
    into ``residuals`` as bits of one number, and a key is left behind once its effect is
    taken off, unless it is to ``keep``, so that shuffles of all rows move less. ``materialize``
    receives each effect table and returns the table to use downstream (for example
    written and read back); that of a narrow key also holds the rows.
    """
    lams = [float(x) for x in lambdas]
    keys, groups = list(keys), list(group_cols)
    rows = train.select(*groups, *keys, label, *([flag_bits(carry).alias("flags")] if carry else []))
    n_rows, mean = rows.agg(F.count(F.lit(1)), F.avg(label)).first()
    if mu is None:
        if groups:
            mu_value: float | DataFrame = materialize(
                rows.groupBy(*groups).agg(F.avg(label).alias("mu")), "mu")
        else:
            mu_value = float(mean)
    else:
        mu_value = float(mu)
    rows = _with_mu(rows, mu_value, groups)
    rows = rows.withColumn("res", _repeat(F.col(label) - F.col("mu"), len(lams))).drop("mu", label)

    model = AdditiveModel(lams, keys, groups, mu_value)
    for key in keys:
        done = [] if key in keep else [key]
        if key in NARROW_KEYS:
            model.effects[key], rows = _narrow_effect(rows, n_rows, groups, key, lams, done, materialize)
            continue
        sums = [F.sum(F.col("res")[i]).alias(f"s{i}") for i in range(len(lams))]
        stats = rows.groupBy(*groups, key).agg(F.count(F.lit(1)).alias("n"), *sums)
        b = F.array(*[F.col(f"s{i}") / (F.col("n") + F.lit(lam)) for i, lam in enumerate(lams)])
        effect = materialize(stats.select(*groups, key, "n", b.alias("b")), f"effect_{key}")
        model.effects[key] = effect
        small = fits_broadcast(effect, broadcast_limit)
        rows = _without_effect(_join_effect(rows, effect.select(*groups, key, "b"), groups, key, "inner", small), *done)
    model.residuals = rows
    return model


def predict_additive(df: DataFrame, model: AdditiveModel, keys: Sequence[str] | None = None,
                     drop_unseen: Sequence[str] = (),
                     broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """``df`` plus ``pred``: an array with mu + the summed effects of ``keys``, one per lambda.

    A key missing from its effect table makes the prediction null (lag matches null
    to null), except keys in ``drop_unseen``, whose unmatched rows are removed.
    """
    keys = list(model.keys if keys is None else keys)
    groups = model.group_cols
    n = len(model.lambdas)
    out = _with_mu(df, model.mu, groups).withColumn("pred", _repeat(F.col("mu"), n)).drop("mu")
    for key in keys:
        effect = model.effects[key].select(*groups, key, F.col("b").alias("__b"))
        small = fits_broadcast(effect, broadcast_limit)
        how = "inner" if key in drop_unseen else "left"
        out = _join_effect(out, effect, groups, key, how, small)
        out = out.withColumn("pred", F.when(F.col("__b").isNotNull(),
                                            F.zip_with("pred", "__b", lambda p, e: p + e))).drop("__b")
    return out


def attach_effects(df: DataFrame, model: AdditiveModel, names: Sequence[str], every_lambda: bool = False,
                   broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """``df`` plus the effect of each of the model's keys (first lambda) in the columns ``names``.

    An effect is null where the key was not seen in training. With ``every_lambda`` the
    columns are arrays of one effect per lambda.
    """
    for key, name in zip(model.keys, names):
        b = F.col("b") if every_lambda else F.col("b")[0]
        effect = model.effects[key].select(*model.group_cols, key, b.alias(name))
        df = _join_effect(df, effect, model.group_cols, key, "left", fits_broadcast(effect, broadcast_limit))
    return df


def rmse_per_lambda(scored: DataFrame, lambdas: Sequence[float], label: str = "rating",
                    group_cols: Sequence[str] = ()) -> DataFrame:
    """``group_cols + [lam, n, n_missing, rmse]`` from the ``pred`` arrays of ``scored``.

    RMSE is null when any prediction of the group is null or NaN.
    """
    lams = [float(x) for x in lambdas]
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(len(lams)):
        p = F.col("pred")[i]
        aggs.append(F.sum(F.when(F.col("pred").isNull() | is_missing(p), 1).otherwise(0))
                    .cast("bigint").alias(f"m{i}"))
        aggs.append(F.sum(F.pow(F.col(label) - p, 2)).alias(f"e{i}"))
    per = scored.groupBy(*group_cols).agg(*aggs)
    entries = F.array(*[F.struct(F.lit(lam).alias("lam"), F.col(f"m{i}").alias("n_missing"),
                                 F.col(f"e{i}").alias("sse")) for i, lam in enumerate(lams)])
    return (per.select(*group_cols, "n", F.explode(entries).alias("x"))
            .select(*group_cols, F.col("x.lam").alias("lam"), "n",
                    F.col("x.n_missing").alias("n_missing"),
                    F.when(F.col("x.n_missing") == 0, F.sqrt(F.col("x.sse") / F.col("n")))
                    .alias("rmse")))


def best_lambda(sweep: DataFrame, score: str = "rmse") -> DataFrame:
    """One row ``lam, <score>``: the lowest score, ties to the smaller lambda; nulls ignored."""
    best = F.min(F.struct(F.col(score), F.col("lam")))
    return (sweep.filter(F.col(score).isNotNull()).agg(best.alias("b"))
            .select(F.col("b.lam").alias("lam"), F.col(f"b.{score}").alias(score)))


def shrinkage_report(train: DataFrame, lam: float, key: str = "item_id",
                     label: str = "rating") -> DataFrame:
    """Per key: n, the plain mean residual, the penalized effect and their difference."""
    model = fit_additive(train, [key], [0.0, lam], label)
    return model.effects[key].select(
        key, "n", F.col("b")[0].alias("b_raw"), F.col("b")[1].alias("b_reg"),
        (F.col("b")[0] - F.col("b")[1]).alias("shrink"))


def flag_effects(model: AdditiveModel, flags: Sequence[str], lam_index: int = 0) -> DataFrame:
    """Per flag: n training rows with the flag set and the mean final residual over them.

    Every flag is fitted independently on the residual of the whole model; b is null
    when no row carries the flag. ``flags`` must be the columns carried into the model, in order.
    """
    res = F.col("res")[lam_index]
    aggs = []
    for i, f in enumerate(flags):
        on = F.getbit("flags", F.lit(i)) == 1
        aggs += [F.sum(F.when(on, 1).otherwise(0)).cast("bigint").alias(f"n_{f}"),
                 F.avg(F.when(on, res)).alias(f"b_{f}")]
    wide = model.residuals.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f).alias("flag_name"),
                                 F.col(f"n_{f}").alias("n"), F.col(f"b_{f}").alias("b_tag"))
                        for i, f in enumerate(flags)])
    return wide.select(F.explode(entries).alias("x")).select("x.*")


def flag_effect_sum(flag_table_rows: list, flags: Sequence[str]) -> Column:
    """Sum of the effects of the flags set on a row; a set flag with a null effect gives null.

    ``flag_table_rows`` are the collected rows of :func:`flag_effects`, one per
    vocabulary flag (a fixed, small vocabulary).
    """
    by_name = {r["flag_name"]: r["b_tag"] for r in flag_table_rows}
    total: Column = F.lit(0.0)
    for f in flags:
        b = by_name.get(f)
        term = F.when(F.col(f) == 1, F.lit(b).cast("double")).otherwise(F.lit(0.0))
        total = total + term
    return total
