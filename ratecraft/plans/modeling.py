"""Jobs that fit, score and compare the additive rating models on the study's splits.

All models are fitted on train and scored on test unless stated otherwise; the
final jobs refit on development and score validation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.functions.metrics import missing_count, rmse
from ratecraft.functions.titles import genre_tokens
from ratecraft.operators import effects, factors, splits
from ratecraft.operators.backtest import yearly_backtest
from ratecraft.operators.comparison import paired_gains
from ratecraft.operators.joins import join_dimension
from ratecraft.operators.penalties import penalty_sweep
from ratecraft.sources import text
from ratecraft.plans.study import (COARSE_GRID, EFFECT_KEYS, FINE_GRID, REGULARIZED_LAMBDA,
                                   RatingStudy, study_for)


def _lag_predictions(st: RatingStudy) -> DataFrame:
    """Test rows with ``prediction`` = mu + b_item + b_user + b_lag (lag model)."""
    scored = effects.predict_additive(st.test, st.lag_model)
    return scored.withColumn("prediction", F.col("pred")[0]).drop("pred")


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the train mean for every test row: mu, train size and test RMSE."""
    st = study_for(spark, data_dir)
    mu = st.train_mean
    n_train = st.train.count()
    return st.test.agg(rmse(F.col("rating"), F.lit(mu)).alias("rmse")).select(
        F.lit(mu).alias("mu"), F.lit(n_train).cast("bigint").alias("n_train"), "rmse")


def item_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: train rows and the mean deviation of its ratings from the train mean."""
    return study_for(spark, data_dir).lag_model.effect("item_id", name="b_item")


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: train rows and the mean residual after the mean and item effect."""
    return study_for(spark, data_dir).lag_model.effect("user_id", name="b_user")


def lag_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review lag (missing lag is one group): mean residual after mean, item and user."""
    return study_for(spark, data_dir).lag_model.effect("review_lag", name="b_lag")


def tag_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre flag: mean residual of the lag model over train rows carrying the flag."""
    return study_for(spark, data_dir).tag_effects


def _tag_model_predictions(st: RatingStudy, include_lag: bool) -> DataFrame:
    tags = st.tag_effects.collect()
    keys = EFFECT_KEYS if include_lag else ["item_id", "user_id"]
    scored = effects.predict_additive(st.test, st.lag_model, keys)
    return scored.withColumn("prediction",
                             F.col("pred")[0] + effects.flag_effect_sum(tags, st.flags))


def regularized_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item, user and lag effects shrunk by lambda 5.25, in one long table."""
    model = study_for(spark, data_dir).regularized_model(REGULARIZED_LAMBDA)
    parts = [model.effect(key, name="value").select(
        F.lit(name).alias("effect"), F.col(key).cast("bigint").alias("key_id"), "n", "value")
        for key, name in zip(EFFECT_KEYS, ["item", "user", "lag"])]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def rmse_of_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of the lag model with the number of missing predictions."""
    scored = _lag_predictions(study_for(spark, data_dir))
    return scored.agg(F.count(F.lit(1)).alias("n"),
                      missing_count(F.col("prediction")).alias("n_missing"),
                      rmse(F.col("rating"), F.col("prediction")).alias("rmse"))


def lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of the regularized item, user and lag model for lambda 0, 0.25, ..., 10."""
    return study_for(spark, data_dir).coarse_sweep.select("lam", "rmse")


def best_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sweep's lambda with the lowest test RMSE (ties: smaller lambda)."""
    return effects.best_lambda(study_for(spark, data_dir).coarse_sweep)


ADDITIVE_MODELS = ["mean", "item", "item_user", "item_user_lag", "item_user_tag", "regularized"]


def _additive_scores(st: RatingStudy) -> DataFrame:
    """Test rows with the prediction of each of the additive models, in the column of its name.

    A model has no prediction (null) for a lag that train lacks, and the regularized one has
    none at all without a best lambda. Written once per study.
    """
    if "_additive_scores" not in st.__dict__:
        lam, _ = st.best_lambda
        # Without a penalty and with the best one: fitted together, ratings are shuffled once for both.
        model = effects.fit_additive(st.train, EFFECT_KEYS, [0.0] if lam is None else [0.0, lam], carry=st.flags,
                                     materialize=lambda df, name: st.ws.write(df, f"leaderboard_{name}"))
        tags = effects.flag_effects(model, st.flags).collect()
        mu, regularized = F.lit(model.mu), F.lit(None).cast("double")
        test = st.test.select(*EFFECT_KEYS, "rating", effects.flag_effect_sum(tags, st.flags).alias("b_tags"))
        rows = effects.attach_effects(test, model, ["b_item", "b_user", "b_lag"], every_lambda=True)
        item, user, lag = (F.col(name)[0] for name in ("b_item", "b_user", "b_lag"))
        if lam is not None:
            regularized = mu + F.col("b_item")[1] + F.col("b_user")[1] + F.col("b_lag")[1]
        scores = [mu, mu + item, mu + item + user, mu + item + user + lag, mu + item + user + F.col("b_tags"), regularized]
        st.__dict__["_additive_scores"] = st.ws.write(rows.select(
            "user_id", "item_id", "rating", *[x.alias(name) for x, name in zip(scores, ADDITIVE_MODELS)]), "additive_scores")
    return st.__dict__["_additive_scores"]


def _leaderboard_rows(st: RatingStudy) -> DataFrame:
    errors = _additive_scores(st).agg(*[rmse(F.col("rating"), F.col(name)).alias(name) for name in ADDITIVE_MODELS])
    return errors.select(F.inline(F.array(*[
        F.struct(F.lit(step).alias("step"), F.lit(name).alias("method"), F.col(name).alias("rmse"))
        for step, name in enumerate(ADDITIVE_MODELS, 1)])))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of the six additive predictors, mean through regularized, one row each."""
    st = study_for(spark, data_dir)
    return st.ws.write(_leaderboard_rows(st), "model_leaderboard").orderBy("step")


def leaderboard_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much lower is the squared error of each additive model than that of each earlier one, and is it chance?"""
    st = study_for(spark, data_dir)
    return paired_gains(_additive_scores(st), "rating", ADDITIVE_MODELS, "user_id", st.ws.write)


def tag_model_lag_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of the genre-flag model without and with the lag term."""
    st = study_for(spark, data_dir)
    parts = [_tag_model_predictions(st, flag).agg(rmse(F.col("rating"), F.col("prediction"))
                                                  .alias("rmse"))
             .select(F.lit(flag).alias("include_lag"), "rmse") for flag in (False, True)]
    return parts[0].unionByName(parts[1])


def effect_shrinkage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: plain and penalized effect (best lambda) side by side, and the shrinkage."""
    st = study_for(spark, data_dir)
    lam, _ = st.best_lambda
    report = effects.shrinkage_report(st.train, lam if lam is not None else 0.0)
    if lam is None:
        # No penalty could be chosen (every sweep RMSE is null): nothing to shrink by.
        missing = F.lit(None).cast("double")
        report = report.withColumn("b_reg", missing).withColumn("shrink", missing)
    return report.select("item_id", "n", F.col("b_raw").alias("b_item_raw"),
                         F.col("b_reg").alias("b_item_reg"), "shrink")


def _final_regularized(st: RatingStudy, grid: list[float], mu: float | None) -> DataFrame:
    return st.penalty_errors(st.outer_split, "validation", grid, f"final_{len(grid)}", mu)


def leaderboard_row(st: RatingStudy, step: int, method: str, scored: DataFrame) -> DataFrame:
    """Write one row of the final leaderboard, once per study, and return it."""
    rows = st.__dict__.setdefault("_leaderboard", {})
    if step not in rows:
        rows[step] = st.ws.write(scored.select(F.lit(step).alias("step"), F.lit(method).alias("method"), "rmse"),
                                 f"leaderboard_{step}")
    return rows[step]


def final_regularized_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalty chosen on validation over 3..8 by 0.1, model refit on development centred on
    the train mean, scored on validation (the original analysis' choice, which leaks)."""
    st = study_for(spark, data_dir)
    mu = st.train_mean
    if "_final_regularized" not in st.__dict__:
        best = effects.best_lambda(_final_regularized(st, FINE_GRID, mu))
        st.__dict__["_final_regularized"] = st.ws.write(best.select("lam", F.lit(mu).alias("mu"), "rmse"), "final")
        leaderboard_row(st, 8, "final_regularized", st.__dict__["_final_regularized"])
    return st.__dict__["_final_regularized"]


def final_regularized_eval_no_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalty chosen on the inner test set, refit on development, scored once on validation."""
    st = study_for(spark, data_dir)
    lam, _ = st.best_lambda
    mu_dev = float(st.development.agg(F.avg("rating")).first()[0])
    if lam is None:
        # No penalty could be chosen on the inner split, so there is no model to score.
        return spark.createDataFrame([(None, mu_dev, None)], "lam double, mu double, rmse double")
    sweep = _final_regularized(st, [lam], mu_dev)
    return sweep.select(F.lit(lam).alias("lam"), F.lit(mu_dev).alias("mu"), "rmse")


def lambda_sweep_on_folds(spark: SparkSession, data_dir: str, k: int = 10,
                          seed: int = 17) -> DataFrame:
    """Ten-fold cross-validated RMSE of the regularized model per lambda on development.

    All folds are fitted in the same jobs, and each row is dealt out once for all of them.
    """
    st = study_for(spark, data_dir)
    dev = splits.assign_folds(st.development.select("user_id", "item_id", "review_lag", "rating"),
                              k, seed)
    dev = st.ws.write(dev.withColumnRenamed("fold", "part"), f"folds_{k}_{seed}")
    per_fold = penalty_sweep(dev, COARSE_GRID, lambda df, name: st.ws.write(df, f"cv_{name}"),
                             range(1, k + 1), drop_unseen=True)
    return (per_fold.groupBy("lam")
            .agg(F.when(F.sum(F.when(F.col("rmse").isNull(), 1).otherwise(0)) == 0,
                        F.avg("rmse")).alias("cv_rmse"),
                 F.count(F.lit(1)).alias("folds"))
            .select("lam", F.when(F.col("folds") == k, F.col("cv_rmse")).alias("cv_rmse")))


def chronological_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the error of the regularized model fitted on all ratings of earlier years."""
    st = study_for(spark, data_dir)
    rows = st.features.select(F.year("rated_at").alias("year"), "rating", *EFFECT_KEYS)
    return yearly_backtest(rows, EFFECT_KEYS, REGULARIZED_LAMBDA, st.ws.write)


def _error_summary(scored: DataFrame, *group_cols: str) -> DataFrame:
    """Per group: n scored rows and RMSE of ``prediction`` (null if any is missing).

    Count, sum and the missing flag are all partial aggregates, so a group holding a
    large share of the rows is combined map-side before the shuffle.
    """
    return scored.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"), rmse(F.col("rating"), F.col("prediction")).alias("rmse"))


def rmse_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag model test error per genre token; a row counts once per token of its item."""
    scored = _lag_predictions(study_for(spark, data_dir))
    tokens = scored.select(F.explode_outer(genre_tokens("genres")).alias("tag"),
                           "rating", "prediction")
    return _error_summary(tokens, "tag")


def _by_activity_band(st: RatingStudy, scored: DataFrame, *errors: Column) -> DataFrame:
    """``scored`` test rows by their user's train activity in powers of ten: users, rows and ``errors``.

    The band is the number of decimal digits of the user's train count minus one,
    which equals floor(log10(count)) exactly, without floating-point rounding. The
    counts come from the user effect table, which already holds each user's train
    rows, so no extra pass over train is needed.
    """
    activity = st.lag_model.effects["user_id"].select("user_id", F.col("n").alias("train_n"))
    banded = join_dimension(scored, activity, "user_id", "inner").withColumn(
        "band", (F.length(F.col("train_n").cast("string")) - 1).cast("int"))
    return banded.groupBy("band").agg(F.count_distinct("user_id").alias("n_users"), F.count(F.lit(1)).alias("n"), *errors)


def rmse_by_activity_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag model test error by the user's train activity in powers of ten."""
    st = study_for(spark, data_dir)
    return _by_activity_band(st, _lag_predictions(st), rmse(F.col("rating"), F.col("prediction")).alias("rmse"))


def factor_rmse_by_activity_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factor model test error by the user's train activity, beside the lag model's: who gains from factors?"""
    st = study_for(spark, data_dir)
    lag = _lag_predictions(st).select("user_id", "item_id", F.col("prediction").alias("lag_prediction"))
    scored = factor_test_predictions(st).join(lag, ["user_id", "item_id"])
    return _by_activity_band(st, scored, rmse(F.col("rating"), F.col("prediction")).alias("rmse"),
                             rmse(F.col("rating"), F.col("lag_prediction")).alias("lag_rmse"))


def regularized_rmse_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regularized model test error per genre token, beside the lag model's: which genres gain from the penalty?

    Without a best penalty there is no such model, and its error is null.
    """
    st = study_for(spark, data_dir)
    lam, _ = st.best_lambda
    scored = _lag_predictions(st).withColumnRenamed("prediction", "lag_prediction")
    if lam is None:
        scored = scored.withColumn("prediction", F.lit(None).cast("double"))
    else:
        scored = effects.predict_additive(scored, st.regularized_model(lam)).withColumn("prediction", F.col("pred")[0])
    tokens = scored.select(F.explode_outer(genre_tokens("genres")).alias("tag"), "rating", "prediction", "lag_prediction")
    return tokens.groupBy("tag").agg(F.count(F.lit(1)).alias("n"), rmse(F.col("rating"), F.col("prediction")).alias("rmse"),
                                     rmse(F.col("rating"), F.col("lag_prediction")).alias("lag_rmse"))


def rmse_by_release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag model test error per release decade of the title; unknown years form one group."""
    scored = _lag_predictions(study_for(spark, data_dir)).withColumn(
        "decade", (F.floor(F.col("release_year") / 10) * 10).cast("int"))
    return _error_summary(scored, "decade")


FACTOR_RANKS = list(range(1, 16))
FACTOR_REGS = [0.01, 0.1]


def tuned_factors(st: RatingStudy, which: str) -> DataFrame:
    """Cross-validated (rank, reg) grid on train (5 folds) or development (10 folds), kept per study."""
    cache = st.__dict__.setdefault("_factor_tuning", {})
    if which not in cache:
        rows, k = (st.train, 5) if which == "train" else (st.development, 10)
        folds = splits.assign_folds(rows.select("user_id", "item_id", "rating"), k, 17)
        grid = factors.cross_validate(folds, "fold", FACTOR_RANKS, FACTOR_REGS, max_iter=10, seed=17, ws=st.ws)
        cache[which] = st.ws.write(grid, f"factor_tuning_{which}")
    return cache[which]


def best_setting(grid: DataFrame) -> tuple[int, float]:
    best = grid.filter("is_best").first()
    return int(best["rank"]), float(best["reg"])


def tune_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated RMSE of every factor rank 1..15 and penalty 0.01, 0.1 on train."""
    return tuned_factors(study_for(spark, data_dir), "train")


def factor_test_predictions(st: RatingStudy) -> DataFrame:
    cache = st.__dict__.setdefault("_factor_predictions", {})
    if "test" not in cache:
        rank, reg = best_setting(tuned_factors(st, "train"))
        model = factors.fit_factors(st.train, rank, reg, max_iter=30, seed=17, ws=st.ws)
        users = st.ws.write(model.user_factors, "factor_users")
        items = st.ws.write(model.item_factors, "factor_items")
        scored = factors.predict_factors(st.test.select("user_id", "item_id", "rating"), users, items)
        cache["test"] = st.ws.write(scored.select("user_id", "item_id", "rating", "prediction"),
                                    "factor_test_predictions")
    return cache["test"]


def factor_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the tuned factor model on train for 30 iterations and predict every test rating."""
    return factor_test_predictions(study_for(spark, data_dir))


def factor_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test pairs with factor tables built from the mean, item and user effects.

    User vector [1, b_user] and item vector [mu + b_item, 1]: their dot product is
    mu + b_item + b_user, so the scoring path can be checked against the additive model.
    """
    st = study_for(spark, data_dir)
    mu = st.train_mean
    users = st.lag_model.effect("user_id", name="b").select(
        "user_id", F.array(F.lit(1.0), F.col("b")).alias("features"))
    items = st.lag_model.effect("item_id", name="b").select(
        "item_id", F.array(F.lit(mu) + F.col("b"), F.lit(1.0)).alias("features"))
    scored = factors.predict_factors(st.test.select("user_id", "item_id"), users, items)
    return scored.select("user_id", "item_id", "prediction")


def final_factor_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune on development with ten folds, refit for 30 iterations and score validation."""
    st = study_for(spark, data_dir)
    if "_final_factors" not in st.__dict__:
        rank, reg = best_setting(tuned_factors(st, "development"))
        model = factors.fit_factors(st.development, rank, reg, max_iter=30, seed=17, ws=st.ws)
        scored = factors.predict_factors(st.validation.select("user_id", "item_id", "rating"),
                                         model.user_factors, model.item_factors)
        st.__dict__["_final_factors"] = st.ws.write(
            scored.agg(rmse(F.col("rating"), F.col("prediction")).alias("rmse")).select(
                F.lit(rank).cast("int").alias("rank"), F.lit(reg).alias("reg"), "rmse"), "final_factors")
        leaderboard_row(st, 9, "final_factorization", st.__dict__["_final_factors"])
    return st.__dict__["_final_factors"]


def final_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine rows: the six additive models and the factor model on test, then both final models."""
    st = study_for(spark, data_dir)
    additive = model_leaderboard(spark, data_dir).select("step", "method", "rmse")
    factor_test = factor_model_fit(spark, data_dir).agg(
        rmse(F.col("rating"), F.col("prediction")).alias("rmse"))
    rows = [
        additive,
        factor_test.select(F.lit(7).alias("step"), F.lit("factorization").alias("method"), "rmse"),
        leaderboard_row(st, 8, "final_regularized", final_regularized_eval(spark, data_dir)),
        leaderboard_row(st, 9, "final_factorization", final_factor_eval(spark, data_dir)),
    ]
    board = rows[0]
    for r in rows[1:]:
        board = board.unionByName(r)
    board = board.select(F.col("step").cast("int").alias("step"), "method", "rmse")
    return st.ws.write(board, "final_leaderboard").orderBy("step")


def store_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lag model's keyed test predictions to a folder and read them back by key."""
    st = study_for(spark, data_dir)
    path = st.ws.table_path("lag_test_predictions")
    text.write_predictions(_lag_predictions(st).select("user_id", "item_id", "prediction"), path)
    return text.read_predictions(spark, path)
