"""How often ratings are shuffled, with which columns, and into how many tasks."""

import os

import pytest

from ratecraft.operators import effects, merging, splits
from ratecraft.operators.cleaning import newest_per_pair
from ratecraft.operators.penalties import penalty_sweep
from ratecraft.plans import modeling
from ratecraft.plans.study import RatingStudy


def in_memory(df, _name):
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def test_more_ratings_are_cleaned_in_more_tasks(spark):
    # Made-up ratings, more than the usual number of tasks takes.
    table = spark.createDataFrame([(u, u % 90, 3.0, 5) for u in range(2000)],
                                  "user_id bigint, item_id bigint, rating double, epoch_s bigint")
    clean = newest_per_pair(table, item_rows=100)
    assert clean.rdd.getNumPartitions() == 20 and clean.count() == 2000


def test_small_user_effects_take_no_join_either(spark):
    # Made-up ratings; the row without a user counts in the table of effects only.
    rows = spark.createDataFrame([(1, 4.0), (1, 2.0), (2, 5.0), (None, 1.0)], "user_id bigint, rating double")
    model = effects.fit_additive(rows, ["user_id"], [0.0, 1.0])
    assert "Join" not in model.residuals._jdf.queryExecution().optimizedPlan().toString()
    assert {r["user_id"]: (r["n"], r["b"]) for r in model.effects["user_id"].collect()} == {
        1: (2, pytest.approx([0.0, 0.0])), 2: (1, pytest.approx([2.0, 1.0])), None: (1, pytest.approx([-2.0, -1.0]))}
    assert model.residuals.count() == 3


def test_sweeps_deal_ratings_out_by_their_number(spark):
    rows = spark.createDataFrame([(i % 3, i % 5, i % 2, 3.0 + i % 2, int(i > 15)) for i in range(20)],
                                 "item_id bigint, user_id bigint, review_lag int, rating double, part int")
    sweep = penalty_sweep(rows, [0.0, 1.0], in_memory)
    assert "RepartitionByExpression" in sweep._jdf.queryExecution().optimizedPlan().toString()
    assert [r["n"] for r in sweep.collect()] == [4, 4]


def test_only_unseen_pairs_are_looked_up_in_a_holdout(spark):
    # Made-up ratings: users from 100 on have one each, so that they are unseen if it is held out.
    pairs = [(u, i) for u in range(20) for i in range(10)] + [(u, u % 10) for u in range(100, 200)]
    table = spark.createDataFrame([(u, i, u % 5 + 1.0, "a long title") for u, i in pairs],
                                  "user_id bigint, item_id bigint, rating double, title string")
    stored = []

    def store(df, name):
        stored.append(in_memory(df, name))
        return stored[-1]

    flagged = splits.holdout_with_seen_flags(table, 1, materialize=store).collect()
    assert len(flagged) == len(pairs)
    unseen = {(r["user_id"], r["item_id"]) for r in flagged if not (r["seen_user"] and r["seen_item"])}
    held = {(r["user_id"], r["item_id"]) for r in flagged if r["is_holdout"]}
    assert unseen == {p for p in held if p[0] >= 100} and unseen
    assert sorted(stored[0].columns) == ["item_id", "seen_item", "seen_user", "user_id"] and stored[0].count() == len(unseen)


def test_the_leaderboard_fits_its_models_together(spark, data_root, monkeypatch):
    fits, fit = [], effects.fit_additive
    st = RatingStudy(spark, os.path.join(data_root, "sf0.001"))
    monkeypatch.setattr(effects, "fit_additive", lambda *a, **k: fits.append(a) or fit(*a, **k))
    scores = modeling._additive_scores(st)
    assert len(fits) == 1 and scores.count() == st.test.count()
    st.ws.release()


def test_ratings_are_matched_with_lines_in_one_join(spark):
    # Made-up ratings and lines: one newer, one late, one of a new pair.
    columns = "user_id bigint, item_id bigint, rating double, epoch_s bigint"
    snapshot = spark.createDataFrame([(1, 1, 3.0, 5), (1, 2, 4.0, 5), (2, 1, 2.0, 5)], columns)
    newest = spark.createDataFrame([(1, 1, 5.0, 5), (1, 2, 1.0, 4), (3, 1, 1.5, 1)], columns)
    merged = merging.merged_ratings(snapshot, newest, with_old=True)
    assert merged._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
    assert sorted(map(tuple, merged.drop("old_epoch_s").collect()), key=lambda r: r[:2]) == [
        (1, 1, 5.0, 5, "line", 3.0), (1, 2, 4.0, 5, "snapshot", 4.0), (2, 1, 2.0, 5, "snapshot", 2.0), (3, 1, 1.5, 1, "line", None)]
    assert merging.winners(merged).count() == 2
