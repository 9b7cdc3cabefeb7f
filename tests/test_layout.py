"""What is shuffled and stored: ratings lie together by item, and fits carry no more than they need."""

import os

import pytest
from pyspark.sql import functions as F

from ratecraft.operators.backtest import yearly_backtest
from ratecraft.operators.cleaning import newest_per_pair
from ratecraft.operators.effects import fit_additive, flag_effects
from ratecraft.operators.features import title_features
from ratecraft.plans.study import study_for


@pytest.fixture()
def all_partitions(spark):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_items_lie_in_one_place_unless_they_are_large(spark, all_partitions):
    # Made-up ratings: item 7 has 800, the others have 10 each, all stored twice.
    rows = [(u, 7, 3.0, 5) for u in range(800)] + [(u, i, 4.0, 5) for i in range(20, 40) for u in range(10)]
    table = spark.createDataFrame(rows + [(u, i, 1.0, 4) for u, i, _, _ in rows],
                                  "user_id bigint, item_id bigint, rating double, epoch_s bigint")
    clean = newest_per_pair(table, item_rows=100)
    assert sorted(tuple(r) for r in clean.collect()) == sorted(rows)
    tasks = {r[0]: r[1] for r in clean.withColumn("task", F.spark_partition_id()).groupBy("item_id").agg(
        F.count_distinct("task")).collect()}
    assert tasks.pop(7) > 1 and set(tasks.values()) == {1}


def test_fits_carry_flags_as_one_number(spark):
    rows = [(1, 1, 4.0, 1, 0), (1, 2, 2.0, 1, 1), (2, 1, 5.0, None, 1), (2, 2, 3.0, 0, None)]
    table = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double, x int, y int")
    model = fit_additive(table, ["item_id"], carry=["x", "y"])
    assert sorted(model.residuals.columns) == ["flags", "res"]
    got = [(r["flag_name"], r["n"], r["b_tag"]) for r in flag_effects(model, ["x", "y"]).orderBy("position").collect()]
    assert got == [("x", 2, pytest.approx(-0.5)), ("y", 2, pytest.approx(0.0))]


def test_splits_are_stored_without_sorting_rows_into_folders(spark, data_root):
    st = study_for(spark, os.path.join(data_root, "sf0.001"))
    for split in (st.outer_split, st.inner_split):
        assert split.inputFiles() and not any("split=" in f for f in split.inputFiles())


def test_catalogue_carries_flags_as_one_number(spark):
    titles = spark.createDataFrame([(1, "A (1999)", "x|z"), (2, "B", None), (3, "C", "")], "item_id bigint, title string, genres string")
    got = title_features(titles, [(f"is_{g}", g, g) for g in "xyz"]).orderBy("item_id").collect()
    assert [(r["release_year"], r["flags"]) for r in got] == [(1999, 5), (None, None), (None, 0)]


def test_user_effects_are_taken_off_without_joining_them(spark):
    # Made-up ratings; the row without a user has no effect to take off.
    rows = [(1, 4.0), (1, 2.0), (2, 5.0), (None, 1.0)]
    model = fit_additive(spark.createDataFrame(rows, "user_id bigint, rating double"), ["user_id"], [0.0, 1.0], broadcast_limit=0)
    assert "Join" not in model.residuals._jdf.queryExecution().optimizedPlan().toString()
    got = sorted(r["res"] for r in model.residuals.collect())
    assert got == [pytest.approx(x) for x in ([-1.0, -1.0], [0.0, 1.0], [1.0, 1.0])]


def test_ratings_meet_item_effects_without_a_residual_per_year(spark):
    # Made-up ratings of two items over three years.
    rows = spark.createDataFrame([(2000 + u % 3, u % 5 + 0.5, u % 2) for u in range(12)], "year int, rating double, item_id int")
    scored = yearly_backtest(rows, ["item_id"], 1.0, lambda df, _: spark.createDataFrame(df.collect(), df.schema), known=["item_id"])
    above, below = scored._jdf.queryExecution().optimizedPlan().toString().split("Join ", 1)
    assert "transform(" in above and "transform(" not in below
