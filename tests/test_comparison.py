"""Paired errors, blends and tastes, over predictions made up for the test."""

import math
import random
from itertools import combinations

import numpy as np
import pytest
from ratecraft.operators.comparison import paired_gains
from ratecraft.operators.preferences import preference_sum, tag_preferences

MODELS = ["a", "b", "c", "none"]


def made(spark, n=400):
    """Half of the rows belong to user 0; model c lacks some predictions, and the last has none."""
    rng = random.Random(8)
    rows = [(rng.choice([0, rng.randrange(20)]), rng.randint(1, 10) / 2, rng.uniform(1, 5), rng.uniform(2, 4),
             rng.choice([None, 3.0, 3.5]), None) for _ in range(n)]
    return rows, spark.createDataFrame(rows, "user_id bigint, rating double, a double, b double, c double, none double")


def test_gains_equal_brute_force(spark):
    rows, table = made(spark)
    got = {(r["step"], r["other_step"]): tuple(r)[2:] for r in
           paired_gains(table, "rating", MODELS, "user_id", lambda df, name: df).collect()}
    assert set(got) == set(combinations(range(1, 5), 2))
    for (i, j), (n, users, gain, error) in got.items():
        drops = [(r[0], (r[1] - r[1 + i]) ** 2 - (r[1] - r[1 + j]) ** 2) for r in rows if None not in (r[1 + i], r[1 + j])]
        assert (n, users) == (len(drops), len({u for u, _ in drops}))
        if not drops:
            assert gain is None and error is None
            continue
        mean = sum(d for _, d in drops) / n
        totals = {}
        for user, d in drops:
            totals[user] = totals.get(user, 0) + d - mean
        assert gain == pytest.approx(mean, abs=1e-9)
        assert error == pytest.approx(math.sqrt(sum(t * t for t in totals.values())) / n, abs=1e-9)


def test_tastes_shrink_with_few_ratings(spark):
    rows = [(1, 5.0, 3.0, 1, 0), (1, 4.0, 3.0, 1, 1), (2, 1.0, 3.0, 0, None), (3, 2.0, 3.0, None, 1)]
    table = spark.createDataFrame(rows, "user_id bigint, rating double, base double, x int, y int")
    taste = tag_preferences(table, ["x", "y"], 2)
    got = {r["user_id"]: [tuple(p) for p in r["preferences"]] for r in taste.collect()}
    assert got == {1: [("x", 2, 0.75), ("y", 1, pytest.approx(1 / 3))], 2: [("x", 0, 0.0), ("y", 0, 0.0)],
                   3: [("x", 0, 0.0), ("y", 1, pytest.approx(-1 / 3))]}
    asked = spark.createDataFrame([(1, 1, 1), (1, None, 1), (2, 1, 1), (9, 1, 1)], "user_id bigint, x int, y int")
    sums = asked.join(taste, "user_id", "left").select("user_id", "x", preference_sum(["x", "y"]).alias("s")).collect()
    assert sorted((r["user_id"], r["x"] or 0, round(r["s"], 6)) for r in sums) == [
        (1, 0, 0.333333), (1, 1, 1.083333), (2, 1, 0.0), (9, 1, 0.0)]
