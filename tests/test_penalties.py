"""Errors of many penalties against one fit for each, over ratings made up for the test."""

import math
import random
import re

import pytest

from ratecraft.operators.penalties import penalty_sweep

LAMBDAS = [0.0, 0.5, 4.0]
SCHEMA = "user_id bigint, item_id bigint, review_lag int, rating double, part int"


def made(parts):
    rng = random.Random(3)
    return [(u, i, rng.choice([None, 0, 1, 2]), rng.randint(1, 10) / 2, rng.choice(parts))
            for u in range(40) for i in range(15) if rng.random() < 0.4]


def error(rows, fit, lam, mu=None, drop_unseen=False):
    """Rows scored and their RMSE, from one plain fit."""
    old, new = [r for r in rows if r[4] != fit], [r for r in rows if r[4] == fit]
    mean = sum(r[3] for r in old) / len(old) if mu is None else mu
    left = [r[3] - mean for r in old]
    effects = []
    for key in (1, 0, 2):
        groups = {}
        for r, x in zip(old, left):
            groups.setdefault(r[key], []).append(x)
        effects.append({k: sum(x) / (len(x) + lam) for k, x in groups.items()})
        left = [x - effects[-1][r[key]] for r, x in zip(old, left)]
    if drop_unseen:
        new = [r for r in new if r[1] in effects[0] and r[0] in effects[1]]
    if any(r[k] not in e for r in new for k, e in zip((1, 0, 2), effects)):
        return len(new), None
    return len(new), math.sqrt(sum((r[3] - mean - sum(e[r[k]] for k, e in zip((1, 0, 2), effects))) ** 2 for r in new) / len(new))


@pytest.mark.parametrize("parts, fits, mu, drop", [([0, 0, 0, 1], [1], 3.25, False), ([1, 2, 3], [1, 2, 3], None, True)])
def test_errors_equal_one_fit_per_penalty(spark, parts, fits, mu, drop):
    # User 90 and item 91 occur once, so one fit has never seen them.
    rows = made(parts) + [(90, 3, 0, 4.0, parts[-1]), (2, 91, 1, 2.0, parts[-1])]
    got = penalty_sweep(spark.createDataFrame(rows, SCHEMA), LAMBDAS, lambda df, name: df, fits, mu, drop, group_rows=50).collect()
    assert len(got) == len(fits) * len(LAMBDAS)
    for r in got:
        n, want = error(rows, r["fit"], r["lam"], mu, drop)
        assert r["n"] == n and (r["rmse"] is None if want is None else r["rmse"] == pytest.approx(want, abs=1e-9))


def test_shuffled_ratings_have_no_column_per_penalty(spark):
    table = spark.createDataFrame(made([0, 1]), SCHEMA)

    def dealt(lambdas):
        plan = penalty_sweep(table, lambdas, lambda df, name: df)._jdf.queryExecution().optimizedPlan().toString()
        return re.sub(r"#\d+L?", "", re.search(r"FlatMapGroupsInArrow.*?lag_sums\((.*?)\)", plan)[1])

    assert dealt([i / 4 for i in range(41)]) == dealt([0.0])
