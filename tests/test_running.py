"""Running totals and exact quantiles against plain Python, over made-up values."""

import random

import numpy as np

from ratecraft.operators.running import exact_quantiles, running_totals
from ratecraft.session import Workspace


def test_running_totals_of_groups_spread_over_ranges(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "a", "a", "b", None]), i, rng.randint(0, 9)) for i in range(500)]
    table = spark.createDataFrame(rows, "g string, i int, w bigint").repartition(5)
    got = {r["i"]: r["before"] for r in running_totals(table, ["g"], ["i"], "w", Workspace(spark).write).collect()}
    assert got == {i: sum(w for h, j, w in rows if h == g and j < i) for g, i, _ in rows}


def test_quantiles_equal_those_of_all_values(spark):
    rng = random.Random(2)
    rows = [("many", rng.choice([None, rng.random(), float(rng.randint(0, 5))])) for _ in range(900)]
    rows += [("one", 4.5), ("two", 1.0), ("two", 2.0), ("none", None)] + [("same", 3.0)] * 40
    shares = [0, 0.25, 0.5, 0.75, 1]
    got = {r["k"]: r["q"] for r in exact_quantiles(
        spark.createDataFrame(rows, "k string, x double"), "k", "x", shares, Workspace(spark).write).collect()}
    assert set(got) == {"many", "one", "two", "same"}
    for key, q in got.items():
        assert np.allclose(q, np.quantile([x for k, x in rows if k == key and x is not None], shares), rtol=1e-12)
