"""Approximate profiles stay within their stated bounds of the exact answers.

The exact answers are computed by brute force in DuckDB over the same tables.
"""

import math
import os
from collections import Counter, defaultdict

import pytest

from ratecraft.plans import profiling
from ratecraft.plans.sql import study_sql
from tests.compare import duckdb_rows


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def exact(sql, data_dir):
    return duckdb_rows(study_sql() + "\n" + sql, data_dir)[1]


def test_distinct_estimates_within_five_percent(spark, data_dir):
    users, items = exact("SELECT count(DISTINCT user_id), count(DISTINCT item_id) FROM r", data_dir)[0]
    est = profiling.approx_distinct_users_items(spark, data_dir).collect()
    assert len(est) == 1
    assert abs(est[0]["n_users_est"] - users) <= 0.05 * users
    assert abs(est[0]["n_items_est"] - items) <= 0.05 * items


def _within_rank(sorted_values, value, p, tolerance):
    n = len(sorted_values)
    target = math.ceil(p * n)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= tolerance


def test_item_quartiles_are_near_rank_values(spark, data_dir):
    by_item = defaultdict(list)
    for item, rating in exact("SELECT item_id, rating FROM r", data_dir):
        by_item[item].append(rating)
    got = profiling.approx_rating_quantiles(spark, data_dir).collect()
    assert {r["item_id"] for r in got} == set(by_item)
    for row in got:
        values = sorted(by_item[row["item_id"]])
        assert row["n"] == len(values)
        tol = max(1, 0.01 * len(values))
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            assert _within_rank(values, row[name], p, tol), (row, name)


def test_top_items_cover_the_heavy_hitters(spark, data_dir):
    counts = Counter(dict(exact("SELECT item_id, count(*) FROM r GROUP BY item_id", data_dir)))
    total = sum(counts.values())
    got = profiling.approx_top_items(spark, data_dir).collect()
    assert len(got) == min(100, len(counts))
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert abs(r["n_est"] - counts[r["item_id"]]) <= 0.001 * total
    hundredth = sorted(counts.values(), reverse=True)[min(100, len(counts)) - 1]
    returned = {r["item_id"] for r in got}
    for item, n in counts.items():
        if n > hundredth + 0.002 * total:
            assert item in returned
    keys = [(-r["n_est"], r["item_id"]) for r in got]
    assert keys == sorted(keys)


def test_column_summary_bounds(spark, data_dir):
    cols = ["user_id", "item_id", "rating", "epoch(rated_at)"]
    rows = exact("SELECT " + ", ".join(f"CAST({c} AS DOUBLE)" for c in cols) + " FROM development",
                 data_dir)
    got = {r["column_name"]: r for r in profiling.approx_summarize_columns(spark, data_dir).collect()}
    assert sorted(got) == sorted(["user_id", "item_id", "rating", "rated_at"])
    for i, name in enumerate(["user_id", "item_id", "rating", "rated_at"]):
        values = sorted(r[i] for r in rows if r[i] is not None)
        row = got[name]
        assert row["n"] == len(rows) and row["n_null"] == len(rows) - len(values)
        assert row["min"] == values[0] and row["max"] == values[-1]
        tol = max(1, 0.001 * len(values))
        for p, q in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            assert _within_rank(values, row[q], p, tol), (name, q)
