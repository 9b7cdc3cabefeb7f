"""Jobs run on the small copy of the tables that carries nulls, repeated rows and keys."""

import os

import pytest

from ratecraft.plans import preparation, profiling
from ratecraft.plans.sql import oracle_queries
from tests.compare import compare

ODD_JOBS = ["clean_ratings", "build_enriched_ratings", "duplicate_ratings_report",
            "orphan_ratings_report", "unparsed_title_years", "unknown_genre_tokens",
            "shared_title_items", "distinct_counts", "rating_distribution", "tag_stats",
            "ingest_rating_lines", "rating_line_rejects"]


def odd_dir(data_root):
    path = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-row tables next to the test data")
    return path


@pytest.mark.parametrize("name", ODD_JOBS)
def test_job_on_odd_rows(spark, data_root, name):
    data_dir = odd_dir(data_root)
    fn = getattr(preparation, name, None) or getattr(profiling, name)
    ok, msg = compare(fn(spark, data_dir), oracle_queries()[name], data_dir)
    assert ok, msg
