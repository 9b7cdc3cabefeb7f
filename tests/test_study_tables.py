"""Stored results: two calls stay readable, changed input gives new results, and they can go."""

import os
import shutil

import pytest

from ratecraft.plans import preparation
from ratecraft.plans.study import release_study, study_for


def test_results_follow_their_input(spark, data_root, tmp_path):
    folder = tmp_path / "tables"
    shutil.copytree(os.path.join(data_root, "sf0.001"), folder, copy_function=shutil.copyfile)
    os.chmod(folder, 0o755)
    first, second = (preparation.ingest_rating_lines(spark, str(folder)) for _ in range(2))
    assert first.count() == second.count() > 0
    before = preparation.clean_ratings(spark, str(folder))
    n = before.count()

    small = tmp_path / "small"
    spark.read.parquet(str(folder / "ratings.parquet")).limit(100).coalesce(1).write.parquet(str(small))
    shutil.copyfile(next(small.glob("part-*")), folder / "ratings.parquet")
    assert preparation.clean_ratings(spark, str(folder)).count() <= 100
    assert before.count() == n

    path = study_for(spark, str(folder)).ws.path
    release_study(spark, str(folder))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(f"{path}/*")
