"""Merging rating lines into a stored snapshot, over ratings made up for the test."""

import datetime as dt
import random

import pytest

from ratecraft.operators import merging
from ratecraft.sources.snapshots import Snapshot

AT = dt.datetime(2009, 2, 1)
LINES = "source_file string, line_no bigint, user_id bigint, item_id bigint, rating double, epoch_s bigint, received_at timestamp"


def made(spark):
    rng = random.Random(5)
    old = {(u, i): (rng.randint(1, 10) / 2, rng.randint(0, 9)) for u in range(20) for i in range(8) if rng.random() < 0.6}
    lines = [(f"f{n % 3}", n, rng.randrange(25), rng.randrange(10), rng.randint(1, 10) / 2, rng.randint(0, 9),
              AT + dt.timedelta(days=rng.randrange(3))) for n in range(200)]
    return old, lines, spark.createDataFrame([(*k, *v) for k, v in old.items()],
                                             "user_id bigint, item_id bigint, rating double, epoch_s bigint"), \
        spark.createDataFrame(lines, LINES)


def test_merging_twice_equals_merging_once(spark, scratch):
    old, lines, snapshot, table = made(spark)
    want = {k: (*v, "snapshot") for k, v in old.items()}
    for _, _, user, item, rating, epoch, _ in sorted(lines, key=lambda x: (x[5], x[6], x[0], x[1])):
        if epoch >= want.get((user, item), (0, -1))[1]:
            want[user, item] = (rating, epoch, "line")
    store, stats = Snapshot(spark, f"{scratch}/ratings"), Snapshot(spark, f"{scratch}/stats")
    store.replace(snapshot)
    stats.replace(merging.item_stats(snapshot))
    for again in (False, True):
        winners = merging.winning_lines(store.read(), table)
        now = stats.replace(merging.refreshed_item_stats(stats.read(), winners))
        merged = store.replace(merging.merged_ratings(store.read(), winners))
        assert {(r[0], r[1]): tuple(r)[2:] for r in merged.collect()} == want
        assert merged.count() == len(want)
        whole = {r["item_id"]: (r["n"], r["total"]) for r in merging.item_stats(merged).collect()}
        assert {r["item_id"]: (r["n"], r["total"]) for r in now.collect()} == whole
        assert now.filter("changed").isEmpty() == again


def test_an_unfinished_version_does_not_count(spark, scratch):
    store = Snapshot(spark, f"{scratch}/t")
    with pytest.raises(FileNotFoundError):
        store.read()
    store.replace(spark.range(3))
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/t/version-2")
    assert store.read().count() == 3 and store.versions() == [1]
    assert store.replace(store.read().union(spark.range(1))).count() == 4
    assert store.versions() == [1, 3] and store.read(1).count() == 3


def test_stored_tables_are_well_compressed(spark, scratch):
    table = Snapshot(spark, f"{scratch}/small").replace(spark.range(3))
    assert all(name.endswith(".zstd.parquet") for name in table.inputFiles())
