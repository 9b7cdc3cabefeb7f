"""Streams over rating lines, stopped and started again. All lines are made up for the test."""

import datetime as dt
import random

import pytest

from ratecraft.operators import ingest
from ratecraft.streaming import ratings, titles
from ratecraft.streaming.log import BatchLog

LINES = "source_file string, line_no bigint, value string, received_at timestamp"
START = dt.datetime(2009, 1, 10, tzinfo=dt.timezone.utc)
EPOCH = int(START.timestamp())


def deliver(spark, inbox, rows):
    """Put ``rows`` into the inbox as one file."""
    spark.createDataFrame(rows, LINES).coalesce(1).write.mode("append").parquet(inbox)


def made_deliveries():
    """Four deliveries out of order, with repeated files, late and bad lines, and lines sent before they were rated."""
    rng = random.Random(12)
    lines = {}
    for n in range(300):
        value = f"{rng.randrange(9)}::{rng.randrange(5)}::{rng.randint(1, 10) / 2}::{EPOCH + rng.randint(-3, 3) * 20_000}"
        lines[f"f{n % 6}", n] = rng.choice([value] * 9 + ["", "1::2::x::5", "1::2::3"])
    deliveries = [[], [], [], []]
    for (file, n), value in lines.items():
        for part in rng.sample(range(4), rng.randint(1, 2)):
            deliveries[part].append((file, n, value, START + dt.timedelta(seconds=rng.randrange(0, 90_000, 10_000))))
    return deliveries


def whole(spark, deliveries):
    """All lines parsed in one run: accepted and rejected."""
    table = spark.createDataFrame([r for d in deliveries for r in d], LINES)
    parsed = ingest.parse_rating_lines(ingest.earliest_copies(table))
    return [sorted(tuple(r) for r in f(parsed).collect()) for f in (ingest.accepted_ratings, ingest.rejected_lines)]


def test_restarted_ingest_equals_one_run(spark, scratch, monkeypatch):
    deliveries, inbox, folder = made_deliveries(), f"{scratch}/inbox", f"{scratch}/work"
    deliver(spark, inbox, deliveries[0])
    deliver(spark, inbox, deliveries[1])
    ratings.ingest_lines(spark, inbox, folder, files=1)
    deliver(spark, inbox, deliveries[2])
    append = BatchLog.append

    def stopped(self, rows, batch):
        append(self, rows, batch)
        raise RuntimeError("stopped after writing, before the checkpoint")

    monkeypatch.setattr(BatchLog, "append", stopped)
    with pytest.raises(Exception, match="stopped after writing"):
        ratings.ingest_lines(spark, inbox, folder, files=1)
    monkeypatch.setattr(BatchLog, "append", append)
    deliver(spark, inbox, deliveries[3])
    log = ratings.ingest_lines(spark, inbox, folder, files=1)
    assert log.read().select("batch").distinct().count() == 4
    counted = ratings.counted_lines(log)
    assert [sorted(tuple(r) for r in f(counted).collect())
            for f in (ingest.accepted_ratings, ingest.rejected_lines)] == whole(spark, deliveries)


def test_item_statistics_do_not_depend_on_batches(spark, scratch):
    deliveries = made_deliveries()
    newest = {}
    for file, n, user, item, rating, epoch, received in whole(spark, deliveries)[0]:
        newest[user, item] = max(newest.get((user, item), ()), (epoch, received, file, n, rating))
    want = {}
    for (_, item), (*_, rating) in newest.items():
        want.setdefault(item, []).append(rating)
    want = {item: (len(r), pytest.approx(sum(r) / len(r))) for item, r in want.items()}
    for name, groups in (("once", [deliveries]), ("twice", [deliveries[:1], deliveries[1:]]), ("back", [deliveries[2:], deliveries[:2]])):
        for group in groups:
            for rows in group:
                deliver(spark, f"{scratch}/{name}", rows)
            log = ratings.follow_item_stats(spark, f"{scratch}/{name}", f"{scratch}/{name}-work")
        assert {r["item_id"]: (r["n_users"], r["mean_rating"]) for r in ratings.item_stats(log).collect()} == want


def test_days_close_and_later_lines_are_dropped(spark, scratch):
    def line(n, day, rating, second=5):
        return "f", n, f"1::2::{rating}::{day * 86_400 + second}", START

    inbox, folder = f"{scratch}/inbox", f"{scratch}/work"
    deliver(spark, inbox, [line(1, 100, 3), line(2, 200, 4), line(3, 200, 5, 86_399)])
    ratings.follow_daily_volume(spark, inbox, folder)
    # Day 180 is still open; day 120 closed when day 200 came. Line 2 is delivered again.
    deliver(spark, inbox, [line(4, 180, 1), line(5, 120, 1), line(2, 200, 4), line(6, 300, 2)])
    log = ratings.follow_daily_volume(spark, inbox, folder)
    first = dt.date(1970, 1, 1)
    assert sorted(((r["day"] - first).days, r["n"], r["mean_rating"]) for r in log.read().collect()) == [
        (100, 1, 3.0), (180, 1, 1.0), (200, 2, 4.5)]


def test_catalogue_follows_deliveries_in_any_order(spark, scratch, monkeypatch):
    rng = random.Random(4)
    first = spark.createDataFrame([(i, f"First {i}", "Drama") for i in range(12)], "item_id bigint, title string, genres string")
    deliveries = [[], [], []]
    for n in range(60):
        # Copies of a line mostly agree; a few name another item.
        value = f"{rng.randrange(20)}::Title {n}::Comedy::x"
        for part in rng.sample(range(3), rng.randint(1, 2)):
            copy = rng.choice([value] * 6 + ["no item", f"{rng.randrange(20)}::Other {n}::War"])
            deliveries[part].append((f"f{n % 4}", n, copy, START + dt.timedelta(hours=rng.randrange(9))))
    inbox, folder, merged = f"{scratch}/inbox", f"{scratch}/work", titles.Snapshot.replace
    for part, rows in enumerate(deliveries):
        deliver(spark, inbox, rows)
        if part == 1:
            def stopped(self, df):
                if self.path.endswith("/catalogue"):
                    raise RuntimeError("stopped before the catalogue is written")
                return merged(self, df)

            monkeypatch.setattr(titles.Snapshot, "replace", stopped)
            with pytest.raises(Exception, match="stopped before"):
                titles.follow_titles(spark, inbox, first, folder)
            monkeypatch.setattr(titles.Snapshot, "replace", merged)
        now = titles.follow_titles(spark, inbox, first, folder)
        lines = ingest.earliest_copies(spark.createDataFrame([r for d in deliveries[:part + 1] for r in d], LINES))
        want = ingest.upsert_titles(first, ingest.parse_title_lines(lines).filter("item_id IS NOT NULL"))
        assert sorted(now.read().collect()) == sorted(want.collect())
