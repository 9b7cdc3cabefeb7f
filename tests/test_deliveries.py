"""Catalogue lines and zip archives, on deliveries made up for the test."""

import datetime as dt
import io
import random
import zipfile

from ratecraft.operators import ingest
from ratecraft.sources import archives

AT = dt.datetime(2009, 2, 1, 12)
LINES = "source_file string, line_no bigint, value string, received_at timestamp"


def test_rating_numbers_are_digits_to_the_end(spark):
    values = ["1::2::3::820454400", "1::2::3::820454400\r\r", "1\r::2::3::820454400",
              "1::2::3::99999999999999999999", "1::2::3::820454400\r"]
    rows = spark.createDataFrame([("f", i, v, AT) for i, v in enumerate(values)], LINES)
    reasons = {r["line_no"]: r["reason"] for r in ingest.parse_rating_lines(rows).collect()}
    assert reasons == {0: None, 1: "bad_number", 2: "bad_number", 3: "time_range", 4: None}


def test_catalogue_lines_keep_text_and_extra_separators(spark):
    values = ['20::"Quiet" Orbit: Part 2, The (1997)::Sci-Fi|Film-Noir', "60::Short Line (1991)",
              "70::Extra Field (1992)::Drama::More", "#80::No Number (1990)::War", "", "﻿ 90 :: Été ::War\r"]
    rows = spark.createDataFrame([("f", i, v, AT) for i, v in enumerate(values)], LINES)
    got = {r["line_no"]: (r["item_id"], r["title"], r["genres"]) for r in ingest.parse_title_lines(rows).collect()}
    assert got[0] == (20, '"Quiet" Orbit: Part 2, The (1997)', "Sci-Fi|Film-Noir")
    assert got[1] == (60, "Short Line (1991)", "")
    assert got[2] == (70, "Extra Field (1992)", "Drama::More")
    assert got[3][0] is None and got[4][0] is None
    assert got[5] == (90, " Été ", "War")


def test_latest_line_wins_and_applying_twice_changes_nothing(spark):
    titles = spark.createDataFrame([(1, "Old", "War"), (2, "Kept", None)], "item_id bigint, title string, genres string")
    later = AT + dt.timedelta(days=1)
    lines = spark.createDataFrame([("a", 1, 1, "First", "", AT), ("b", 1, 1, "Second", "Drama", later),
                                   ("a", 2, 3, "New", "", AT)],
                                  "source_file string, line_no bigint, item_id bigint, title string, genres string, "
                                  "received_at timestamp")
    once = ingest.upsert_titles(titles, lines)
    expected = {(1, "Second", "Drama"), (2, "Kept", None), (3, "New", "")}
    assert {tuple(r) for r in once.collect()} == expected
    assert {tuple(r) for r in ingest.upsert_titles(once, lines).collect()} == expected


def test_archives_list_members_and_report_broken_ones(spark):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as bundle:
        bundle.writestr("b/ratings.dat", "1::2::3::4\n5::6::3::8")
        bundle.writestr("b/README.txt", "")
    rows = [("good", bytearray(buffer.getvalue()), AT), ("cut", bytearray(buffer.getvalue()[:40]), AT), ("none", None, AT)]
    table = spark.createDataFrame(rows, "archive_name string, payload binary, uploaded_at timestamp")
    assert {tuple(r) for r in archives.archive_members(table).collect()} == {
        ("good", "b/ratings.dat", True, 21, 2), ("good", "b/README.txt", True, 0, 0),
        ("cut", None, False, None, None), ("none", None, False, None, None)}
    lines = archives.archive_lines(table, "/ratings.dat").select("line_no", "value").collect()
    assert [tuple(r) for r in lines] == [(1, "1::2::3::4"), (2, "5::6::3::8")]


def test_a_damaged_member_is_reported_and_costs_no_other(spark):
    def bundle(name, lines):
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as made:
            made.writestr(f"{name}/README.txt", "read me")
            made.writestr(f"{name}/ratings.dat", "\n".join(lines))
        return bytearray(buffer.getvalue())

    rng = random.Random(3)
    lines = [f"{rng.randrange(10 ** 6)}::{rng.randrange(10 ** 6)}::3::5" for _ in range(3000)]
    # Damage made for the test: a stream that cannot be unpacked, and one that only fails its checksum.
    garbled, changed = bundle("g", lines), bundle("c", ["1::2::3::4"])
    garbled[9000:9400] = bytes(400)
    with zipfile.ZipFile(io.BytesIO(changed)) as made:
        crc = made.getinfo("c/ratings.dat").CRC.to_bytes(4, "little")
    changed = bytearray(bytes(changed).replace(crc, b"\0\0\0\0"))
    table = spark.createDataFrame([("g", garbled, AT), ("c", changed, AT), ("fine", bundle("f", lines), AT)],
                                  "archive_name string, payload binary, uploaded_at timestamp").repartition(1)
    found = {(r["archive_name"], r["member"]): (r["readable"], r["n_lines"]) for r in archives.archive_members(table).collect()}
    assert found == {("g", "g/README.txt"): (True, 1), ("g", "g/ratings.dat"): (False, None),
                     ("c", "c/README.txt"): (True, 1), ("c", "c/ratings.dat"): (False, None),
                     ("fine", "f/README.txt"): (True, 1), ("fine", "f/ratings.dat"): (True, 3000)}
    got = archives.archive_lines(table, "/ratings.dat", "/movies.dat").orderBy("line_no").collect()
    assert [(r["archive_name"], r["value"]) for r in got] == [("fine", x) for x in lines]
