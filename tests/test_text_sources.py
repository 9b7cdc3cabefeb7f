"""Triplet text files: exact round trips and rejection of malformed lines."""

from ratecraft.sources import text


def test_triplet_round_trip_is_exact(spark, scratch):
    # Made-up ratings, including an id beyond 32 bits and a rating with many digits.
    rows = [(1, 2, 4.0), (2 ** 40, 7, 3.5), (3, 2 ** 35, 0.1 + 0.2), (4, 5, 1e-7)]
    df = spark.createDataFrame(rows, text.TRIPLET_SCHEMA)
    path = f"{scratch}/triplets"
    text.write_triplets(df, path)
    lines = sorted(r["value"] for r in spark.read.text(path).collect())
    assert "1 2 4.0" in lines and all(l.count(" ") == 2 for l in lines)
    back = sorted(tuple(r) for r in text.read_triplets(spark, path).collect())
    assert back == sorted(rows)


def test_malformed_lines_are_dropped(spark):
    # Made-up lines: good ones mixed with wrong field counts, double spaces and non-numbers.
    lines = ["1 2 3.5", "1 2", "1 2 3 4", "1  2 3", "x 2 3", "1 2 abc", "", "10 20 5"]
    df = spark.createDataFrame([(l,) for l in lines], "value string")
    got = sorted(tuple(r) for r in text.parse_triplets(df).collect())
    assert got == [(1, 2, 3.5), (10, 20, 5.0)]


def test_predictions_keep_keys_and_nulls(spark, scratch):
    rows = [(1, 2, 3.25), (2, 3, None)]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, prediction double")
    path = f"{scratch}/preds"
    text.write_predictions(df, path)
    back = [tuple(r) for r in text.read_predictions(spark, path).collect()]
    assert sorted(back, key=str) == sorted(rows, key=str)
