"""Vector search against brute force, with ties, nulls and short vectors."""

import numpy as np
from pyspark.sql import functions as F

from ratecraft.llm import neighbors


def test_highest_products(spark):
    rng = np.random.default_rng(0)
    vectors = {i: [float(np.float32(x)) for x in rng.normal(0, 0.2, 6)] for i in range(400)}
    vectors |= {i: vectors[i - 1] for i in range(10, 400, 10)}
    rows = [*vectors.items(), (900, None), (901, [float("nan")] * 6), (902, [None] * 6), (950, [0.5, 0.5])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").select(
        "vec_id", neighbors.whole_components(F.col("embedding")).alias("vector"))
    got = neighbors.top_products(table, table.filter("vec_id % 50 = 0"), shard_rows=100, block_rows=4)
    points = np.floor(256 * np.array([vectors[i] for i in range(400)]))
    expected = set()
    for q in range(0, 400, 50):
        scores = points @ points[q]
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[i], i))[:5]
        expected |= {(q, rank, i, int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in got.collect()} == expected
    assert neighbors.top_products(table.filter("false"), table.filter("false")).count() == 0
