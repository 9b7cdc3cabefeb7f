"""Exact search for the vectors with the highest inner product.

The vectors are dealt into shards. In each shard they are arranged in a ball tree: every
node has a centre and a radius, and no vector below it can score higher with a query than
the centre's product plus radius times the query's length. The search opens nodes from the
highest bound down and stops at the score that a query's k-th best has already reached.
One shard is searched first, and its k-th scores are the starting point in all others.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecraft.llm import inputs

TOP = 5
SCALE = 256
QUERY_STEP = 50
LEAF = 128
#: Vectors in a shard and queries in a block, so that a task's memory stays the same.
SHARD = 16_384
BLOCK = 2_048


class BallTree:
    """A ball tree over the rows of ``points``, which hold whole numbers."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        order = np.arange(len(points))
        centres, radii, self.children, self.spans = [], [], [], []
        waiting = [(0, len(points), None)]
        while waiting:
            begin, end, parent = waiting.pop()
            rows = points[order[begin:end]]
            centre = rows.mean(axis=0)
            distance = np.sqrt(((rows - centre) ** 2).sum(axis=1))
            if parent is not None:
                self.children[parent].append(len(centres))
            centres.append(centre)
            radii.append(distance.max())
            self.children.append([])
            self.spans.append((begin, end))
            if end - begin > LEAF and distance.max() > 0:
                far = rows[distance.argmax()]
                other = rows[((rows - far) ** 2).sum(axis=1).argmax()]
                middle = (end - begin) // 2
                order[begin:end] = order[begin:end][np.argpartition(rows @ (other - far), middle)]
                waiting += [(begin, begin + middle, len(centres) - 1), (begin + middle, end, len(centres) - 1)]
        self.ids, self.points = ids[order], points[order]
        self.centres, self.radii = np.array(centres), np.array(radii)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int):
        """Yield (query id, vector id, score) of each query's k best of at least its floor.

        Equal scores go to the smaller vector id; a query never finds its own id.
        """
        lengths = np.sqrt((queries ** 2).sum(axis=1))
        # Rounding must never put a bound below a score that is reached.
        bounds = queries @ self.centres.T + np.outer(lengths, self.radii)
        bounds += 1e-9 * (np.abs(bounds) + np.outer(lengths, self.radii)) + 1e-6
        for query_id, query, floor, bound in zip(query_ids, queries, floors, bounds):
            best: list[tuple[float, int]] = []
            nodes = [(-bound[0], 0)]
            while nodes and -nodes[0][0] >= floor:
                node = heapq.heappop(nodes)[1]
                if self.children[node]:
                    for child in self.children[node]:
                        heapq.heappush(nodes, (-bound[child], child))
                    continue
                begin, end = self.spans[node]
                scores = self.points[begin:end] @ query
                for i in np.flatnonzero(scores >= floor):
                    found = (float(scores[i]), -int(self.ids[begin + i]))
                    if -found[1] == query_id:
                        continue
                    if len(best) < k:
                        heapq.heappush(best, found)
                    elif found > best[0]:
                        heapq.heapreplace(best, found)
                if len(best) == k:
                    floor = max(floor, best[0][0])
            for score, negative in best:
                yield int(query_id), -negative, int(score)


def whole_components(vector: Column, scale: int = SCALE) -> Column:
    """Each component times ``scale``, rounded down; null unless all components are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def top_products(vectors: DataFrame, queries: DataFrame, k: int = TOP, shard_rows: int = SHARD,
                 block_rows: int = BLOCK) -> DataFrame:
    """The ``k`` highest inner products of each query with any vector but its own.

    Both tables hold ``vec_id`` (unique) and ``vector``, an array of doubles with whole
    values whose products stay below 2^53. Returns query_id, rank (from 1), vec_id and
    score; equal scores rank by vec_id. Null vectors take no part, vectors of different
    length do not meet, and a query with fewer than ``k`` partners gets all of them.
    """
    vectors = vectors.filter("vector IS NOT NULL").select("vec_id", "vector", F.size("vector").alias("dim"))
    queries = queries.filter("vector IS NOT NULL").select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.size("vector").alias("dim"))
    shards = max(1, math.ceil(vectors.count() / shard_rows))
    blocks = max(1, math.ceil(queries.count() / block_rows))
    vectors = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(shard) and len(block):
            tree = BallTree(shard["vec_id"].to_numpy(), np.stack(shard["vector"].to_list()))
            found = list(tree.search(block["query_id"].to_numpy(), np.stack(block["query"].to_list()),
                                     block["floor"].to_numpy(), k))
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    def searched(some: DataFrame, asked: DataFrame, these: Column) -> DataFrame:
        # Every shard meets every block of queries once, each pair as a task of its own.
        left = some.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn(
            "block", F.col("block").cast("bigint"))
        right = asked.withColumn("shard", F.explode(these)).withColumn("shard", F.col("shard").cast("bigint"))
        keys = ["dim", "shard", "block"]
        return left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(
            search, "query_id bigint, vec_id bigint, score bigint")

    first = inputs.stored(searched(vectors.filter("shard = 0"), queries.withColumn("floor", F.lit(float("-inf"))),
                                   F.array(F.lit(0))), "first_shard")
    if shards == 1:
        found = first
    else:
        reached = first.groupBy("query_id").agg(
            F.when(F.count("*") >= k, F.min("score").cast("double")).alias("reached"))
        floored = queries.join(reached, "query_id", "left").select(
            *queries.columns, F.coalesce("reached", F.lit(float("-inf"))).alias("floor"))
        found = first.unionByName(searched(vectors.filter("shard > 0"), floored,
                                           F.sequence(F.lit(1), F.lit(shards - 1))))
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def closest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best partners of every fiftieth embedding, among all embeddings."""
    vectors = inputs.read(spark, data_dir, "embeddings").select(
        "vec_id", whole_components(F.col("embedding")).alias("vector"))
    return top_products(vectors, vectors.filter(F.col("vec_id") % QUERY_STEP == 0))
