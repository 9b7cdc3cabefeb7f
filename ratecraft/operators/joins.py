"""Joins whose strategy is chosen from a measured size rather than a guess.

Dimension tables here (catalogue, per-item statistics) grow with the data, so a
broadcast is only safe after measuring them. Above the limit the join is left to a
shuffle sort-merge join, where adaptive execution splits skewed partitions (one
title may hold a tenth of all ratings) and may still switch to a broadcast once the
shuffled size is known.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

#: About so many rows are dealt to each task.
TASK_ROWS = 250_000

_FIXED_WIDTH = {
    T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8,
    T.FloatType: 4, T.DoubleType: 8, T.DateType: 4, T.TimestampType: 8,
    T.TimestampNTZType: 8,
}


def measured_bytes(df: DataFrame) -> int:
    """Upper estimate of the in-memory size of ``df``: one aggregate over its rows.

    Strings and binaries count their byte length, fixed-width values their width,
    and every row a 16-byte header. This is a measurement of the actual data, not a
    planner statistic.
    """
    terms: list[Column] = [F.lit(16)]
    for field in df.schema.fields:
        dtype = type(field.dataType)
        if dtype in _FIXED_WIDTH:
            terms.append(F.lit(_FIXED_WIDTH[dtype]))
        elif dtype in (T.StringType, T.BinaryType):
            terms.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)) + 8)
        else:
            terms.append(F.coalesce(F.octet_length(F.to_json(F.struct(F.col(field.name)))), F.lit(0)))
    row_bytes = reduce(lambda a, b: a + b, terms)
    total = df.agg(F.sum(row_bytes.cast("bigint")).alias("b")).first()["b"]
    return int(total or 0)


def fits_broadcast(df: DataFrame, limit_bytes: int = DEFAULT_BROADCAST_LIMIT) -> bool:
    """True when ``df`` measures at most ``limit_bytes``."""
    return measured_bytes(df) <= limit_bytes


def deal(rows: DataFrame, n_rows: int, *keys: str, task_rows: int = TASK_ROWS) -> DataFrame:
    """Put those of the ``n_rows`` rows that have equal ``keys`` together, in more tasks the more rows there are.

    With a fixed number of tasks, each would need more memory as the table grows. There are
    at least as many tasks as cores.
    """
    return rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, -(-n_rows // task_rows)), *keys)


def join_dimension(fact: DataFrame, dim: DataFrame, on: str | list[str], how: str = "left",
                   limit_bytes: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Join a fact table to a dimension, broadcasting the dimension only if it measures small."""
    if fits_broadcast(dim, limit_bytes):
        dim = F.broadcast(dim)
    return fact.join(dim, on=on, how=how)


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left",
                   broadcast_right: bool = False) -> DataFrame:
    """Join on ``keys`` where null matches null (``<=>``), keeping one copy of each key.

    A missing review lag is its own effect group, so its rows must find that group's
    effect; an ordinary equi-join would leave them without one.
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    if broadcast_right:
        renamed = F.broadcast(renamed)
    cond = reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys])
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])
