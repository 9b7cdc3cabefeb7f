"""Seeded, order-independent row hashes used for splits and folds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_md5(seed: int, *keys: str) -> Column:
    """Lower-case hex md5 of the text '<seed>:<key1>:<key2>...'.

    The hash depends only on the seed and the row's keys, so samples and folds do not
    change with row order, partitioning or the number of executors.
    """
    parts = [F.lit(str(seed))] + [F.col(k).cast("string") for k in keys]
    return F.md5(F.concat_ws(":", *parts))


def hash_prefix_value(hex_hash: Column, digits: int = 8) -> Column:
    """The first ``digits`` hex digits of a hash read as an unsigned integer (bigint)."""
    return F.conv(hex_hash.substr(1, digits), 16, 10).cast("bigint")


def seeded_fold(seed: int, k: int, *keys: str) -> Column:
    """Fold number 1..k: 1 + (first eight hex digits of the seeded md5) mod k."""
    return (F.lit(1) + F.pmod(hash_prefix_value(seeded_md5(seed, *keys)), F.lit(k))).cast("int")
