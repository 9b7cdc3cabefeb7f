"""Fixed-count histograms with bins centred on multiples of the bin width.

For values x and B bins: w = (max - min) / (B - 1), origin = w/2 + floor((min - w/2) / w) * w,
bin = max(1, ceil((x - origin) / w - 1e-8)), lo = origin + (bin - 1) * w, hi = lo + w.
Every bin from 1 to the bin of the maximum is emitted, empty ones with n = 0. Nulls
are skipped; if min = max there is one bin with lo = hi = min.

Only min and max travel to the driver; binning and counting run as one grouped
aggregate, and the bin scaffold is generated from the bin count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _bin_of(x, origin: float, w: float):
    return F.greatest(F.lit(1), F.ceil((x - F.lit(origin)) / F.lit(w) - F.lit(1e-8))).cast("int")


def histogram(df: DataFrame, value: str, bins: int = 20, group: str | None = None,
              group_values: Sequence[str] | None = None) -> DataFrame:
    """``[group,] bin, lo, hi, n`` for ``value``; with ``group``, one histogram per group value."""
    spark = df.sparkSession
    groups = [group] if group else []
    clean = df.filter(F.col(value).isNotNull() & ~F.isnan(F.col(value).cast("double")))
    ranges = clean.groupBy(*groups).agg(F.min(value).alias("lo"), F.max(value).alias("hi")).collect()
    results = []
    for r in ranges:
        lo, hi = float(r["lo"]), float(r["hi"])
        sub = clean.filter(F.col(group) == r[group]) if group else clean
        label = [F.lit(r[group]).alias(group)] if group else []
        if lo == hi:
            counted = sub.agg(F.count(F.lit(1)).alias("n")).select(
                *label, F.lit(1).alias("bin"), F.lit(lo).alias("lo"), F.lit(lo).alias("hi"), "n")
            results.append(counted)
            continue
        w = (hi - lo) / (bins - 1)
        origin = w / 2 + math.floor((lo - w / 2) / w) * w
        last = max(1, math.ceil((hi - origin) / w - 1e-8))
        counts = sub.groupBy(_bin_of(F.col(value), origin, w).alias("bin")).agg(
            F.count(F.lit(1)).alias("n"))
        scaffold = spark.range(1, last + 1).select(F.col("id").cast("int").alias("bin"))
        filled = scaffold.join(F.broadcast(counts) if last <= 10_000 else counts, "bin", "left")
        results.append(filled.select(
            *label, "bin", (F.lit(origin) + (F.col("bin") - 1) * F.lit(w)).alias("lo"),
            (F.lit(origin) + F.col("bin") * F.lit(w)).alias("hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))
    if not results:
        schema = (f"{group} string, " if group else "") + "bin int, lo double, hi double, n bigint"
        return spark.createDataFrame([], schema)
    out = results[0]
    for part in results[1:]:
        out = out.unionByName(part)
    return out
