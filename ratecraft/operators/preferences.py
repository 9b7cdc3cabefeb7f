"""Each user's own taste in tags: how far their ratings of a tag lie from what a model expects."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tag_preferences(rows: DataFrame, flags: Sequence[str], lam: float, base: str | None = "base",
                    label: str = "rating") -> DataFrame:
    """One row per user_id: ``preferences``, an array with flag_name, n and preference for each of ``flags``.

    n counts the user's rows with the flag set, and the preference is the sum of their
    residuals over n + ``lam``, so few ratings move it little. Without a ``base``, ``label`` is
    the residual. Flags are fitted apart from each
    other. All flags of a user are summed in one pass, without a copy of a row per flag.
    """
    residual = F.col(label) if base is None else F.col(label) - F.col(base)
    sums = [x for f in flags for x in (F.count_if(F.col(f) == 1).alias(f"n_{f}"),
                                       F.sum(F.when(F.col(f) == 1, residual)).alias(f"sum_{f}"))]
    preference = {f: F.coalesce(F.col(f"sum_{f}"), F.lit(0.0)) for f in flags}
    return rows.groupBy("user_id").agg(*sums).select("user_id", F.array(*[
        F.struct(F.lit(f).alias("flag_name"), F.col(f"n_{f}").alias("n"),
                 F.coalesce(F.try_divide(preference[f], F.col(f"n_{f}") + F.lit(float(lam))), F.lit(0.0)).alias("preference"))
        for f in flags]).alias("preferences"))


def preference_sum(flags: Sequence[str], preferences: str = "preferences") -> Column:
    """Sum of the user's preferences for the flags set on a row; 0 for users without any."""
    terms = [F.when(F.col(f) == 1, F.col(preferences)[i]["preference"]) for i, f in enumerate(flags)]
    return reduce(lambda a, b: a + b, [F.coalesce(t, F.lit(0.0)) for t in terms], F.lit(0.0))
