"""Error metrics as aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_missing(prediction: Column) -> Column:
    """True when a prediction is null or NaN."""
    return prediction.isNull() | F.isnan(prediction)


def missing_count(prediction: Column) -> Column:
    """Aggregate: number of rows whose prediction is null or NaN."""
    return F.sum(F.when(is_missing(prediction), 1).otherwise(0)).cast("bigint")


def rmse(label: Column, prediction: Column) -> Column:
    """Aggregate: root mean squared error, null if any prediction is null or NaN.

    A plain ``avg`` would skip null predictions and report a flattering error over
    the rows that happened to be scorable.
    """
    return F.when(missing_count(prediction) == 0,
                  F.sqrt(F.avg(F.pow(label - prediction, 2))))
