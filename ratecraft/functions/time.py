"""Time conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(epoch_s: Column | str) -> Column:
    """Seconds since 1970-01-01 UTC as a UTC wall-clock ``timestamp_ntz``.

    ``timestamp_seconds`` would give a zone-aware timestamp whose calendar year moves
    with the session zone near New Year; adding seconds to an NTZ epoch does not.
    """
    return F.timestamp_add("SECOND", _col(epoch_s), F.expr(_EPOCH_NTZ))


def timestamp_to_epoch(ts_ntz: Column | str) -> Column:
    """Inverse of :func:`epoch_to_timestamp` for ``timestamp_ntz`` values.

    Built from the calendar day and the clock fields, which read an NTZ value as it
    is; ``timestamp_diff`` would pass through the session zone and lose an hour for
    wall-clock times that zone skips at a daylight-saving change.
    """
    ts = _col(ts_ntz)
    return (F.unix_date(F.to_date(ts)).cast("bigint") * 86400 + F.hour(ts) * 3600
            + F.minute(ts) * 60 + F.second(ts))


def utc_day(epoch_s: Column | str) -> Column:
    """UTC calendar date of an epoch in seconds."""
    return F.to_date(epoch_to_timestamp(epoch_s))
