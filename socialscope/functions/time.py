"""Epoch seconds and local wall-clock time, independent of the session time zone.

Wall-clock values are ``TIMESTAMP_NTZ``; the zone is always an explicit argument.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _epoch() -> Column:
    return F.expr(_EPOCH_NTZ)


def epoch_to_local(seconds: Column, tz: str = "UTC") -> Column:
    """Epoch seconds to the wall-clock time in ``tz`` as ``TIMESTAMP_NTZ``."""
    utc = F.timestamp_add("SECOND", seconds, _epoch())
    if tz.upper() == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def local_to_epoch(local: Column, tz: str = "UTC") -> Column:
    """Wall-clock ``TIMESTAMP_NTZ`` in ``tz`` to epoch seconds (BIGINT)."""
    utc = local if tz.upper() == "UTC" else F.convert_timezone(F.lit(tz), F.lit("UTC"), local)
    return F.timestamp_diff("SECOND", _epoch(), utc)


def lookback_cutoff(as_of: Column, days: int = 10, tz: str = "UTC") -> Column:
    """Epoch second of local midnight of ``as_of``'s local date, minus ``days`` days.

    ``as_of`` is a UTC wall-clock ``TIMESTAMP_NTZ`` (as scan times are landed).
    """
    local = as_of if tz.upper() == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(tz), as_of)
    midnight = F.date_sub(F.to_date(local), days).cast("timestamp_ntz")
    return local_to_epoch(midnight, tz)


def slot_time(start_date: Column, day: Column, hour: Column, minute: Column) -> Column:
    """Local ``TIMESTAMP_NTZ`` at ``hour:minute`` of ``start_date + day`` days."""
    d = F.date_add(start_date, day)
    return F.make_timestamp_ntz(
        F.year(d), F.month(d), F.dayofmonth(d), hour, minute, F.lit(0)
    )
