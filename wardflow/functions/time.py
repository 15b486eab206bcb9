"""Elapsed-time expressions on zone-less timestamps.

Differences are taken as day-time intervals, which are exact and independent of the
session time zone (no daylight-saving gaps), then converted to seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_between(start, end) -> Column:
    """Exact seconds from ``start`` to ``end`` as ``decimal(18,6)``; negative when end < start."""
    diff = _col(end) - _col(start)
    return diff.cast("interval second").cast("decimal(18,6)")


def whole_days(start, end) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down (30 d 23 h -> 30, -6 h -> -1)."""
    return F.floor(seconds_between(start, end) / SECONDS_PER_DAY).cast("bigint")


def fractional_days(start, end) -> Column:
    """Elapsed time in days as a fraction (36 hours -> 1.5), not clamped."""
    return (seconds_between(start, end) / SECONDS_PER_DAY).cast("double")


def day_bucket(ts, width_days: int) -> Column:
    """Coarse time bucket of ``width_days`` days; non-decreasing in ``ts``.

    Used to split a long per-patient sequence into bounded groups (see
    ``operators.sequence``).
    """
    days = F.datediff(F.to_date(_col(ts)), F.lit("1970-01-01").cast("date"))
    return F.floor(days / F.lit(width_days)).cast("bigint")
