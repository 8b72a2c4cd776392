"""Time-of-day expressions on wall-clock (``timestamp_ntz``) times.

``hour``, ``minute`` and ``second`` of a ``timestamp_ntz`` read the stored
wall clock, so no session time zone can move a trip in or out of a window.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_of_day(ts: Column) -> Column:
    """Whole seconds since midnight of a wall-clock time (fractions dropped)."""
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def in_time_window(ts: Column, start_s: int, end_s: int) -> Column:
    """``start_s <= time of day < end_s``, both in seconds after midnight.

    A window "06:00:00 to 09:00:59.999999" is ``(6 * 3600, 9 * 3600 + 60)``.
    """
    sod = seconds_of_day(ts)
    return (sod >= start_s) & (sod < end_s)


def hour_of_day(ts: Column) -> Column:
    """Wall-clock hour 0-23."""
    return F.hour(ts)


def hour_start(ts: Column) -> Column:
    """Start of the wall-clock hour of ``ts``, still wall-clock (``timestamp_ntz``)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
