"""Timestamp arithmetic in UTC.

Spark's date functions and day intervals depend on the session time zone and daylight saving time.
These helpers use epoch microseconds, so results are independent of the session time zone.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from liftframe.functions.columns import ColumnOrName

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def add_interval(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Add a fixed-length interval to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(interval))


def period_no(timestamp: ColumnOrName, period: timedelta) -> Column:
    """Return the index of the period containing the timestamp, counted from the Unix epoch."""
    return _floor_div_periods(F.unix_micros(timestamp), period)


def periods_between(
    start: ColumnOrName, end: ColumnOrName, period: timedelta
) -> Column:
    """Return the number of periods from ``start`` to ``end``, floored (-1 just before ``start``)."""
    return _floor_div_periods(micros_between(start, end), period)


def truncate_to_period(timestamp: ColumnOrName, period: timedelta) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period."""
    return F.timestamp_micros(period_no(timestamp, period) * to_micros(period))


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_no(timestamp, DAY).cast("int"))


def utc_week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's week in UTC."""
    return F.trunc(to_utc_date(timestamp), "week")


def _floor_div_periods(micros: Column, period: timedelta) -> Column:
    period_micros = F.lit(to_micros(period))
    return F.call_function("div", micros - F.pmod(micros, period_micros), period_micros)
