"""Arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatherlake.functions.numbers import floor_to_multiple

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

_EPOCH = datetime(1970, 1, 1)


def timestamp(dt: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` would apply the system time zone."""
    if dt.tzinfo is not None:
        raise ValueError(f"Expected a UTC time without a zone, got {dt}")
    return F.expr(f"TIMESTAMP_NTZ '{dt.isoformat(sep=' ')}'")


def epoch_seconds(column: str) -> Column:
    """Return the number of whole seconds since the Unix epoch."""
    return (F.col(column) - timestamp(_EPOCH)).cast("long")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to ``timestamp_ntz``. Inverse of :func:`epoch_seconds`."""
    return timestamp(_EPOCH) + seconds.cast("interval second")


def to_naive_utc(column: Column | str) -> Column:
    """Convert a timezone-aware timestamp to a UTC ``timestamp_ntz``, truncated to seconds."""
    return from_epoch_seconds(F.unix_seconds(column))


def week_index(column: str) -> Column:
    """Return a sortable key for the timestamp's seven-day bucket: its start in epoch seconds."""
    return floor_to_multiple(epoch_seconds(column), WEEK)


def month_start(column: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(F.to_date(column), "month")


def month_index(column: str) -> Column:
    """Return months since year 0, so that differences count the month boundaries crossed."""
    return F.year(column) * 12 + F.month(column)


def days_until(column: str, end: datetime) -> Column:
    """Return calendar days from ``column`` to ``end``, negative if ``column`` is on a later day."""
    return F.datediff(F.to_date(timestamp(end)), F.to_date(column)).cast("long")
