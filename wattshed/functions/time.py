"""Time bucketing and date part extraction in UTC.

These functions operate on epoch values, so they are independent of the session time zone and
cost a few integer operations per row instead of a time zone lookup.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
)

from wattshed.clock import DAY, HOUR, MICROSECOND, SECOND, as_utc, epoch_micros

# Buckets are aligned to midnight on a Monday, so weekly buckets run from Monday to Sunday.
BUCKET_ORIGIN = datetime(2000, 1, 3, tzinfo=timezone.utc)


def timestamp_lit(value: datetime | int) -> Column:
    """Create a timestamp literal. Use epoch microseconds for years outside ``datetime``'s range."""
    return (
        timestamp_micros(lit(value)) if isinstance(value, int) else lit(as_utc(value))
    )


def time_bucket(
    width: timedelta, ts: Column | str, origin: datetime = BUCKET_ORIGIN
) -> Column:
    """Return the start of the half-open bucket of size ``width`` that contains ``ts``."""
    if width <= timedelta(0):
        raise ValueError(f"a bucket width must be positive: {width}")
    micros = unix_micros(ts)
    return timestamp_micros(
        micros - pmod(micros - epoch_micros(origin), width // MICROSECOND)
    )


def intervals_since_epoch(interval: timedelta, ts: Column | str) -> Column:
    """Return the number of whole intervals from the epoch to ``ts``, negative before 1970."""
    return floor(unix_seconds(ts) / (interval // SECOND))


def epoch_day(ts: Column | str) -> Column:
    """Truncate ``ts`` to the start of its UTC day, in epoch seconds."""
    return intervals_since_epoch(DAY, ts) * (DAY // SECOND)


def is_on_days(days: Collection[int], ts: Column | str) -> Column:
    """Check whether ``ts`` falls on one of ``days``, given as :func:`epoch_day` values."""
    return epoch_day(ts).isin(sorted(days)) if days else lit(False)


def utc_date(ts: Column | str) -> Column:
    return date_from_unix_date(intervals_since_epoch(DAY, ts).cast("int"))


def utc_midnight(day: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(day).cast("long") * (DAY // SECOND))


def utc_month(ts: Column | str) -> Column:
    """Truncate ``ts`` to the start of its UTC calendar month."""
    return utc_midnight(trunc(utc_date(ts), "month"))


def utc_hour(ts: Column | str) -> Column:
    """Extract the UTC hour of the day (0 to 23)."""
    return pmod(intervals_since_epoch(HOUR, ts), 24).cast("int")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def is_within_duration(
    max_duration: timedelta, start: Column | str, end: Column | str
) -> Column:
    """Check whether ``end`` is at most ``max_duration`` after ``start``."""
    return micros_between(start, end) <= max_duration // MICROSECOND
