"""Timestamp and duration helpers for job parameters. All timestamps are in UTC."""

from __future__ import annotations

import calendar
import re
from datetime import datetime, timedelta, timezone

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_UNITS = {"week": WEEK, "day": DAY, "hour": HOUR, "minute": MINUTE, "second": SECOND}
_DURATION = re.compile(rf"\s*(\d+)\s*({'|'.join(_UNITS)})s?\s*")


def now() -> datetime:
    return datetime.now(timezone.utc)


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def parse_instant(text: str) -> datetime:
    """Parse an ISO-8601 timestamp or the literal ``now``."""
    return now() if text == "now" else as_utc(datetime.fromisoformat(text))


def parse_duration(text: str) -> timedelta:
    """Parse a positive duration such as ``15 minutes`` or ``1 week``."""
    match = _DURATION.fullmatch(text)
    if match is None or int(match[1]) == 0:
        raise ValueError(f"not a duration such as '3 hours' or '1 week': {text!r}")
    return int(match[1]) * _UNITS[match[2]]


def format_duration(duration: timedelta) -> str:
    """Format a duration using the largest unit that divides it evenly."""
    for name, unit in _UNITS.items():
        count, remainder = divmod(duration, unit)
        if count > 0 and not remainder:
            return f"{count} {name}" if count == 1 else f"{count} {name}s"
    raise ValueError(f"not a positive whole number of seconds: {duration}")


def epoch_seconds(moment: datetime) -> int:
    return (as_utc(moment) - EPOCH) // SECOND


def epoch_micros(moment: datetime) -> int:
    return (as_utc(moment) - EPOCH) // MICROSECOND


def from_epoch_seconds(seconds: int) -> datetime:
    return EPOCH + seconds * SECOND


def from_epoch_micros(micros: int) -> datetime:
    return EPOCH + micros * MICROSECOND


def floor_time(moment: datetime, step: timedelta) -> datetime:
    """Round ``moment`` down to a multiple of ``step`` since the epoch."""
    return EPOCH + (as_utc(moment) - EPOCH) // step * step


def ceil_time(moment: datetime, step: timedelta) -> datetime:
    """Round ``moment`` up to a multiple of ``step`` since the epoch."""
    return floor_time(as_utc(moment) + step - MICROSECOND, step)


def subtract_months(moment: datetime, months: int) -> datetime:
    """Subtract calendar months, clamping to the last day of the month if it is shorter."""
    moment = as_utc(moment)
    year, month_index = divmod(moment.year * 12 + moment.month - 1 - months, 12)
    last_day = calendar.monthrange(year, month_index + 1)[1]
    return moment.replace(
        year=year, month=month_index + 1, day=min(moment.day, last_day)
    )
