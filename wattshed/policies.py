"""Refresh policies that define the schedule and refresh window of the three rollups."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass, fields
from datetime import datetime, timedelta
from typing import Self

from wattshed.clock import (
    DAY,
    HOUR,
    QUARTER_HOUR,
    SECOND,
    ceil_time,
    floor_time,
    format_duration,
    parse_duration,
)


@dataclass(frozen=True)
class RefreshPolicy:
    """Every ``period``, recompute the buckets between ``start_offset`` and ``end_offset`` ago.

    The start offset limits how late a reading can arrive and still be included in the rollup.
    The end offset excludes the most recent buckets, which are still incomplete.
    """

    width: timedelta
    start_offset: timedelta
    end_offset: timedelta
    period: timedelta

    def __post_init__(self) -> None:
        if DAY % self.width:
            raise ValueError("the buckets of a rollup must divide a day evenly")
        if self.start_offset - self.end_offset < 2 * self.width:
            raise ValueError("a refresh window must be at least two buckets long")

    @property
    def label(self) -> str:
        """The human-readable bucket width shown in reports."""
        return format_duration(self.width)

    @property
    def name(self) -> str:
        """The bucket width formatted for directory and view names."""
        return self.label.replace(" ", "_")

    def window(self, run_at: datetime) -> tuple[datetime, datetime]:
        """Return the half-open, bucket-aligned refresh window for a run at ``run_at``."""
        return (
            ceil_time(run_at - self.start_offset, self.width),
            floor_time(run_at - self.end_offset, self.width),
        )

    def runs_between(self, start: datetime, end: datetime) -> list[datetime]:
        """Return the scheduled run times from ``start`` to ``end``, inclusive."""
        first_run = ceil_time(start, self.period)
        n_runs = (floor_time(end, self.period) - first_run) // self.period + 1
        return [first_run + i * self.period for i in range(n_runs)]

    def to_settings(self) -> dict[str, str]:
        return {
            field.name: format_duration(getattr(self, field.name))
            for field in fields(self)
        }

    @classmethod
    def from_settings(cls, settings: dict[str, str]) -> Self:
        return cls(**{name: parse_duration(value) for name, value in settings.items()})


def common_bucket_width(policies: Iterable[RefreshPolicy]) -> timedelta:
    """Return the greatest common divisor of the policies' bucket widths."""
    return SECOND * math.gcd(*[policy.width // SECOND for policy in policies])


QUARTER_HOURLY = RefreshPolicy(QUARTER_HOUR, 3 * DAY, HOUR, period=QUARTER_HOUR)
HOURLY = RefreshPolicy(HOUR, 7 * DAY, HOUR, period=HOUR)
DAILY = RefreshPolicy(DAY, 30 * DAY, DAY, period=DAY)

POLICIES = (QUARTER_HOURLY, HOURLY, DAILY)

# Lookback window of the single-meter chart, keyed by bucket width.
METER_LOOKBACK = {QUARTER_HOUR: DAY, HOUR: 7 * DAY, DAY: 30 * DAY}
