from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.samples import utc_ts
from wattshed import clock
from wattshed.clock import DAY, HOUR, MINUTE, QUARTER_HOUR
from wattshed.policies import DAILY, HOURLY, POLICIES, QUARTER_HOURLY, RefreshPolicy

utc_datetimes = st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)).map(
    clock.as_utc
)
lengths = st.integers(1, 10**7).map(lambda seconds: timedelta(seconds=seconds))


@given(lengths)
def test_duration_format_and_parse_round_trip(duration):
    assert clock.parse_duration(clock.format_duration(duration)) == duration


@pytest.mark.parametrize(
    "text", ["", "day", "0 days", "-1 day", "1 month", "1.5 hours"]
)
def test_parse_duration_rejects_invalid_input(text):
    with pytest.raises(ValueError):
        clock.parse_duration(text)


@given(utc_datetimes, lengths)
def test_floor_and_ceiling_bound_the_timestamp(ts, step):
    floor = clock.floor_time(ts, step)
    ceiling = clock.ceil_time(ts, step)
    assert floor <= ts <= ceiling
    assert ceiling - floor == (timedelta(0) if floor == ts else step)


def test_naive_datetime_is_treated_as_utc():
    assert clock.parse_instant("2024-02-01T02:00+02:00") == clock.as_utc(
        datetime(2024, 2, 1)
    )


def test_subtract_months_clamps_to_month_end():
    assert clock.subtract_months(utc_ts("02-29 12:00"), 12) == utc_ts(
        "2023-02-28 12:00"
    )
    assert clock.subtract_months(utc_ts("01-31"), 2) == utc_ts("2023-11-30")


@pytest.mark.parametrize(
    ("policy", "start", "end"),
    [
        (QUARTER_HOURLY, "01-28 00:00", "01-30 22:45"),
        (HOURLY, "01-24 00:00", "01-30 22:00"),
        (DAILY, "01-01 00:00", "01-29 00:00"),
    ],
)
def test_refresh_window_contains_only_complete_buckets(policy, start, end):
    assert policy.window(utc_ts("01-30 23:59:30")) == (utc_ts(start), utc_ts(end))


def test_scheduled_runs_align_to_period_boundaries():
    start = utc_ts("02-01 23:30")
    end = utc_ts("02-02 00:30")
    assert QUARTER_HOURLY.runs_between(start, end) == [
        start + n * QUARTER_HOUR for n in range(5)
    ]
    assert (
        HOURLY.runs_between(start, end)
        == DAILY.runs_between(start, end)
        == [utc_ts("02-02")]
    )
    assert DAILY.runs_between(end, end + HOUR) == HOURLY.runs_between(end, start) == []


@pytest.mark.parametrize("policy", POLICIES)
def test_policy_settings_round_trip(policy):
    assert RefreshPolicy.from_settings(policy.to_settings()) == policy


@pytest.mark.parametrize(("width", "start_offset"), [(7 * MINUTE, DAY), (DAY, 2 * DAY)])
def test_invalid_policies_are_rejected(width, start_offset):
    with pytest.raises(ValueError):
        RefreshPolicy(width, start_offset, HOUR, HOUR)
