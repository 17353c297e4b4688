"""Test report values, range boundaries and sort order against small hand-computed examples."""

from __future__ import annotations

import pytest

from tests.compare import assert_rows
from tests.samples import (
    A,
    B,
    make_late_readings_df,
    utc_ts,
    make_df,
    make_reading,
    readings,
)
from wattshed.clock import DAY, HOUR, MICROSECOND
from wattshed.operators import (
    dashboard,
    energy,
    footprint,
    lateness,
    power,
    quality,
    timings,
)
from wattshed.schemas import CHUNK_FILE, QUERY_TIMING

NOW = utc_ts("03-10 12:00")


@pytest.fixture
def around(spark):
    """Return a factory for unsorted readings on, just outside and between a range's boundaries."""

    def make_boundary_df(start, end=NOW):
        times = [
            end,
            end + MICROSECOND,
            utc_ts("03-01 08:00"),
            utc_ts("03-01 09:00"),
            start,
        ]
        rows = zip(
            [B, B, B, A, A, A], [*times, start - MICROSECOND], [1, 2, 4, 8, 16, 32]
        )
        return readings(
            spark,
            [make_reading(meter, ts, kw, energy=kw / 4) for meter, ts, kw in rows],
        )

    return make_boundary_df


@pytest.fixture
def runs(spark):
    run_times = {
        ("Q1", "1-day", "before"): [10.0, 30.0, None],
        ("Q1", "1-day", "after"): [15.0],
        ("Q1", "3-hour", "before"): [20.0],
        ("Q1", "1-week", "before"): [50.0],
        ("Q2", "1-day", "before"): [0.0],
        ("Q2", "1-day", "after"): [4.0],
        ("RAW_1H", "1-day", "before"): [90.0],
        ("CAGG_1H", "1-day", "before"): [2.0],
        ("RAW_1D", "1-day", "before"): [None],
    }
    columns = "query_id", "layout", "phase", "execution_ms"
    rows = [
        dict(zip(columns, (*key, ms)))
        for key, times in run_times.items()
        for ms in times
    ]
    return make_df(spark, QUERY_TIMING, rows)


@pytest.fixture
def files(spark):
    rows = [
        ("t", "before", 70),
        ("t", "before", 30),
        ("t", "after", 40),
        ("t", "after", None),
    ]
    rows += [("emptied", "before", 5), ("emptied", "after", None), ("new", "after", 9)]
    columns = "table_name", "phase", "size_bytes"
    return make_df(spark, CHUNK_FILE, [dict(zip(columns, row)) for row in rows])


def test_recent_readings(around):
    expected = [(NOW - HOUR, 16.0, A), (NOW, 1.0, B), (NOW + MICROSECOND, 2.0, B)]
    assert_rows(power.recent_readings(around(NOW - HOUR), NOW), expected, ordered=True)


def test_daily_power_trend(around):
    expected = [(utc_ts("02-11"), 16.0), (utc_ts("03-01"), 6.0), (utc_ts("03-10"), 1.5)]
    assert_rows(
        power.daily_power_trend(around(NOW - 28 * DAY), NOW), expected, ordered=True
    )


def test_monthly_energy_by_region(around):
    report_df = energy.monthly_energy_by_region(around(utc_ts("2023-03-10 12:00")), NOW)
    expected = [
        ("1", utc_ts("2023-03-01"), 4.0),
        ("1", utc_ts("03-01"), 2.0),
        ("2", utc_ts("03-01"), 1.75),
    ]
    assert_rows(report_df, expected, ordered=True)


@pytest.mark.parametrize(
    ("panel", "expected"),
    [
        (
            dashboard.daily_energy_range,
            [(utc_ts("02-20"), 4), (utc_ts("03-01"), 3), (utc_ts("03-10"), 0.25)],
        ),
        (
            dashboard.daily_power_range,
            [(utc_ts("02-20"), 16), (utc_ts("03-01"), 6), (utc_ts("03-10"), 1)],
        ),
        (
            dashboard.region_energy_range,
            [
                ("1", utc_ts("02-01"), 4.0),
                ("1", utc_ts("03-01"), 2.0),
                ("2", utc_ts("03-01"), 1.25),
            ],
        ),
    ],
    ids=["energy", "power", "regions"],
)
def test_dashboard_range_bounds_are_inclusive(around, panel, expected):
    start = utc_ts("02-20 06:00")
    assert_rows(panel(around(start), start, NOW), expected, ordered=True)


def test_hourly_today_vs_yesterday(spark):
    energy_by_ts = {
        "03-08 23:59:59.999999": 64.0,
        "03-09 00:00": 2.0,
        "03-09 23:59:59.999999": 0.0,
        "03-10 00:00": 1.0,
        "03-10 00:59": 2.0,
        "03-10 07:00": 4.0,
        "03-10 23:59:59.999999": 8.0,
        "03-11 00:00": 64.0,
    }
    df = readings(
        spark, [make_reading(A, ts, energy=kwh) for ts, kwh in energy_by_ts.items()]
    )
    expected = [
        ("1", 0, 3.0, 2.0, 1.5),
        ("1", 7, 4.0, None, None),
        ("1", 23, 8.0, 0.0, None),
    ]
    assert_rows(energy.hourly_today_vs_yesterday(df, NOW), expected)


def test_daily_load_profile(spark):
    # 9 and 10 March 2024 are a weekend.
    rows = [
        make_reading(A, "03-08 23:59:59.999999", 1.0),
        make_reading(A, "03-09 00:00", 2.0),
        make_reading(A, "03-10 00:30", 6.0),
        make_reading("1b", "03-10 00:45"),
        make_reading(A, "03-11 00:00", 8.0),
    ]
    assert_rows(
        power.daily_load_profile(readings(spark, rows)),
        [
            ("1", False, 23, 1, 1, 1, 1),
            ("1", True, 0, 3, 2, 4, 6),
            ("1", False, 0, 1, 1, 8, 8),
        ],
    )


def test_monthly_peak_demand(spark):
    power_by_ts = {
        "02-01 00:00": 9.0,
        "02-01 00:14": 1.0,
        "02-01 00:15": 2.0,
        "02-29 23:59": 5.0,
    }
    rows = [make_reading(A, ts, kw) for ts, kw in power_by_ts.items()] + [
        make_reading(A, "03-01", -1.0)
    ]
    assert_rows(
        power.monthly_peak_demand(readings(spark, [*rows, make_reading(B, "03-01")])),
        [
            (A, utc_ts("02-01"), utc_ts("02-01"), 5, 4, 0.8),
            (A, utc_ts("03-01"), utc_ts("03-01"), -1, -1, None),
        ],
    )


def test_measure_consistency(spark):
    valid_measures = dict(
        power=2.4, voltage=240.0, current_a=10.0, frequency=50.0, energy=0.2
    )
    overrides = [
        {"current_a": 10.04, "energy": 0.20009},
        {"current_a": 9.94},
        {"current_a": 10.06, "energy": 0.19989},
        {"voltage": 0.0, "current_a": 2400.0},
        {"voltage": None, "current_a": 99.0},
        {"frequency": None},
    ]
    rows = [
        make_reading(A, NOW, **valid_measures | override) for override in overrides
    ] + [make_reading(B, NOW)]
    expected = [(A, 6, 2, 2, 1), (B, 1, 1, 0, 0)]
    assert_rows(quality.measure_consistency(readings(spark, rows)), expected)


def test_arrival_lateness(spark):
    delays = [
        -MICROSECOND,
        0 * HOUR,
        HOUR,
        HOUR + MICROSECOND,
        3 * DAY,
        7 * DAY,
        30 * DAY,
    ]
    rows = [
        make_reading(A, NOW - delay, energy=1.0, received_at=NOW) for delay in delays
    ]
    rows += [make_reading("1b", NOW, received_at=NOW)]
    rows += [make_reading(B, NOW - 30 * DAY - MICROSECOND, received_at=NOW)]
    assert_rows(
        lateness.arrival_lateness(make_late_readings_df(spark, rows)),
        [
            ("1", "ahead", 1, 1, 1.0, 0.125),
            ("1", "1 hour", 3, 2, 2.0, 0.375),
            ("1", "3 days", 2, 1, 2.0, 0.25),
            ("1", "7 days", 1, 1, 1.0, 0.125),
            ("1", "30 days", 1, 1, 1.0, 0.125),
            ("2", "older", 1, 1, None, 1.0),
        ],
    )


def test_rollup_staleness(spark):
    stored_df = readings(
        spark,
        [make_reading(A, "03-07 11:50", energy=1.0), make_reading(B, "03-07 11:50")],
    )
    times = [
        "03-07 11:59:59.999999",
        "03-07 12:00",
        "03-10 10:59:59.999999",
        "03-10 11:00",
    ]
    late_df = make_late_readings_df(
        spark, [make_reading(A, ts, energy=2.0) for ts in times]
    )
    assert_rows(
        lateness.find_stale_buckets(stored_df, late_df, NOW),
        [
            ("15 minutes", A, utc_ts("03-07 11:45"), "too_old", 1, 1, 1.0, 3.0),
            ("15 minutes", A, utc_ts("03-10 11:00"), "too_recent", 0, 1, None, 2.0),
            ("1 hour", A, utc_ts("03-10 11:00"), "too_recent", 0, 1, None, 2.0),
            ("1 day", A, utc_ts("03-10"), "too_recent", 0, 2, None, 4.0),
        ],
    )


def test_timing_stats(runs):
    expected = [
        ("RAW_1D", None, None, None, None),
        ("RAW_1H", 90, 90, 90, 90),
        ("Q1", 25, 10, 50, 20),
        ("CAGG_1H", 2, 2, 2, 2),
        ("Q2", 2, 0, 4, 2),
    ]
    assert_rows(timings.timing_stats(runs), expected, ordered=True)


def test_timing_change(runs):
    expected = [("1-day", "Q1", 20, 15, -25), ("1-day", "Q2", 0, 4, None)]
    assert_rows(timings.timing_change(runs), expected)


def test_rollup_speedup(runs):
    expected = [
        ("1-day", "before", "1H", 90, 2, 45),
        ("1-day", "before", "1D", None, None, None),
    ]
    assert_rows(timings.rollup_speedup(runs), expected)


def test_layout_ranking(runs):
    assert_rows(
        timings.layout_ranking(runs).filter("phase = 'before'").drop("phase"),
        [
            ("Q1", "1-day", 2, 20, 1, 1),
            ("Q1", "3-hour", 1, 20, 1, 1),
            ("Q1", "1-week", 1, 50, 3, 2.5),
            ("Q2", "1-day", 1, 0, 1, None),
            ("RAW_1H", "1-day", 1, 90, 1, 1),
            ("CAGG_1H", "1-day", 1, 2, 1, 1),
        ],
    )


def test_compression_ratio(files):
    assert_rows(
        footprint.compression_ratio(files),
        [("t", 100, 40, 2.5), ("emptied", 5, 0, None)],
    )


def test_performance_panel(runs, files):
    panel_df = dashboard.performance_panel(runs, files)
    assert_rows(
        panel_df.filter("subject IN ('1H', 'Q1', 't')"),
        [
            ("rollup_speedup", "1H", "1-day", "before", 90, 2, 45),
            ("layout_ranking", "Q1", "1-day", "before", 20, 20, 1),
            ("layout_ranking", "Q1", "3-hour", "before", 20, 20, 1),
            ("layout_ranking", "Q1", "1-week", "before", 20, 50, 2.5),
            ("layout_ranking", "Q1", "1-day", "after", 15, 15, 1),
            ("timing_change", "Q1", "1-day", None, 20, 15, -25),
            ("compression_ratio", "t", None, None, 100, 40, 2.5),
        ],
    )
