"""Tests for the reports on hand-written readings, including row order where it is guaranteed."""

from __future__ import annotations

import math
from datetime import date

import pytest

from tests.compare import assert_rows, rows_of
from tests.samples import (
    EDGE_AS_OF,
    EDGE_READINGS,
    A,
    B,
    utc_ts,
    make_df,
    make_reading,
    readings,
)
from wattshed.clock import DAY, HOUR, MINUTE, QUARTER_HOUR
from wattshed.operators import dashboard, energy, power, rollups
from wattshed.schemas import CATALOG_ENTRY, CHUNK_FILE, QUERY_TIMING


@pytest.fixture(scope="module")
def edges(spark):
    return readings(spark, EDGE_READINGS)


def test_hourly_power_today_starts_at_midnight_with_no_upper_bound(edges):
    expected = [(utc_ts("02-02 00:00"), 6.0), (utc_ts("02-02 03:00"), 1.5)]
    assert_rows(power.hourly_power_today(edges, EDGE_AS_OF), expected, ordered=True)


def test_peaks_sort_nulls_first_and_break_ties_by_earliest_period(edges):
    expected = [
        (utc_ts("02-01 01:00"), None),
        (utc_ts("02-01 00:00"), 15.0),
        (utc_ts("02-01 00:15"), 12.0),
        (utc_ts("01-31 23:45"), 6.0),
    ]
    assert_rows(power.peak_periods(edges, EDGE_AS_OF, k=4), expected, ordered=True)
    ranked_df = power.ranked_peaks(power.weekly_periods(edges, EDGE_AS_OF), k=5)
    expected_ranks = enumerate([*expected, (utc_ts("02-02 00:00"), 6.0)], 1)
    assert_rows(ranked_df, [(*peak, rank) for rank, peak in expected_ranks])


def test_monthly_energy_is_sorted_by_month_then_descending_energy(edges):
    expected = [
        (A, utc_ts("01-01"), 0.5),
        (B, utc_ts("02-01"), 4.0),
        (A, utc_ts("02-01"), 2.625),
    ]
    assert_rows(energy.monthly_energy_per_meter(edges), expected, ordered=True)


def test_power_summary_counts_rows_with_null_power(edges):
    assert_rows(power.power_summary(edges), [(10, 10.6875, 24.0, 1.5)])


def test_nan_propagates_through_averages_and_sorts_highest(spark):
    df = readings(
        spark,
        [make_reading(A, "02-01 00:00", 9.0), make_reading(A, "02-01 01:00", math.nan)],
    )
    assert_rows(power.power_summary(df), [(2, math.nan, math.nan, 9.0)])
    assert_rows(
        power.peak_periods(df, EDGE_AS_OF, k=1), [(utc_ts("02-01 01:00"), math.nan)]
    )


def test_48_hour_lookback_spans_three_calendar_days(edges):
    expected = [
        (date(2024, 1, 31), 0.5),
        (date(2024, 2, 1), 6.0),
        (date(2024, 2, 2), 0.625),
    ]
    assert_rows(energy.today_vs_yesterday(edges, EDGE_AS_OF), expected, ordered=True)


def test_only_raw_query_includes_partial_bucket_at_lookback_boundary(edges):
    full_buckets = [
        (A, utc_ts("02-01 00:15"), 12.0),
        (A, utc_ts("02-02 00:00"), 6.0),
        (A, utc_ts("02-02 03:00"), 1.5),
    ]
    partial_bucket = (A, utc_ts("02-01 00:00"), 9.0)
    totals_df = rollups.bucket_totals(edges, QUARTER_HOUR)
    assert_rows(
        power.meter_power(edges, QUARTER_HOUR, EDGE_AS_OF, A),
        [partial_bucket, *full_buckets],
    )
    assert_rows(
        rollups.meter_power_from_rollup(totals_df, QUARTER_HOUR, EDGE_AS_OF, A),
        full_buckets,
    )


def test_raw_vs_rollup_rejects_blank_meter_id(edges):
    with pytest.raises(ValueError, match="blank"):
        rollups.raw_vs_rollup(
            edges, rollups.bucket_totals(edges, DAY), DAY, EDGE_AS_OF, " "
        )


def test_reaggregated_average_is_weighted_by_reading_count(edges):
    hourly_df = rollups.finalize_totals(
        rollups.add_totals(rollups.bucket_totals(edges, QUARTER_HOUR), HOUR)
    )
    assert (A, utc_ts("02-01 00:00"), 8.0, 12.0, 2.0) in rows_of(hourly_df)
    assert_rows(hourly_df, rows_of(rollups.rollup(edges, HOUR)))


def test_recent_readings_filters_by_meter(edges):
    as_of = utc_ts("02-01 02:00")
    assert len(rows_of(power.recent_readings(edges, as_of))) == 3
    assert_rows(
        power.recent_readings(edges, as_of, B), [(utc_ts("02-01 01:00"), None, B)]
    )
    assert_rows(power.recent_readings(edges, as_of, ""), [])


def test_meter_or_fleet_series_uses_inclusive_bounds(edges):
    start = utc_ts("02-01 00:05")
    end = utc_ts("02-01 00:15")
    expected_meter = [
        (start, 9.0, A),
        (utc_ts("02-01 00:14:59.999999"), None, A),
        (end, 12.0, A),
    ]
    expected_fleet = [(utc_ts("02-01 00:00"), 19.0, None), (end, 12.0, None)]
    assert_rows(
        dashboard.meter_or_fleet_series(edges, start, end, A),
        expected_meter,
        ordered=True,
    )
    assert_rows(
        dashboard.meter_or_fleet_series(edges, start, end), expected_fleet, ordered=True
    )


def test_dashboard_reads_clock_once_for_default_range(spark, edges, monkeypatch):
    clock_values = iter([utc_ts("02-01 00:00")])
    monkeypatch.setattr(dashboard.clock, "now", lambda: next(clock_values))
    empty_dfs = [
        make_df(spark, schema, [])
        for schema in (CATALOG_ENTRY, CHUNK_FILE, QUERY_TIMING)
    ]
    assert_rows(
        dashboard.dashboard_series(edges, *empty_dfs),
        [
            ("meter_series", None, utc_ts("01-31 23:45"), 6.0),
            ("meter_series", None, utc_ts("02-01"), 3.0),
            ("daily_energy", None, utc_ts("01-31"), 0.5),
            ("daily_energy", None, utc_ts("02-01"), 0.25),
            ("daily_power", None, utc_ts("01-31"), 6.0),
            ("daily_power", None, utc_ts("02-01"), 3.0),
            ("region_energy", "1", utc_ts("01-01"), 0.5),
            ("region_energy", "1", utc_ts("02-01"), 0.25),
        ],
    )


def test_resolve_time_range_rejects_start_after_end():
    with pytest.raises(ValueError):
        dashboard.resolve_time_range(utc_ts("02-02"), utc_ts("02-01"))


def test_weekly_trend_comparison_is_null_after_missing_week(spark):
    rows = [
        make_reading(A, day, energy=kwh)
        for day, kwh in [("01-07", 1), ("01-08", 3), ("01-22", 5)]
    ]
    trend_df = energy.weekly_energy_trend(readings(spark, rows))
    assert_rows(
        trend_df.select("week", "previous_energy", "ratio"),
        [
            (utc_ts("01-01"), None, None),
            (utc_ts("01-08"), 1.0, 3.0),
            (utc_ts("01-22"), None, None),
        ],
    )


def test_top_meter_share_is_relative_to_region_total(spark):
    consumption = [("1c", 0.1), ("1c", 0.2), ("1b", 0.3), ("1a", 0.15), ("1z", None)]
    df = readings(
        spark, [make_reading(meter, "02-01", energy=kwh) for meter, kwh in consumption]
    )
    top_meters_df = energy.top_meters_by_region(df, k=2).select(
        "energy_rank", "meter_id", "share"
    )
    assert_rows(top_meters_df, [(1, "1b", 0.4), (2, "1c", 0.4)])


def test_region_load_counts_each_meter_once_regardless_of_reporting_rate(spark):
    frequent_rows = [
        make_reading("1a", utc_ts("02-01 08:00") + n * MINUTE, 2.0) for n in range(10)
    ]
    sparse_rows = [
        make_reading("1b", "02-01 08:05", 1.0),
        make_reading("1b", "02-01 19:00", 3.0),
    ]
    peaks_df = power.region_peak_load(readings(spark, frequent_rows + sparse_rows))
    assert_rows(peaks_df, [("1", date(2024, 2, 1), utc_ts("02-01 08:00"), 3.0, 2)])
