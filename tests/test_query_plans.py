"""Tests for the physical plan properties that let the reports scale to large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col

from tests.samples import EDGE_AS_OF, EDGE_READINGS, A, readings
from wattshed.cli.reports import CLOCKED_REPORTS, REPORTS
from wattshed.clock import QUARTER_HOUR
from wattshed.jobs.benchmark import explain_string
from wattshed.operators import continuity, energy, lateness, power, quality, rollups
from wattshed.operators.messages import validate_messages
from wattshed.plans.dashboard import dashboard_refresh
from wattshed.plans.ingest import validate_csv_files
from wattshed.sources.dataset import read_late_readings, read_readings, read_table
from wattshed.sources.readings import ReadingsTable


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    table = ReadingsTable(spark, str(tmp_path_factory.mktemp("plans") / "readings"))
    return table.overwrite(readings(spark, EDGE_READINGS)).scan()


def get_plan_operators(df) -> list[str]:
    """Return the physical plan's operator names in bottom-up order, starting at the scans."""
    return re.findall(r"^\(\d+\) (\w+)", explain_string(df), re.MULTILINE)


def test_time_filter_prunes_partitions_row_groups_and_columns(stored):
    plan = explain_string(power.meter_power(stored, QUARTER_HOUR, EDGE_AS_OF, A))
    assert re.search(r"PartitionFilters: \[.*timestamp_seconds\(\(chunk", plan)
    assert re.search(
        rf"PushedFilters: .*EqualTo\(meter_id,{A}\).*GreaterThanOrEqual\(ts", plan
    )
    assert "ReadSchema: struct<meter_id:string,ts:timestamp,power:double>" in plan


def test_peak_periods_uses_top_k_instead_of_full_sort(stored):
    plan = get_plan_operators(power.peak_periods(stored, EDGE_AS_OF))
    assert "TakeOrderedAndProject" in plan and "Sort" not in plan


@pytest.mark.parametrize(
    "report",
    [
        power.hourly_power_today,
        power.daily_power_trend,
        energy.today_vs_yesterday,
        energy.monthly_energy_by_region,
    ],
)
def test_short_series_is_aggregated_in_parallel_with_single_shuffle(stored, report):
    plan = get_plan_operators(report(stored, EDGE_AS_OF))
    assert plan.count("Exchange") == 1
    assert plan.index("HashAggregate") < plan.index("Exchange") < plan.index("Coalesce")


def test_rollup_uses_single_shuffle(stored):
    assert (
        get_plan_operators(rollups.rollup(stored, QUARTER_HOUR)).count("Exchange") == 1
    )


@pytest.mark.parametrize(
    "report",
    [
        continuity.fill_gaps,
        continuity.online_spells,
        continuity.reading_gaps,
        power.monthly_peak_demand,
        quality.dedupe_readings,
    ],
)
def test_skewed_meter_is_partially_aggregated_before_first_shuffle(stored, report):
    plan = get_plan_operators(report(stored))
    assert plan[plan.index("Exchange") - 1].endswith("Aggregate")


def test_top_meters_reuses_exchange_and_applies_rank_limit_before_shuffle(stored):
    top_meters_df = energy.top_meters_by_region(stored)
    top_meters_df.collect()
    assert "ReusedExchange" in get_plan_operators(top_meters_df)
    assert re.search(r"row_number\(\), 10, Partial", explain_string(top_meters_df))


@pytest.mark.parametrize(
    ("threshold", "first_step"),
    [("10MB", "BroadcastHashJoin"), ("-1", "HashAggregate")],
)
def test_late_readings_join_does_not_shuffle_raw_readings(
    spark, datasets, threshold, first_step
):
    session = spark.newSession()
    data_dir = str(datasets / "sf0.001")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    raw_df = read_readings(session, data_dir)
    late_df = read_late_readings(session, data_dir)
    plan = get_plan_operators(
        lateness.totals_for_late_meter_days(raw_df, late_df, QUARTER_HOUR)
    )
    assert plan.index(first_step) < plan.index("Exchange")


def test_dashboard_scans_readings_twice_for_four_panels(spark, datasets):
    plan = explain_string(dashboard_refresh(spark, str(datasets / "sf0.001")))
    assert plan.count("meter_readings.parquet") == 2


def test_csv_validation_limits_invalid_lines_before_shuffle(spark, datasets):
    plan = explain_string(validate_csv_files(spark, str(datasets / "sf0.001")))
    assert re.search(r"row_number\(\), 2, Partial", plan)


def test_payload_is_parsed_once_when_filtered(spark, datasets):
    messages_df = read_table(spark, str(datasets / "sf0.001"), "meter_messages")
    plan = explain_string(validate_messages(messages_df).where(col("reason").isNull()))
    assert plan.count("parseJson") == 1
    assert "Exchange" not in plan


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_and_cross_joins(stored, name):
    report = REPORTS[name]
    result_df = (
        report(stored, EDGE_AS_OF) if report in CLOCKED_REPORTS else report(stored)
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        " ".join(get_plan_operators(result_df)),
    )
