"""Commands that refresh and query the rollups."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattshed.cli.commands import (
    AT_ARG,
    METER_ID_ARG,
    ROLLUPS_ARG,
    TABLE_ARG,
    argument,
    command,
    flag_argument,
    timestamp_argument,
)
from wattshed.clock import DAY
from wattshed.jobs import refresh
from wattshed.operators.filters import filter_meter
from wattshed.operators.rollups import monthly_energy_from_rollup
from wattshed.schemas import LATE_READING, NEW_READING
from wattshed.sources.readings import ReadingsTable
from wattshed.sources.rollups import RollupTable, rollup_tables
from wattshed.sources.tables import WriteStep

log = logging.getLogger(__name__)

ROLLUP = argument("rollup", "one stored rollup")


@command(
    TABLE_ARG,
    ROLLUPS_ARG,
    flag_argument("--discard-history", "rebuild even after retention"),
)
def refresh_full(
    spark: SparkSession, table: str, rollups: str, discard_history: bool
) -> None:
    """Drop the three rollups and rebuild them from all raw readings."""
    raw_table = ReadingsTable.open(spark, table)
    refresh.refresh_full(raw_table, rollup_tables(spark, rollups), discard_history)


@command(TABLE_ARG, ROLLUP, AT_ARG)
def refresh_window(spark: SparkSession, table: str, rollup: str, at: datetime) -> None:
    """Run a rollup's refresh policy once."""
    refresh.refresh_window(
        ReadingsTable.open(spark, table), RollupTable.open(spark, rollup), at
    )


@command(
    TABLE_ARG,
    ROLLUP,
    timestamp_argument("start", "the start of the range"),
    timestamp_argument("end", "its end"),
)
def refresh_range(
    spark: SparkSession, table: str, rollup: str, start: datetime, end: datetime
) -> None:
    """Recompute a rollup's buckets in a time range, regardless of its refresh policy."""
    raw_table = ReadingsTable.open(spark, table)
    rollup_table = RollupTable.open(spark, rollup)
    for day in refresh.refresh_range(raw_table, rollup_table, start, end):
        log.warning(
            "skipped the dropped day %s; maintain adds its late readings", day.date()
        )


@command(
    TABLE_ARG,
    ROLLUPS_ARG,
    AT_ARG,
    argument(
        "--arrivals", "Parquet readings with received_at, appended as they come due"
    ),
    timestamp_argument("--since", "where a policy that never ran begins"),
)
def refresh_due(
    spark: SparkSession,
    table: str,
    rollups: str,
    at: datetime,
    arrivals: str | None,
    since: datetime | None,
) -> None:
    """Run all scheduled refreshes that are due, resuming from each policy's last completed run."""
    raw_table = ReadingsTable.open(spark, table)
    late_df = (
        None if arrivals is None else spark.read.schema(LATE_READING).parquet(arrivals)
    )
    for run_at, width in refresh.run_due_policies(
        raw_table, rollup_tables(spark, rollups), at, late_df, since
    ):
        log.info("refreshed the rollup of %s as of %s", width, run_at)


@command(
    TABLE_ARG,
    ROLLUPS_ARG,
    argument("source", "the late readings, in plain Parquet files"),
    argument("load_id", "names the load, so that a retry adds nothing"),
)
def repair(
    spark: SparkSession, table: str, rollups: str, source: str, load_id: str
) -> DataFrame:
    """Append late readings and update only the affected rollup buckets."""
    raw_table = ReadingsTable.open(spark, table)
    late_df = spark.read.schema(NEW_READING).parquet(source)
    return refresh.repair_rollups(
        raw_table, rollup_tables(spark, rollups), late_df, WriteStep(load_id)
    )


@command(TABLE_ARG, ROLLUPS_ARG, AT_ARG, METER_ID_ARG)
def raw_vs_rollup(
    spark: SparkSession, table: str, rollups: str, at: datetime, meter_id: str | None
) -> DataFrame:
    """Compare meter query results from raw readings and from the rollups side by side."""
    raw_table = ReadingsTable.open(spark, table)
    return refresh.compare_with_raw(
        raw_table, rollup_tables(spark, rollups), at, meter_id
    )


@command(ROLLUP, argument("meter_id", "the meter to show"), AT_ARG)
def meter_series(
    spark: SparkSession, rollup: str, meter_id: str, at: datetime
) -> DataFrame:
    """Show one meter's recent mean power using only a rollup."""
    return RollupTable.open(spark, rollup).meter_series(at, meter_id)


@command(TABLE_ARG, ROLLUP, METER_ID_ARG)
def current_figures(
    spark: SparkSession, table: str, rollup: str, meter_id: str | None
) -> DataFrame:
    """Read a rollup, computing buckets that are not yet materialised from raw readings."""
    raw_table = ReadingsTable.open(spark, table)
    rollup_table = RollupTable.open(spark, rollup)
    return filter_meter(refresh.current_figures(raw_table, rollup_table), meter_id)


@command(argument("daily", "the daily rollup"))
def monthly_energy(spark: SparkSession, daily: str) -> DataFrame:
    """Sum each meter's energy by month from the daily rollup."""
    rollup_table = RollupTable.open(spark, daily)
    if rollup_table.policy.width != DAY:
        raise ValueError(
            f"the buckets of {daily} are {rollup_table.policy.label} long, not a day"
        )
    return monthly_energy_from_rollup(rollup_table.read())
