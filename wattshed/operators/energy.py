"""Daily, weekly and monthly energy consumption reports.

Each reading holds the energy used in its own interval, so totals are plain sums. Readings are
not deduplicated, and a total is null if all of its inputs are null.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    desc_nulls_first,
    lag,
    row_number,
    try_divide,
    when,
)

from wattshed.clock import DAY, MICROSECOND, WEEK, floor_time, subtract_months
from wattshed.functions.meters import region
from wattshed.functions.time import (
    timestamp_lit,
    is_within_duration,
    time_bucket,
    utc_date,
    utc_hour,
    utc_month,
)
from wattshed.operators.filters import during, sort_series, filter_lookback


def total_energy() -> Column:
    return F.sum("energy").alias("total_energy")


def energy_by_meter_and_month(readings: DataFrame) -> DataFrame:
    return readings.groupBy("meter_id", utc_month("ts").alias("month")).agg(
        total_energy()
    )


def energy_by_region_and_month(readings: DataFrame) -> DataFrame:
    totals = readings.groupBy(region(), utc_month("ts").alias("month")).agg(
        total_energy()
    )
    return sort_series(totals, "month", "region")


def monthly_energy_per_meter(readings: DataFrame) -> DataFrame:
    """Return energy by meter and calendar month, with each month's largest consumers first."""
    return energy_by_meter_and_month(readings).orderBy(
        "month", desc_nulls_first("total_energy"), "meter_id"
    )


def monthly_energy_by_region(
    readings: DataFrame, as_of: datetime, months: int = 12
) -> DataFrame:
    """Return energy by region and month for the last ``months`` months; the first is partial."""
    return energy_by_region_and_month(during(readings, subtract_months(as_of, months)))


def today_vs_yesterday(readings: DataFrame, as_of: datetime) -> DataFrame:
    """Return daily energy for the last 48 hours: usually three days, the first one partial."""
    recent = filter_lookback(readings, as_of, 2 * DAY)
    return sort_series(
        recent.groupBy(utc_date("ts").alias("time")).agg(total_energy()), "time"
    )


def hourly_today_vs_yesterday(readings: DataFrame, as_of: datetime) -> DataFrame:
    """Compare each region's hourly energy today with the same hour yesterday."""
    midnight = floor_time(as_of, DAY)
    is_today = col("ts") >= timestamp_lit(midnight)
    return (
        during(readings, midnight - DAY, midnight + DAY - MICROSECOND)
        .groupBy(region(), utc_hour("ts").alias("hour_of_day"))
        .agg(
            F.sum(when(is_today, col("energy"))).alias("today_energy"),
            F.sum(when(~is_today, col("energy"))).alias("yesterday_energy"),
        )
        .withColumn("ratio", try_divide("today_energy", "yesterday_energy"))
    )


def weekly_energy_trend(readings: DataFrame) -> DataFrame:
    """Return energy, mean power and week-over-week energy ratio by region and week (Mon-Sun)."""
    weekly = readings.groupBy(region(), time_bucket(WEEK, "ts").alias("week")).agg(
        total_energy(),
        avg("power").alias("avg_power"),
        count_distinct("meter_id").alias("n_meters"),
    )
    region_window = Window.partitionBy("region").orderBy("week")
    is_consecutive = is_within_duration(WEEK, lag("week").over(region_window), "week")
    return weekly.withColumn(
        "previous_energy", when(is_consecutive, lag("total_energy").over(region_window))
    ).withColumn("ratio", try_divide("total_energy", "previous_energy"))


def top_meters_by_region(readings: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` consumers per region and month, with their share of the total energy.

    The rank is the only expression in its window, so Spark can limit each task to its top ``k``
    rows before the shuffle. Region totals use an aggregate because a window sum would move every
    meter of a region into one task.
    """
    by_meter = energy_by_meter_and_month(readings.filter(col("energy").isNotNull()))
    by_meter = by_meter.withColumn("region", region())
    totals = by_meter.groupBy("region", "month").agg(
        F.sum("total_energy").alias("region_energy")
    )
    rank_window = Window.partitionBy("region", "month").orderBy(
        F.round("total_energy", 6).desc(), "meter_id"
    )
    return (
        by_meter.withColumn("energy_rank", row_number().over(rank_window))
        .filter(col("energy_rank") <= k)
        .join(totals, ["region", "month"])
        .select(
            "region",
            "month",
            "energy_rank",
            "meter_id",
            "total_energy",
            try_divide("total_energy", "region_energy").alias("share"),
        )
    )
