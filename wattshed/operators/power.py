"""Power load and peak demand reports.

Readings are not deduplicated, aggregates ignore null measures, and buckets without readings
are omitted.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    desc_nulls_first,
    max_by,
    posexplode,
    sort_array,
    struct,
    unix_micros,
    weekday,
    when,
)

from wattshed.clock import DAY, HOUR, QUARTER_HOUR, WEEK
from wattshed.functions.meters import region
from wattshed.functions.time import time_bucket, utc_date, utc_hour, utc_month
from wattshed.operators.filters import (
    filter_meter,
    filter_since_midnight,
    sort_series,
    filter_lookback,
)
from wattshed.policies import METER_LOOKBACK

PEAK_LOOKBACK = WEEK
N_PEAKS = 10


def mean_power_by(readings: DataFrame, width: timedelta, bucket_col: str) -> DataFrame:
    """Return ``avg_power`` per time bucket. This is a mean of readings, not the total grid load."""
    return readings.groupBy(time_bucket(width, "ts").alias(bucket_col)).agg(
        avg("power").alias("avg_power")
    )


def hourly_power_today(readings: DataFrame, as_of: datetime) -> DataFrame:
    """Return hourly mean power across all meters since midnight."""
    return sort_series(
        mean_power_by(filter_since_midnight(readings, as_of), HOUR, "hour"), "hour"
    )


def weekly_periods(readings: DataFrame, as_of: datetime) -> DataFrame:
    """Return mean power across all meters for each 15-minute period of the past week."""
    return mean_power_by(
        filter_lookback(readings, as_of, PEAK_LOOKBACK), QUARTER_HOUR, "period"
    )


def top_periods(periods: DataFrame, k: int = N_PEAKS) -> DataFrame:
    """Return the top ``k`` periods by mean power. Nulls sort first, as they may hide a peak."""
    return periods.orderBy(desc_nulls_first("avg_power"), "period").limit(k)


def peak_periods(readings: DataFrame, as_of: datetime, k: int = N_PEAKS) -> DataFrame:
    """Return the ``k`` 15-minute periods of the past week with the highest mean power."""
    return top_periods(weekly_periods(readings, as_of), k)


def ranked_peaks(periods: DataFrame, k: int = N_PEAKS) -> DataFrame:
    """Return :func:`top_periods` with a ``peak_rank``, since storage does not keep row order."""
    sort_key = struct(col("avg_power").isNull(), "avg_power", -unix_micros("period"))
    entry = struct(sort_key, struct(*periods.columns).alias("peak"))
    sorted_entries = sort_array(collect_list(entry), asc=False)
    return (
        top_periods(periods, k)
        .select(posexplode(sorted_entries).alias("position", "entry"))
        .select("entry.peak.*", (col("position") + 1).alias("peak_rank"))
    )


def count_rows(readings: DataFrame) -> DataFrame:
    """Return one row with the number of stored readings."""
    return readings.agg(count("*").alias("n_readings"))


def power_summary(readings: DataFrame) -> DataFrame:
    """Return one row with the reading count and the mean, maximum and minimum power."""
    return readings.agg(
        count("*").alias("n_readings"),
        avg("power").alias("avg_power"),
        F.max("power").alias("max_power"),
        F.min("power").alias("min_power"),
    )


def daily_power_trend(
    readings: DataFrame, as_of: datetime, days: int = 28
) -> DataFrame:
    """Return fleet-wide daily mean power for the last ``days`` days; the first is partial."""
    return sort_series(
        mean_power_by(filter_lookback(readings, as_of, days * DAY), DAY, "time"), "time"
    )


def meter_power(
    readings: DataFrame, width: timedelta, as_of: datetime, meter_id: str | None = None
) -> DataFrame:
    """Compute mean power per meter and bucket from raw readings over the lookback for ``width``.

    The lookback is not aligned to bucket boundaries, so the first bucket may be partial.
    """
    recent = filter_lookback(
        filter_meter(readings, meter_id), as_of, METER_LOOKBACK[width]
    )
    return recent.groupBy("meter_id", time_bucket(width, "ts").alias("bucket")).agg(
        avg("power").alias("avg_power")
    )


def power_points(readings: DataFrame) -> DataFrame:
    """Project readings to chart points: ``time, value, meter_id``."""
    return readings.select(
        col("ts").alias("time"), col("power").alias("value"), "meter_id"
    )


def recent_readings(
    readings: DataFrame, as_of: datetime, meter_id: str | None = None
) -> DataFrame:
    """Return the last hour's power readings in time order, optionally for a single meter."""
    return power_points(
        filter_lookback(filter_meter(readings, meter_id), as_of, HOUR)
    ).orderBy("time")


def daily_load_profile(readings: DataFrame) -> DataFrame:
    """Return each region's load profile by hour of day, split into weekdays and weekends."""
    saturday = 5
    return readings.groupBy(
        region(),
        (weekday(utc_date("ts")) >= saturday).alias("weekend"),
        utc_hour("ts").alias("hour_of_day"),
    ).agg(
        count("*").alias("n_readings"),
        count_distinct("meter_id").alias("n_meters"),
        avg("power").alias("avg_power"),
        F.max("power").alias("max_power"),
    )


def quarter_hour_demand(readings: DataFrame) -> DataFrame:
    """Return ``meter_id, bucket, demand``: mean non-null power per meter and 15-minute bucket.

    A meter has at most 96 rows per day, regardless of how many devices share its id or how often
    they report, so downstream per-meter operations are not skewed.
    """
    return (
        readings.filter(col("power").isNotNull())
        .groupBy("meter_id", time_bucket(QUARTER_HOUR, "ts").alias("bucket"))
        .agg(avg("power").alias("demand"))
    )


def monthly_peak_demand(readings: DataFrame) -> DataFrame:
    """Return the peak 15-minute demand, its time and the load factor per meter and month."""
    peak_demand = col("peak_demand")
    avg_demand = col("avg_demand")
    return (
        quarter_hour_demand(readings)
        .groupBy("meter_id", utc_month("bucket").alias("month"))
        .agg(
            max_by("bucket", _peak_sort_key("demand")).alias("peak_bucket"),
            F.max("demand").alias("peak_demand"),
            avg("demand").alias("avg_demand"),
        )
        .withColumn("load_factor", when(peak_demand > 0, avg_demand / peak_demand))
    )


def region_peak_load(readings: DataFrame) -> DataFrame:
    """Return each region's daily peak total load, counting each meter once per bucket."""
    region_loads = (
        quarter_hour_demand(readings)
        .groupBy(region(), "bucket")
        .agg(F.sum("demand").alias("load"), count("*").alias("n_meters"))
    )
    return region_loads.groupBy("region", utc_date("bucket").alias("day")).agg(
        max_by("bucket", _peak_sort_key("load")).alias("peak_period"),
        F.max("load").alias("peak_load"),
        max_by("n_meters", _peak_sort_key("load")).alias("n_meters"),
    )


def _peak_sort_key(value_col: str) -> Column:
    """Build a bucket sort key on ``value_col``, rounded so summation order cannot break a tie."""
    return struct(F.round(value_col, 8), -unix_micros("bucket"))
