"""Power reports over a dataset's readings."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wattshed.clock import DAY, HOUR, QUARTER_HOUR
from wattshed.operators import power
from wattshed.operators.filters import sort_series
from wattshed.plans.snapshot import AS_OF, AS_OF_SQL, BENCHMARK_METER
from wattshed.sources.dataset import read_readings

HOURLY_POWER_TODAY_SQL = f"""
    SELECT date_trunc('hour', ts) AS "hour", avg(power) AS avg_power
    FROM meter_readings
    WHERE ts >= date_trunc('day', {AS_OF_SQL})
    GROUP BY ALL
    ORDER BY "hour"
"""


def hourly_power_today(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return today's hourly mean power across all meters."""
    return power.hourly_power_today(read_readings(spark, data_dir), as_of)


PEAK_PERIODS_SQL = f"""
    SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS period, avg(power) AS avg_power
    FROM meter_readings
    WHERE ts >= {AS_OF_SQL} - INTERVAL 7 DAY
    GROUP BY ALL
    ORDER BY avg_power DESC NULLS FIRST, period
    LIMIT 10
"""


def peak_periods(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the ten 15-minute periods with the highest mean power in the past week."""
    return power.peak_periods(read_readings(spark, data_dir), as_of)


COUNT_ROWS_SQL = "SELECT count(*) AS n_readings FROM meter_readings"


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored readings as an initial sanity check after a load."""
    return power.count_rows(read_readings(spark, data_dir))


POWER_SUMMARY_SQL = """
    SELECT count(*) AS n_readings, avg(power) AS avg_power,
           max(power) AS max_power, min(power) AS min_power
    FROM meter_readings
"""


def power_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading count and the mean, maximum and minimum power."""
    return power.power_summary(read_readings(spark, data_dir))


DAILY_POWER_TREND_SQL = f"""
    SELECT date_trunc('day', ts) AS "time", avg(power) AS avg_power
    FROM meter_readings
    WHERE ts >= {AS_OF_SQL} - INTERVAL 28 DAY
    GROUP BY ALL
    ORDER BY "time"
"""


def daily_power_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the daily mean power across all meters for the last 28 days."""
    return power.daily_power_trend(read_readings(spark, data_dir), as_of)


RECENT_READINGS_SQL = f"""
    SELECT ts AS "time", power AS "value", meter_id
    FROM meter_readings
    WHERE ts >= {AS_OF_SQL} - INTERVAL 1 HOUR
    ORDER BY ts
"""


def recent_readings(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    meter_id: str | None = None,
) -> DataFrame:
    """Return the last hour's raw power readings, optionally filtered to one meter."""
    return power.recent_readings(read_readings(spark, data_dir), as_of, meter_id)


_METER_RAW_SQL = f"""
    SELECT meter_id, time_bucket(INTERVAL {{width}}, ts) AS bucket, avg(power) AS avg_power
    FROM meter_readings
    WHERE meter_id = '{BENCHMARK_METER}' AND ts >= {AS_OF_SQL} - INTERVAL {{lookback}}
    GROUP BY ALL
    ORDER BY bucket
"""
METER_RAW_15MIN_SQL = _METER_RAW_SQL.format(width="15 MINUTE", lookback="1 DAY")
METER_RAW_1H_SQL = _METER_RAW_SQL.format(width="1 HOUR", lookback="7 DAY")
METER_RAW_1D_SQL = _METER_RAW_SQL.format(width="1 DAY", lookback="30 DAY")


def meter_raw_15min(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    meter_id: str = BENCHMARK_METER,
) -> DataFrame:
    """Compute one meter's 15-minute mean power over the last day from raw readings."""
    return _meter_raw(spark, data_dir, QUARTER_HOUR, as_of, meter_id)


def meter_raw_1h(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    meter_id: str = BENCHMARK_METER,
) -> DataFrame:
    """Compute one meter's hourly mean power over the last 7 days from raw readings."""
    return _meter_raw(spark, data_dir, HOUR, as_of, meter_id)


def meter_raw_1d(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    meter_id: str = BENCHMARK_METER,
) -> DataFrame:
    """Compute one meter's daily mean power over the last 30 days from raw readings."""
    return _meter_raw(spark, data_dir, DAY, as_of, meter_id)


def _meter_raw(
    spark: SparkSession, data_dir: str, width: timedelta, as_of: datetime, meter_id: str
) -> DataFrame:
    readings = read_readings(spark, data_dir)
    return sort_series(power.meter_power(readings, width, as_of, meter_id), "bucket")


DAILY_LOAD_PROFILE_SQL = """
    SELECT left(meter_id, 1) AS region, isodow(ts) >= 6 AS weekend, hour(ts)::INT AS hour_of_day,
           count(*) AS n_readings, count(DISTINCT meter_id) AS n_meters,
           avg(power) AS avg_power, max(power) AS max_power
    FROM meter_readings
    GROUP BY ALL
"""


def daily_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's load profile by hour of day, split by weekday and weekend."""
    return power.daily_load_profile(read_readings(spark, data_dir))


QUARTER_HOUR_DEMAND_SQL = """
    SELECT meter_id, time_bucket(INTERVAL 15 MINUTE, ts) AS bucket, avg(power) AS demand
    FROM meter_readings
    WHERE power IS NOT NULL
    GROUP BY ALL
"""

MONTHLY_PEAK_DEMAND_SQL = f"""
    SELECT meter_id, date_trunc('month', bucket) AS "month",
           first(bucket ORDER BY round(demand, 8) DESC, bucket) AS peak_bucket,
           max(demand) AS peak_demand, avg(demand) AS avg_demand,
           CASE WHEN max(demand) > 0 THEN avg(demand) / max(demand) END AS load_factor
    FROM ({QUARTER_HOUR_DEMAND_SQL})
    GROUP BY ALL
"""


def monthly_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak 15-minute demand, peak time and load factor per meter and month."""
    return power.monthly_peak_demand(read_readings(spark, data_dir))


REGION_PEAK_LOAD_SQL = f"""
    SELECT left(meter_id, 1) AS region, bucket::DATE AS "day", bucket AS peak_period,
           sum(demand) AS peak_load, count(*) AS n_meters
    FROM ({QUARTER_HOUR_DEMAND_SQL})
    GROUP BY region, bucket
    QUALIFY row_number() OVER (
        PARTITION BY region, "day" ORDER BY round(peak_load, 8) DESC, bucket
    ) = 1
"""


def region_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak total load per region and day."""
    return power.region_peak_load(read_readings(spark, data_dir))
