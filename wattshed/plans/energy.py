"""Energy reports over a dataset's readings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattshed.operators import energy
from wattshed.plans.snapshot import AS_OF, AS_OF_SQL
from wattshed.sources.dataset import read_readings

MONTHLY_ENERGY_PER_METER_SQL = """
    SELECT meter_id, date_trunc('month', ts) AS "month", sum(energy) AS total_energy
    FROM meter_readings
    GROUP BY ALL
    ORDER BY "month", total_energy DESC NULLS FIRST, meter_id
"""


def monthly_energy_per_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total energy per meter and calendar month over the full history."""
    return energy.monthly_energy_per_meter(read_readings(spark, data_dir))


MONTHLY_ENERGY_BY_REGION_SQL = f"""
    SELECT left(meter_id, 1) AS region, date_trunc('month', ts) AS "month",
           sum(energy) AS total_energy
    FROM meter_readings
    WHERE ts >= {AS_OF_SQL} - INTERVAL 12 MONTH
    GROUP BY ALL
    ORDER BY "month", region
"""


def monthly_energy_by_region(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return total energy per region and month over the last twelve months."""
    return energy.monthly_energy_by_region(read_readings(spark, data_dir), as_of)


TODAY_VS_YESTERDAY_SQL = f"""
    SELECT ts::DATE AS "time", sum(energy) AS total_energy
    FROM meter_readings
    WHERE ts >= {AS_OF_SQL} - INTERVAL 2 DAY
    GROUP BY ALL
    ORDER BY "time"
"""


def today_vs_yesterday(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return total energy over the last 48 hours, grouped by calendar day."""
    return energy.today_vs_yesterday(read_readings(spark, data_dir), as_of)


HOURLY_TODAY_VS_YESTERDAY_SQL = f"""
    SELECT left(meter_id, 1) AS region, hour(ts)::INT AS hour_of_day,
           sum(energy) FILTER (days_ago = 0) AS today_energy,
           sum(energy) FILTER (days_ago = 1) AS yesterday_energy,
           today_energy / nullif(yesterday_energy, 0) AS ratio
    FROM (SELECT *, ({AS_OF_SQL})::DATE - ts::DATE AS days_ago FROM meter_readings)
    WHERE days_ago IN (0, 1)
    GROUP BY region, hour_of_day
"""


def hourly_today_vs_yesterday(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each region's hourly energy today with the same hour yesterday."""
    return energy.hourly_today_vs_yesterday(read_readings(spark, data_dir), as_of)


WEEKLY_ENERGY_TREND_SQL = """
    WITH weeks AS (
        SELECT left(meter_id, 1) AS region, date_trunc('week', ts) AS "week",
               sum(energy) AS total_energy, avg(power) AS avg_power,
               count(DISTINCT meter_id) AS n_meters
        FROM meter_readings
        GROUP BY ALL
    )
    SELECT weeks.*, earlier.total_energy AS previous_energy,
           weeks.total_energy / nullif(earlier.total_energy, 0) AS ratio
    FROM weeks
    LEFT JOIN weeks AS earlier
        ON earlier.region = weeks.region AND earlier."week" = weeks."week" - INTERVAL 7 DAY
"""


def weekly_energy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly energy and mean power per region, with the week-over-week energy ratio."""
    return energy.weekly_energy_trend(read_readings(spark, data_dir))


TOP_METERS_BY_REGION_SQL = f"""
    SELECT left(meter_id, 1) AS region, "month",
           row_number() OVER (peers ORDER BY round(total_energy, 6) DESC, meter_id)::INT
               AS energy_rank,
           meter_id, total_energy,
           total_energy / nullif(sum(total_energy) OVER peers, 0) AS "share"
    FROM ({MONTHLY_ENERGY_PER_METER_SQL})
    WHERE total_energy IS NOT NULL
    WINDOW peers AS (PARTITION BY left(meter_id, 1), "month")
    QUALIFY energy_rank <= 10
"""


def top_meters_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten meters by energy per region and month, with their share of the total."""
    return energy.top_meters_by_region(read_readings(spark, data_dir))
