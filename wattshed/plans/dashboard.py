"""Dashboard panel queries over the last 30 days of a dataset."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattshed.operators import dashboard
from wattshed.plans.footprint import STORAGE_STATS_SQL
from wattshed.plans.snapshot import AS_OF, AS_OF_SQL, DASHBOARD_METER
from wattshed.sources.dataset import read_current_files, read_readings, read_table

_IN_RANGE_SQL = f"""
    (FROM meter_readings WHERE ts BETWEEN {AS_OF_SQL} - INTERVAL 30 DAY AND {AS_OF_SQL})
"""

METER_OR_FLEET_SERIES_SQL = f"""
    SELECT ts AS "time", power AS "value", meter_id
    FROM {_IN_RANGE_SQL}
    WHERE meter_id = '{DASHBOARD_METER}'
    UNION ALL
    SELECT time_bucket(INTERVAL 15 MINUTE, ts), avg(power), NULL
    FROM {_IN_RANGE_SQL}
    GROUP BY 1
"""


def meter_or_fleet_series(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    meter_id: str = DASHBOARD_METER,
) -> DataFrame:
    """Union both variants of the first panel: the selected meter's power and the fleet mean."""
    readings = read_readings(spark, data_dir)
    start, end = dashboard.resolve_time_range(end=as_of)
    meter_series = dashboard.meter_or_fleet_series(readings, start, end, meter_id)
    return meter_series.unionByName(
        dashboard.meter_or_fleet_series(readings, start, end)
    )


DAILY_ENERGY_RANGE_SQL = f"""
    SELECT date_trunc('day', ts) AS "time", sum(energy) AS "value"
    FROM {_IN_RANGE_SQL}
    GROUP BY ALL
    ORDER BY "time"
"""


def daily_energy_range(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return total energy per day in the dashboard's time range."""
    start, end = dashboard.resolve_time_range(end=as_of)
    return dashboard.daily_energy_range(read_readings(spark, data_dir), start, end)


DAILY_POWER_RANGE_SQL = f"""
    SELECT date_trunc('day', ts) AS "time", avg(power) AS "value"
    FROM {_IN_RANGE_SQL}
    GROUP BY ALL
    ORDER BY "time"
"""


def daily_power_range(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return mean power per day in the dashboard's time range."""
    start, end = dashboard.resolve_time_range(end=as_of)
    return dashboard.daily_power_range(read_readings(spark, data_dir), start, end)


REGION_ENERGY_RANGE_SQL = f"""
    SELECT left(meter_id, 1) AS region, date_trunc('month', ts) AS "month",
           sum(energy) AS total_energy
    FROM {_IN_RANGE_SQL}
    GROUP BY ALL
    ORDER BY "month", region
"""


def region_energy_range(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return total energy per region and month in the dashboard's time range."""
    start, end = dashboard.resolve_time_range(end=as_of)
    return dashboard.region_energy_range(read_readings(spark, data_dir), start, end)


DASHBOARD_REFRESH_SQL = f"""
    SELECT 'meter_series' AS panel, meter_id AS series, "time", "value"
    FROM ({METER_OR_FLEET_SERIES_SQL})
    WHERE meter_id IS NOT NULL
    UNION ALL SELECT 'daily_energy', NULL, * FROM ({DAILY_ENERGY_RANGE_SQL})
    UNION ALL SELECT 'daily_power', NULL, * FROM ({DAILY_POWER_RANGE_SQL})
    UNION ALL SELECT 'region_energy', * FROM ({REGION_ENERGY_RANGE_SQL})
    UNION ALL SELECT 'storage', table_name, NULL, chunk_count FROM ({STORAGE_STATS_SQL})
    UNION ALL SELECT 'timings', query_id, NULL, avg(execution_ms) FROM query_timings GROUP BY 2
"""


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    meter_id: str = DASHBOARD_METER,
) -> DataFrame:
    """Return the series of all six panels for one time range and selected meter."""
    return dashboard.dashboard_series(
        read_readings(spark, data_dir),
        read_table(spark, data_dir, "table_catalog"),
        read_current_files(spark, data_dir),
        read_table(spark, data_dir, "query_timings"),
        end=as_of,
        meter_id=meter_id,
    )
