"""Plans that build, refresh and query the rollups of a dataset's readings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattshed.clock import DAY, HOUR, MINUTE, QUARTER_HOUR, floor_time
from wattshed.jobs import maintenance, refresh
from wattshed.operators import lateness, rollups
from wattshed.plans.snapshot import (
    AS_OF,
    AS_OF_SQL,
    BENCHMARK_METER,
    LATE_LOAD_STEP,
    stored_readings,
    create_rollup_table,
    create_raw_and_rollup_tables,
)
from wattshed.policies import DAILY, HOURLY, QUARTER_HOURLY
from wattshed.sources.csv_files import write_csv
from wattshed.sources.dataset import read_late_readings, read_readings
from wattshed.sources.rollups import RollupTable, rollup_tables
from wattshed.sources.storage import materialize, unique_work_folder

FIGURES_SQL = (
    "avg(power) AS avg_power, max(power) AS max_power, sum(energy) AS total_energy"
)

# Explode {readings} to one row per rollup, adding that rollup's policy settings and time bucket.
PER_ROLLUP_SQL = """(
    SELECT *, width::INTERVAL AS length, time_bucket(width::INTERVAL, ts) AS bucket
    FROM (
        SELECT *, unnest(['15 minutes', '1 hour', '1 day']) AS width,
               unnest([INTERVAL 3 DAY, INTERVAL 7 DAY, INTERVAL 30 DAY]) AS start_offset,
               unnest([INTERVAL 1 HOUR, INTERVAL 1 HOUR, INTERVAL 1 DAY]) AS end_offset,
               unnest([INTERVAL 1 DAY, INTERVAL 7 DAY, INTERVAL 30 DAY]) AS lookback
        FROM {readings}
    )
)"""
_STORED_AND_LATE_SQL = PER_ROLLUP_SQL.format(readings="""(
        SELECT *, false AS late FROM meter_readings
        UNION ALL BY NAME SELECT *, true AS late FROM late_readings
    )""")
_IN_WINDOW_SQL = (
    "bucket >= {run_at} - start_offset AND bucket + length <= {run_at} - end_offset"
)

_ROLLUP_SQL = f"""
    SELECT meter_id, time_bucket(INTERVAL {{width}}, ts) AS bucket, {FIGURES_SQL}
    FROM meter_readings
    GROUP BY ALL
"""
ROLLUP_15MIN_SQL = _ROLLUP_SQL.format(width="15 MINUTE")
ROLLUP_1H_SQL = _ROLLUP_SQL.format(width="1 HOUR")
ROLLUP_1D_SQL = _ROLLUP_SQL.format(width="1 DAY")


def rollup_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mean power, peak power and total energy per meter and 15-minute bucket."""
    return rollups.rollup(read_readings(spark, data_dir), QUARTER_HOUR)


def rollup_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mean power, peak power and total energy per meter and hour."""
    return rollups.rollup(read_readings(spark, data_dir), HOUR)


def rollup_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mean power, peak power and total energy per meter and day."""
    return rollups.rollup(read_readings(spark, data_dir), DAY)


_METER_ROLLUP_SQL = f"""
    SELECT meter_id, bucket, avg_power
    FROM ({{rollup}})
    WHERE meter_id = '{BENCHMARK_METER}' AND bucket >= {AS_OF_SQL} - INTERVAL {{lookback}}
    ORDER BY bucket
"""
METER_ROLLUP_15MIN_SQL = _METER_ROLLUP_SQL.format(
    rollup=ROLLUP_15MIN_SQL, lookback="1 DAY"
)
METER_ROLLUP_1H_SQL = _METER_ROLLUP_SQL.format(rollup=ROLLUP_1H_SQL, lookback="7 DAY")
METER_ROLLUP_1D_SQL = _METER_ROLLUP_SQL.format(rollup=ROLLUP_1D_SQL, lookback="30 DAY")


def meter_rollup_15min(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    meter_id: str = BENCHMARK_METER,
) -> DataFrame:
    """Return one meter's 15-minute mean power over the last day from the rollup table."""
    return create_rollup_table(spark, data_dir, QUARTER_HOURLY).meter_series(
        as_of, meter_id
    )


def meter_rollup_1h(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    meter_id: str = BENCHMARK_METER,
) -> DataFrame:
    """Return one meter's hourly mean power over the last 7 days from the rollup table."""
    return create_rollup_table(spark, data_dir, HOURLY).meter_series(as_of, meter_id)


def meter_rollup_1d(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    meter_id: str = BENCHMARK_METER,
) -> DataFrame:
    """Return one meter's daily mean power over the last 30 days from the rollup table."""
    return create_rollup_table(spark, data_dir, DAILY).meter_series(as_of, meter_id)


MONTHLY_ENERGY_FROM_ROLLUP_SQL = """
    SELECT meter_id, date_trunc('month', ts) AS "month", sum(energy) AS total_energy,
           max(power) AS max_power, count(DISTINCT ts::DATE) AS n_days
    FROM meter_readings
    GROUP BY ALL
"""


def monthly_energy_from_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly energy per meter from the daily rollup table and export it as CSV."""
    work_dir = unique_work_folder(spark, "monthly-energy")
    daily_rollup = create_rollup_table(spark, data_dir, DAILY)
    report = materialize(
        rollups.monthly_energy_from_rollup(daily_rollup.read()), work_dir / "report"
    )
    write_csv(report, work_dir / "csv")
    return report


RAW_VS_ROLLUP_SQL = f"""
    SELECT width, meter_id, bucket, avg(power) AS raw_avg_power,
           bucket >= {AS_OF_SQL} - lookback AS in_rollup,
           CASE WHEN in_rollup THEN raw_avg_power END AS rollup_avg_power
    FROM {PER_ROLLUP_SQL.format(readings="meter_readings")}
    WHERE ts >= {AS_OF_SQL} - lookback
    GROUP BY width, meter_id, bucket, lookback
"""


def raw_vs_rollup(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    meter_id: str | None = None,
) -> DataFrame:
    """Compare raw query results with their rollup equivalents, optionally for one meter."""
    return refresh.compare_with_raw(
        *create_raw_and_rollup_tables(spark, data_dir), as_of, meter_id
    )


REFRESH_FULL_SQL = f"""
    SELECT width, meter_id, bucket, {FIGURES_SQL} FROM {_STORED_AND_LATE_SQL} GROUP BY ALL
"""


def refresh_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the late readings, then fully refresh and return all three rollups."""
    work_dir = unique_work_folder(spark, "refresh-full")
    raw = stored_readings(spark, data_dir, work_dir)
    tables = rollup_tables(spark, work_dir / "rollups")
    raw.append(read_late_readings(spark, data_dir), LATE_LOAD_STEP)
    refresh.refresh_full(raw, tables)
    return refresh.union_rollups(tables)


REFRESH_WINDOW_SQL = f"""
    SELECT width, meter_id, bucket, {FIGURES_SQL}
    FROM {_STORED_AND_LATE_SQL}
    WHERE NOT late OR ({_IN_WINDOW_SQL.format(run_at=AS_OF_SQL)})
    GROUP BY ALL
"""


def refresh_window(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Append the late readings, run each refresh policy once and return all three rollups."""
    raw, tables = create_raw_and_rollup_tables(spark, data_dir)
    refresh.apply_late_data(
        raw, tables, read_late_readings(spark, data_dir), LATE_LOAD_STEP, as_of
    )
    return refresh.union_rollups(tables)


REFRESH_SCHEDULE_SQL = f"""
    SELECT width, meter_id, bucket, {FIGURES_SQL}
    FROM {_STORED_AND_LATE_SQL}
    WHERE NOT late OR EXISTS (
        FROM generate_series(
            date_trunc('day', {AS_OF_SQL}) - INTERVAL 30 MINUTE,
            date_trunc('day', {AS_OF_SQL}) + INTERVAL 30 MINUTE,
            INTERVAL 15 MINUTE
        ) runs(run_at)
        WHERE run_at = time_bucket(length, run_at) AND received_at <= run_at
            AND {_IN_WINDOW_SQL.format(run_at="run_at")}
    )
    GROUP BY ALL
"""


def refresh_schedule(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the rollups after the refreshes due from 23:30 to 00:30, as late readings arrive."""
    raw, tables = create_raw_and_rollup_tables(spark, data_dir)
    late_readings = read_late_readings(spark, data_dir)
    start = floor_time(as_of, DAY) - 30 * MINUTE
    refresh.run_due_policies(raw, tables, start + HOUR, late_readings, since=start)
    return refresh.union_rollups(tables)


ROLLUP_REPAIR_SQL = f"""
    SELECT width, meter_id, bucket, {FIGURES_SQL},
           if(bool_and(late), 'insert', 'update') AS "action"
    FROM {_STORED_AND_LATE_SQL}
    GROUP BY ALL
    HAVING bool_or(late)
"""


def rollup_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return every rollup bucket affected by late readings, regardless of age."""
    raw, tables = create_raw_and_rollup_tables(spark, data_dir)
    return refresh.repair_rollups(
        raw, tables, read_late_readings(spark, data_dir), LATE_LOAD_STEP
    )


LIFECYCLE_MAINTENANCE_SQL = f"""
    SELECT width, meter_id, bucket, {FIGURES_SQL},
           CASE WHEN bucket::DATE + 1 <= {AS_OF_SQL} - INTERVAL 30 DAY THEN 'dropped'
                WHEN bucket::DATE + 1 <= {AS_OF_SQL} - INTERVAL 24 HOUR THEN 'compacted'
                ELSE 'warm' END AS chunk_state,
           if(chunk_state = 'dropped', 0, count(*)) AS raw_rows
    FROM {_STORED_AND_LATE_SQL}
    GROUP BY width, meter_id, bucket
"""


def lifecycle_maintenance(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the rollups after two maintenance runs with the late readings appended in between.

    The first run is at 18:00 on the previous day and the second is at `as_of`.
    """
    work_dir = unique_work_folder(spark, "lifecycle")
    raw = stored_readings(spark, data_dir, work_dir)
    tables = rollup_tables(spark, work_dir / "rollups")
    maintenance.maintain(raw, tables, floor_time(as_of, DAY) - 6 * HOUR)
    raw.append(read_late_readings(spark, data_dir), LATE_LOAD_STEP)
    maintenance.maintain(raw, tables, as_of)
    return maintenance.lifecycle_report(raw, tables)


ROLLUP_WITH_RAW_TAIL_SQL = f"""
    SELECT meter_id, bucket, {FIGURES_SQL},
           if(bucket + length <= {AS_OF_SQL} - end_offset, 'rollup', 'raw') AS "source"
    FROM {_STORED_AND_LATE_SQL}
    WHERE width = '1 hour' AND (NOT late OR "source" = 'raw')
    GROUP BY ALL
"""


def rollup_with_raw_tail(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the hourly rollup, using raw readings for recent buckets not yet materialized."""
    work_dir = unique_work_folder(spark, "raw-tail")
    raw = stored_readings(spark, data_dir, work_dir)
    hourly_rollup = RollupTable(spark, work_dir / "hourly", HOURLY)
    refresh.build_until_run(raw, hourly_rollup, as_of)
    raw.append(read_late_readings(spark, data_dir), LATE_LOAD_STEP)
    return refresh.current_figures(raw, hourly_rollup)


ROLLUP_STALENESS_SQL = f"""
    SELECT width, meter_id, bucket,
           if(bucket < {AS_OF_SQL} - start_offset, 'too_old', 'too_recent') AS reason,
           count(*) FILTER (NOT late) AS n_stored, count(*) FILTER (late) AS n_missed,
           sum(energy) FILTER (NOT late) AS stored_energy, sum(energy) AS true_energy
    FROM {_STORED_AND_LATE_SQL}
    WHERE NOT ({_IN_WINDOW_SQL.format(run_at=AS_OF_SQL)})
    GROUP BY ALL
    HAVING bool_or(late)
"""


def rollup_staleness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find buckets left stale by one policy run because their late readings miss its window."""
    readings = read_readings(spark, data_dir)
    late_readings = read_late_readings(spark, data_dir)
    return lateness.find_stale_buckets(readings, late_readings, as_of)


ARRIVAL_LATENESS_SQL = """
    SELECT left(meter_id, 1) AS region,
           CASE WHEN received_at < ts THEN 'ahead'
                WHEN received_at <= ts + INTERVAL 1 HOUR THEN '1 hour'
                WHEN received_at <= ts + INTERVAL 3 DAY THEN '3 days'
                WHEN received_at <= ts + INTERVAL 7 DAY THEN '7 days'
                WHEN received_at <= ts + INTERVAL 30 DAY THEN '30 days'
                ELSE 'older' END AS band,
           count(*) AS n_readings, count(DISTINCT meter_id) AS n_meters,
           sum(energy) AS total_energy,
           count(*) / sum(count(*)) OVER (PARTITION BY region) AS "share"
    FROM late_readings
    GROUP BY region, band
"""


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's arrival delay distribution, in bands matching the refresh windows."""
    return lateness.arrival_lateness(read_late_readings(spark, data_dir))
