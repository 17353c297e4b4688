"""Plans that run streaming queries over a dataset's readings and return the final output."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattshed.jobs.refresh import union_rollups
from wattshed.operators.rollups import finalize_totals
from wattshed.plans.rollups import FIGURES_SQL, PER_ROLLUP_SQL, ROLLUP_15MIN_SQL
from wattshed.plans.snapshot import AS_OF, AS_OF_SQL, stored_readings
from wattshed.policies import QUARTER_HOURLY
from wattshed.sources.dataset import stream_table
from wattshed.sources.readings import ReadingsTable
from wattshed.sources.rollups import RollupTable, rollup_tables
from wattshed.sources.storage import unique_work_folder
from wattshed.streaming import backlog, fleet, meters, rollups

STREAM_ROLLUP_SQL = ROLLUP_15MIN_SQL


def stream_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-meter 15-minute rollup incrementally, one micro-batch at a time."""
    work_dir = unique_work_folder(spark, "stream-rollup")
    table = RollupTable(spark, work_dir / "rollup", QUARTER_HOURLY)
    readings = stream_table(spark, data_dir, "meter_readings", work_dir / "spool")
    rollups.stream_rollup(readings, table, work_dir / "checkpoint").awaitTermination()
    return finalize_totals(table.read())


STREAM_ROLLUP_LATENESS_SQL = f"""
    SELECT width, meter_id, bucket, {FIGURES_SQL}
    FROM {PER_ROLLUP_SQL.format(readings="late_readings")}
    WHERE ts >= received_at - start_offset
    GROUP BY ALL
"""


def stream_rollup_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream late readings into the three rollups, applying each policy's allowed lateness."""
    work_dir = unique_work_folder(spark, "stream-lateness")
    tables = rollup_tables(spark, work_dir / "rollups")
    rollups.stream_rollups_with_lateness(
        stream_table(spark, data_dir, "late_readings", work_dir / "spool"),
        ReadingsTable(spark, work_dir / "readings").create(),
        tables,
        rollups.too_late_table(spark, work_dir / "too_late"),
        work_dir / "checkpoint",
    ).awaitTermination()
    return union_rollups(tables)


STREAM_PEAK_PERIODS_SQL = f"""
    SELECT * REPLACE (if(peak_rank <= 10, peak_rank, NULL) AS peak_rank)
    FROM (
        SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS period, count(*) AS n_readings,
               avg(power) AS avg_power,
               row_number() OVER (ORDER BY avg(power) DESC NULLS FIRST, period)::INT AS peak_rank
        FROM meter_readings
        WHERE ts >= {AS_OF_SQL} - INTERVAL 7 DAY
        GROUP BY period
    )
"""


def stream_peak_periods(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Stream readings into a fleet-wide 15-minute power series and rank its top ten periods."""
    work_dir = unique_work_folder(spark, "stream-peaks")
    series = fleet.power_series_table(spark, work_dir / "series")
    peaks = fleet.peaks_table(spark, work_dir / "peaks")
    readings = stream_table(spark, data_dir, "meter_readings", work_dir / "spool")
    fleet.stream_peak_periods(
        readings, series, peaks, work_dir / "checkpoint", now=lambda: as_of
    ).awaitTermination()
    return series.read().join(
        peaks.read().select("period", "peak_rank"), "period", "left"
    )


STREAM_REGION_ENERGY_SQL = """
    SELECT left(meter_id, 1) AS region, ts::DATE AS "day", count(*) AS n_readings,
           sum(energy) AS total_energy,
           sum(sum(energy)) OVER (PARTITION BY region, date_trunc('month', "day") ORDER BY "day")
               AS month_to_date
    FROM meter_readings
    GROUP BY region, "day"
"""


def stream_region_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings into daily and month-to-date energy totals per region."""
    work_dir = unique_work_folder(spark, "stream-energy")
    table = fleet.region_energy_table(spark, work_dir / "region_energy")
    readings = stream_table(spark, data_dir, "meter_readings", work_dir / "spool")
    fleet.stream_region_energy(
        readings, table, work_dir / "checkpoint"
    ).awaitTermination()
    return table.read()


STREAM_LATEST_READINGS_SQL = f"""
    SELECT DISTINCT ON (meter_id) *, ts < {AS_OF_SQL} - INTERVAL 1 HOUR AS silent
    FROM meter_readings
    ORDER BY ts DESC, id DESC
"""


def stream_latest_readings(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the latest reading per meter, flagging meters that have stopped reporting."""
    work_dir = unique_work_folder(spark, "stream-latest")
    table = meters.latest_table(spark, work_dir / "latest")
    readings = stream_table(spark, data_dir, "meter_readings", work_dir / "spool")
    meters.stream_latest_readings(
        readings, table, work_dir / "checkpoint"
    ).awaitTermination()
    return meters.flag_silent(table.read(), as_of)


STREAM_ONLINE_SPELLS_SQL = """
    WITH marked AS (
        SELECT *,
               ts > lag(ts) OVER (PARTITION BY meter_id ORDER BY ts) + INTERVAL 15 MINUTE AS opens
        FROM meter_readings
    ), numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY meter_id ORDER BY ts) AS spell
        FROM marked
    )
    SELECT meter_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_readings,
           sum(energy) AS total_energy
    FROM numbered
    GROUP BY meter_id, spell
"""


def stream_online_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each meter's readings, merging sessions when late readings close a gap."""
    work_dir = unique_work_folder(spark, "stream-spells")
    table = meters.spells_table(spark, work_dir / "spells")
    readings = stream_table(spark, data_dir, "meter_readings", work_dir / "spool")
    meters.stream_online_spells(
        readings, table, work_dir / "checkpoint"
    ).awaitTermination()
    return table.read()


STREAM_NEW_READINGS_SQL = """
    SELECT DISTINCT ON (meter_id, ts) *
    FROM late_readings
    ANTI JOIN meter_readings USING (meter_id, ts)
    ORDER BY received_at, power, voltage, current_a, frequency, energy
"""


def stream_new_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated late readings that are not already in the raw table."""
    work_dir = unique_work_folder(spark, "stream-backlog")
    raw = stored_readings(spark, data_dir, work_dir)
    table = backlog.new_readings_table(spark, work_dir / "new_readings")
    late_readings = stream_table(spark, data_dir, "late_readings", work_dir / "spool")
    backlog.stream_new_readings(
        late_readings, raw, table, work_dir / "checkpoint"
    ).awaitTermination()
    return table.read()
