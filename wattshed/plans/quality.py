"""Data quality checks and cleaning for a dataset's readings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattshed.jobs.dedupe import write_deduplicated_copy
from wattshed.operators import continuity, quality, voltage
from wattshed.plans.power import QUARTER_HOUR_DEMAND_SQL
from wattshed.plans.snapshot import AS_OF, AS_OF_SQL
from wattshed.sources.dataset import read_readings
from wattshed.sources.storage import unique_work_folder

_EXPECTED_CURRENT_SQL = "if(voltage IS NULL, NULL, power * 1000 / greatest(1, voltage))"

DERIVE_MEASURES_SQL = f"""
    SELECT * REPLACE (
               coalesce(current_a, round_even({_EXPECTED_CURRENT_SQL}, 3)) AS current_a,
               coalesce(energy, round_even(power * 300 / 3600, 6)) AS energy
           ),
           current_a IS NULL AND power + voltage IS NOT NULL AS current_derived,
           energy IS NULL AND power IS NOT NULL AS energy_derived
    FROM meter_readings
"""


def derive_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in missing current and energy values from power and voltage."""
    return quality.derive_measures(read_readings(spark, data_dir))


MEASURE_CONSISTENCY_SQL = f"""
    SELECT meter_id, count(*) AS n_readings,
           count(*) FILTER (power + voltage + current_a + frequency + energy IS NULL)
               AS n_incomplete,
           count(*) FILTER (abs(current_a - {_EXPECTED_CURRENT_SQL}) > 0.05) AS n_bad_current,
           count(*) FILTER (abs(energy - power / 12) > 0.0001) AS n_bad_energy
    FROM meter_readings
    GROUP BY ALL
"""


def measure_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per meter whose current or energy is inconsistent with power and voltage."""
    return quality.measure_consistency(read_readings(spark, data_dir))


DEDUPE_READINGS_SQL = """
    SELECT *, count(*) OVER copies AS n_copies,
           count(DISTINCT [power, voltage, current_a, frequency, energy]) OVER copies > 1
               AS conflicting
    FROM meter_readings
    WINDOW copies AS (PARTITION BY meter_id, ts)
    QUALIFY id = max(id) OVER copies
"""


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a copy of the readings deduplicated by meter and timestamp."""
    return write_deduplicated_copy(
        read_readings(spark, data_dir), unique_work_folder(spark, "clean")
    ).read()


DAILY_COMPLETENESS_SQL = f"""
    SELECT meter_id, "day", count(ts) AS n_readings,
           count(DISTINCT time_bucket(INTERVAL 5 MINUTE, ts)) AS n_slots,
           n_slots / 288 AS completeness
    FROM (
        SELECT meter_id, ({AS_OF_SQL})::DATE - unnest(generate_series(1, 28))::INT AS "day"
        FROM (SELECT DISTINCT meter_id FROM meter_readings)
    )
    LEFT JOIN (SELECT meter_id, ts, ts::DATE AS "day" FROM meter_readings) USING (meter_id, "day")
    GROUP BY meter_id, "day"
"""


def daily_completeness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each meter's daily completeness over the last 28 days, out of 288 slots per day."""
    return quality.daily_completeness(read_readings(spark, data_dir), as_of)


READING_GAPS_SQL = """
    SELECT meter_id, lag(ts) OVER (PARTITION BY meter_id ORDER BY ts) AS gap_start, ts AS gap_end,
           round((epoch_us(gap_end) - epoch_us(gap_start)) / 300e6)::BIGINT - 1 AS missed_readings
    FROM meter_readings
    QUALIFY gap_end > gap_start + INTERVAL 15 MINUTE
"""


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than 15 minutes in each meter's five-minute series."""
    return continuity.reading_gaps(read_readings(spark, data_dir))


FILL_GAPS_15MIN_SQL = f"""
    WITH spans AS (
        SELECT *, lead(demand) OVER series - demand AS rise,
               date_diff('minute', bucket, lead(bucket) OVER series) // 15 AS distance
        FROM ({QUARTER_HOUR_DEMAND_SQL})
        WINDOW series AS (PARTITION BY meter_id ORDER BY bucket)
    )
    SELECT meter_id, bucket, demand AS avg_power, false AS filled FROM spans
    UNION ALL
    SELECT meter_id, bucket + step * INTERVAL 15 MINUTE, demand + rise * step / distance, true
    FROM (SELECT *, unnest(range(1, distance)) AS step FROM spans WHERE distance <= 5)
"""


def fill_gaps_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate gaps of up to an hour in each meter's 15-minute power series."""
    return continuity.fill_gaps(read_readings(spark, data_dir))


VOLTAGE_EXCURSIONS_SQL = """
    WITH kinds AS (
        SELECT *, CASE WHEN voltage < 207 THEN 'low' WHEN voltage > 253 THEN 'high' END AS kind
        FROM meter_readings
        WHERE voltage IS NOT NULL
    ), marked AS (
        SELECT *, kind IS DISTINCT FROM lag(kind) OVER series
                  OR ts > lag(ts) OVER series + INTERVAL 15 MINUTE AS opens
        FROM kinds
        WINDOW series AS (PARTITION BY meter_id ORDER BY ts, id)
    ), numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY meter_id ORDER BY ts, id) AS episode
        FROM marked
    )
    SELECT meter_id, first(id ORDER BY ts, id) AS first_id, kind,
           min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_readings,
           if(kind = 'low', min(voltage), max(voltage)) AS worst_voltage
    FROM numbered
    WHERE kind IS NOT NULL
    GROUP BY meter_id, episode, kind
"""


def voltage_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes where a meter's voltage deviated more than 10% from the nominal 230 V."""
    return voltage.voltage_excursions(read_readings(spark, data_dir))
