"""Reporting continuity of meters: outage detection, sessionization and gap filling.

These operations need each meter's series in time order. A factory-default id can hold a large
share of all readings and cause skew, so readings are first aggregated to one row per quarter hour.
The window functions then process at most 96 rows per meter per day, regardless of input volume.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    lag,
    lead,
    lit,
    sequence,
    timestamp_seconds,
    when,
)

from wattshed.clock import MICROSECOND, QUARTER_HOUR, SECOND
from wattshed.functions.meters import REPORTING_INTERVAL
from wattshed.functions.time import (
    micros_between,
    is_within_duration,
    intervals_since_epoch,
    time_bucket,
)
from wattshed.operators.energy import total_energy
from wattshed.operators.power import quarter_hour_demand

# A meter is online while its readings are at most this far apart.
MAX_GAP = QUARTER_HOUR


def bucket_sessions(readings: DataFrame, max_silence: timedelta = MAX_GAP) -> DataFrame:
    """Aggregate readings into one partial session per meter and time bucket.

    Buckets are ``max_silence`` long, so an outage cannot fall entirely within one.
    """
    return (
        readings.groupBy("meter_id", time_bucket(max_silence, "ts").alias("bucket"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("n_readings"),
            total_energy(),
        )
        .drop("bucket")
    )


def assign_session_ids(
    sessions: DataFrame, max_silence: timedelta = MAX_GAP
) -> DataFrame:
    """Add ``spell``, a per-meter id shared by overlapping or adjacent partial sessions."""
    meter_window = Window.partitionBy("meter_id").orderBy("first_ts")
    previous_end = F.max("last_ts").over(
        meter_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    after_outage = ~is_within_duration(max_silence, previous_end, "first_ts")
    return (
        sessions.withColumn("after_outage", after_outage)
        .withColumn("spell", count_if("after_outage").over(meter_window))
        .drop("after_outage")
    )


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge partial sessions that share an id from :func:`assign_session_ids` into one row."""
    return (
        sessions.groupBy("meter_id", "spell")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("n_readings").alias("n_readings"),
            F.sum("total_energy").alias("total_energy"),
        )
        .drop("spell")
    )


def online_spells(readings: DataFrame, max_silence: timedelta = MAX_GAP) -> DataFrame:
    """Return each meter's continuous reporting sessions, with reading count and total energy."""
    return merge_sessions(
        assign_session_ids(bucket_sessions(readings, max_silence), max_silence)
    )


def reading_gaps(readings: DataFrame, max_silence: timedelta = MAX_GAP) -> DataFrame:
    """Return each gap between readings longer than ``max_silence``, with its missed reading count."""
    meter_window = Window.partitionBy("meter_id").orderBy("first_ts")
    candidate_gaps = bucket_sessions(readings, max_silence).select(
        "meter_id",
        lag("last_ts").over(meter_window).alias("gap_start"),
        col("first_ts").alias("gap_end"),
    )
    n_intervals = micros_between("gap_start", "gap_end") / (
        REPORTING_INTERVAL // MICROSECOND
    )
    gaps = candidate_gaps.filter(
        ~is_within_duration(max_silence, "gap_start", "gap_end")
    )
    return gaps.withColumn("missed_readings", floor(n_intervals + 0.5) - 1)


def fill_gaps(readings: DataFrame, longest_hole: int = 4) -> DataFrame:
    """Return each meter's 15-minute power, interpolating gaps of up to ``longest_hole`` buckets."""
    meter_window = Window.partitionBy("meter_id").orderBy("index")
    observed = quarter_hour_demand(readings).select(
        "meter_id",
        intervals_since_epoch(QUARTER_HOUR, "bucket").alias("index"),
        "demand",
    )
    segments = observed.withColumns(
        {
            "distance": lead("index").over(meter_window) - col("index"),
            "rise": lead("demand").over(meter_window) - col("demand"),
        }
    )
    n_missing = col("distance") - 1
    n_filled = when(n_missing <= longest_hole, n_missing).otherwise(0)
    step, demand = col("step"), col("demand")
    interpolated = demand + col("rise") * step / col("distance")
    return segments.withColumn("step", explode(sequence(lit(0), n_filled))).select(
        "meter_id",
        timestamp_seconds((col("index") + step) * (QUARTER_HOUR // SECOND)).alias(
            "bucket"
        ),
        when(step > 0, interpolated).otherwise(demand).alias("avg_power"),
        (step > 0).alias("filled"),
    )
