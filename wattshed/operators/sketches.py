"""Approximate fleet statistics computed with fixed-size, mergeable sketches.

Only the sketches are shuffled, a few kilobytes per task and day, whereas exact aggregates would
shuffle every meter id or every value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    unix_date,
    xxhash64,
)

from wattshed.functions.meters import region
from wattshed.functions.time import utc_date

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the group's size.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# 2**14 HyperLogLog registers give a standard error of 0.8%.
LOG2_REGISTERS = 14


def approx_power_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate the median, 95th and 99th percentiles of power per region and day."""
    estimates = percentile_approx("power", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        readings.filter(col("power").isNotNull())
        .groupBy(region(), utc_date("ts").alias("day"))
        .agg(
            count("*").alias("n_values"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def approx_active_meters(readings: DataFrame) -> DataFrame:
    """Estimate distinct reporting meters per region, daily and over a trailing seven-day window."""
    # Hash the ids first because the HLL sketch ignores empty strings.
    daily_sketches = readings.groupBy(region(), utc_date("ts").alias("day")).agg(
        count("*").alias("n_readings"),
        hll_sketch_agg(xxhash64("meter_id"), LOG2_REGISTERS).alias("meters"),
    )
    window_7d = (
        Window.partitionBy("region").orderBy(unix_date("day")).rangeBetween(-6, 0)
    )
    return daily_sketches.select(
        "region",
        "day",
        "n_readings",
        hll_sketch_estimate("meters").alias("meters_1d"),
        hll_sketch_estimate(hll_union_agg("meters").over(window_7d)).alias("meters_7d"),
    )


def approx_chatty_meters(readings: DataFrame, share: float = 0.01) -> DataFrame:
    """Find heavy hitters: the meter ids that sent at least ``share`` of a day's readings.

    A frequent-items sketch with ``n`` counters has an error of at most ``3.5 / n`` of the rows.
    It is sized to keep that under a fifth of ``share``, and the reporting threshold is three
    quarters of ``share``. So no id that reaches ``share`` is missed, and none below half of it
    is returned.
    """
    share_threshold = 0.75 * share
    n_counters = round(20 / share)
    n_candidates = round(2 / share)
    top_k = call_function(
        "approx_top_k", col("meter_id"), lit(n_candidates), lit(n_counters)
    )
    return (
        readings.groupBy(utc_date("ts").alias("day"))
        .agg(top_k.alias("frequent"), count("*").alias("day_readings"))
        .select(
            "day", inline("frequent").alias("meter_id", "est_readings"), "day_readings"
        )
        .filter(col("est_readings") >= share_threshold * col("day_readings"))
    )
