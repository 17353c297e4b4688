"""Rollup transformations: totals per meter and time bucket, and the reports built on them.

Totals (``schemas.BUCKET_TOTALS``) hold sums, counts and maxima. These can be merged across
batches and finer buckets, so a mean is always over readings and never a mean of means.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from wattshed.clock import MICROSECOND, floor_time
from wattshed.functions.time import time_bucket, utc_month
from wattshed.operators.filters import during, filter_meter, filter_lookback
from wattshed.operators.power import meter_power
from wattshed.policies import METER_LOOKBACK

BUCKET_KEY = ["meter_id", "bucket"]


def bucket_totals(
    readings: DataFrame, width: timedelta, extra: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate readings into totals per meter and bucket, with any ``extra`` aggregates."""
    return readings.groupBy("meter_id", time_bucket(width, "ts").alias("bucket")).agg(
        count("*").alias("n_readings"),
        count("power").alias("n_power"),
        F.sum("power").alias("sum_power"),
        F.max("power").alias("max_power"),
        F.sum("energy").alias("total_energy"),
        *extra,
    )


def add_totals(
    totals: DataFrame, width: timedelta | None = None, extra: Sequence[Column] = ()
) -> DataFrame:
    """Merge totals into one row per meter and bucket, optionally at a coarser ``width``."""
    bucket = (
        col("bucket") if width is None else time_bucket(width, "bucket").alias("bucket")
    )
    return totals.groupBy("meter_id", bucket).agg(
        F.sum("n_readings").alias("n_readings"),
        F.sum("n_power").alias("n_power"),
        F.sum("sum_power").alias("sum_power"),
        F.max("max_power").alias("max_power"),
        F.sum("total_energy").alias("total_energy"),
        *extra,
    )


def finalize_totals(totals: DataFrame, *extra: Column | str) -> DataFrame:
    """Convert totals to report columns: ``meter_id, bucket, avg_power, max_power, total_energy``."""
    avg_power = try_divide("sum_power", "n_power").alias("avg_power")
    return totals.select(*BUCKET_KEY, avg_power, "max_power", "total_energy", *extra)


def rollup(readings: DataFrame, width: timedelta) -> DataFrame:
    """Return mean power, peak power and total energy per meter and non-empty bucket."""
    return finalize_totals(bucket_totals(readings, width))


def meter_power_from_rollup(
    totals: DataFrame, width: timedelta, as_of: datetime, meter_id: str | None = None
) -> DataFrame:
    """Return mean power per meter and bucket from stored totals, over the lookback for ``width``.

    Buckets are filtered by start time, so one that straddles the lookback cutoff is excluded.
    """
    recent = filter_lookback(
        filter_meter(totals, meter_id), as_of, METER_LOOKBACK[width], "bucket"
    )
    return finalize_totals(recent).select(*BUCKET_KEY, "avg_power")


def raw_vs_rollup(
    readings: DataFrame,
    totals: DataFrame,
    width: timedelta,
    as_of: datetime,
    meter_id: str | None = None,
) -> DataFrame:
    """Left join mean power from raw readings to the rollup's value for each meter and bucket."""
    if meter_id is not None and not meter_id.strip():
        raise ValueError("the meter id is blank; leave it out to compare every meter")
    raw_power = meter_power(readings, width, as_of, meter_id)
    rollup_power = meter_power_from_rollup(totals, width, as_of, meter_id).select(
        *BUCKET_KEY,
        lit(True).alias("in_rollup"),
        col("avg_power").alias("rollup_avg_power"),
    )
    return (
        raw_power.withColumnRenamed("avg_power", "raw_avg_power")
        .join(rollup_power, BUCKET_KEY, "left")
        .fillna({"in_rollup": False})
    )


def union_with_recent_readings(
    totals: DataFrame, readings: DataFrame, width: timedelta, refreshed_until: datetime
) -> DataFrame:
    """Union stored totals before ``refreshed_until`` with raw readings aggregated from then on."""
    boundary = floor_time(refreshed_until, width)
    stored_totals = during(totals, None, boundary - MICROSECOND, "bucket")
    recent_totals = bucket_totals(during(readings, boundary), width)
    return finalize_totals(stored_totals, lit("rollup").alias("source")).unionByName(
        finalize_totals(recent_totals, lit("raw").alias("source"))
    )


def monthly_energy_from_rollup(daily_totals: DataFrame) -> DataFrame:
    """Aggregate daily totals into energy, peak power and days with data per meter and month."""
    return daily_totals.groupBy("meter_id", utc_month("bucket").alias("month")).agg(
        F.sum("total_energy").alias("total_energy"),
        F.max("max_power").alias("max_power"),
        count("*").alias("n_days"),
    )
