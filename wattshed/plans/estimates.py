"""Sketches and fitted models over a dataset's readings. These have no equivalent SQL query."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattshed.operators import base_load, clusters, forecast, outliers, sketches
from wattshed.plans.snapshot import AS_OF
from wattshed.sources.dataset import read_readings


def approx_power_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentiles of power per region and day."""
    return sketches.approx_power_quantiles(read_readings(spark, data_dir))


def approx_active_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reporting meters per region, daily and over a trailing seven-day window."""
    return sketches.approx_active_meters(read_readings(spark, data_dir))


def approx_chatty_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: the meter ids that sent at least 1% of a day's readings."""
    return sketches.approx_chatty_meters(read_readings(spark, data_dir))


def base_load_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose consumption into a base load per meter and one shared daily curve."""
    return base_load.base_load_fit(read_readings(spark, data_dir))


def power_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings whose power is an outlier for their meter and hour of day."""
    return outliers.power_outliers(read_readings(spark, data_dir))


def load_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group meters into four clusters by the shape of their daily load profile."""
    return clusters.load_profile_clusters(read_readings(spark, data_dir))


def load_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Forecast today's hourly power per meter from previous days, alongside the actual values."""
    return forecast.load_forecast(read_readings(spark, data_dir), as_of)


def load_forecast_errors(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the mean absolute error of today's forecast and of a per-meter mean baseline."""
    return forecast.forecast_errors(load_forecast(spark, data_dir, as_of))
