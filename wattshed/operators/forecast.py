"""Day-ahead forecast of hourly power for each meter.

Household load follows a daily pattern, so the forecast for an hour is the meter's historical mean
at that hour. Where readings are sparse or missing, the estimate is shrunk towards a prior: the
fleet's daily load curve scaled by the meter's base load.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    map_from_entries,
    sort_array,
    struct,
    timestamp_seconds,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from wattshed.clock import DAY, HOUR, MICROSECOND, SECOND, epoch_seconds, floor_time
from wattshed.functions.time import timestamp_lit, utc_hour
from wattshed.operators.base_load import HOURS, fit_base_load, update_curve
from wattshed.operators.filters import during
from wattshed.sources.storage import materialize

# Weight of the fleet prior, as an equivalent number of the meter's own readings.
FLEET_WEIGHT = 1.0
CURVE_ITERATIONS = 2


def load_forecast(readings: DataFrame, day: datetime) -> DataFrame:
    """Forecast hourly power on the UTC day of ``day`` for every meter with earlier readings.

    Returns ``predicted_power``, ``actual_power`` where the day's readings are already available,
    and the meter's historical mean as ``baseline_power`` for evaluating the forecast.
    """
    midnight = floor_time(day, DAY)
    meter_history = materialize(_aggregate_history(readings, midnight))
    curve = [1.0 for _ in HOURS]
    for _ in range(CURVE_ITERATIONS):
        curve = update_curve(meter_history, curve)

    hour = col("hour_of_day")
    hour_stats = try_element_at("hours", hour)
    fleet_prior = col("base_kw") * lit(curve)[hour]
    predicted = (zeroifnull(hour_stats["usable_sum"]) + FLEET_WEIGHT * fleet_prior) / (
        zeroifnull(hour_stats["n_usable"]) + FLEET_WEIGHT
    )
    return (
        meter_history.withColumn("base_kw", fit_base_load(curve))
        .withColumn("hour_of_day", explode(lit(list(HOURS))))
        .select(
            "meter_id",
            timestamp_seconds(
                hour.cast("long") * (HOUR // SECOND) + epoch_seconds(midnight)
            ).alias("hour"),
            "baseline_power",
            hour_stats["actual_power"].alias("actual_power"),
            F.round(predicted, 9).alias("predicted_power"),
        )
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the forecast and of its baseline."""
    actual = col("actual_power")
    return forecast.agg(
        count(actual).alias("n_scored"),
        avg(F.abs(col("predicted_power") - actual)).alias("forecast_error"),
        avg(F.abs(col("baseline_power") - actual)).alias("baseline_error"),
    )


def _aggregate_history(readings: DataFrame, midnight: datetime) -> DataFrame:
    """Aggregate hourly history and forecast-day actuals into one row per meter, in one scan."""
    power = col("power")
    is_past = col("ts") < timestamp_lit(midnight)
    is_usable = is_past & (F.abs(power) < math.inf)
    hourly_stats = (
        during(readings, None, midnight + DAY - MICROSECOND)
        .filter(power.isNotNull())
        .groupBy("meter_id", utc_hour("ts").alias("hour_of_day"))
        .agg(
            count_if(is_past).alias("n_past"),
            F.sum(when(is_past, power)).alias("past_sum"),
            count_if(is_usable).alias("n_usable"),
            F.sum(when(is_usable, power)).alias("usable_sum"),
            avg(when(~is_past, power)).alias("actual_power"),
        )
        .withColumn("avg_power", try_divide("usable_sum", "n_usable"))
    )
    hourly_mean = when(col("n_usable") > 0, struct("hour_of_day", "avg_power"))
    map_entry = struct("hour_of_day", struct("n_usable", "usable_sum", "actual_power"))
    return (
        hourly_stats.groupBy("meter_id")
        .agg(
            try_divide(F.sum("past_sum"), F.sum("n_past")).alias("baseline_power"),
            sort_array(collect_list(hourly_mean)).alias("cells"),
            map_from_entries(collect_list(map_entry)).alias("hours"),
        )
        .filter(col("baseline_power").isNotNull())
    )
