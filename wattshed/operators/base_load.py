"""Decomposition of consumption into a per-meter base load and a daily curve shared by all meters.

A meter observed only in the evening appears to use more than one observed only at night. Fitting
``power = base(meter) * curve(hour)`` by alternating least squares makes them comparable.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    sort_array,
    struct,
    try_divide,
)

from wattshed.functions.time import utc_hour
from wattshed.sources.storage import materialize

HOURS = range(24)


def collect_hourly_cells(readings: DataFrame) -> DataFrame:
    """Return one row per meter, with ``avg_power`` per observed ``hour_of_day`` in ``cells``."""
    return (
        readings.filter(col("power").isNotNull())
        .groupBy("meter_id", utc_hour("ts").alias("hour_of_day"))
        .agg(avg("power").alias("avg_power"))
        .groupBy("meter_id")
        .agg(
            sort_array(collect_list(struct("hour_of_day", "avg_power"))).alias("cells")
        )
    )


def sum_over_cells(term: Callable[[Column], Column]) -> Column:
    return aggregate("cells", lit(0.0), lambda acc, cell: acc + term(cell))


def fit_base_load(curve: Sequence[float]) -> Column:
    """Return the least-squares base load for a meter's ``cells``, given the 24-hour curve."""
    weights = lit(list(curve))
    return _ratio_or_zero(
        sum_over_cells(lambda cell: cell["avg_power"] * weights[cell["hour_of_day"]]),
        sum_over_cells(lambda cell: weights[cell["hour_of_day"]] ** 2),
    )


def update_curve(meters: DataFrame, curve: Sequence[float]) -> list[float]:
    """Fit the base loads to ``curve``, then return the curve refitted to those base loads.

    Each base load depends only on its meter's row, so this is one scan shuffling 24 sums per task.
    """
    base_load = col("base_kw")
    curve_by_hour = dict(
        meters.withColumn("base_kw", fit_base_load(curve))
        .select(base_load, inline("cells"))
        .groupBy("hour_of_day")
        .agg(
            _ratio_or_zero(
                F.sum(col("avg_power") * base_load), F.sum(base_load * base_load)
            )
        )
        .collect()
    )
    return [curve_by_hour.get(hour, 0.0) for hour in HOURS]


def base_load_fit(readings: DataFrame, iterations: int = 10) -> DataFrame:
    """Return mean power, fitted base load and curve, and their product per meter and hour of day."""
    meters = materialize(collect_hourly_cells(readings))
    previous_curve = curve = [1.0 for _ in HOURS]
    for _ in range(iterations):
        previous_curve = curve
        curve = update_curve(meters, curve)
    return (
        meters.withColumn("base_kw", fit_base_load(previous_curve))
        .select("meter_id", inline("cells"), "base_kw")
        .withColumn("curve", lit(curve)[col("hour_of_day")])
        .withColumn("fitted_power", col("base_kw") * col("curve"))
    )


def _ratio_or_zero(dividend: Column, divisor: Column) -> Column:
    return coalesce(try_divide(dividend, divisor), lit(0.0))
