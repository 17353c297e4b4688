"""Detection of power outliers per meter and hour of day.

One large spike inflates the standard deviation enough to mask smaller ones, so the three-sigma
test is repeated on the readings that remain after each pass (sigma clipping).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, stddev_samp, when, xxhash64

from wattshed.functions.time import utc_hour
from wattshed.operators.filters import union_all
from wattshed.operators.skew import find_hot_keys, salted_join
from wattshed.sources.storage import materialize

GROUP = ["meter_id", "hour_of_day"]

# Tolerance that keeps floating-point error from flagging a reading exactly on the threshold.
EPSILON = 1e-9


def power_outliers(
    readings: DataFrame, max_passes: int = 5, sigmas: float = 3.0
) -> DataFrame:
    """Return the readings removed by sigma clipping, each with the pass that detected it.

    Each pass computes per-group thresholds and joins them back, salting hot meters to limit skew.
    A group with no outliers has converged and is excluded from later passes.
    """
    remaining = readings.filter(col("power").isNotNull()).select(
        "id", "meter_id", "ts", "power", utc_hour("ts").alias("hour_of_day")
    )
    outlier_dfs = [_tag_with_round(remaining.limit(0), 0)]
    for pass_no in range(1, max_passes + 1):
        thresholds = materialize(_compute_thresholds(remaining, sigmas))
        outlier_groups = thresholds.filter(
            _is_outlier("lowest") | _is_outlier("highest")
        )
        if outlier_groups.isEmpty():
            break
        joined = salted_join(
            remaining,
            outlier_groups,
            find_hot_keys(thresholds, *GROUP),
            by=xxhash64("id"),
        )
        flagged = materialize(
            joined.select(*remaining.columns, _is_outlier("power").alias("too_far"))
        )
        outlier_dfs.append(_tag_with_round(flagged.filter("too_far"), pass_no))
        remaining = flagged.filter("NOT too_far").drop("too_far")
    return union_all(outlier_dfs)


def _compute_thresholds(df: DataFrame, sigmas: float) -> DataFrame:
    """Compute each group's mean and allowed deviation, which is null if all readings are equal."""
    min_power = F.min("power")
    max_power = F.max("power")
    return df.groupBy(*GROUP).agg(
        count("*").alias("n_rows"),
        min_power.alias("lowest"),
        max_power.alias("highest"),
        avg("power").alias("mean"),
        when(min_power < max_power, sigmas * stddev_samp("power") + EPSILON).alias(
            "reach"
        ),
    )


def _is_outlier(power_col: str) -> Column:
    return F.abs(col(power_col) - col("mean")) > col("reach")


def _tag_with_round(df: DataFrame, pass_no: int) -> DataFrame:
    return df.select(
        "id", "meter_id", "ts", "power", lit(pass_no).alias("found_in_round")
    )
