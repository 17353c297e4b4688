"""An exact median that, unlike Spark's built-in, does not collect a group's values in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    percentile_approx,
    pmod,
    sequence,
    when,
)

from wattshed.sources.storage import materialize

SKETCH_ACCURACY = 10_000
N_SALTS = 16


def exact_median(
    df: DataFrame,
    key_col: str,
    value_col: str,
    output_col: str,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Return the median of ``value_col`` per ``key_col`` as ``output_col``.

    Null values are ignored, and keys with only null values are omitted.

    A quantile sketch first gives lower and upper bounds for each group's median. Values outside
    the bounds are only counted. The distinct values within them, roughly ``8 / accuracy`` of the
    group, are sorted, and cumulative counts identify the values at the middle ranks.
    """
    values = df.select(key_col, col(value_col).alias("value")).filter(
        col("value").isNotNull()
    )
    margin = 3 / accuracy
    quantiles = [max(0.5 - margin, 0.0), min(0.5 + margin, 1.0)]
    # Salt the join to spread hot keys across tasks in case the bounds are too large to broadcast.
    bounds = materialize(
        values.groupBy(key_col)
        .agg(percentile_approx("value", quantiles, accuracy).alias("bracket"))
        .withColumn("salt", explode(sequence(lit(0), lit(N_SALTS - 1))))
    )

    value = col("value")
    lower = col("bracket")[0]
    upper = col("bracket")[1]
    side = when(value < lower, -1).when(value > upper, 1).otherwise(0)
    bins = (
        values.withColumn("salt", pmod(F.hash("value"), N_SALTS))
        .join(bounds, [key_col, "salt"])
        .groupBy(key_col, side.alias("side"), when(side == 0, value).alias("inner"))
        .agg(
            count("*").alias("n"),
            F.min("value").alias("least"),
            F.max("value").alias("most"),
        )
    )

    key_window = Window.partitionBy(key_col)
    ranked = bins.withColumns(
        {
            "last_rank": F.sum("n").over(key_window.orderBy("side", "inner")),
            "middle": (F.sum("n").over(key_window) + 1) / 2,
            # In a small group, a middle rank can fall just outside the bounds.
            "nearest": when(col("side") < 0, col("most")).otherwise(col("least")),
        }
    )
    ends_at_or_after_middle = col("last_rank") >= floor("middle")
    starts_at_or_before_middle = col("last_rank") - col("n") < ceil("middle")
    median_bins = ranked.filter(ends_at_or_after_middle & starts_at_or_before_middle)
    return median_bins.groupBy(key_col).agg(avg("nearest").alias(output_col))
