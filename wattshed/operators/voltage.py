"""Detection of voltage excursions: periods when a meter's voltage was outside the normal range."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    lit,
    spark_partition_id,
    when,
)

from wattshed.functions.time import is_within_duration, intervals_since_epoch
from wattshed.operators.continuity import MAX_GAP
from wattshed.sources.storage import materialize

# Ten percent either side of the nominal 230 V.
MIN_NORMAL_VOLTAGE = 207.0
MAX_NORMAL_VOLTAGE = 253.0


def voltage_excursions(
    readings: DataFrame,
    lowest: float = MIN_NORMAL_VOLTAGE,
    highest: float = MAX_NORMAL_VOLTAGE,
    max_silence: timedelta = MAX_GAP,
) -> DataFrame:
    """Return one row per run of a meter's consecutive readings that are all low or all high.

    An excursion ends at a normal reading or at a gap longer than ``max_silence``. Readings with
    a null voltage are ignored.

    To avoid skew, no task has to process a meter's full history. Readings are range-partitioned
    into evenly sized blocks, runs are found within each block, and only a block's first and last
    runs are considered for merging across blocks.
    """
    voltage = col("voltage")
    kind = (
        when(voltage < lowest, "low")
        .when(voltage > highest, "high")
        .otherwise("normal")
    )
    voltages = readings.filter(voltage.isNotNull()).select(
        "meter_id", "ts", "id", "voltage"
    )
    out_of_range = voltages.filter((voltage < lowest) | (voltage > highest))

    # Range bounds are fixed when the shuffle is planned, so a retried task gets the same block.
    single_reading_runs = (
        _filter_near_excursions(voltages, out_of_range, max_silence)
        .repartitionByRange("meter_id", "ts", "id")
        .select(
            "meter_id",
            spark_partition_id().alias("block"),
            kind.alias("kind"),
            col("ts").alias("first_ts"),
            col("id").alias("first_id"),
            col("ts").alias("last_ts"),
            lit(1).alias("n_readings"),
            voltage.alias("worst_voltage"),
        )
    )
    runs = _merge_adjacent_runs(single_reading_runs, "block", lit(True), max_silence)

    # Interior runs are complete, so each gets its own group; a meter's boundary runs share one.
    n_runs = F.max("run").over(Window.partitionBy("meter_id", "block"))
    is_interior = (col("run") > 1) & (col("run") < n_runs)
    runs = runs.withColumn("own_group", when(is_interior, col("first_id")))
    runs = runs.filter(col("own_group").isNull() | (col("kind") != "normal"))

    merged_runs = _merge_adjacent_runs(runs, "own_group", col("run") == 1, max_silence)
    return merged_runs.filter(col("kind") != "normal").select(
        "meter_id",
        "first_id",
        "kind",
        "first_ts",
        "last_ts",
        "n_readings",
        "worst_voltage",
    )


def _filter_near_excursions(
    voltages: DataFrame, out_of_range: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Keep the readings that share a meter and time slot with an out-of-range reading.

    Two out-of-range readings close enough to form an excursion fall in the same or adjacent slots,
    so any normal reading between them is kept, while the vast majority of readings are dropped.
    The slots are materialized so that Spark can broadcast them, or else split a skewed partition.
    """
    slot = intervals_since_epoch(max_gap, "ts").alias("slot")
    slots = materialize(out_of_range.select("meter_id", slot).distinct())
    return (
        voltages.select("*", slot)
        .join(slots, ["meter_id", "slot"], "left_semi")
        .drop("slot")
    )


def _merge_adjacent_runs(
    runs: DataFrame, group_col: str, is_mergeable: Column, max_gap: timedelta
) -> DataFrame:
    """Merge consecutive runs of the same kind within each meter and ``group_col`` value.

    A run extends the previous one if ``is_mergeable`` is true and the gap is at most ``max_gap``.
    """
    window = Window.partitionBy("meter_id", group_col).orderBy("first_ts", "first_id")
    extends_previous = (
        is_mergeable
        & (lag("kind").over(window) == col("kind"))
        & is_within_duration(max_gap, lag("last_ts").over(window), "first_ts")
    )
    return (
        runs.withColumn("opens", ~coalesce(extends_previous, lit(False)))
        .withColumn("run", count_if("opens").over(window))
        .groupBy("meter_id", group_col, "run", "kind")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.min(when(col("opens"), col("first_id"))).alias("first_id"),
            F.max("last_ts").alias("last_ts"),
            F.sum("n_readings").alias("n_readings"),
            _extreme_voltage("worst_voltage").alias("worst_voltage"),
        )
    )


def _extreme_voltage(voltage_col: str) -> Column:
    return when(col("kind") == "low", F.min(voltage_col)).otherwise(F.max(voltage_col))
