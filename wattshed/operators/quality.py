"""Data quality checks and repairs for missing measures, duplicates and missing readings."""

from __future__ import annotations

import operator
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bround,
    call_function,
    coalesce,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    map_from_entries,
    pmod,
    shiftright,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from wattshed.clock import DAY, as_utc
from wattshed.functions.meters import (
    REPORTING_INTERVAL,
    expected_current,
    expected_energy,
)
from wattshed.functions.time import intervals_since_epoch, utc_date
from wattshed.schemas import MEASURES, READING

# Maximum difference between reported and computed values, given the precision that meters send.
CURRENT_TOLERANCE = 0.05
ENERGY_TOLERANCE = 0.0001

SLOTS_PER_DAY = DAY // REPORTING_INTERVAL


def derive_measures(
    readings: DataFrame, interval: timedelta = REPORTING_INTERVAL
) -> DataFrame:
    """Fill missing current and energy from power and voltage, and flag the derived values."""
    power = F.col("power")
    current = bround(expected_current(power, F.col("voltage")), 3)
    energy = bround(expected_energy(power, interval), 6)
    return readings.withColumns(
        {
            "current_a": coalesce("current_a", current),
            "energy": coalesce("energy", energy),
            "current_derived": F.col("current_a").isNull() & current.isNotNull(),
            "energy_derived": F.col("energy").isNull() & energy.isNotNull(),
        }
    )


def measure_consistency(readings: DataFrame) -> DataFrame:
    """Count readings per meter that are incomplete or have out-of-tolerance current or energy."""
    power = F.col("power")
    current_error = F.abs(
        F.col("current_a") - expected_current(power, F.col("voltage"))
    )
    energy_error = F.abs(F.col("energy") - power / (SLOTS_PER_DAY / 24))
    is_incomplete = reduce(operator.or_, [F.col(name).isNull() for name in MEASURES])
    return readings.groupBy("meter_id").agg(
        count("*").alias("n_readings"),
        count_if(is_incomplete).alias("n_incomplete"),
        count_if(current_error > CURRENT_TOLERANCE).alias("n_bad_current"),
        count_if(energy_error > ENERGY_TOLERANCE).alias("n_bad_energy"),
    )


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """Keep the last stored reading per meter and timestamp, with a copy count and conflict flag.

    Uses an aggregate rather than a window, so partial aggregation reduces a heavily duplicated
    reading to one row per task before the shuffle.
    """
    measures = struct(*MEASURES)
    deduped = readings.groupBy("meter_id", "ts").agg(
        F.max(struct("id", *MEASURES)).alias("last"),
        count("*").alias("n_copies"),
        (F.min(measures) < F.max(measures)).alias("conflicting"),
    )
    return deduped.select("*", "last.*").select(
        *READING.names, "n_copies", "conflicting"
    )


def daily_completeness(
    readings: DataFrame, as_of: datetime, days: int = 28
) -> DataFrame:
    """Return the fraction of five-minute slots with a reading, per meter and recent full day.

    Every meter in the input gets a row for every day, so one that stopped reporting shows zeros.
    """
    last_day = as_utc(as_of).date() - DAY
    first_day = last_day - (days - 1) * DAY
    day = utc_date("ts")
    # Group out-of-range readings under a null day so that their meters stay in the output.
    day_in_range = when(day.between(lit(first_day), lit(last_day)), day).alias("day")
    slot = pmod(intervals_since_epoch(REPORTING_INTERVAL, "ts"), SLOTS_PER_DAY).cast(
        "int"
    )

    daily_counts = (
        readings.select("meter_id", day_in_range, slot.alias("slot"))
        .groupBy("meter_id", "day")
        .agg(
            count("*").alias("n_readings"),
            _count_distinct_below(SLOTS_PER_DAY, F.col("slot")).alias("n_slots"),
        )
    )
    # Each meter's map is bounded: it has at most one entry per day in the range.
    entry = when(
        F.col("day").isNotNull(), struct("day", struct("n_readings", "n_slots"))
    )
    counts_by_meter = daily_counts.groupBy("meter_id").agg(
        map_from_entries(collect_list(entry)).alias("calendar")
    )

    counts = try_element_at("calendar", F.col("day"))
    date_spine = explode(lit([first_day + n * DAY for n in range(days)]))
    return (
        counts_by_meter.withColumn("day", date_spine)
        .select(
            "meter_id",
            "day",
            zeroifnull(counts["n_readings"]).alias("n_readings"),
            zeroifnull(counts["n_slots"]).alias("n_slots"),
        )
        .withColumn("completeness", F.col("n_slots") / SLOTS_PER_DAY)
    )


def _count_distinct_below(limit: int, col: Column) -> Column:
    """Count the distinct values of ``col``, which must be in ``range(limit)``, with 64-bit masks.

    The bitmasks merge before the shuffle, whereas ``count_distinct`` would shuffle nearly every row.
    """
    word_index = shiftright(col, 6)
    bit = call_function("shiftleft", lit(1).cast("long"), col % 64)
    masks = [
        bit_or(when(word_index == n, bit).otherwise(0))
        for n in range((limit + 63) // 64)
    ]
    return reduce(operator.add, map(bit_count, masks)).cast("long")
