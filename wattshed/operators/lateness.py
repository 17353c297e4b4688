"""Reports on late-arriving readings and the rollup buckets they leave stale."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from wattshed.clock import DAY, HOUR, MICROSECOND
from wattshed.functions.meters import region
from wattshed.functions.time import timestamp_lit, is_within_duration, time_bucket
from wattshed.operators.energy import total_energy
from wattshed.operators.filters import during, union_labelled
from wattshed.operators.rollups import bucket_totals
from wattshed.policies import POLICIES, RefreshPolicy, common_bucket_width
from wattshed.sources.storage import materialize

# Maximum delay for each band. The values match the refresh window offsets.
DELAY_BANDS = {
    "1 hour": HOUR,
    "3 days": 3 * DAY,
    "7 days": 7 * DAY,
    "30 days": 30 * DAY,
}


def arrival_lateness(arrivals: DataFrame) -> DataFrame:
    """Aggregate each region's readings by the delay between event time and arrival time."""
    band = when(col("received_at") < col("ts"), "ahead")
    for name, max_delay in DELAY_BANDS.items():
        band = band.when(is_within_duration(max_delay, "ts", "received_at"), name)
    band_stats = arrivals.groupBy(region(), band.otherwise("older").alias("band")).agg(
        count("*").alias("n_readings"),
        count_distinct("meter_id").alias("n_meters"),
        total_energy(),
    )
    region_total = F.sum("n_readings").over(Window.partitionBy("region"))
    return band_stats.withColumn("share", col("n_readings") / region_total)


def totals_for_late_meter_days(
    stored: DataFrame,
    late: DataFrame,
    width: timedelta,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return the bucket totals of ``stored`` for the meter-days that have a ``late`` reading.

    Buckets are at most a day wide, so this covers every bucket a late reading can affect. The date
    range filter prunes older history from the scan. If the keys are small enough to broadcast,
    Spark pushes the semi join below the aggregation; otherwise hot meters are aggregated first.
    """
    late_keys = materialize(
        late.select("meter_id", time_bucket(DAY, "ts").alias("day")).distinct()
    )
    min_us, max_us = late_keys.agg(
        unix_micros(F.min("day")), unix_micros(F.max("day"))
    ).first()
    if min_us is None:
        return bucket_totals(stored.limit(0), width, extra_aggs)
    in_range = during(stored, min_us, max_us + DAY // MICROSECOND - 1)
    return (
        bucket_totals(in_range, width, extra_aggs)
        .withColumn("day", time_bucket(DAY, "bucket"))
        .join(late_keys, ["meter_id", "day"], "left_semi")
        .drop("day")
    )


def find_stale_buckets(
    stored: DataFrame,
    late: DataFrame,
    run_at: datetime,
    policies: Sequence[RefreshPolicy] = POLICIES,
) -> DataFrame:
    """Return buckets with a ``late`` reading that fall outside the refresh window at ``run_at``.

    ``stored`` holds the readings already reflected in the rollups. Readings are aggregated once
    at the finest bucket width, and those totals are then rolled up to each policy's width.
    """
    base_width = common_bucket_width(policies)
    totals = {
        "stored": totals_for_late_meter_days(stored, late, base_width),
        "late": bucket_totals(late, base_width),
    }
    base_totals = union_labelled("origin", totals).withColumnRenamed("bucket", "slot")

    policy_buckets = []
    for policy in policies:
        start, end = policy.window(run_at)
        bucket = time_bucket(policy.width, "slot")
        reason = when(bucket < timestamp_lit(start), "too_old").when(
            bucket >= timestamp_lit(end), "too_recent"
        )
        policy_buckets.append(
            struct(
                lit(policy.label).alias("width"),
                bucket.alias("bucket"),
                reason.alias("reason"),
            )
        )

    is_late = col("origin") == "late"
    n_readings = col("n_readings")
    return (
        base_totals.select("*", inline(array(*policy_buckets)))
        .filter(col("reason").isNotNull())
        .groupBy("width", "meter_id", "bucket", "reason")
        .agg(
            F.sum(when(is_late, 0).otherwise(n_readings)).alias("n_stored"),
            F.sum(when(is_late, n_readings).otherwise(0)).alias("n_missed"),
            F.sum(when(~is_late, col("total_energy"))).alias("stored_energy"),
            F.sum("total_energy").alias("true_energy"),
        )
        .filter(col("n_missed") > 0)
    )
