"""Fleet-wide streaming metrics: the power time series with its peaks, and energy by region.

Both are streaming aggregations without a watermark, so late readings are never dropped. This is
safe because their state grows with time, not with the number of meters: 96 rows per day for the
power series, and one row per region per day for energy.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, trunc, year
from pyspark.sql.streaming import StreamingQuery

from wattshed import clock
from wattshed.clock import QUARTER_HOUR, WEEK
from wattshed.functions.meters import region
from wattshed.functions.time import time_bucket, utc_date
from wattshed.operators.energy import total_energy
from wattshed.operators.filters import filter_lookback
from wattshed.operators.power import PEAK_LOOKBACK, ranked_peaks
from wattshed.schemas import BIGINT, DATE, DOUBLE, INT, STRING, TIMESTAMP, struct
from wattshed.sources.storage import Location
from wattshed.sources.tables import ChunkedTable, FileLayout, PartitionedTable
from wattshed.streaming.batches import start_small_aggregate

POWER_SERIES = struct(period=TIMESTAMP, n_readings=BIGINT, avg_power=DOUBLE)
PEAKS = struct(POWER_SERIES, peak_rank=INT)
REGION_ENERGY = struct(
    region=STRING,
    day=DATE,
    n_readings=BIGINT,
    total_energy=DOUBLE,
    month_to_date=DOUBLE,
)


def power_series_table(spark: SparkSession, path: str | Location) -> ChunkedTable:
    return ChunkedTable(
        spark, path, POWER_SERIES, "period", WEEK, FileLayout(("period",))
    ).create()


def peaks_table(spark: SparkSession, path: str | Location) -> ChunkedTable:
    return ChunkedTable(spark, path, PEAKS, "period", WEEK, FileLayout(("peak_rank",)))


def stream_peak_periods(
    readings: DataFrame,
    series: ChunkedTable,
    peaks: ChunkedTable,
    checkpoint: str | Location,
    every: timedelta | None = None,
    now: Callable[[], datetime] = clock.now,
) -> StreamingQuery:
    """Maintain the fleet's 15-minute average power and the top ten periods of the past week.

    The series begins one week before the job starts. The ranking window slides with ``now``.
    """

    def write_batch(updates_df: DataFrame) -> None:
        series.upsert(updates_df, ["period"])
        past_week_df = series.scan(
            clock.floor_time(now() - PEAK_LOOKBACK, QUARTER_HOUR)
        )
        peaks.overwrite(ranked_peaks(past_week_df))

    periods_df = (
        filter_lookback(readings, now(), PEAK_LOOKBACK)
        .groupBy(time_bucket(QUARTER_HOUR, "ts").alias("period"))
        .agg(count("*").alias("n_readings"), avg("power").alias("avg_power"))
    )
    return start_small_aggregate(periods_df, write_batch, checkpoint, every)


def region_energy_table(spark: SparkSession, path: str | Location) -> PartitionedTable:
    """Return the table of daily energy per region, partitioned by month (``month=202503``)."""
    month = (year("day") * 100 + F.month("day")).cast("long")
    layout = FileLayout(("region", "day"))
    return PartitionedTable(spark, path, REGION_ENERGY, "month", month, layout).create()


def stream_region_energy(
    readings: DataFrame,
    table: PartitionedTable,
    checkpoint: str | Location,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain daily and month-to-date energy totals for each region.

    A late reading also changes the running totals of later days, so its whole month is rewritten.
    """

    def recompute_month_to_date(
        existing_df: DataFrame, updates_df: DataFrame
    ) -> DataFrame:
        unchanged_df = existing_df.drop("month_to_date").join(
            updates_df, ["region", "day"], "left_anti"
        )
        month_window = Window.partitionBy("region", trunc("day", "month")).orderBy(
            "day"
        )
        merged_df = unchanged_df.unionByName(updates_df)
        return merged_df.withColumn(
            "month_to_date", F.sum("total_energy").over(month_window)
        )

    def write_batch(updates_df: DataFrame) -> None:
        table.merge(updates_df, recompute_month_to_date)

    daily_df = readings.groupBy(region(), utc_date("ts").alias("day")).agg(
        count("*").alias("n_readings"), total_energy()
    )
    return start_small_aggregate(daily_df, write_batch, checkpoint, every)
