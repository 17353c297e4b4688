"""Queries for the operations dashboard panels. Time ranges are inclusive at both ends."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, try_divide, when

from wattshed import clock
from wattshed.clock import DAY, QUARTER_HOUR
from wattshed.functions.meters import region
from wattshed.functions.time import time_bucket, utc_month
from wattshed.operators.energy import energy_by_region_and_month
from wattshed.operators.filters import (
    during,
    filter_meter,
    sort_series,
    union_all,
    union_labelled,
)
from wattshed.operators.footprint import compression_ratio, storage_stats
from wattshed.operators.power import mean_power_by, power_points
from wattshed.operators.timings import (
    layout_ranking,
    mean_execution_times,
    rollup_speedup,
    timing_change,
)
from wattshed.schemas import DOUBLE, STRING, struct

DEFAULT_RANGE = 30 * DAY

PERFORMANCE_METRIC_SCHEMA = struct(
    subject=STRING,
    layout=STRING,
    phase=STRING,
    baseline=DOUBLE,
    measured=DOUBLE,
    value=DOUBLE,
)


def resolve_time_range(
    start: datetime | None = None, end: datetime | None = None
) -> tuple[datetime, datetime]:
    """Return the UTC range, defaulting ``end`` to now and ``start`` to 30 days before ``end``."""
    end = clock.as_utc(end or clock.now())
    start = clock.as_utc(start or end - DEFAULT_RANGE)
    if start > end:
        raise ValueError(f"the range starts at {start}, after its end at {end}")
    return start, end


def meter_or_fleet_series(
    readings: DataFrame, start: datetime, end: datetime, meter_id: str = ""
) -> DataFrame:
    """Return a meter's raw power, or fleet-wide 15-minute means if ``meter_id`` is empty.

    This prevents a blank meter filter from sending every meter's raw readings to the browser.
    """
    return _series_points(during(readings, start, end), meter_id).orderBy("time")


def daily_energy_range(
    readings: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return daily total energy across all meters within the range."""
    by_day = during(readings, start, end).groupBy(time_bucket(DAY, "ts").alias("time"))
    return sort_series(by_day.agg(F.sum("energy").alias("value")), "time")


def daily_power_range(readings: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return daily mean power across all meters within the range."""
    daily_means = mean_power_by(during(readings, start, end), DAY, "time")
    return sort_series(daily_means.withColumnRenamed("avg_power", "value"), "time")


def region_energy_range(
    readings: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return total energy by region and month within the range."""
    return energy_by_region_and_month(during(readings, start, end))


def dashboard_series(
    readings: DataFrame,
    catalog: DataFrame,
    files: DataFrame,
    timings: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    meter_id: str = "",
) -> DataFrame:
    """Return all six panels as ``panel, series, time, value``, resolving the time range once."""
    start, end = resolve_time_range(start, end)
    series = _series_points(during(readings, start, end), meter_id)
    chunk_count = col("chunk_count").cast("double")
    panels = {
        "meter_series": series.select(col("meter_id").alias("series"), "time", "value"),
        "storage": storage_stats(catalog, files).select(
            col("table_name").alias("series"), chunk_count.alias("value")
        ),
        "timings": mean_execution_times(timings, "query_id").toDF("series", "value"),
    }
    return union_all(
        [union_labelled("panel", panels), _fleet_panels(during(readings, start, end))]
    )


def performance_panel(timings: DataFrame, files: DataFrame) -> DataFrame:
    """Compare ``baseline`` and ``measured`` metrics for rollups, layouts and compression.

    ``value`` is their ratio, or a percentage for the change in run time. ``layout`` and ``phase``
    are null for metrics that are not grouped by them.
    """

    def to_metrics(
        df: DataFrame, subject_col: str, *metric_cols: Column | str
    ) -> DataFrame:
        labels = [col(n) if n in df.columns else lit(None) for n in ("layout", "phase")]
        named = df.select(subject_col, *labels, *metric_cols).toDF(
            *PERFORMANCE_METRIC_SCHEMA.names
        )
        return named.select(
            [col(f.name).cast(f.dataType) for f in PERFORMANCE_METRIC_SCHEMA]
        )

    fastest_ms = F.min("avg_ms").over(Window.partitionBy("phase", "query_id"))
    speedups = rollup_speedup(timings)
    ranking = layout_ranking(timings)
    changes = timing_change(timings)
    compression = compression_ratio(files)
    panels = {
        "rollup_speedup": to_metrics(
            speedups, "pair", "raw_ms", "rollup_ms", "speedup"
        ),
        "layout_ranking": to_metrics(
            ranking, "query_id", fastest_ms, "avg_ms", "slowdown"
        ),
        "timing_change": to_metrics(
            changes, "query_id", "before_ms", "after_ms", "pct_change"
        ),
        "compression_ratio": to_metrics(
            compression, "table_name", "bytes_before", "bytes_after", "ratio"
        ),
    }
    return union_labelled("panel", panels)


def _series_points(readings: DataFrame, meter_id: str) -> DataFrame:
    if meter_id:
        return power_points(filter_meter(readings, meter_id))
    return mean_power_by(readings, QUARTER_HOUR, "time").select(
        "time",
        col("avg_power").alias("value"),
        lit(None).cast("string").alias("meter_id"),
    )


def _fleet_panels(readings: DataFrame) -> DataFrame:
    """Compute the three fleet-wide aggregate panels in a single scan of the readings."""
    daily_totals = readings.groupBy(region(), time_bucket(DAY, "ts").alias("day")).agg(
        F.sum("energy").alias("energy"),
        F.sum("power").alias("power"),
        count("power").alias("n_power"),
    )
    panel_keys = {
        "daily_energy": (lit(None), col("day")),
        "daily_power": (lit(None), col("day")),
        "region_energy": (col("region"), utc_month("day")),
    }
    grouping_keys = [
        F.struct(lit(panel).alias("panel"), series.alias("series"), time.alias("time"))
        for panel, (series, time) in panel_keys.items()
    ]
    mean_power = try_divide(F.sum("power"), F.sum("n_power"))
    value = when(col("panel") == "daily_power", mean_power).otherwise(F.sum("energy"))
    return (
        daily_totals.select("*", inline(array(*grouping_keys)))
        .groupBy("panel", "series", "time")
        .agg(value.alias("value"))
    )
