"""Standard query workloads and benchmarks for comparing table layouts."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wattshed import clock
from wattshed.clock import DAY, HOUR, floor_time
from wattshed.operators.energy import (
    energy_by_meter_and_month,
    monthly_energy_per_meter,
)
from wattshed.operators.filters import sort_series, union_labelled
from wattshed.operators.power import (
    PEAK_LOOKBACK,
    hourly_power_today,
    mean_power_by,
    meter_power,
    peak_periods,
    power_summary,
)
from wattshed.operators.timings import RAW_PREFIX, ROLLUP_PREFIX, timing_pivot
from wattshed.policies import METER_LOOKBACK
from wattshed.schemas import TIMED_RUN
from wattshed.sources.csv_files import read_timing_logs, write_csv, write_timing_log
from wattshed.sources.readings import ReadingsTable
from wattshed.sources.rollups import RollupTable
from wattshed.sources.storage import Location, materialize

DEFAULT_RUNS = 3

RESULT_COLUMNS = (
    "query_id",
    "meter_id",
    "period",
    "n_readings",
    "avg_power",
    "max_power",
    "min_power",
    "total_energy",
)


class Query(NamedTuple):
    query_id: str
    description: str
    build: Callable[[], DataFrame]


def baseline_workload(table: ReadingsTable, as_of: datetime) -> list[Query]:
    """Return the four baseline queries, covering one-day, one-week and full table scans.

    Each query lists its files at build time, because file listing is part of a layout's cost.
    """
    scan_today = partial(table.scan, floor_time(as_of, DAY))
    scan_week = partial(table.scan, as_of - PEAK_LOOKBACK)
    return [
        Query(
            "Q1",
            "Mean power by hour today",
            lambda: hourly_power_today(scan_today(), as_of),
        ),
        Query(
            "Q2",
            "Peak quarter hours of the week",
            lambda: peak_periods(scan_week(), as_of),
        ),
        Query(
            "Q3",
            "Energy by meter and month",
            lambda: monthly_energy_per_meter(table.scan()),
        ),
        Query("Q4", "Power over the whole table", lambda: power_summary(table.scan())),
    ]


def rollup_workload(
    raw: ReadingsTable, rollups: Iterable[RollupTable], meter_id: str, as_of: datetime
) -> list[Query]:
    """Return two queries per rollup for one meter's series: from raw data and from the rollup."""
    if not meter_id.strip():
        raise ValueError("the meter id is blank")

    def build_raw_series(width: timedelta) -> DataFrame:
        recent_df = raw.scan(as_of - METER_LOOKBACK[width])
        return sort_series(meter_power(recent_df, width, as_of, meter_id), "bucket")

    queries = []
    for rollup in rollups:
        count, unit = rollup.policy.label.split()
        suffix = count + unit[0].upper()
        title = f"One meter's power per {rollup.policy.label}"
        from_raw = partial(build_raw_series, rollup.policy.width)
        from_rollup = partial(rollup.meter_series, as_of, meter_id)
        queries.append(
            Query(RAW_PREFIX + suffix, f"{title}, from raw readings", from_raw)
        )
        queries.append(
            Query(ROLLUP_PREFIX + suffix, f"{title}, from the rollup", from_rollup)
        )
    return queries


def baseline_results(table: ReadingsTable, as_of: datetime) -> DataFrame:
    """Union the unsorted results of the four baseline queries, with null for missing columns."""
    readings_df = table.scan()
    results = {
        "Q1": mean_power_by(table.scan(floor_time(as_of, DAY)), HOUR, "period"),
        "Q2": peak_periods(table.scan(as_of - PEAK_LOOKBACK), as_of),
        "Q3": energy_by_meter_and_month(readings_df).withColumnRenamed(
            "month", "period"
        ),
        "Q4": power_summary(readings_df),
    }
    return union_labelled("query_id", results).select(*RESULT_COLUMNS)


def time_workload(
    workload: Sequence[Query], output: Location, runs: int = DEFAULT_RUNS
) -> Location:
    """Run the workload sequentially ``runs`` times and return the timing log directory.

    Each timing covers file listing, planning and full execution. Results are written to the noop
    sink rather than collected. The query plan of each run is saved under ``output/plans``.
    """
    if runs < 1:
        raise ValueError("a benchmark needs at least one run")
    session_start, timings = clock.now(), []
    for run in range(1, runs + 1):
        for query_id, description, build in workload:
            start_time = time.perf_counter()
            result_df = build()
            result_df.write.format("noop").mode("overwrite").save()
            elapsed_ms = (time.perf_counter() - start_time) * 1000

            plan_file = output / "plans" / f"{query_id}_run{run}.txt"
            plan_file.write_text(explain_string(result_df))
            timings.append(
                (query_id, description, run, elapsed_ms, str(plan_file), session_start)
            )
    timings_df = output.spark.createDataFrame(timings, TIMED_RUN)
    write_timing_log(timings_df, output / "timings", single_file=True)
    return output / "timings"


def time_layouts(
    layouts: Mapping[str, ReadingsTable],
    output: Location,
    as_of: datetime,
    runs: int = DEFAULT_RUNS,
) -> DataFrame:
    """Benchmark the baseline queries on each table sequentially and return the timing logs."""
    log_paths = {
        name: time_workload(baseline_workload(table, as_of), output / name, runs)
        for name, table in layouts.items()
    }
    return read_timing_logs(output.spark, log_paths)


def write_timing_pivot(
    spark: SparkSession, logs: Mapping[str, str | Location], output: str | Location
) -> DataFrame:
    """Pivot the timing logs to mean run time by query and layout; write and return the result."""
    pivot_df = materialize(
        timing_pivot(read_timing_logs(spark, logs), list(logs))
    ).orderBy("query_id")
    write_csv(pivot_df, output, single_file=True)
    return pivot_df


def explain_string(df: DataFrame) -> str:
    """Return the output of ``df.explain("formatted")`` as a string."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")
