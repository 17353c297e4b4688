"""Commands that query stored readings and benchmark those queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattshed.cli.commands import (
    AT_ARG,
    METER_ID_ARG,
    OUTPUT_ARG,
    ROLLUPS_ARG,
    TABLE_ARG,
    argument,
    command,
    flag_argument,
    timestamp_argument,
    named_paths_argument,
)
from wattshed.clock import DAY, HOUR
from wattshed.jobs import benchmark, study
from wattshed.jobs.chunking import file_listing, table_catalog
from wattshed.operators import (
    base_load,
    clusters,
    continuity,
    energy,
    forecast,
    outliers,
    power,
    quality,
    sketches,
    voltage,
)
from wattshed.operators import dashboard as panels
from wattshed.operators.filters import filter_meter
from wattshed.operators.timings import timing_change, timing_stats
from wattshed.schemas import READING, TIMED_RUN
from wattshed.sources.csv_files import read_timing_logs
from wattshed.sources.dataset import read_current_files, read_table
from wattshed.sources.readings import ReadingsTable
from wattshed.sources.rollups import rollup_tables
from wattshed.sources.storage import Location, empty_dataframe
from wattshed.sources.views import register_views

START = timestamp_argument("--start", "the first time to read")
END = timestamp_argument("--end", "the last time to read")
METER_ID = argument("meter_id", "the meter to query")
RUNS = argument(
    "--runs", "how often to run each query", type=int, default=benchmark.DEFAULT_RUNS
)

# Reports that depend only on the readings.
TIMELESS_REPORTS = (
    base_load.base_load_fit,
    clusters.load_profile_clusters,
    continuity.fill_gaps,
    continuity.online_spells,
    continuity.reading_gaps,
    energy.monthly_energy_per_meter,
    energy.top_meters_by_region,
    energy.weekly_energy_trend,
    outliers.power_outliers,
    power.count_rows,
    power.daily_load_profile,
    power.monthly_peak_demand,
    power.power_summary,
    power.region_peak_load,
    quality.derive_measures,
    quality.measure_consistency,
    sketches.approx_active_meters,
    sketches.approx_chatty_meters,
    sketches.approx_power_quantiles,
    voltage.voltage_excursions,
)

# Reports that also take an as-of time, mapped to their maximum lookback (None if unbounded).
CLOCKED_REPORTS = {
    energy.hourly_today_vs_yesterday: 2 * DAY,
    energy.monthly_energy_by_region: 366 * DAY,
    energy.today_vs_yesterday: 2 * DAY,
    forecast.load_forecast: None,
    power.daily_power_trend: 28 * DAY,
    power.hourly_power_today: DAY,
    power.peak_periods: power.PEAK_LOOKBACK,
    power.recent_readings: HOUR,
    quality.daily_completeness: None,
}
REPORTS = {
    func.__name__.replace("_", "-"): func
    for func in (*TIMELESS_REPORTS, *CLOCKED_REPORTS)
}


@command(TABLE_ARG, START, END, METER_ID_ARG)
def scan(
    spark: SparkSession,
    table: str,
    start: datetime | None,
    end: datetime | None,
    meter_id: str | None,
) -> DataFrame:
    """Scan the readings in a time range, pruning chunks that do not overlap it."""
    readings_df = ReadingsTable.open(spark, table).scan(start, end)
    return filter_meter(readings_df, meter_id).select(*READING.names)


@command(
    argument("name", "which report", choices=sorted(REPORTS)),
    TABLE_ARG,
    AT_ARG,
    START,
    END,
    METER_ID_ARG,
)
def report(
    spark: SparkSession,
    name: str,
    table: str,
    at: datetime,
    start: datetime | None,
    end: datetime | None,
    meter_id: str | None,
) -> DataFrame:
    """Run a report on a table, optionally filtered by time range or meter."""
    report_fn = REPORTS[name]
    if lookback := CLOCKED_REPORTS.get(report_fn):
        start = max(at - lookback, start or at - lookback)
    readings_df = filter_meter(
        ReadingsTable.open(spark, table).scan(start, end), meter_id
    )
    return (
        report_fn(readings_df, at)
        if report_fn in CLOCKED_REPORTS
        else report_fn(readings_df)
    )


@command(
    argument("query", "Spark SQL over the views readings, rollup_15_minutes and so on"),
    TABLE_ARG,
    argument("--rollups", "the folder of the three rollups"),
    START,
    END,
)
def sql(
    spark: SparkSession,
    query: str,
    table: str,
    rollups: str | None,
    start: datetime | None,
    end: datetime | None,
) -> DataFrame:
    """Run a SQL query, with support for time_bucket('15 minutes', ts)."""
    stored_rollups = [] if rollups is None else rollup_tables(spark, rollups)
    register_views(ReadingsTable.open(spark, table), stored_rollups, start, end)
    return spark.sql(query)


@command(
    TABLE_ARG,
    named_paths_argument(
        "--tables", "the tables of the storage panel; by default TABLE", default=[]
    ),
    named_paths_argument(
        "--logs", "each layout's timing log, for the timings panel", default=[]
    ),
    argument(
        "--dataset", "take those two panels from this folder's exported tables instead"
    ),
    timestamp_argument(
        "--start", "the start of the range; by default 30 days before its end"
    ),
    timestamp_argument("--end", "the end of the range", default="now"),
    argument(
        "--meter-id", "the meter to chart; by default the mean of all", default=""
    ),
)
def dashboard(
    spark: SparkSession,
    table: str,
    tables: list[tuple[str, str]],
    logs: list[tuple[str, str]],
    dataset: str | None,
    start: datetime | None,
    end: datetime,
    meter_id: str,
) -> DataFrame:
    """Compute the data series for all six dashboard panels."""
    if dataset is None:
        tables_by_name = _open_tables(spark, tables or [("readings", table)])
        catalog_df = table_catalog(spark, tables_by_name)
        files_df = file_listing(tables_by_name)
        timings_df = (
            read_timing_logs(spark, dict(logs))
            if logs
            else empty_dataframe(spark, TIMED_RUN)
        )
    else:
        catalog_df = read_table(spark, dataset, "table_catalog")
        files_df = read_current_files(spark, dataset)
        timings_df = read_table(spark, dataset, "query_timings")
    readings_df = ReadingsTable.open(spark, table).scan(
        *panels.resolve_time_range(start, end)
    )
    return panels.dashboard_series(
        readings_df, catalog_df, files_df, timings_df, start, end, meter_id
    )


@command(
    argument("folder", "what performance-study or time-compaction wrote"),
    flag_argument(
        "--dataset",
        "the folder holds the exported query_timings and chunk_files instead",
    ),
)
def performance_panel(spark: SparkSession, folder: str, dataset: bool) -> DataFrame:
    """Summarise rollup, layout and compression gains from recorded timings and file sizes."""
    if dataset:
        records = [
            read_table(spark, folder, name) for name in ("query_timings", "chunk_files")
        ]
    else:
        records = study.read_records(Location(spark, folder))
    return panels.performance_panel(*records).orderBy(
        "panel", "subject", "layout", "phase"
    )


@command(TABLE_ARG, METER_ID, OUTPUT_ARG, AT_ARG, RUNS)
def performance_study(
    spark: SparkSession, table: str, meter_id: str, output: str, at: datetime, runs: int
) -> DataFrame:
    """Benchmark query time and size for each layout, compressed and not, and write all panels."""
    source_table = ReadingsTable.open(spark, table)
    output_dir = Location(spark, output)
    results_df = study.performance_study(source_table, output_dir, at, meter_id, runs)
    return results_df.orderBy("query_id", "layout", results_df["phase"].desc())


@command(
    OUTPUT_ARG, named_paths_argument("layouts", "the tables to compact"), AT_ARG, RUNS
)
def time_compaction(
    spark: SparkSession,
    output: str,
    layouts: list[tuple[str, str]],
    at: datetime,
    runs: int,
) -> DataFrame:
    """Compact each table and compare the week and history query timings before and after."""
    records = study.time_compaction(
        _open_tables(spark, layouts), Location(spark, output), at, runs
    )
    return timing_change(records.timings)


@command(TABLE_ARG, AT_ARG)
def baseline(spark: SparkSession, table: str, at: datetime) -> DataFrame:
    """Run the four baseline queries on a table of any layout."""
    return benchmark.baseline_results(ReadingsTable.open(spark, table), at)


@command(
    OUTPUT_ARG, named_paths_argument("layouts", "the tables to compare"), AT_ARG, RUNS
)
def time_layouts(
    spark: SparkSession,
    output: str,
    layouts: list[tuple[str, str]],
    at: datetime,
    runs: int,
) -> DataFrame:
    """Benchmark the baseline queries on each table, writing a timing log and the query plans."""
    return benchmark.time_layouts(
        _open_tables(spark, layouts), Location(spark, output), at, runs
    )


@command(TABLE_ARG, ROLLUPS_ARG, METER_ID, OUTPUT_ARG, AT_ARG, RUNS)
def time_rollups(
    spark: SparkSession,
    table: str,
    rollups: str,
    meter_id: str,
    output: str,
    at: datetime,
    runs: int,
) -> DataFrame:
    """Benchmark one meter's queries on raw readings and on the rollups."""
    raw_table = ReadingsTable.open(spark, table)
    workload = benchmark.rollup_workload(
        raw_table, rollup_tables(spark, rollups), meter_id, at
    )
    timing_log = benchmark.time_workload(workload, Location(spark, output), runs)
    return timing_stats(read_timing_logs(spark, {table: timing_log}))


@command(OUTPUT_ARG, named_paths_argument("logs", "each layout's timing log"))
def timing_pivot(
    spark: SparkSession, output: str, logs: list[tuple[str, str]]
) -> DataFrame:
    """Write a pivot table of mean execution time by query and layout."""
    return benchmark.write_timing_pivot(spark, dict(logs), output)


def _open_tables(
    spark: SparkSession, tables: list[tuple[str, str]]
) -> dict[str, ReadingsTable]:
    return {name: ReadingsTable.open(spark, path) for name, path in tables}
