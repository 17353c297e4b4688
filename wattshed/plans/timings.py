"""Benchmarks on a dataset's readings, and reports on its logged run times."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattshed.jobs import benchmark, study
from wattshed.operators import dashboard, timings
from wattshed.operators.filters import union_labelled
from wattshed.plans.energy import MONTHLY_ENERGY_PER_METER_SQL
from wattshed.plans.footprint import COMPRESSION_RATIO_SQL
from wattshed.plans.power import (
    HOURLY_POWER_TODAY_SQL,
    PEAK_PERIODS_SQL,
    POWER_SUMMARY_SQL,
)
from wattshed.plans.snapshot import (
    AS_OF,
    BENCHMARK_METER,
    create_layout_tables,
    stored_readings,
    create_raw_and_rollup_tables,
)
from wattshed.sources.csv_files import read_timing_logs, write_timing_log
from wattshed.sources.dataset import read_table
from wattshed.sources.readings import LAYOUTS
from wattshed.sources.storage import unique_work_folder

BASELINE_WORKLOAD_SQL = f"""
    SELECT unnest({list(LAYOUTS)}) AS layout, query_id, meter_id,
           coalesce("hour", period, "month") AS period,
           n_readings, avg_power, max_power, min_power, total_energy
    FROM (
        SELECT 'Q1' AS query_id, * FROM ({HOURLY_POWER_TODAY_SQL})
        UNION ALL BY NAME SELECT 'Q2' AS query_id, * FROM ({PEAK_PERIODS_SQL})
        UNION ALL BY NAME SELECT 'Q3' AS query_id, * FROM ({MONTHLY_ENERGY_PER_METER_SQL})
        UNION ALL BY NAME SELECT 'Q4' AS query_id, * FROM ({POWER_SUMMARY_SQL})
    )
"""


def baseline_workload(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the four baseline queries on each layout; results must match across layouts."""
    layouts = create_layout_tables(spark, data_dir)
    results = {
        name: benchmark.baseline_results(table, as_of)
        for name, table in layouts.items()
    }
    return union_labelled("layout", results)


def layout_latency_benchmark(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Time three runs of the baseline queries on each layout and return the timing logs."""
    output_dir = unique_work_folder(spark, "benchmark")
    return benchmark.time_layouts(
        create_layout_tables(spark, data_dir), output_dir, as_of
    )


def rollup_latency_benchmark(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    meter_id: str = BENCHMARK_METER,
) -> DataFrame:
    """Time three runs of one meter's raw and rollup queries and return the timing log."""
    workload = benchmark.rollup_workload(
        *create_raw_and_rollup_tables(spark, data_dir), meter_id, as_of
    )
    log_path = benchmark.time_workload(workload, unique_work_folder(spark, "benchmark"))
    return read_timing_logs(spark, {"1-day": log_path})


def compression_latency_benchmark(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Measure the percentage change in query run times after compaction, per layout."""
    layouts = create_layout_tables(spark, data_dir, "none")
    output_dir = unique_work_folder(spark, "benchmark")
    return timings.timing_change(
        study.time_compaction(layouts, output_dir, as_of).timings
    )


def performance_study(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    meter_id: str = BENCHMARK_METER,
) -> DataFrame:
    """Measure layout run times and sizes before and after compression, plus rollup run times."""
    work_dir = unique_work_folder(spark, "study")
    source = stored_readings(spark, data_dir, work_dir)
    return study.performance_study(source, work_dir / "study", as_of, meter_id)


TIMING_STATS_SQL = """
    SELECT query_id, avg(execution_ms) AS avg_ms, min(execution_ms) AS min_ms,
           max(execution_ms) AS max_ms, median(execution_ms) AS median_ms
    FROM query_timings
    GROUP BY ALL
    ORDER BY avg_ms DESC NULLS FIRST, query_id
"""


def timing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics of each query's logged run times, slowest first."""
    return timings.timing_stats(read_table(spark, data_dir, "query_timings"))


TIMING_PIVOT_SQL = """
    SELECT query_id,
           avg(execution_ms) FILTER (layout = '1-day') AS ms_1_day,
           avg(execution_ms) FILTER (layout = '3-hour') AS ms_3_hour,
           avg(execution_ms) FILTER (layout = '1-week') AS ms_1_week
    FROM query_timings
    WHERE phase = 'before' AND layout IN ('1-day', '3-hour', '1-week')
    GROUP BY ALL
    ORDER BY query_id
"""


def timing_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean pre-compression run times by query and layout, using each layout's CSV log."""
    work_dir = unique_work_folder(spark, "timing-pivot")
    runs = read_table(spark, data_dir, "query_timings").filter(col("phase") == "before")
    log_paths = {layout: work_dir / "logs" / layout for layout in LAYOUTS}
    for layout, log_path in log_paths.items():
        write_timing_log(runs.filter(col("layout") == layout), log_path)
    pivoted = benchmark.write_timing_pivot(spark, log_paths, work_dir / "report")
    return pivoted.withColumnsRenamed(
        {name: f"ms_{name.replace('-', '_')}" for name in LAYOUTS}
    )


TIMING_CHANGE_SQL = """
    WITH means AS (
        SELECT layout, query_id, phase, avg(execution_ms) AS ms FROM query_timings GROUP BY ALL
    )
    SELECT layout, query_id, earlier.ms AS before_ms, later.ms AS after_ms,
           100 * (later.ms - earlier.ms) / nullif(earlier.ms, 0) AS pct_change
    FROM means AS earlier
    JOIN means AS later USING (layout, query_id)
    WHERE earlier.phase = 'before' AND later.phase = 'after'
"""


def timing_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage change in mean run time after compression, per query and layout."""
    return timings.timing_change(read_table(spark, data_dir, "query_timings"))


ROLLUP_SPEEDUP_SQL = """
    SELECT layout, phase, query_id[strpos(query_id, '_') + 1:] AS pair,
           avg(execution_ms) FILTER (starts_with(query_id, 'RAW_')) AS raw_ms,
           avg(execution_ms) FILTER (starts_with(query_id, 'CAGG_')) AS rollup_ms,
           raw_ms / nullif(rollup_ms, 0) AS speedup
    FROM query_timings
    WHERE starts_with(query_id, 'RAW_') OR starts_with(query_id, 'CAGG_')
    GROUP BY layout, phase, pair
"""


def rollup_speedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logged run times of raw queries with those of their rollup equivalents."""
    return timings.rollup_speedup(read_table(spark, data_dir, "query_timings"))


LAYOUT_RANKING_SQL = """
    SELECT *, rank() OVER (rivals ORDER BY round(avg_ms, 8))::INT AS layout_rank,
           avg_ms / nullif(min(avg_ms) OVER rivals, 0) AS slowdown
    FROM (
        SELECT phase, query_id, layout, count(*) AS n_runs, avg(execution_ms) AS avg_ms
        FROM query_timings
        WHERE execution_ms IS NOT NULL
        GROUP BY ALL
    )
    WINDOW rivals AS (PARTITION BY phase, query_id)
"""


def layout_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank layouts by logged run time for each query, to help choose a chunk interval."""
    return timings.layout_ranking(read_table(spark, data_dir, "query_timings"))


PERFORMANCE_PANEL_SQL = f"""
    SELECT 'rollup_speedup' AS panel, pair AS subject, layout, phase, raw_ms AS baseline,
           rollup_ms AS measured, speedup AS "value"
    FROM ({ROLLUP_SPEEDUP_SQL})
    UNION ALL
    SELECT 'layout_ranking', query_id, layout, phase,
           min(avg_ms) OVER (PARTITION BY phase, query_id), avg_ms, slowdown
    FROM ({LAYOUT_RANKING_SQL})
    UNION ALL
    SELECT 'timing_change', query_id, layout, NULL, before_ms, after_ms, pct_change
    FROM ({TIMING_CHANGE_SQL})
    UNION ALL
    SELECT 'compression_ratio', table_name, NULL, NULL, bytes_before, bytes_after, ratio
    FROM ({COMPRESSION_RATIO_SQL})
"""


def performance_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rollup, layout and compression gains from logged run times and file listings."""
    query_timings, chunk_files = (
        read_table(spark, data_dir, name) for name in ("query_timings", "chunk_files")
    )
    return dashboard.performance_panel(query_timings, chunk_files)
