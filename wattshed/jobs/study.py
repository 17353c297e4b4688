"""Performance study: benchmark layouts, compression and rollups on a deployment's own readings.

A study writes all of its output to one directory::

    tables/<layout>, rollups/      the study's own copies of the readings
    <phase>/<layout>/timings       the timing log, as CSV; the phases are before and after
    <phase>/<layout>/plans         the query plan of each timed run
    <phase>/<layout>/files         the table's files with their chunks and sizes, as CSV
    dashboard, performance_panel   the panels, as CSV
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_and, col, count, count_if, lit, zeroifnull

from wattshed.jobs.benchmark import (
    DEFAULT_RUNS,
    Query,
    baseline_workload,
    rollup_workload,
    time_workload,
)
from wattshed.jobs.chunking import file_listing, table_catalog
from wattshed.jobs.compaction import compact_cold_chunks
from wattshed.jobs.refresh import build_rollups, slices_for_rollups
from wattshed.operators.dashboard import (
    dashboard_series,
    performance_panel,
    resolve_time_range,
)
from wattshed.operators.filters import union_labelled
from wattshed.operators.timings import timing_change
from wattshed.schemas import BIGINT, BOOLEAN, STRING, struct
from wattshed.session import run_concurrently
from wattshed.sources.csv_files import read_csv, read_timing_logs, write_csv
from wattshed.sources.readings import LAYOUTS, ReadingsTable
from wattshed.sources.rollups import rollup_tables
from wattshed.sources.storage import Location, materialize, require_disjoint_paths

PHASES = BEFORE, AFTER = "before", "after"

# The layout used for the rollup benchmarks and the dashboard.
MAIN_LAYOUT = "1-day"

# These queries scan cold chunks, so they are timed again after compression.
COLD_QUERIES = ("Q2", "Q3")

RECORDED_FILE_SCHEMA = struct(
    chunk_name=STRING, kind=STRING, compacted=BOOLEAN, size_bytes=BIGINT
)

_TRIAL_KEY = ["layout", "phase", "query_id"]


class StudyRecords(NamedTuple):
    """Query timings by ``phase`` and ``layout``, and file listings by ``phase`` and ``table_name``."""

    timings: DataFrame
    files: DataFrame


def time_compaction(
    layouts: Mapping[str, ReadingsTable],
    output: Location,
    as_of: datetime,
    runs: int = DEFAULT_RUNS,
    workloads_before: Mapping[str, Sequence[Query]] | None = None,
) -> StudyRecords:
    """Measure each table's query times and file sizes before and after compacting cold chunks.

    Both phases time the week and history queries. ``workloads_before`` overrides the queries for
    the first phase.
    """

    def record_phase(phase: str, workloads: Mapping[str, Sequence[Query]]) -> None:
        for name, table in layouts.items():
            time_workload(workloads[name], output / phase / name, runs)
            files = file_listing({name: table}).select(*RECORDED_FILE_SCHEMA.names)
            write_csv(files, output / phase / name / "files")

    cold_workloads = {
        name: _cold_workload(table, as_of) for name, table in layouts.items()
    }
    record_phase(BEFORE, workloads_before or cold_workloads)
    run_concurrently(
        output.spark, partial(compact_cold_chunks, run_at=as_of), layouts.values()
    )
    record_phase(AFTER, cold_workloads)
    return read_records(output, list(layouts))


def read_records(folder: Location, layouts: Sequence[str] = ()) -> StudyRecords:
    """Read the :func:`time_compaction` results in ``folder`` for ``layouts`` (default: all)."""
    spark, layouts = folder.spark, layouts or (folder / BEFORE).children()
    if not layouts:
        raise FileNotFoundError(f"there are no timing logs in {folder}")
    timings, files = {}, {}
    for phase in PHASES:
        layout_dirs = {name: folder / phase / name for name in layouts}
        timings[phase] = read_timing_logs(
            spark, {n: path / "timings" for n, path in layout_dirs.items()}
        )
        listings = {
            n: read_csv(spark, path / "files", RECORDED_FILE_SCHEMA)
            for n, path in layout_dirs.items()
        }
        files[phase] = union_labelled("table_name", listings)
    return StudyRecords(
        union_labelled("phase", timings), union_labelled("phase", files)
    )


def performance_study(
    source: ReadingsTable,
    output: Location,
    as_of: datetime,
    meter_id: str,
    runs: int = DEFAULT_RUNS,
) -> DataFrame:
    """Run the study on fresh, uncompressed copies of ``source``, which is not modified.

    The raw-versus-rollup queries and the dashboard are filtered to ``meter_id``.
    Returns one row per layout, phase and query, with timing statistics from the logs.
    """
    spark = source.spark
    require_disjoint_paths(source.location, output)
    readings = source.slices()

    def copy_to_layout(name: str) -> ReadingsTable:
        table = ReadingsTable(
            spark, output / "tables" / name, LAYOUTS[name], codec="none"
        )
        return table.overwrite(readings)

    layouts = dict(zip(LAYOUTS, run_concurrently(spark, copy_to_layout, LAYOUTS)))
    main_table = layouts[MAIN_LAYOUT]
    rollups = rollup_tables(spark, output / "rollups")
    build_rollups(slices_for_rollups(main_table, rollups), rollups)

    workloads = {
        name: baseline_workload(table, as_of) for name, table in layouts.items()
    }
    workloads[MAIN_LAYOUT] += rollup_workload(main_table, rollups, meter_id, as_of)
    row_counts = {BEFORE: _count_result_rows(workloads)}
    records = StudyRecords(
        *map(materialize, time_compaction(layouts, output, as_of, runs, workloads))
    )
    row_counts[AFTER] = _count_result_rows(
        {n: _cold_workload(t, as_of) for n, t in layouts.items()}
    )

    start, end = resolve_time_range(end=as_of)
    storage_metadata = table_catalog(spark, layouts), records.files.filter(
        col("phase") == AFTER
    )
    panels = dashboard_series(
        main_table.scan(start, end),
        *storage_metadata,
        records.timings,
        start,
        end,
        meter_id,
    )
    write_csv(panels, output / "dashboard")
    write_csv(
        performance_panel(*records), output / "performance_panel", single_file=True
    )
    return _build_summary(records, union_labelled("phase", row_counts))


def _cold_workload(table: ReadingsTable, as_of: datetime) -> list[Query]:
    return [
        query
        for query in baseline_workload(table, as_of)
        if query.query_id in COLD_QUERIES
    ]


def _count_result_rows(workloads: Mapping[str, Sequence[Query]]) -> DataFrame:
    """Count each query's result rows per layout, materialized against the current table state."""

    def count_rows(workload: Sequence[Query]) -> DataFrame:
        counts = {
            q.query_id: q.build().agg(count("*").alias("n_rows")) for q in workload
        }
        return union_labelled("query_id", counts)

    return materialize(
        union_labelled("layout", {n: count_rows(w) for n, w in workloads.items()})
    )


def _build_summary(records: StudyRecords, row_counts: DataFrame) -> DataFrame:
    chunk_stats = records.files.groupBy(
        col("table_name").alias("layout"), "phase", "chunk_name"
    ).agg(bool_and("compacted").alias("compacted"), F.sum("size_bytes").alias("size"))
    table_stats = chunk_stats.groupBy("layout", "phase").agg(
        count("*").alias("n_chunks"),
        count_if("compacted").alias("n_compacted"),
        F.sum("size").alias("bytes_table"),
    )
    timing_stats = records.timings.groupBy(*_TRIAL_KEY).agg(
        count("*").alias("n_runs"),
        avg("execution_ms").alias("avg_ms"),
        F.min("execution_ms").alias("min_ms"),
        F.max("execution_ms").alias("max_ms"),
    )
    changes = timing_change(records.timings).withColumn("phase", lit(AFTER))
    size_cols = [
        zeroifnull(name).alias(name)
        for name in ("n_chunks", "n_compacted", "bytes_table")
    ]
    return (
        timing_stats.join(row_counts, _TRIAL_KEY)
        .join(table_stats, ["layout", "phase"], "left")
        .join(changes, _TRIAL_KEY, "left")
        .select(
            *_TRIAL_KEY,
            "n_runs",
            "n_rows",
            *size_cols,
            "avg_ms",
            "min_ms",
            "max_ms",
            "pct_change",
        )
    )
