"""Dataset snapshot constants and helpers that create working tables for the plans."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import SparkSession

from wattshed.jobs.chunking import write_chunked, write_layouts
from wattshed.jobs.refresh import build_rollups
from wattshed.policies import POLICIES, RefreshPolicy
from wattshed.session import run_concurrently
from wattshed.sources.dataset import read_readings, table_path
from wattshed.sources.readings import ReadingsTable
from wattshed.sources.rollups import RollupTable, rollup_tables
from wattshed.sources.storage import Location, unique_work_folder
from wattshed.sources.tables import WriteStep

# A dataset is a static snapshot, so plans default to the snapshot time as "now".
AS_OF = datetime(2025, 3, 6, 20, 37, 30, tzinfo=timezone.utc)

BENCHMARK_METER = "1000000000"
DASHBOARD_METER = "1000000932"

LATE_LOAD_STEP = WriteStep("late-readings")

AS_OF_SQL = f"TIMESTAMPTZ '{AS_OF.isoformat(' ')}'"


def stored_readings(
    spark: SparkSession, data_dir: str, home: Location | None = None
) -> ReadingsTable:
    """Create a table of the dataset's readings, partitioned into one-day chunks."""
    home = home or unique_work_folder(spark, "readings")
    return write_chunked(
        spark, table_path(data_dir, "meter_readings"), home / "readings"
    )


def create_layout_tables(
    spark: SparkSession, data_dir: str, codec: str = "snappy"
) -> dict[str, ReadingsTable]:
    """Create one table of the dataset's readings per chunk layout."""
    source_path = table_path(data_dir, "meter_readings")
    return write_layouts(
        spark, source_path, unique_work_folder(spark, "layouts"), codec
    )


def create_rollup_table(
    spark: SparkSession, data_dir: str, policy: RefreshPolicy
) -> RollupTable:
    """Create a fully refreshed rollup table from the dataset's readings."""
    rollups = rollup_tables(spark, unique_work_folder(spark, "rollup"), [policy])
    build_rollups(read_readings(spark, data_dir), rollups)
    return rollups[0]


def create_raw_and_rollup_tables(
    spark: SparkSession, data_dir: str, policies: Sequence[RefreshPolicy] = POLICIES
) -> tuple[ReadingsTable, list[RollupTable]]:
    """Create a raw table and fully refreshed rollup tables from the dataset's readings."""
    work_dir = unique_work_folder(spark, "system")
    rollups = rollup_tables(spark, work_dir / "rollups", policies)
    build_tasks = [
        partial(stored_readings, spark, data_dir, work_dir),
        partial(build_rollups, read_readings(spark, data_dir), rollups),
    ]
    raw, _ = run_concurrently(spark, operator.call, build_tasks)
    return raw, rollups
