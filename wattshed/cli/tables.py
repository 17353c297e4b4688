"""Commands that load, export and maintain the readings table."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wattshed.cli.commands import (
    AT_ARG,
    OUTPUT_ARG,
    ROLLUPS_ARG,
    TABLE_ARG,
    argument,
    command,
    duration_argument,
    flag_argument,
    named_paths_argument,
)
from wattshed.clock import DAY
from wattshed.jobs import bulk_load, chunking, compaction, maintenance, retention
from wattshed.jobs.dedupe import write_deduplicated_copy
from wattshed.schemas import NEW_READING
from wattshed.sources.csv_files import export_readings
from wattshed.sources.readings import ReadingsTable
from wattshed.sources.rollups import RollupTable, rollup_tables
from wattshed.sources.storage import Location
from wattshed.sources.tables import WriteStep

log = logging.getLogger(__name__)

CSV_PATH = argument("path", "a bulk CSV file, or a folder of them")
SOURCE = argument("source", "readings in plain Parquet files")
INTERVAL = duration_argument("--interval", "the length of a chunk", default=DAY)
OLDER_THAN = duration_argument(
    "--older-than", "the age of a cold chunk", default=compaction.COLD_AFTER
)
KEEP_FOR = duration_argument(
    "--keep-for", "how long raw chunks stay", default=retention.RAW_RETENTION_PERIOD
)


@command(SOURCE, TABLE_ARG, INTERVAL)
def write_chunked(
    spark: SparkSession, source: str, table: str, interval: timedelta
) -> None:
    """Overwrite a table with readings from plain Parquet files, partitioned into time chunks."""
    chunking.write_chunked(spark, source, table, interval)


@command(CSV_PATH, fails_if="NOT loadable")
def check_csv(spark: SparkSession, path: str) -> DataFrame:
    """Validate each CSV file, reporting whether it is loadable and where its first error is."""
    return bulk_load.check_csv(spark, path).orderBy("loadable", "file_name")


@command(CSV_PATH, TABLE_ARG, fails_if="NOT loadable")
def load_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Load each CSV file atomically, skipping files that are already loaded."""
    report_df = bulk_load.load_csv(path, ReadingsTable.open_or_create(spark, table))
    return report_df.orderBy("loadable", "file_name")


@command(
    SOURCE,
    TABLE_ARG,
    argument("load_id", "names the load, so that a retry adds nothing"),
)
def append(spark: SparkSession, source: str, table: str, load_id: str) -> None:
    """Append a batch of readings of any age, assigning them new IDs."""
    readings_df = spark.read.schema(NEW_READING).parquet(source)
    if not ReadingsTable.open_or_create(spark, table).append(
        readings_df, WriteStep(load_id)
    ):
        log.info("the load %s is stored already", load_id)


@command(TABLE_ARG, OUTPUT_ARG)
def export_csv(spark: SparkSession, table: str, output: str) -> None:
    """Export a table's readings in the bulk-load format."""
    export_readings(ReadingsTable.open(spark, table).read(), output)


@command(TABLE_ARG, argument("destination", "the table to replace"), INTERVAL)
def rechunk(
    spark: SparkSession, table: str, destination: str, interval: timedelta
) -> None:
    """Copy a table, repartitioning it with a different chunk interval."""
    chunking.rechunk(ReadingsTable.open(spark, table), destination, interval)


@command(TABLE_ARG, argument("destination", "the table to replace"))
def dedupe(spark: SparkSession, table: str, destination: str) -> None:
    """Write a deduplicated copy with one reading per meter and timestamp."""
    raw_table = ReadingsTable.open(spark, table)
    write_deduplicated_copy(raw_table.read(), destination, raw_table.interval)


@command(TABLE_ARG, AT_ARG, OLDER_THAN)
def compact(
    spark: SparkSession, table: str, at: datetime, older_than: timedelta
) -> None:
    """Compact cold chunks that are not yet compacted or have received late readings."""
    chunks = compaction.compact_cold_chunks(
        ReadingsTable.open(spark, table), at, older_than
    )
    log.info("compacted %d chunks", len(chunks))


@command(
    TABLE_ARG,
    argument("rollup", "the rollups that must cover a chunk before it goes", nargs="+"),
    argument("archive", "where dropped chunks are moved to"),
    AT_ARG,
    KEEP_FOR,
)
def retain(
    spark: SparkSession,
    table: str,
    rollup: list[str],
    archive: str,
    at: datetime,
    keep_for: timedelta,
) -> None:
    """Archive expired raw chunks that are covered by the rollups."""
    raw_table = ReadingsTable.open(spark, table)
    rollups = [RollupTable.open(spark, path) for path in rollup]
    chunks = retention.apply_retention(
        raw_table, rollups, at, Location(spark, archive), keep_for
    )
    log.info("moved %d chunks to %s", len(chunks), archive)


@command(
    TABLE_ARG,
    ROLLUPS_ARG,
    AT_ARG,
    KEEP_FOR,
    OLDER_THAN,
    argument(
        "--archive", "where dropped chunks are moved to; by default TABLE/archive"
    ),
)
def maintain(
    spark: SparkSession,
    table: str,
    rollups: str,
    at: datetime,
    keep_for: timedelta,
    older_than: timedelta,
    archive: str | None,
) -> None:
    """Update the rollups with all new readings, archive expired chunks and compact cold ones."""
    raw_table = ReadingsTable.open(spark, table)
    stored_rollups = rollup_tables(spark, rollups)
    archive_dir = None if archive is None else Location(spark, archive)
    dropped, compacted = maintenance.maintain(
        raw_table, stored_rollups, at, keep_for, older_than, archive_dir
    )
    log.info("dropped %d chunks and compacted %d", len(dropped), len(compacted))


@command(TABLE_ARG)
def list_chunks(spark: SparkSession, table: str) -> DataFrame:
    """List a table's chunks with their time ranges, row counts and sizes."""
    return chunking.list_chunks(ReadingsTable.open(spark, table))


@command(named_paths_argument("tables", "the readings tables"))
def storage(spark: SparkSession, tables: list[tuple[str, str]]) -> DataFrame:
    """Show the size and chunk count of each given table."""
    tables_by_name = {name: ReadingsTable.open(spark, path) for name, path in tables}
    return chunking.storage_report(spark, tables_by_name).orderBy("table_name")


@command(
    TABLE_ARG,
    OUTPUT_ARG,
    AT_ARG,
    flag_argument("--recreate", "start the copies afresh"),
    flag_argument(
        "--skip-load", "report on the copies as they are, without refilling them"
    ),
)
def chunk_experiment(
    spark: SparkSession,
    table: str,
    output: str,
    at: datetime,
    recreate: bool,
    skip_load: bool,
) -> DataFrame:
    """Copy a table into 3-hour and 1-week chunks, and list and summarise the copies."""
    source_table = ReadingsTable.open(spark, table)
    return chunking.chunk_experiment(
        source_table, Location(spark, output), at, recreate, skip_load
    )


@command(SOURCE, OUTPUT_ARG, AT_ARG, OLDER_THAN)
def compression_experiment(
    spark: SparkSession, source: str, output: str, at: datetime, older_than: timedelta
) -> DataFrame:
    """Write uncompressed readings in each layout and measure the storage saved by compaction."""
    layouts = chunking.write_layouts(
        spark, source, Location(spark, output), codec="none"
    )
    return compaction.compression_experiment(layouts, at, older_than)
