"""Plans that store a dataset's readings in time-partitioned chunks and maintain the table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, input_file_name

from wattshed.clock import WEEK
from wattshed.jobs import chunking, compaction, retention
from wattshed.operators.filters import union_labelled
from wattshed.plans.snapshot import (
    AS_OF,
    AS_OF_SQL,
    LATE_LOAD_STEP,
    create_layout_tables,
    stored_readings,
    create_raw_and_rollup_tables,
)
from wattshed.policies import DAILY
from wattshed.schemas import READING
from wattshed.sources.csv_files import export_readings, read_exported_readings
from wattshed.sources.dataset import read_late_readings, read_readings
from wattshed.sources.storage import unique_work_folder

# Explode each reading to one row per layout, adding its chunk's time range in that layout.
_PER_LAYOUT_SQL = """(
    SELECT *, time_bucket(length, ts, TIMESTAMPTZ 'epoch') AS range_start,
           range_start + length AS range_end
    FROM (
        SELECT *, unnest(['1-day', '3-hour', '1-week']) AS layout,
               unnest([INTERVAL 1 DAY, INTERVAL 3 HOUR, INTERVAL 7 DAY]) AS length
        FROM meter_readings
    )
)"""
_COLD_BY_SQL = f"{AS_OF_SQL} - INTERVAL 24 HOUR"

WRITE_CHUNKED_SQL = "SELECT *, date_trunc('day', ts) AS chunk_start FROM meter_readings"


def write_chunked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings in one-day chunks and read them back with `chunk_start`."""
    return stored_readings(spark, data_dir).scan().select(*READING.names, "chunk_start")


RECHUNK_SQL = """
    SELECT *, time_bucket(INTERVAL 7 DAY, ts, TIMESTAMPTZ 'epoch') AS chunk_start
    FROM meter_readings
"""


def rechunk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stored readings from one-day chunks into one-week chunks and read them back."""
    work_dir = unique_work_folder(spark, "rechunk")
    weekly_table = chunking.rechunk(
        stored_readings(spark, data_dir, work_dir), work_dir / "weekly", WEEK
    )
    return weekly_table.scan().select(*READING.names, "chunk_start")


SCAN_READINGS_SQL = f"""
    SELECT layout, {", ".join(READING.names)}
    FROM {_PER_LAYOUT_SQL}
    WHERE ts BETWEEN {AS_OF_SQL} - INTERVAL 7 DAY AND {AS_OF_SQL}
"""


def scan_readings(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Scan the past week's readings in each layout, pruning chunks outside that range."""
    scans = {
        name: table.scan(as_of - WEEK, as_of).select(*READING.names)
        for name, table in create_layout_tables(spark, data_dir).items()
    }
    return union_labelled("layout", scans)


# Generated ids are unique but otherwise arbitrary, so this query leaves them null.
STORED_AND_APPENDED_SQL = """
    SELECT *, false AS appended FROM meter_readings
    UNION ALL BY NAME SELECT * EXCLUDE (received_at), true AS appended FROM late_readings
"""


def append_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the late readings, retry the load to exercise idempotency, and return the table."""
    table = stored_readings(spark, data_dir)
    late_readings = read_late_readings(spark, data_dir)
    table.append(late_readings, LATE_LOAD_STEP)
    table.append(late_readings, LATE_LOAD_STEP)
    return table.read().select(
        *READING.names, col("load_id").isNotNull().alias("appended")
    )


# Chunk names and sizes depend on the file format, so this query covers only the other columns.
CHUNK_RANGES_SQL = f"""
    SELECT layout, range_start, range_end, count(*) AS n_rows FROM {_PER_LAYOUT_SQL} GROUP BY ALL
"""


def list_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each layout's chunks with their time range, row count and size on disk."""
    layouts = create_layout_tables(spark, data_dir)
    chunks = {name: chunking.list_chunks(table) for name, table in layouts.items()}
    return union_labelled("layout", chunks).orderBy("range_start", "layout")


def layout_storage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each layout's human-readable size, chunk count and bytes from the files on disk."""
    return chunking.storage_report(spark, create_layout_tables(spark, data_dir))


CHUNK_EXPERIMENT_SQL = f"""
    SELECT table_name, chunk_interval, coalesce(sum(n_rows), 0)::BIGINT AS n_rows,
           count(range_start) AS n_chunks, {AS_OF_SQL} AS run_at
    FROM (
        VALUES ('3-hour', 'energy_readings_3h', '3 hours'),
               ('1-week', 'energy_readings_week', '1 week')
    ) copies(layout, table_name, chunk_interval)
    LEFT JOIN ({CHUNK_RANGES_SQL}) USING (layout)
    GROUP BY table_name, chunk_interval
"""


def chunk_experiment(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return row and chunk counts for 3-hour and 1-week copies of the stored readings."""
    work_dir = unique_work_folder(spark, "chunk-experiment")
    return chunking.chunk_experiment(
        stored_readings(spark, data_dir, work_dir), work_dir / "copies", as_of
    )


COMPACT_COLD_CHUNKS_SQL = f"""
    SELECT *, chunk_start + INTERVAL 1 DAY <= {_COLD_BY_SQL} AS compacted FROM ({WRITE_CHUNKED_SQL})
"""


def compact_cold_chunks(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compact cold chunks and return the readings, flagging those in compacted files."""
    table = stored_readings(spark, data_dir)
    compaction.compact_cold_chunks(table, as_of)
    is_compacted = compaction.is_compacted(input_file_name())
    return table.scan().select(
        *READING.names, "chunk_start", is_compacted.alias("compacted")
    )


COMPACTED_COUNTS_SQL = f"""
    SELECT layout, count(*) AS n_chunks,
           count(*) FILTER (range_end <= {_COLD_BY_SQL}) AS n_compacted,
           sum(n_rows)::BIGINT AS n_rows
    FROM ({CHUNK_RANGES_SQL})
    GROUP BY ALL
"""


def compression_experiment(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Measure the space saved by compacting cold chunks in each layout's uncompressed table."""
    return compaction.compression_experiment(
        create_layout_tables(spark, data_dir, "none"), as_of
    )


BACKFILL_COMPACTED_CHUNKS_SQL = f"""
    SELECT date_trunc('day', ts) AS chunk_start, count(id) AS n_before,
           count(received_at) AS n_added, count(*) AS n_after, sum(energy) AS total_energy,
           CASE WHEN chunk_start + INTERVAL 1 DAY > {_COLD_BY_SQL} THEN 'warm'
                WHEN n_added > 0 THEN 'recompacted'
                ELSE 'untouched' END AS status
    FROM (FROM meter_readings UNION ALL BY NAME FROM late_readings)
    GROUP BY chunk_start
"""


def backfill_compacted_chunks(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Backfill the late readings into a compacted table and return a per-chunk report."""
    table = stored_readings(spark, data_dir)
    compaction.compact_cold_chunks(table, as_of)
    compaction.backfill(
        table, read_late_readings(spark, data_dir), LATE_LOAD_STEP, as_of
    )
    return compaction.backfill_report(table, LATE_LOAD_STEP)


APPLY_RETENTION_SQL = f"""
    SELECT ts::DATE AS "day", "day" + 1 > {AS_OF_SQL} - INTERVAL 30 DAY AS retained,
           if(retained, count(*), 0) AS raw_rows, count(DISTINCT meter_id) AS n_meters,
           sum(energy) AS total_energy
    FROM meter_readings
    GROUP BY "day"
"""


def apply_retention(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Drop raw chunks older than 30 days and return per-day history from the daily rollup."""
    raw, (daily_rollup,) = create_raw_and_rollup_tables(spark, data_dir, [DAILY])
    retention.apply_retention(
        raw, [daily_rollup], as_of, unique_work_folder(spark, "archive")
    )
    return retention.retention_report(raw, daily_rollup)


EXPORT_READINGS_CSV_SQL = "SELECT * EXCLUDE (id) FROM meter_readings"


def export_readings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the readings in the bulk-load CSV format and read them back."""
    export_dir = unique_work_folder(spark, "export")
    export_readings(read_readings(spark, data_dir), export_dir)
    return read_exported_readings(spark, export_dir)
