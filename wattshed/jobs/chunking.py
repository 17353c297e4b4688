"""Partition readings into time chunks, rechunk tables, and report on the resulting layouts."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_distinct, lit

from wattshed.clock import DAY, format_duration
from wattshed.functions.time import timestamp_lit
from wattshed.jobs.bulk_load import copy_ledger
from wattshed.jobs.compaction import is_compacted
from wattshed.operators.filters import union_labelled
from wattshed.operators.footprint import storage_bytes, storage_stats
from wattshed.schemas import READING
from wattshed.session import run_concurrently
from wattshed.sources.csv_files import write_csv
from wattshed.sources.readings import LAYOUTS, ReadingsTable
from wattshed.sources.slices import repartition_by_time
from wattshed.sources.storage import Location, materialize, require_disjoint_paths
from wattshed.sources.tables import ChunkedTable

# Names and chunk intervals of the copies that the chunk experiment makes of the one-day table.
EXPERIMENT_COPIES = {
    "energy_readings_3h": LAYOUTS["3-hour"],
    "energy_readings_week": LAYOUTS["1-week"],
}
SUMMARY_HEADERS = ("table", "interval", "rows", "chunks", "timestamp")


def write_chunked(
    spark: SparkSession,
    source: str | Location,
    path: str | Location,
    interval: timedelta = DAY,
    codec: str = "snappy",
) -> ReadingsTable:
    """Overwrite the table at ``path`` with the readings from the plain Parquet ``source``."""
    table = ReadingsTable(spark, path, interval, codec)
    require_disjoint_paths(Location(spark, source), table.location)
    readings_df = spark.read.schema(READING).parquet(str(source))
    return table.overwrite(repartition_by_time(readings_df, "ts", "id"))


def write_layouts(
    spark: SparkSession, source: str | Location, output: Location, codec: str = "snappy"
) -> dict[str, ReadingsTable]:
    """Write the same readings to one table per layout, each named after its layout.

    Only the first layout needs to repartition the rows by time. The others are copied from it.
    """
    for name in LAYOUTS:
        require_disjoint_paths(Location(spark, source), output / name)
    first, *others = LAYOUTS
    table = write_chunked(spark, source, output / first, LAYOUTS[first], codec)
    copies = run_concurrently(
        spark, lambda name: rechunk(table, output / name, LAYOUTS[name]), others
    )
    return dict(zip(LAYOUTS, [table, *copies]))


def rechunk(
    source: ReadingsTable, path: str | Location, interval: timedelta
) -> ReadingsTable:
    """Overwrite the table at ``path`` with a copy of ``source`` chunked by ``interval``.

    The copy preserves row IDs, load history, the file ledger and the record of days dropped by
    retention, so it is a drop-in replacement for the source.
    """
    target = ReadingsTable(source.spark, path, interval, source.layout.codec)
    require_disjoint_paths(source.location, target.location)
    target.claim()
    copy_ledger(source, target)
    return target.copy_from(source)


def chunk_listing(table: ChunkedTable) -> DataFrame:
    """Return each chunk's name, half-open range and size in bytes, using only the file listing."""
    range_start, range_end = table.chunk_bounds()
    chunks_df = (
        table.files().groupBy("chunk").agg(F.sum("size_bytes").alias("chunk_size"))
    )
    return chunks_df.select(
        _chunk_name(),
        range_start.alias("range_start"),
        range_end.alias("range_end"),
        "chunk_size",
    )


def list_chunks(table: ChunkedTable) -> DataFrame:
    """List chunks in time order with their range, size and row count (from Parquet footers)."""
    counts_df = table.scan().groupBy(col("chunk_start").alias("range_start")).count()
    return (
        chunk_listing(table)
        .join(counts_df.withColumnRenamed("count", "n_rows"), "range_start")
        .select("chunk_name", "range_start", "range_end", "n_rows", "chunk_size")
        .orderBy("range_start")
    )


def layout_summary(tables: Mapping[str, ChunkedTable], run_at: datetime) -> DataFrame:
    """Return one row per table with its chunk interval, row count and chunk count."""

    def summarize(table: ChunkedTable) -> DataFrame:
        return table.scan().agg(
            lit(format_duration(table.interval)).alias("chunk_interval"),
            count("*").alias("n_rows"),
            count_distinct("chunk_start").alias("n_chunks"),
            timestamp_lit(run_at).alias("run_at"),
        )

    return union_labelled(
        "table_name", {name: summarize(table) for name, table in tables.items()}
    )


def table_catalog(spark: SparkSession, tables: Mapping[str, ChunkedTable]) -> DataFrame:
    """Return one ``table_name`` row per table, including tables with no files."""
    return spark.tvf.explode(lit(list(tables))).toDF("table_name")


def file_listing(tables: Mapping[str, ChunkedTable]) -> DataFrame:
    """List the tables' data files in the schema expected by the storage reports."""
    compacted = is_compacted(col("path")).alias("compacted")
    columns = [_chunk_name(), lit("data").alias("kind"), compacted, "size_bytes"]
    listings = {name: table.files().select(*columns) for name, table in tables.items()}
    return union_labelled("table_name", listings)


def storage_report(
    spark: SparkSession, tables: Mapping[str, ChunkedTable]
) -> DataFrame:
    """Report each table's human-readable size, chunk count and bytes from its file listing."""
    catalog_df = table_catalog(spark, tables)
    files_df = file_listing(tables)
    return storage_stats(catalog_df, files_df).join(
        storage_bytes(catalog_df, files_df), "table_name"
    )


def chunk_experiment(
    source: ReadingsTable,
    output: Location,
    run_at: datetime,
    recreate: bool = False,
    skip_load: bool = False,
) -> DataFrame:
    """Copy ``source`` into the other layouts under ``output`` and report on their chunks.

    Missing copies are created. ``skip_load`` reports on the existing copies without reloading
    them, and ``recreate`` first resets them to empty tables with the configured interval.
    Writes ``<copy>_chunks`` and ``summary`` as CSV, and returns the summary.
    """

    def prepare_copy(name: str) -> ReadingsTable:
        target = ReadingsTable(source.spark, output / name, EXPERIMENT_COPIES[name])
        require_disjoint_paths(source.location, target.location)
        if not skip_load:
            target.overwrite(source.read())
        elif recreate:
            target.overwrite(source.read([]))
        else:
            target.create()
        chunks_df = chunk_listing(target).drop("chunk_size").orderBy("range_start")
        write_csv(chunks_df, output / f"{name}_chunks", single_file=True)
        return target

    copies = run_concurrently(source.spark, prepare_copy, EXPERIMENT_COPIES)
    summary_df = materialize(
        layout_summary(dict(zip(EXPERIMENT_COPIES, copies)), run_at)
    )
    sorted_df = summary_df.orderBy("table_name").toDF(*SUMMARY_HEADERS)
    write_csv(sorted_df, output / "summary", single_file=True)
    return summary_df


def _chunk_name() -> Column:
    return concat(lit("chunk="), col("chunk").cast("string")).alias("chunk_name")
