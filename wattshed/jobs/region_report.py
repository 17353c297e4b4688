"""End-to-end pipeline from historical files and live messages to a daily report per region."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from wattshed.functions.meters import region
from wattshed.functions.time import utc_date
from wattshed.jobs.bulk_load import loaded_files
from wattshed.jobs.refresh import refresh_full
from wattshed.operators.messages import filter_topic
from wattshed.schemas import MESSAGE
from wattshed.sources.readings import ReadingsTable, quarantine_table
from wattshed.sources.rollups import rollup_tables
from wattshed.sources.storage import Location
from wattshed.sources.streams import replay_table
from wattshed.sources.tables import ChunkedTable
from wattshed.streaming.ingest import ingest_stream


def ingest_to_region_report(
    load_history: Callable[[ReadingsTable], object],
    messages_path: str | Location,
    base_dir: Location,
) -> DataFrame:
    """Load bulk files and stream messages into one table, roll it up, and report by region.

    ``load_history`` is one of the loaders in :mod:`wattshed.jobs.bulk_load`. The tables, the
    quarantine and the stream checkpoint are stored under ``base_dir``. Every stage is idempotent,
    so repeating the call after a failure completes the work without creating duplicates.
    """
    spark = base_dir.spark
    raw = ReadingsTable.open_or_create(spark, base_dir / "readings")
    quarantine = quarantine_table(spark, base_dir / "quarantine")
    rollups = rollup_tables(spark, base_dir / "rollups")

    load_history(raw)
    messages = replay_table(spark, messages_path, MESSAGE, base_dir / "spool")
    ingest_stream(messages, raw, quarantine, base_dir / "checkpoint").awaitTermination()
    reconcile_row_counts(
        raw, quarantine, spark.read.schema(MESSAGE).parquet(str(messages_path))
    )
    refresh_full(raw, rollups)
    return region_report(raw.read(), rollups[-1].read())


def reconcile_row_counts(
    raw: ReadingsTable, quarantine: ChunkedTable, messages: DataFrame
) -> None:
    """Raise an error unless the table's row count equals loaded lines plus accepted messages."""
    n_loaded = loaded_files(raw).agg(zeroifnull(F.sum("n_lines"))).first()[0]
    n_accepted = filter_topic(messages).count() - quarantine.read().count()
    n_stored = raw.read().count()
    if n_stored != n_loaded + n_accepted:
        raise RuntimeError(
            f"{raw.location} holds {n_stored} readings, "
            f"but {n_loaded} were loaded and {n_accepted} accepted"
        )


def region_report(stored: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Report reading counts by source, meter count, peak power and energy per region and day."""
    source_counts = stored.groupBy(region(), utc_date("ts").alias("day")).agg(
        count("file_name").alias("n_bulk"), count("message_id").alias("n_streamed")
    )
    totals = daily_totals.groupBy(region(), utc_date("bucket").alias("day")).agg(
        count("*").alias("n_meters"),
        F.max("max_power").alias("max_power"),
        F.sum("total_energy").alias("total_energy"),
    )
    return source_counts.join(totals, ["region", "day"])
