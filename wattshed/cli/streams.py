"""Commands that run streaming jobs on a landing directory, either continuously or once."""

from __future__ import annotations

import logging
import signal
import threading
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattshed.cli.commands import (
    ROLLUPS_ARG,
    TABLE_ARG,
    argument,
    command,
    duration_argument,
)
from wattshed.clock import MINUTE
from wattshed.jobs.bulk_load import load_csv
from wattshed.jobs.compaction import compaction_policy
from wattshed.jobs.region_report import ingest_to_region_report
from wattshed.operators.messages import METER_TOPIC
from wattshed.policies import QUARTER_HOURLY
from wattshed.schemas import LATE_READING, MESSAGE, READING
from wattshed.sources.readings import ReadingsTable, quarantine_table
from wattshed.sources.rollups import RollupTable, rollup_tables
from wattshed.sources.storage import Location
from wattshed.sources.streams import read_landing_folder
from wattshed.streaming import backlog, fleet, meters
from wattshed.streaming.ingest import health_table, ingest_stream, stream_ingest_health
from wattshed.streaming.rollups import (
    stream_rollup,
    stream_rollups_with_lateness,
    too_late_table,
)

log = logging.getLogger(__name__)

SOURCE = argument("source", "the landing folder, into which Parquet files are moved")
HOME = argument(
    "home", "the job's own folder, for its checkpoint and the tables it keeps"
)
TRIGGER = (
    duration_argument("--every", "the time between batches", default=MINUTE),
    argument(
        "--once", "take what is there and end", dest="every", action="store_const"
    ),
)

# Live table name -> (input schema, table factory, function that starts the streaming query).
LIVE_TABLES = {
    "ingest-health": (MESSAGE, health_table, stream_ingest_health),
    "latest-readings": (READING, meters.latest_table, meters.stream_latest_readings),
    "online-spells": (READING, meters.spells_table, meters.stream_online_spells),
    "region-energy": (READING, fleet.region_energy_table, fleet.stream_region_energy),
    "rollup": (READING, partial(RollupTable, policy=QUARTER_HOURLY), stream_rollup),
}


@command(
    SOURCE,
    TABLE_ARG,
    HOME,
    *TRIGGER,
    argument("--topic", "the topic to take, with all below it", default=METER_TOPIC),
    duration_argument("--compact-after", "also compact chunks at this age"),
)
def ingest(
    spark: SparkSession,
    source: str,
    table: str,
    home: str,
    every: timedelta | None,
    topic: str,
    compact_after: timedelta | None,
) -> None:
    """Ingest meter messages as readings, writing rejected messages to HOME/quarantine."""
    messages_df = read_landing_folder(spark, source, MESSAGE)
    raw_table = ReadingsTable.open_or_create(spark, table)
    quarantine = quarantine_table(spark, f"{home}/quarantine")
    compaction_hook = (
        None if compact_after is None else compaction_policy(raw_table, compact_after)
    )
    query = ingest_stream(
        messages_df,
        raw_table,
        quarantine,
        f"{home}/checkpoint",
        every,
        topic,
        compaction_hook,
    )
    run_until_stopped(query)


@command(argument("name", "which table", choices=LIVE_TABLES), SOURCE, HOME, *TRIGGER)
def live(
    spark: SparkSession, name: str, source: str, home: str, every: timedelta | None
) -> None:
    """Stream updates to the selected live table in HOME/table."""
    schema, open_table, start_query = LIVE_TABLES[name]
    stream_df = read_landing_folder(spark, source, schema)
    table = open_table(spark, f"{home}/table")
    run_until_stopped(start_query(stream_df, table, f"{home}/checkpoint", every))


@command(SOURCE, HOME, *TRIGGER)
def live_peaks(
    spark: SparkSession, source: str, home: str, every: timedelta | None
) -> None:
    """Stream the fleet's power series to HOME/series and its top ten periods to HOME/peaks."""
    stream_df = read_landing_folder(spark, source, READING)
    series_table = fleet.power_series_table(spark, f"{home}/series")
    peaks_table = fleet.peaks_table(spark, f"{home}/peaks")
    run_until_stopped(
        fleet.stream_peak_periods(
            stream_df, series_table, peaks_table, f"{home}/checkpoint", every
        )
    )


@command(SOURCE, TABLE_ARG, ROLLUPS_ARG, HOME, *TRIGGER)
def live_rollups(
    spark: SparkSession,
    source: str,
    table: str,
    rollups: str,
    home: str,
    every: timedelta | None,
) -> None:
    """Store and roll up incoming readings, writing those too late to roll up to HOME/too_late."""
    query = stream_rollups_with_lateness(
        read_landing_folder(spark, source, LATE_READING),
        ReadingsTable.open_or_create(spark, table),
        rollup_tables(spark, rollups),
        too_late_table(spark, f"{home}/too_late"),
        f"{home}/checkpoint",
        every,
    )
    run_until_stopped(query)


@command(SOURCE, TABLE_ARG, HOME, *TRIGGER)
def filter_backlog(
    spark: SparkSession, source: str, table: str, home: str, every: timedelta | None
) -> None:
    """Deduplicate incoming readings against the readings table and write new ones to HOME/table."""
    stream_df = read_landing_folder(spark, source, LATE_READING)
    raw_table = ReadingsTable.open(spark, table)
    output_table = backlog.new_readings_table(spark, f"{home}/table")
    run_until_stopped(
        backlog.stream_new_readings(
            stream_df, raw_table, output_table, f"{home}/checkpoint", every
        )
    )


@command(
    argument("history", "a bulk CSV file, or a folder of them"),
    argument("messages", "broker messages in Parquet files"),
    HOME,
)
def run_all(spark: SparkSession, history: str, messages: str, home: str) -> DataFrame:
    """Load history, ingest messages, build the rollups and report per region and day."""
    report_df = ingest_to_region_report(
        partial(load_csv, history), messages, Location(spark, home)
    )
    return report_df.orderBy("day", "region")


def run_until_stopped(query: StreamingQuery) -> None:
    """Wait for ``query`` to terminate, stopping it on SIGINT or SIGTERM.

    An interrupted micro-batch is replayed on restart and applied exactly once.
    """
    stop_requested = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        while not query.awaitTermination(1):
            if stop_requested.is_set():
                log.info("stopping")
                query.stop()
                return
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
