"""Per-meter streaming tables: latest readings and online sessions (periods without gaps)."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wattshed.clock import HOUR
from wattshed.functions.time import timestamp_lit
from wattshed.operators.continuity import (
    merge_sessions,
    assign_session_ids,
    online_spells,
)
from wattshed.schemas import (
    BIGINT,
    DOUBLE,
    MEASURES,
    READING,
    STRING,
    TIMESTAMP,
    struct,
)
from wattshed.sources.storage import Location
from wattshed.sources.tables import FileLayout, PartitionedTable, WriteStep
from wattshed.streaming.batches import add_batch, start_stream

SILENCE_THRESHOLD = HOUR
METER_SHARDS = 8

ONLINE_SPELL = struct(
    meter_id=STRING,
    first_ts=TIMESTAMP,
    last_ts=TIMESTAMP,
    n_readings=BIGINT,
    total_energy=DOUBLE,
)


def latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading per meter, breaking ties by the highest ``id`` (last stored)."""
    latest = F.max(F.struct("ts", "id", *MEASURES)).alias("newest")
    return (
        readings.groupBy("meter_id")
        .agg(latest)
        .select("*", "newest.*")
        .select(*READING.names)
    )


def flag_silent(
    latest_df: DataFrame, as_of: datetime, threshold: timedelta = SILENCE_THRESHOLD
) -> DataFrame:
    """Add a ``silent`` flag for meters with no reading within ``threshold`` of ``as_of``.

    The flag is computed at query time because no event signals that a meter stopped reporting.
    """
    return latest_df.withColumn("silent", col("ts") < timestamp_lit(as_of - threshold))


def latest_table(spark: SparkSession, path: str | Location) -> PartitionedTable:
    """Return a table that keeps only the latest reading for each meter."""
    return _meter_sharded_table(
        spark, path, READING, FileLayout(("meter_id",)), latest_readings
    )


def stream_latest_readings(
    readings: DataFrame,
    table: PartitionedTable,
    checkpoint: str | Location,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain each meter's latest reading in ``table``. Older readings never overwrite it."""

    def write_batch(batch_df: DataFrame, step: WriteStep) -> None:
        add_batch(table, latest_readings(batch_df), step)

    return start_stream(readings, write_batch, checkpoint, every)


def spells_table(spark: SparkSession, path: str | Location) -> PartitionedTable:
    """Return a table of online sessions per meter that merges overlapping or adjacent sessions."""
    layout = FileLayout(("meter_id", "first_ts"))
    return _meter_sharded_table(
        spark,
        path,
        ONLINE_SPELL,
        layout,
        lambda df: merge_sessions(assign_session_ids(df)),
    )


def stream_online_spells(
    readings: DataFrame,
    table: PartitionedTable,
    checkpoint: str | Location,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain each meter's online sessions, merging two when a late reading fills their gap."""

    def write_batch(batch_df: DataFrame, step: WriteStep) -> None:
        add_batch(table, online_spells(batch_df), step)

    return start_stream(readings, write_batch, checkpoint, every)


def _meter_sharded_table(
    spark: SparkSession,
    path: str | Location,
    schema: StructType,
    layout: FileLayout,
    combine: Callable[[DataFrame], DataFrame],
) -> PartitionedTable:
    """Return a table hash-partitioned by ``meter_id``, so each meter's rows are in one shard."""
    shard = pmod(xxhash64("meter_id"), METER_SHARDS)
    return PartitionedTable(
        spark, path, schema, "shard", shard, layout, combine=combine
    ).create()
