"""Deduplicate a gateway's backlog against the readings that are already stored.

Gateways resend readings after an outage, and the raw table does not deduplicate them. A resent
reading can be months old, so duplicates are looked up in stored tables, not in watermarked state.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from wattshed.clock import DAY
from wattshed.schemas import LATE_READING, MEASURES
from wattshed.sources.readings import ReadingsTable
from wattshed.sources.storage import (
    Location,
    materialize,
    scratch_folder,
    shared_folder,
)
from wattshed.sources.tables import ChunkedTable, FileLayout, WriteStep
from wattshed.streaming.batches import add_batch, start_stream

READING_KEY = ["meter_id", "ts"]


def first_copies(arrivals: DataFrame) -> DataFrame:
    """Deduplicate by meter and timestamp, keeping the earliest received record.

    Ties are broken by the smallest measure values, with nulls last.
    """
    sort_cols = [col("received_at")]
    for measure in MEASURES:
        sort_cols += [col(measure).isNull().alias(f"lacks_{measure}"), col(measure)]
    deduped_df = arrivals.groupBy(*READING_KEY).agg(
        F.min(struct(*sort_cols)).alias("winner")
    )
    return deduped_df.select(*READING_KEY, "winner.*").select(*LATE_READING.names)


def new_readings_table(spark: SparkSession, path: str | Location) -> ChunkedTable:
    layout = FileLayout(("meter_id", "-ts"))
    return ChunkedTable(
        spark, path, LATE_READING, "ts", DAY, layout, combine=first_copies
    ).create()


def add_new_readings(
    table: ChunkedTable, stored: ReadingsTable, arrivals: DataFrame, step: WriteStep
) -> None:
    """Deduplicate ``arrivals`` and merge those missing from ``stored`` into ``table``.

    Only the two key columns of ``stored`` are read, and only from chunks that contain arrivals.
    """
    if table.has_applied(step):
        return
    with scratch_folder(shared_folder(table.spark)) as scratch_dir:
        candidates_df = materialize(first_copies(arrivals), scratch_dir / "candidates")
        # An anti join can only broadcast the stored side, so reduce it with a semi join first.
        # Spark applies this at the scan for a small batch, and after deduplication for a large one.
        existing_keys_df = (
            stored.read(stored.partitions_of(candidates_df))
            .select(*READING_KEY)
            .distinct()
            .join(candidates_df, READING_KEY, "left_semi")
        )
        add_batch(
            table, candidates_df.join(existing_keys_df, READING_KEY, "left_anti"), step
        )


def stream_new_readings(
    arrivals: DataFrame,
    stored: ReadingsTable,
    table: ChunkedTable,
    checkpoint: str | Location,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Stream the deduplicated ``arrivals`` that are missing from ``stored`` into ``table``."""
    return start_stream(
        arrivals, partial(add_new_readings, table, stored), checkpoint, every
    )
