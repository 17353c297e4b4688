"""Streaming ingestion of meter messages: store valid readings and quarantine rejected messages."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattshed.clock import WEEK
from wattshed.operators.messages import (
    METER_TOPIC,
    accepted_readings,
    filter_topic,
    ingest_health,
    rejected_messages,
    validate_messages,
)
from wattshed.schemas import BIGINT, TIMESTAMP, struct
from wattshed.session import cached, run_concurrently
from wattshed.sources.readings import ReadingsTable
from wattshed.sources.storage import Location
from wattshed.sources.tables import ChunkedTable, FileLayout, WriteStep
from wattshed.streaming.batches import start_small_aggregate, start_stream

INGEST_HEALTH = struct(
    period=TIMESTAMP,
    n_messages=BIGINT,
    n_off_topic=BIGINT,
    n_accepted=BIGINT,
    n_rejected=BIGINT,
    n_time_defaulted=BIGINT,
)


def ingest_stream(
    messages: DataFrame,
    table: ReadingsTable,
    quarantine: ChunkedTable,
    checkpoint: str | Location,
    every: timedelta | None = None,
    topic: str = METER_TOPIC,
    after_batch: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Store each message on ``topic`` as a reading, or quarantine it with a rejection reason.

    The query is stateless and has no watermark, so readings go to the correct chunk however late
    they arrive. It must be the table's only writer while it runs, so run maintenance such as
    compaction in ``after_batch``.
    """

    def write_batch(batch_df: DataFrame, step: WriteStep) -> None:
        with cached(batch_df):
            outputs = {
                table: accepted_readings(batch_df),
                quarantine: rejected_messages(batch_df),
            }
            run_concurrently(
                table.spark,
                lambda target: target.append(outputs[target], step),
                outputs,
            )
        if after_batch is not None:
            after_batch()

    return start_stream(
        validate_messages(filter_topic(messages, topic)), write_batch, checkpoint, every
    )


def health_table(spark: SparkSession, path: str | Location) -> ChunkedTable:
    return ChunkedTable(
        spark, path, INGEST_HEALTH, "period", WEEK, FileLayout(("period",))
    ).create()


def stream_ingest_health(
    messages: DataFrame,
    table: ChunkedTable,
    checkpoint: str | Location,
    every: timedelta | None = None,
    topic: str = METER_TOPIC,
) -> StreamingQuery:
    """Maintain message counts by outcome and 15-minute arrival window in ``table``.

    The counts are held in streaming state, which grows by 96 small rows a day at any throughput.
    """

    def write_batch(updates_df: DataFrame) -> None:
        table.upsert(updates_df, ["period"])

    return start_small_aggregate(
        ingest_health(messages, topic), write_batch, checkpoint, every
    )
