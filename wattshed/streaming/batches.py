"""Helpers for streaming queries that write each micro-batch to tables exactly once."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wattshed.clock import SECOND
from wattshed.session import configure
from wattshed.sources.storage import Location, read_json, write_json
from wattshed.sources.tables import PartitionedTable, WriteStep

SMALL_STATE_PARTITIONS = 4

# Compact a partition after this many appends: twice a day at one micro-batch per minute.
APPENDS_PER_FOLD = 720


def start_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, WriteStep], None],
    checkpoint: str | Location,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that passes the new or updated rows of ``stream_df`` to ``write_batch``.

    ``every`` sets the trigger interval of a query that runs until stopped. If it is omitted, the
    query processes the available input and terminates.

    Spark replays an interrupted micro-batch. The replay has the same write step, so tables that
    already applied it skip it. The step identifies the checkpoint as well as the batch, because
    batch IDs restart from zero with a new checkpoint.
    """
    checkpoint = Location(configure(stream_df.sparkSession), checkpoint)
    metadata = read_json(checkpoint / "writer.json")
    if metadata is None:
        metadata = {"writer": f"stream-{uuid.uuid4().hex}"}
        write_json(checkpoint / "writer.json", metadata)

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", str(checkpoint))
        .foreachBatch(
            lambda batch_df, batch_id: write_batch(
                batch_df, WriteStep(metadata["writer"], batch_id)
            )
        )
    )
    if every is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{every // SECOND} seconds").start()


def add_batch(table: PartitionedTable, batch_df: DataFrame, step: WriteStep) -> None:
    """Append a pre-combined batch to a merge-on-read table, compacting partitions when due."""
    table.append(batch_df, step)
    table.fold(APPENDS_PER_FOLD)


def start_small_aggregate(
    aggregate_df: DataFrame,
    write_batch: Callable[[DataFrame], None],
    checkpoint: str | Location,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that passes updated rows of a low-cardinality aggregate to ``write_batch``.

    The rows hold running totals, so upserting a replayed batch is idempotent. No write step is
    passed because a replay must not be skipped: Spark's state only advances when the batch is read.

    Spark keeps one state store per shuffle partition and commits each in every batch. With the
    thousands of partitions of a large cluster, that overhead would dominate, so the query uses
    only a few. This does not reduce the parallelism of the input scan or partial aggregation.
    """
    isolated_df = _copy_to_new_session(
        aggregate_df, {"spark.sql.shuffle.partitions": SMALL_STATE_PARTITIONS}
    )
    return start_stream(
        isolated_df, lambda updates_df, _: write_batch(updates_df), checkpoint, every
    )


def _copy_to_new_session(df: DataFrame, settings: dict) -> DataFrame:
    """Return ``df`` bound to a new session, so that ``settings`` do not affect other jobs."""
    spark = df.sparkSession
    view_name = f"wattshed_{uuid.uuid4().hex}"
    new_session = spark.newSession()
    conf_overrides = dict(spark.conf.getAll.items() - new_session.conf.getAll.items())
    for key, value in (conf_overrides | settings).items():
        new_session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return new_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
