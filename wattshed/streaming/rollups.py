"""Incrementally update rollups from a stream of readings.

Running totals are persisted in the rollup table rather than in Spark's state store. Bounding the
state would require a watermark, which drops late readings. The watermark is also global, so a
single meter with clock skew can advance it for every meter.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattshed.clock import DAY
from wattshed.functions.time import is_within_duration
from wattshed.operators.filters import union_labelled
from wattshed.operators.rollups import bucket_totals
from wattshed.policies import RefreshPolicy
from wattshed.schemas import LATE_READING, STRING, struct
from wattshed.session import cached, run_concurrently
from wattshed.sources.readings import ReadingsTable
from wattshed.sources.rollups import RollupTable
from wattshed.sources.storage import Location
from wattshed.sources.tables import ChunkedTable, FileLayout, WriteStep
from wattshed.streaming.batches import add_batch, start_stream

TOO_LATE_READING = struct(LATE_READING, width=STRING)


def add_to_rollup(rollup: RollupTable, readings: DataFrame, step: WriteStep) -> None:
    """Aggregate ``readings`` by time bucket and write only those partial totals to ``rollup``."""
    add_batch(rollup, bucket_totals(readings, rollup.policy.width), step)


def stream_rollup(
    readings: DataFrame,
    rollup: RollupTable,
    checkpoint: str | Location,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a stream that aggregates all readings into ``rollup``, regardless of lateness."""
    return start_stream(
        readings, partial(add_to_rollup, rollup.create()), checkpoint, every
    )


def too_late_table(spark: SparkSession, path: str | Location) -> ChunkedTable:
    """Return the table of late readings per rollup ``width``, partitioned by arrival day."""
    layout = FileLayout(("width", "meter_id", "ts"))
    return ChunkedTable(
        spark, path, TOO_LATE_READING, "received_at", DAY, layout
    ).create()


def stream_rollups_with_lateness(
    arrivals: DataFrame,
    raw: ReadingsTable,
    rollups: Sequence[RollupTable],
    too_late: ChunkedTable,
    checkpoint: str | Location,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append every reading to ``raw`` and add it to each rollup whose allowed lateness it meets.

    Lateness is measured using each reading's ``received_at``, so the result does not depend on
    micro-batch boundaries. Readings excluded from a rollup are written to ``too_late``. This
    includes readings for days already dropped by retention, which the next retention run adds.
    """
    for rollup in rollups:
        rollup.create()

    def write_batch(batch_df: DataFrame, step: WriteStep) -> None:
        is_eligible = {
            rollup: _is_within_allowed_lateness(rollup.policy) & ~raw.is_retired()
            for rollup in rollups
        }
        late_dfs_by_width = {
            rollup.policy.label: batch_df.filter(~is_eligible[rollup])
            for rollup in rollups
        }
        writes = [
            partial(raw.append, batch_df),
            partial(too_late.append, union_labelled("width", late_dfs_by_width)),
            *[
                partial(add_to_rollup, r, batch_df.filter(is_eligible[r]))
                for r in rollups
            ],
        ]
        with cached(batch_df):
            run_concurrently(raw.spark, lambda write: write(step), writes)

    return start_stream(arrivals, write_batch, checkpoint, every)


def _is_within_allowed_lateness(policy: RefreshPolicy) -> Column:
    return is_within_duration(policy.start_offset, "ts", "received_at")
