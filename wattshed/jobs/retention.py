"""Data retention: archive expired raw chunks while preserving their history in the rollups."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, zeroifnull

from wattshed.clock import DAY, floor_time
from wattshed.functions.time import epoch_day, utc_date
from wattshed.jobs.refresh import merge_expired_day_readings
from wattshed.policies import POLICIES
from wattshed.session import run_concurrently
from wattshed.sources.readings import ReadingsTable
from wattshed.sources.rollups import RollupTable
from wattshed.sources.storage import Location
from wattshed.sources.tables import ChunkedTable

log = logging.getLogger(__name__)

# The longest policy lookback, so no policy refresh depends on dropped data.
RAW_RETENTION_PERIOD = max(policy.start_offset for policy in POLICIES)


def apply_retention(
    raw: ReadingsTable,
    rollups: Sequence[RollupTable],
    run_at: datetime,
    archive: Location,
    retention_period: timedelta = RAW_RETENTION_PERIOD,
) -> list[int]:
    """Drop the chunks that ended at least ``retention_period`` before ``run_at``, and return them.

    A chunk is retained while any rollup's reading count for one of its days differs from the raw
    table's. Late readings for previously dropped days are first merged into the rollups. Dropped
    chunks are moved to a new directory under ``archive``, on the same file system. No data is
    deleted, and the remaining chunks are not modified.
    """
    if retention_period < max(rollup.policy.start_offset for rollup in rollups):
        raise ValueError(
            "raw readings must be kept as long as a rollup's policy looks back"
        )
    return drop_covered_chunks(raw, rollups, run_at - retention_period, archive)


def drop_covered_chunks(
    raw: ReadingsTable,
    rollups: Sequence[RollupTable],
    cutoff: datetime,
    archive: Location,
) -> list[int]:
    """Drop the chunks of full days before ``cutoff`` that all ``rollups`` fully cover."""
    if not rollups:
        raise ValueError("without a rollup, dropping chunks would lose their history")
    raw.recover()
    expired_chunks = raw.chunks_ended_by(floor_time(cutoff, DAY))
    if not expired_chunks:
        return []

    candidate_days = raw.days_of_chunks(expired_chunks) - raw.retired_days()
    raw_counts = _count_readings_per_day(raw, candidate_days, count("*"))

    def find_uncovered_days(rollup: RollupTable) -> set[int]:
        merge_expired_day_readings(raw, rollup)
        rollup_counts = _count_readings_per_day(
            rollup, candidate_days, F.sum("n_readings")
        )
        return {
            day
            for day in candidate_days
            if raw_counts.get(day) != rollup_counts.get(day)
        }

    uncovered_days = set().union(
        *run_concurrently(raw.spark, find_uncovered_days, rollups)
    )
    if uncovered_days:
        log.warning(
            "keeping %d expired days that a rollup does not cover", len(uncovered_days)
        )
    chunks_to_drop = sorted(set(expired_chunks) - raw.chunks_of_days(uncovered_days))
    if chunks_to_drop:
        raw.retire_chunks(chunks_to_drop, archive)
    return chunks_to_drop


def retention_report(raw: ReadingsTable, daily_rollup: RollupTable) -> DataFrame:
    """Report each day's meter count and energy from the rollup, and its remaining raw row count."""
    by_day = daily_rollup.read().groupBy(utc_date("bucket").alias("day"))
    history = by_day.agg(
        count_distinct("meter_id").alias("n_meters"),
        F.sum("total_energy").alias("total_energy"),
    )
    raw_counts = raw.read().groupBy(utc_date("ts").alias("day")).count()
    return history.join(raw_counts, "day", "left").select(
        "day",
        col("count").isNotNull().alias("retained"),
        zeroifnull("count").alias("raw_rows"),
        "n_meters",
        "total_energy",
    )


def _count_readings_per_day(
    table: ChunkedTable, days: set[int], count_expr: Column
) -> dict[int, int]:
    df = table.read(table.chunks_of_days(days))
    return dict(df.groupBy(epoch_day(table.time_column)).agg(count_expr).collect())
