"""Daily maintenance job: refresh rollups, apply retention, then run compaction."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, input_file_name, when

from wattshed.functions.time import epoch_day, time_bucket
from wattshed.jobs.compaction import COLD_AFTER, compact_cold_chunks, is_compacted
from wattshed.jobs.refresh import refresh_incrementally
from wattshed.jobs.retention import RAW_RETENTION_PERIOD, drop_covered_chunks
from wattshed.operators.filters import union_labelled
from wattshed.operators.rollups import BUCKET_KEY, finalize_totals
from wattshed.policies import common_bucket_width
from wattshed.session import run_concurrently
from wattshed.sources.readings import ReadingsTable
from wattshed.sources.rollups import RollupTable
from wattshed.sources.storage import Location, materialize


class MaintenanceResult(NamedTuple):
    dropped: list[int]
    compacted: list[int]


def maintain(
    raw: ReadingsTable,
    rollups: Sequence[RollupTable],
    run_at: datetime,
    keep_for: timedelta = RAW_RETENTION_PERIOD,
    cold_after: timedelta = COLD_AFTER,
    archive: Location | None = None,
) -> MaintenanceResult:
    """Incrementally refresh the rollups, drop expired chunks and compact cold chunks.

    Each reading is aggregated into every rollup exactly once, however late it arrives, before its
    chunk can be moved to ``archive`` (by default a subdirectory of the table). Retention runs
    before compaction to avoid rewriting chunks that are about to be dropped. Each stage derives
    its pending work from table state, so rerunning an interrupted call resumes the job.
    """
    refresh_incrementally(raw, rollups)
    archive = archive or raw.location / "archive"
    dropped = drop_covered_chunks(raw, rollups, run_at - keep_for, archive)
    run_concurrently(raw.spark, RollupTable.fold, rollups)
    return MaintenanceResult(dropped, compact_cold_chunks(raw, run_at, cold_after))


def lifecycle_report(raw: ReadingsTable, rollups: Sequence[RollupTable]) -> DataFrame:
    """Report each rollup bucket's metrics, remaining raw row count and its day's chunk state."""
    common_width = common_bucket_width(rollup.policy for rollup in rollups)
    raw_counts_df = materialize(
        raw.read()
        .withColumn("compacted", is_compacted(input_file_name()))
        .groupBy("meter_id", time_bucket(common_width, "ts").alias("ts"))
        .agg(count("*").alias("raw_rows"), bool_and("compacted").alias("compacted"))
    )
    by_day = raw_counts_df.groupBy(epoch_day("ts").alias("day"))
    day_states_df = materialize(by_day.agg(bool_and("compacted").alias("compacted")))
    compacted = col("compacted")
    state = when(compacted, "compacted").when(~compacted, "warm").otherwise("dropped")

    def build_report(rollup: RollupTable) -> DataFrame:
        bucket = time_bucket(rollup.policy.width, "ts").alias("bucket")
        counts_df = raw_counts_df.groupBy("meter_id", bucket).agg(
            F.sum("raw_rows").alias("raw_rows")
        )
        buckets_df = rollup.read().join(counts_df, BUCKET_KEY, "left")
        joined_df = buckets_df.withColumn("day", epoch_day("bucket")).join(
            day_states_df, "day", "left"
        )
        return finalize_totals(
            joined_df, state.alias("chunk_state"), "raw_rows"
        ).fillna({"raw_rows": 0})

    return union_labelled(
        "width", {rollup.policy.label: build_report(rollup) for rollup in rollups}
    )
