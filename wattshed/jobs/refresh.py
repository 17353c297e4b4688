"""Refresh stored rollups from the raw table: in full, by policy window, or incrementally.

A refresh recomputes its buckets from raw readings instead of adding to them, so it is idempotent.
Only the days dropped by retention cannot be recomputed. Late readings for those days are added to
the stored totals, and each rollup records the highest id merged so far as a watermark.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, when

from wattshed.clock import (
    DAY,
    MICROSECOND,
    ceil_time,
    epoch_micros,
    epoch_seconds,
    floor_time,
    from_epoch_micros,
    from_epoch_seconds,
)
from wattshed.functions.time import epoch_day, timestamp_lit, is_on_days
from wattshed.operators.filters import during, union_labelled
from wattshed.operators.lateness import totals_for_late_meter_days
from wattshed.operators.rollups import (
    BUCKET_KEY,
    add_totals,
    bucket_totals,
    finalize_totals,
    raw_vs_rollup,
    union_with_recent_readings,
)
from wattshed.policies import METER_LOOKBACK, common_bucket_width
from wattshed.schemas import NEW_READING
from wattshed.session import run_concurrently
from wattshed.sources.readings import ReadingsTable
from wattshed.sources.rollups import RollupTable
from wattshed.sources.slices import TimeSlices
from wattshed.sources.storage import materialize
from wattshed.sources.tables import PartitionedTable, WriteStep

# Writers whose step numbers are timestamps in epoch microseconds.
SCHEDULE_START_WRITER = "schedule-start"
REFRESH_POLICY_WRITER = "refresh-policy"
ARRIVALS_WRITER = "scheduled-arrivals"

# Writers whose step numbers are the highest raw table id they have processed.
CATCH_UP_WRITER = "caught-up"
EXPIRED_DAYS_WRITER = "retired-days"


def refresh_full(
    raw: ReadingsTable, rollups: Sequence[RollupTable], discard_history: bool = False
) -> None:
    """Drop the rollups and rebuild them from the entire raw table.

    Once retention has dropped old readings, their history exists only in the rollups, so a
    rebuild must be confirmed with ``discard_history``.
    """
    if not discard_history:
        _require_full_history(raw)
    last_id = raw.last_id()
    steps = [
        WriteStep(CATCH_UP_WRITER, last_id),
        WriteStep(EXPIRED_DAYS_WRITER, last_id),
    ]
    in_snapshot = _id_in_range(None, last_id)
    readings = slices_for_rollups(raw, rollups).transform(
        lambda df: df.filter(in_snapshot)
    )
    build_rollups(readings, rollups, steps)


def slices_for_rollups(
    raw: ReadingsTable, rollups: Sequence[RollupTable]
) -> TimeSlices:
    """Slice the raw table, aligned to the buckets :func:`build_rollups` computes from raw data."""
    widths = sorted(rollup.policy.width // MICROSECOND for rollup in rollups)
    base_widths = widths[:1] + [
        width for finer, width in pairwise(widths) if width % finer
    ]
    return raw.slices(step=math.lcm(*base_widths) * MICROSECOND)


def build_rollups(
    readings: DataFrame | TimeSlices,
    rollups: Sequence[RollupTable],
    steps: Sequence[WriteStep] = (),
) -> None:
    """Overwrite the rollups with aggregates of ``readings``, which already reflect ``steps``.

    The finest rollup is computed from the readings. Each coarser one re-aggregates the sums and
    counts of the previous rollup if the widths divide evenly, giving the same means from far
    fewer rows.
    """
    finer_rollup = None
    for rollup in sorted(rollups, key=lambda rollup: rollup.policy.width):
        width = rollup.policy.width
        if finer_rollup is None or width % finer_rollup.policy.width:
            rollup.overwrite(readings.transform(bucket_totals, width), steps)
        else:
            rollup.overwrite(add_totals(finer_rollup.read(), width), steps)
        finer_rollup = rollup


def build_until_run(raw: ReadingsTable, rollup: RollupTable, run_at: datetime) -> None:
    """Overwrite a rollup with all buckets up to the end of the policy window for ``run_at``."""
    _require_full_history(raw)
    _, end = rollup.policy.window(run_at)
    totals = bucket_totals(raw.scan(None, end - MICROSECOND), rollup.policy.width)
    rollup.overwrite(totals, [WriteStep(REFRESH_POLICY_WRITER, epoch_micros(run_at))])


def refresh_range(
    raw: ReadingsTable, rollup: RollupTable, start: datetime, end: datetime
) -> list[datetime]:
    """Recompute the buckets that lie entirely between ``start`` and ``end``, keeping all others.

    Only the raw and rollup chunks that overlap the range are read. Days dropped by retention
    exist only in the rollup, so they are skipped. Returns the skipped days.
    """
    width = rollup.policy.width
    first = ceil_time(start, width)
    last = floor_time(end, width) - MICROSECOND
    if first > last:
        return []
    epoch_range = range(epoch_seconds(floor_time(first, DAY)), epoch_seconds(last) + 1)
    skipped = sorted(day for day in raw.retired_days() if day in epoch_range)

    rollup.recover()
    chunks = rollup.chunks_covering(first, last)
    is_refreshed = col("bucket").between(
        timestamp_lit(first), timestamp_lit(last)
    ) & ~is_on_days(skipped, "bucket")
    totals = bucket_totals(
        raw.scan(first, last).filter(~is_on_days(skipped, "ts")), width
    )
    rollup.replace_partitions(
        chunks, rollup.read(chunks).filter(~is_refreshed).unionByName(totals)
    )
    return [from_epoch_seconds(day) for day in skipped]


def refresh_window(
    raw: ReadingsTable,
    rollup: RollupTable,
    run_at: datetime,
    first_missed: datetime | None = None,
) -> None:
    """Run the rollup's policy once, backfilling from the window of ``first_missed`` if given."""
    start, _ = rollup.policy.window(first_missed or run_at)
    _, end = rollup.policy.window(run_at)
    refresh_range(raw, rollup, start, end)
    rollup.record(WriteStep(REFRESH_POLICY_WRITER, epoch_micros(run_at)))


def get_last_run_time(rollup: RollupTable) -> datetime | None:
    """Return the time of the last completed policy run, or None if none since the last rebuild."""
    return _get_watermark(rollup, REFRESH_POLICY_WRITER)


def run_due_policies(
    raw: ReadingsTable,
    rollups: Sequence[RollupTable],
    now: datetime,
    arrivals: DataFrame | None = None,
    since: datetime | None = None,
) -> list[tuple[datetime, str]]:
    """Execute every policy run due by ``now``, oldest first, and return the completed runs.

    Safe to call from any scheduler at any frequency. A policy resumes from its last completed
    run. One that has never run starts at ``since``, or else at its latest scheduled run. Before
    each run, the ``arrivals`` received by then are appended to the raw table; they must be
    complete up to ``now``.

    Without arrivals, all runs would see the same readings, so a policy that is behind catches up
    with a single run covering all of its missed windows.
    """
    due_rollups: dict[datetime, list[RollupTable]] = {}
    first_missed: dict[RollupTable, datetime] = {}
    for rollup in rollups:
        runs = _get_due_runs(rollup, now, since)
        if runs and arrivals is None:
            first_missed[rollup], runs = runs[0], runs[-1:]
        for run_at in runs:
            due_rollups.setdefault(run_at, []).append(rollup)

    def run_policy(run_at: datetime, rollup: RollupTable) -> tuple[datetime, str]:
        refresh_window(raw, rollup, run_at, first_missed.get(rollup))
        return run_at, rollup.policy.label

    completed_runs = []
    for run_at in sorted(due_rollups):
        if arrivals is not None:
            append_arrivals(raw, arrivals, run_at)
        completed_runs += run_concurrently(
            raw.spark, partial(run_policy, run_at), due_rollups[run_at]
        )
    return completed_runs


def append_arrivals(raw: ReadingsTable, arrivals: DataFrame, until: datetime) -> None:
    """Append the readings received by ``until``, skipping those appended by earlier calls."""
    watermark = _get_watermark(raw, ARRIVALS_WRITER)
    start = None if watermark is None else watermark + MICROSECOND
    new_readings = during(arrivals, start, until, "received_at").select(
        *NEW_READING.names
    )
    raw.append(new_readings, WriteStep(ARRIVALS_WRITER, epoch_micros(until)))


def apply_late_data(
    raw: ReadingsTable,
    rollups: Sequence[RollupTable],
    late_readings: DataFrame,
    load_step: WriteStep,
    run_at: datetime,
) -> None:
    """Append readings of any age and run each policy, which picks up those within its window."""
    raw.append(late_readings, load_step)
    run_concurrently(
        raw.spark, lambda rollup: refresh_window(raw, rollup, run_at), rollups
    )


def repair_rollups(
    raw: ReadingsTable,
    rollups: Sequence[RollupTable],
    late_readings: DataFrame,
    load_step: WriteStep,
) -> DataFrame:
    """Append ``late_readings`` and upsert only the affected buckets, regardless of age.

    Only the raw chunks of days with a late reading are read, once for all widths. Returns the
    repaired buckets as now stored, labelled with ``width`` and ``action`` (insert or update).
    """
    raw.append(late_readings, load_step)
    days = _collect_distinct_days(late_readings)
    _update_affected_buckets(
        raw, rollups, late_readings, days, col("load_id") == load_step.writer
    )

    def read_repaired_buckets(rollup: RollupTable) -> DataFrame:
        late_totals = bucket_totals(late_readings, rollup.policy.width)
        late_totals = late_totals.select(*BUCKET_KEY, col("n_readings").alias("n_late"))
        stored = rollup.read(rollup.chunks_of_days(days)).join(late_totals, BUCKET_KEY)
        is_update = col("n_readings") > col("n_late")
        return finalize_totals(
            stored, when(is_update, "update").otherwise("insert").alias("action")
        )

    return union_labelled(
        "width",
        {rollup.policy.label: read_repaired_buckets(rollup) for rollup in rollups},
    )


def refresh_incrementally(raw: ReadingsTable, rollups: Sequence[RollupTable]) -> None:
    """Update the rollups with every reading stored since the last call, regardless of age.

    Ids increase with each load, so new readings are located using Parquet statistics. Rollups
    that do not exist yet are built in full.
    """
    step = WriteStep(CATCH_UP_WRITER, raw.last_id())
    if missing_rollups := [rollup for rollup in rollups if not rollup.exists()]:
        refresh_full(raw, missing_rollups)
    if stale_rollups := [rollup for rollup in rollups if not rollup.has_applied(step)]:
        watermarks = [rollup.last_step(CATCH_UP_WRITER) for rollup in stale_rollups]
        is_new = _id_in_range(
            None if None in watermarks else min(watermarks), step.number
        )
        new_readings = raw.read().filter(is_new)
        _update_affected_buckets(
            raw,
            stale_rollups,
            new_readings,
            _collect_distinct_days(new_readings),
            is_new,
        )
    for rollup in stale_rollups:
        rollup.record(step)


def merge_expired_day_readings(raw: ReadingsTable, rollup: RollupTable) -> None:
    """Add late readings for days already dropped by retention to ``rollup``, exactly once."""
    step = WriteStep(EXPIRED_DAYS_WRITER, raw.last_id())
    if chunks := raw.chunks_of_days(raw.retired_days()).intersection(raw.partitions()):
        is_unmerged = raw.is_retired() & _id_in_range(
            rollup.last_step(EXPIRED_DAYS_WRITER), step.number
        )
        rollup.append(
            bucket_totals(raw.read(chunks).filter(is_unmerged), rollup.policy.width),
            step,
        )
    rollup.record(step)


def union_rollups(rollups: Sequence[RollupTable]) -> DataFrame:
    """Union the rows of all stored rollups, labelled with their ``width``."""
    return union_labelled(
        "width", {r.policy.label: finalize_totals(r.read()) for r in rollups}
    )


def compare_with_raw(
    raw: ReadingsTable,
    rollups: Sequence[RollupTable],
    as_of: datetime,
    meter_id: str | None = None,
) -> DataFrame:
    """Return the meter query results from the raw table and from each rollup, side by side."""

    def compare(rollup: RollupTable) -> DataFrame:
        width = rollup.policy.width
        start = as_of - METER_LOOKBACK[width]
        return raw_vs_rollup(
            raw.scan(start), rollup.scan(start), width, as_of, meter_id
        )

    return union_labelled(
        "width", {rollup.policy.label: compare(rollup) for rollup in rollups}
    )


def current_figures(raw: ReadingsTable, rollup: RollupTable) -> DataFrame:
    """Combine the rollup up to its last refreshed window with aggregates of newer raw readings."""
    last_run = get_last_run_time(rollup)
    if last_run is None:
        raise ValueError(f"the policy of {rollup.location} has not run yet")
    _, refreshed_until = rollup.policy.window(last_run)
    stored = rollup.scan(None, refreshed_until - MICROSECOND)
    recent = raw.scan(refreshed_until)
    return union_with_recent_readings(
        stored, recent, rollup.policy.width, refreshed_until
    )


def _get_due_runs(
    rollup: RollupTable, now: datetime, since: datetime | None
) -> list[datetime]:
    """Return the policy's run times that are due by ``now``.

    The schedule start is persisted immediately, so a failure before the first run cannot shift it.
    """
    policy = rollup.policy
    last_run = get_last_run_time(rollup)
    if last_run is not None:
        return policy.runs_between(last_run + MICROSECOND, now)
    start = (
        _get_watermark(rollup, SCHEDULE_START_WRITER)
        or since
        or floor_time(now, policy.period)
    )
    rollup.record(WriteStep(SCHEDULE_START_WRITER, epoch_micros(start)))
    return policy.runs_between(start, now)


def _update_affected_buckets(
    raw: ReadingsTable,
    rollups: Sequence[RollupTable],
    new_readings: DataFrame,
    days: set[int],
    is_new: Column,
) -> None:
    """Upsert the buckets affected by ``new_readings``, which fall on ``days`` and match ``is_new``."""
    retained_readings = raw.read(raw.chunks_of_days(days - raw.retired_days())).filter(
        ~raw.is_retired()
    )
    base_width = common_bucket_width(rollup.policy for rollup in rollups)
    touched_aggs = [bool_or(is_new).alias("touched")]
    base_totals = materialize(
        totals_for_late_meter_days(
            retained_readings, new_readings, base_width, touched_aggs
        )
    )

    def update_rollup(rollup: RollupTable) -> None:
        width = rollup.policy.width
        any_touched = [bool_or("touched").alias("touched")]
        totals = (
            base_totals
            if width == base_width
            else add_totals(base_totals, width, any_touched)
        )
        rollup.upsert(totals.filter("touched"), BUCKET_KEY)
        if not days.isdisjoint(raw.retired_days()):
            merge_expired_day_readings(raw, rollup)

    run_concurrently(raw.spark, update_rollup, rollups)


def _require_full_history(raw: ReadingsTable) -> None:
    if raw.retired_days():
        raise ValueError(
            "a rebuild would lose the history of the chunks that retention dropped"
        )


def _id_in_range(after: int | None, until: int) -> Column:
    return col("id") <= until if after is None else col("id").between(after + 1, until)


def _collect_distinct_days(readings: DataFrame) -> set[int]:
    return {day for (day,) in readings.select(epoch_day("ts")).distinct().collect()}


def _get_watermark(table: PartitionedTable, writer: str) -> datetime | None:
    micros = table.last_step(writer)
    return None if micros is None else from_epoch_micros(micros)
