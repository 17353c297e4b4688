"""Range-partition stored rows by time without a shuffle.

Each file of a chunked table covers a short time range, so a task assigned a time range can read
its rows directly from the few files that overlap it. A shuffle is only needed where many large
files overlap the same range.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, unix_micros

from wattshed.functions.time import time_bucket
from wattshed.operators.filters import during, union_all

MIN_ROWS_PER_SLICE = 10_000
ROWS_PER_SLICE = 2_000_000

# Maximum total row count of the files that a single task reads for one time range.
MAX_ROWS_READ = 4 * ROWS_PER_SLICE

# Each slice adds a branch to the query plan. Above this limit, a single shuffle is cheaper.
MAX_SLICES = 512


class Slice(NamedTuple):
    """The rows of a time range. ``dealt`` is true if they are already partitioned by time."""

    rows: DataFrame
    dealt: bool


@dataclass(frozen=True)
class TimeSlices:
    """Rows split into non-overlapping time ranges, newest first."""

    parts: Sequence[Slice]

    def transform(self, func: Callable[..., DataFrame], *args: object) -> TimeSlices:
        """Like ``DataFrame.transform``, per slice. ``func`` must not depend on other slices."""
        return TimeSlices(
            [
                Slice(func(df, *args), is_partitioned)
                for df, is_partitioned in self.parts
            ]
        )

    def united(self, repartition: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Union the slices in order, applying ``repartition`` to those not yet partitioned."""
        dfs = [
            df if is_partitioned else repartition(df)
            for df, is_partitioned in self.parts
        ]
        if len(dfs) > 1:
            # Spark runs a union of single-partition inputs as one task, so add an empty
            # two-partition input to preserve parallelism.
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in dfs[0].schema
            ]
            dfs.append(
                dfs[0]
                .sparkSession.range(0, 2, 1, 2)
                .filter("id < 0")
                .select(*null_columns)
            )
        return union_all(dfs)


class _FileStats(NamedTuple):
    first: int
    last: int
    n_rows: int
    path: str


class _TimeRange(NamedTuple):
    """An inclusive range in epoch microseconds. ``end`` is None for the newest range."""

    start: int
    end: int | None
    files: set[_FileStats]

    def fits_one_task(self) -> bool:
        return sum(file.n_rows for file in self.files) <= MAX_ROWS_READ


def repartition_by_time(df: DataFrame, *sort_columns: str) -> TimeSlices:
    """Range-partition unordered stored rows by a time column and its tie-breakers.

    Files written from the result can later be sliced without a shuffle. Input that fits in one
    slice is not repartitioned.
    """
    n_rows = df.count()
    if n_rows <= ROWS_PER_SLICE:
        return TimeSlices([Slice(df, False)])
    n_partitions = math.ceil(n_rows / _rows_per_slice(df.sparkSession, n_rows))
    tagged_df = df.withColumn("origin", spark_partition_id())
    partitioned_df = tagged_df.repartitionByRange(
        n_partitions, *sort_columns, "origin"
    ).drop("origin")
    return TimeSlices([Slice(partitioned_df, True)])


def slice_by_time(df: DataFrame, time_column: str, step: timedelta) -> TimeSlices:
    """Split a file scan into time slices aligned to buckets of width ``step``.

    ``time_column`` must not contain nulls. It is scanned once, and one row of statistics per
    file is collected to the driver.
    """
    file_path = col("_metadata.file_path")
    bucket_micros = unix_micros(time_bucket(step, time_column))
    stats_df = df.groupBy(file_path).agg(
        F.min(bucket_micros), F.max(bucket_micros), count("*")
    )
    files = sorted(_FileStats(*stats, path) for path, *stats in stats_df.collect())
    target_rows = _rows_per_slice(df.sparkSession, sum(file.n_rows for file in files))
    starts = sorted(set(_slice_start_times(files, target_rows)))
    if not 0 < len(starts) <= MAX_SLICES:
        return TimeSlices([Slice(df, False)])

    def read_slice(time_range: _TimeRange) -> Slice:
        pruned_df = df.filter(
            file_path.isin(sorted(file.path for file in time_range.files))
        )
        slice_df = during(pruned_df, time_range.start, time_range.end, time_column)
        return (
            Slice(slice_df.coalesce(1), True)
            if time_range.fits_one_task()
            else Slice(slice_df, False)
        )

    return TimeSlices(
        [read_slice(time_range) for time_range in _build_time_ranges(files, starts)][
            ::-1
        ]
    )


def _rows_per_slice(spark: SparkSession, n_rows: int) -> int:
    """Return a slice size small enough to sort in memory and to keep every core busy."""
    rows_per_core = n_rows // spark.sparkContext.defaultParallelism + 1
    return min(max(rows_per_core, MIN_ROWS_PER_SLICE), ROWS_PER_SLICE)


def _slice_start_times(files: Sequence[_FileStats], target_rows: int) -> Iterator[int]:
    """Yield start times, opening a new slice when adding a file would exceed ``target_rows``."""
    n_rows = target_rows
    for file in files:
        n_rows += file.n_rows
        if n_rows > target_rows:
            yield file.first
            n_rows = file.n_rows


def _build_time_ranges(
    files: Sequence[_FileStats], starts: Sequence[int]
) -> Iterator[_TimeRange]:
    """Yield time ranges with their overlapping files, merging adjacent ones that need a shuffle."""

    def build_range(start: int, end: int | None) -> _TimeRange:
        candidates = (file for file in files if end is None or file.first <= end)
        return _TimeRange(
            start, end, {file for file in candidates if file.last >= start}
        )

    ends = [*(start - 1 for start in starts[1:]), None]
    for fits_one_task, group in groupby(
        map(build_range, starts, ends), _TimeRange.fits_one_task
    ):
        adjacent_ranges = list(group)
        if fits_one_task:
            yield from adjacent_ranges
        else:
            yield build_range(adjacent_ranges[0].start, adjacent_ranges[-1].end)
