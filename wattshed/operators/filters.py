"""Helpers for filtering by time and meter, sorting time series and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wattshed.clock import DAY, floor_time
from wattshed.functions.time import timestamp_lit


def during(
    df: DataFrame,
    start: datetime | int | None = None,
    end: datetime | int | None = None,
    time_column: str = "ts",
) -> DataFrame:
    """Filter to rows from ``start`` to ``end``, inclusive. Either bound may be omitted.

    Partition pruning requires a predicate on the partition columns, so for a chunked table the
    range is also applied to the chunk bounds. Chunks outside the range are never read.
    """
    is_chunked = {"chunk_start", "chunk_end"} <= set(df.columns)
    if start is not None:
        start_ts = timestamp_lit(start)
        start_cond = col(time_column) >= start_ts
        df = df.filter(
            start_cond & (col("chunk_end") > start_ts) if is_chunked else start_cond
        )
    if end is not None:
        end_ts = timestamp_lit(end)
        end_cond = col(time_column) <= end_ts
        df = df.filter(
            end_cond & (col("chunk_start") <= end_ts) if is_chunked else end_cond
        )
    return df


def filter_lookback(
    df: DataFrame, as_of: datetime, lookback: timedelta, time_column: str = "ts"
) -> DataFrame:
    """Filter to rows at or after ``as_of - lookback``, including any dated after ``as_of``."""
    return during(df, as_of - lookback, None, time_column)


def filter_since_midnight(df: DataFrame, as_of: datetime) -> DataFrame:
    """Filter to rows at or after the start of the UTC day containing ``as_of``."""
    return during(df, floor_time(as_of, DAY))


def filter_meter(df: DataFrame, meter_id: str | None) -> DataFrame:
    """Filter to rows that match ``meter_id`` exactly, or return all rows if it is None."""
    return df if meter_id is None else df.filter(col("meter_id") == meter_id)


def sort_series(aggregated: DataFrame, *keys: str) -> DataFrame:
    """Sort a ``groupBy`` result whose size depends on the time range, not the reading count.

    The scan and partial aggregation still run in parallel, and each task emits only a few rows.
    Merging and sorting them in a single partition avoids a sampling job and a second shuffle.
    """
    return aggregated.coalesce(1).orderBy(*keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Like :func:`union_all`, but prepend a ``label_col`` column holding each DataFrame's key."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
