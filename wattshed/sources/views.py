"""Expose the stored tables as Spark SQL views for ad hoc queries and dashboards."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import SparkSession

from wattshed.clock import epoch_micros
from wattshed.functions.time import BUCKET_ORIGIN
from wattshed.operators.rollups import finalize_totals
from wattshed.schemas import READING
from wattshed.sources.readings import ReadingsTable
from wattshed.sources.rollups import RollupTable

# Spark cannot convert an interval string to a length directly, so add it to a timestamp and
# take the difference.
_WIDTH_MICROS = """
    CASE WHEN width RLIKE '(?i)month|year' THEN raise_error('use date_trunc for months and years')
         ELSE 1000000 * CAST(
             TIMESTAMP_NTZ '1970-01-01' + CAST(width AS INTERVAL) - TIMESTAMP_NTZ '1970-01-01'
             AS BIGINT
         ) END
"""
_CREATE_TIME_BUCKET_SQL = f"""
    CREATE OR REPLACE TEMPORARY FUNCTION time_bucket(width STRING, ts TIMESTAMP)
    RETURNS TIMESTAMP
    RETURN timestamp_micros(
        unix_micros(ts) - pmod(unix_micros(ts) - {epoch_micros(BUCKET_ORIGIN)}, {_WIDTH_MICROS})
    )
"""


def register_time_bucket(spark: SparkSession) -> None:
    """Register the SQL function ``time_bucket('15 minutes', ts)``, which inlines to arithmetic."""
    spark.sql(_CREATE_TIME_BUCKET_SQL)


def register_views(
    raw_table: ReadingsTable,
    rollups: Iterable[RollupTable] = (),
    start: datetime | None = None,
    end: datetime | None = None,
) -> None:
    """Register ``time_bucket``, the ``readings`` view and views such as ``rollup_15_minutes``.

    Each view is a snapshot of the current files, limited to ``start`` and ``end`` if given. Time
    filters skip row groups, while filters on ``chunk_start`` or ``chunk_end`` prune whole chunks.
    """
    bound_cols = ["chunk_start", "chunk_end"]
    register_time_bucket(raw_table.spark)
    raw_table.scan(start, end).select(
        *READING.names, *bound_cols
    ).createOrReplaceTempView("readings")
    for rollup in rollups:
        rollup_df = finalize_totals(rollup.scan(start, end), *bound_cols)
        rollup_df.createOrReplaceTempView(f"rollup_{rollup.policy.name}")
