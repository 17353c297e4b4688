"""Reports on benchmark logs, which hold one row per timed run of a query.

Runs are labelled with the chunk ``layout`` they ran on and with their ``phase``, ``before`` or
``after`` compression. Every aggregate ignores runs with a null execution time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    desc_nulls_first,
    rank,
    regexp_replace,
    try_divide,
    when,
)

from wattshed.operators.median import exact_median

# A query on raw readings and its rollup equivalent have the same id apart from these prefixes.
RAW_PREFIX = "RAW_"
ROLLUP_PREFIX = "CAGG_"


def mean_execution_times(timings: DataFrame, *keys: str) -> DataFrame:
    return timings.groupBy(*keys).agg(avg("execution_ms").alias("avg_ms"))


def timing_stats(timings: DataFrame) -> DataFrame:
    """Return the mean, min, max and exact median run time of each query, slowest first."""
    stats = timings.groupBy("query_id").agg(
        avg("execution_ms").alias("avg_ms"),
        F.min("execution_ms").alias("min_ms"),
        F.max("execution_ms").alias("max_ms"),
    )
    medians = exact_median(timings, "query_id", "execution_ms", "median_ms")
    return stats.join(medians, "query_id", "left").orderBy(
        desc_nulls_first("avg_ms"), "query_id"
    )


def timing_pivot(timings: DataFrame, layouts: Sequence[str]) -> DataFrame:
    """Pivot mean run time to a row per query and a column per layout; null where it never ran."""
    pivot_columns = [
        _mean_ms(col("layout") == layout).alias(layout) for layout in layouts
    ]
    filtered = timings.filter(col("layout").isin(*layouts))
    return filtered.groupBy("query_id").agg(*pivot_columns).orderBy("query_id")


def timing_change(timings: DataFrame) -> DataFrame:
    """Return the percent change in each query's mean time after compression; negative is faster."""
    is_before = col("phase") == "before"
    is_after = col("phase") == "after"
    change = 100 * (col("after_ms") - col("before_ms"))
    return (
        timings.groupBy("layout", "query_id")
        .agg(
            _mean_ms(is_before).alias("before_ms"),
            _mean_ms(is_after).alias("after_ms"),
            (bool_or(is_before) & bool_or(is_after)).alias("in_both"),
        )
        .filter("in_both")
        .drop("in_both")
        .withColumn("pct_change", try_divide(change, "before_ms"))
    )


def rollup_speedup(timings: DataFrame) -> DataFrame:
    """Return the speedup of each rollup query over the equivalent query on raw readings."""
    query_id = col("query_id")
    is_raw = query_id.startswith(RAW_PREFIX)
    is_rollup = query_id.startswith(ROLLUP_PREFIX)
    pair_id = regexp_replace(query_id, rf"\A(?:{RAW_PREFIX}|{ROLLUP_PREFIX})", "")
    return (
        timings.filter(is_raw | is_rollup)
        .groupBy("layout", "phase", pair_id.alias("pair"))
        .agg(_mean_ms(is_raw).alias("raw_ms"), _mean_ms(is_rollup).alias("rollup_ms"))
        .withColumn("speedup", try_divide("raw_ms", "rollup_ms"))
    )


def layout_ranking(timings: DataFrame) -> DataFrame:
    """Rank layouts from fastest to slowest for each phase and query; ties share a rank."""
    means = (
        timings.filter(col("execution_ms").isNotNull())
        .groupBy("phase", "query_id", "layout")
        .agg(count("*").alias("n_runs"), avg("execution_ms").alias("avg_ms"))
    )
    query_window = Window.partitionBy("phase", "query_id")
    return means.withColumns(
        {
            "layout_rank": rank().over(query_window.orderBy(F.round("avg_ms", 8))),
            "slowdown": try_divide("avg_ms", F.min("avg_ms").over(query_window)),
        }
    )


def _mean_ms(condition: Column) -> Column:
    return avg(when(condition, col("execution_ms")))
