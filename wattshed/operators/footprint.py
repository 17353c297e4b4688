"""Storage reports computed from a table catalog and a file listing.

``catalog`` has one row per ``table_name``. ``files`` has one row per file, with ``table_name``,
``chunk_name``, ``kind`` and ``size_bytes``; a size that could not be read counts as zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from wattshed.functions.text import pretty_size


def storage_stats(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """Return each catalog table's human-readable size and chunk count (null if it has no files)."""
    totals = files.groupBy("table_name").agg(
        _total_bytes().alias("bytes"), count_distinct("chunk_name").alias("chunk_count")
    )
    return catalog.join(totals, "table_name", "left").select(
        "table_name", pretty_size(zeroifnull("bytes")).alias("size"), "chunk_count"
    )


def storage_bytes(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """Return each catalog table's size in bytes, for all files and for data files only."""
    totals = files.groupBy("table_name").agg(
        _total_bytes().alias("bytes_total"),
        _total_bytes(col("kind") == "data").alias("bytes_table"),
    )
    return catalog.select("table_name").join(totals, "table_name", "left").fillna(0)


def compression_ratio(files: DataFrame) -> DataFrame:
    """Return the before/after size ratio of each table that is listed in both phases."""
    is_before = col("phase") == "before"
    is_after = col("phase") == "after"
    return (
        files.groupBy("table_name")
        .agg(
            _total_bytes(is_before).alias("bytes_before"),
            _total_bytes(is_after).alias("bytes_after"),
            (bool_or(is_before) & bool_or(is_after)).alias("in_both"),
        )
        .filter("in_both")
        .drop("in_both")
        .withColumn("ratio", try_divide("bytes_before", "bytes_after"))
    )


def _total_bytes(condition: Column | None = None) -> Column:
    size = col("size_bytes")
    return coalesce(F.sum(size if condition is None else when(condition, size)), lit(0))
