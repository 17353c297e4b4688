"""Salted many-to-one joins for data with skewed join keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    zeroifnull,
)

from wattshed.session import shuffle_partitions

# A key with fewer rows than this is never worth salting.
MIN_SLICE_ROWS = 64


def find_hot_keys(
    counts: DataFrame, *keys: str, least: int = MIN_SLICE_ROWS
) -> DataFrame:
    """Return keys too large for one shuffle partition, with their salt bucket count, ``n_slices``.

    ``counts`` is a materialized table of ``n_rows`` per key. A hot key has more than ``least``
    rows and more than half the average partition's row count. So there are fewer than two per
    partition, which is few enough to broadcast.
    """
    total_rows = counts.agg(F.sum("n_rows")).first()[0] or 0
    threshold = max(
        total_rows // (2 * shuffle_partitions(counts.sparkSession)) + 1, least
    )
    hot_keys = counts.filter(col("n_rows") > threshold)
    return broadcast(
        hot_keys.select(*keys, ceil(col("n_rows") / threshold).alias("n_slices"))
    )


def add_salt(df: DataFrame, hot_keys: DataFrame, by: Column | None = None) -> DataFrame:
    """Add a salt column, ``slice``: the integer ``by`` modulo ``n_slices`` for hot keys, else 0.

    ``by`` defaults to the row position, which distributes even identical rows. ``df`` must then be
    materialized, so that a retried task assigns the same salts.
    """
    by = monotonically_increasing_id() + spark_partition_id() if by is None else by
    salt = zeroifnull(pmod(by, "n_slices"))
    return (
        df.join(hot_keys, _key_columns(hot_keys), "left")
        .withColumn("slice", salt)
        .drop("n_slices")
    )


def replicate_hot_keys(lookup: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Replicate each hot key's row once per salt value, stored in ``slice``."""
    salts = explode(sequence(lit(0), zeroifnull(col("n_slices") - 1)))
    return (
        lookup.join(hot_keys, _key_columns(hot_keys), "left")
        .withColumn("slice", salts)
        .drop("n_slices")
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, hot_keys: DataFrame, by: Column | None = None
) -> DataFrame:
    """Join ``df`` to ``lookup`` on the key columns of ``hot_keys``; see :func:`add_salt`."""
    join_keys = [*_key_columns(hot_keys), "slice"]
    return (
        add_salt(df, hot_keys, by)
        .join(replicate_hot_keys(lookup, hot_keys), join_keys)
        .drop("slice")
    )


def _key_columns(hot_keys: DataFrame) -> list[str]:
    return hot_keys.columns[:-1]
