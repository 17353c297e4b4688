"""DataFrame helpers for sampling, filtering and bucketing, shared by the text operators."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit, pmod, xxhash64

from wattshed.schemas import BOOLEAN
from wattshed.sources.storage import unique_work_folder

# Spark's default limit on the number of buckets per table.
MAX_BUCKETS = 100_000

# The Bloom filter is sized at two keys per 64-bit word, capped at 16 MB.
MAX_SIEVE_WORDS = 2**21


def text_or_empty(name: str = "text") -> Column:
    return coalesce(name, lit("")).alias(name)


def store_bucketed(df: DataFrame, keys: list[str], n_buckets: int) -> DataFrame:
    """Write ``df`` to the shared folder, bucketed so that joins on ``keys`` do not shuffle it."""
    spark = df.sparkSession
    table_name = f"wattshed_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(min(n_buckets, MAX_BUCKETS), keys)
    writer.saveAsTable(
        table_name,
        "parquet",
        path=str(unique_work_folder(spark, "step")),
        compression="zstd",
    )
    bucketed_df = spark.table(table_name)
    # The table is external, so this drops the catalog entry but keeps the DataFrame's files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def sample_by_key(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample the rows of at most ``limit`` keys by hash, independently of partitioning."""
    n_rows = df.count()
    if n_rows <= limit:
        return df
    hash_fraction = pmod(xxhash64(key), 2**52) / 2**52
    candidates = df.select(hash_fraction.alias("lot")).filter(
        col("lot") < 2 * limit / n_rows
    )
    cutoff = candidates.orderBy("lot").limit(limit).agg(F.max("lot")).first()[0]
    return df.filter(hash_fraction <= lit(cutoff))


def bloom_filter_by_key(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is in the materialized ``keys_df``, plus a few false positives.

    Broadcasts a bitmap of key hashes, so the subsequent exact join shuffles far less data.
    """
    n_words = min(keys_df.count() // 2 + 1, MAX_SIEVE_WORDS)
    slot = pmod(xxhash64(col(key).cast(df.schema[key].dataType)), 64 * n_words)
    by_word = keys_df.select(slot.alias("slot")).groupBy(
        expr("int(slot div 64)").alias("word")
    )
    word_masks = by_word.agg(
        expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits")
    ).toArrow()
    bitmap = np.zeros(n_words, np.int64)
    bitmap[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    bitmap_broadcast = df.sparkSession.sparkContext.broadcast(bitmap)

    @arrow_udf(BOOLEAN)
    def is_set(slots: pa.Array) -> pa.Array:
        word_indices, bit_offsets = np.divmod(slots.to_numpy(), 64)
        return pa.array((bitmap_broadcast.value[word_indices] >> bit_offsets) & 1 == 1)

    return df.filter(is_set(slot))


def exclude_doc_ids(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the materialized ``excluded_df`` on ``doc_id`` (null-safe)."""
    excluded_ids = excluded_df.select("doc_id").distinct()
    return docs.join(
        excluded_ids, docs["doc_id"].eqNullSafe(excluded_ids["doc_id"]), "left_anti"
    )
