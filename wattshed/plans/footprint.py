"""Storage reports over a dataset's table catalog and its two file listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattshed.operators import footprint
from wattshed.sources.dataset import read_current_files, read_table

_CATALOGUED_FILES_SQL = """
    table_catalog LEFT JOIN (FROM chunk_files WHERE phase = 'after') USING (table_name)
"""

STORAGE_STATS_SQL = f"""
    SELECT table_name,
           CASE WHEN n < 10240 THEN n || ' bytes'
                WHEN round(n / 2**10) < 10240 THEN round(n / 2**10)::BIGINT || ' kB'
                WHEN round(n / 2**20) < 10240 THEN round(n / 2**20)::BIGINT || ' MB'
                WHEN round(n / 2**30) < 10240 THEN round(n / 2**30)::BIGINT || ' GB'
                ELSE round(n / 2**40)::BIGINT || ' TB' END AS size,
           nullif(n_chunks, 0) AS chunk_count
    FROM (
        SELECT table_name, coalesce(sum(size_bytes), 0) AS n, count(DISTINCT chunk_name) AS n_chunks
        FROM {_CATALOGUED_FILES_SQL}
        GROUP BY ALL
    )
"""


def storage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the human-readable size and chunk count of each table in the catalog."""
    catalog = read_table(spark, data_dir, "table_catalog")
    return footprint.storage_stats(catalog, read_current_files(spark, data_dir))


STORAGE_BYTES_SQL = f"""
    SELECT table_name, coalesce(sum(size_bytes), 0)::BIGINT AS bytes_total,
           coalesce(sum(size_bytes) FILTER (kind = 'data'), 0)::BIGINT AS bytes_table
    FROM {_CATALOGUED_FILES_SQL}
    GROUP BY ALL
"""


def storage_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total bytes and data-only bytes of each table in the catalog."""
    catalog = read_table(spark, data_dir, "table_catalog")
    return footprint.storage_bytes(catalog, read_current_files(spark, data_dir))


COMPRESSION_RATIO_SQL = """
    WITH sizes AS (
        SELECT table_name, phase, coalesce(sum(size_bytes), 0)::BIGINT AS n
        FROM chunk_files
        GROUP BY ALL
    )
    SELECT table_name, earlier.n AS bytes_before, later.n AS bytes_after,
           earlier.n / nullif(later.n, 0) AS ratio
    FROM sizes AS earlier
    JOIN sizes AS later USING (table_name)
    WHERE earlier.phase = 'before' AND later.phase = 'after'
"""


def compression_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's compression ratio from the file listings before and after compression."""
    return footprint.compression_ratio(read_table(spark, data_dir, "chunk_files"))
