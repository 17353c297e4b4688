"""Readers for a dataset, a directory of a deployment's tables exported as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattshed import schemas
from wattshed.sources.storage import Location
from wattshed.sources.streams import replay_table

TABLE_SCHEMAS = {
    "meter_readings": schemas.READING,
    "late_readings": schemas.LATE_READING,
    "meter_messages": schemas.MESSAGE,
    "history_lines": schemas.FILE_LINE,
    "query_timings": schemas.QUERY_TIMING,
    "table_catalog": schemas.CATALOG_ENTRY,
    "chunk_files": schemas.CHUNK_FILE,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, spool_dir: Location
) -> DataFrame:
    """Replay the table as a stream of several micro-batches; see :func:`replay_table`."""
    return replay_table(
        spark, table_path(data_dir, name), TABLE_SCHEMAS[name], spool_dir
    )


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meter_readings")


def read_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "late_readings")


def read_current_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the post-compression file listing, which reflects the archives' current state."""
    return read_table(spark, data_dir, "chunk_files").filter(col("phase") == "after")
