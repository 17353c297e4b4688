"""Streaming file sources that monitor a landing directory or replay a stored table.

The streaming jobs accept any streaming DataFrame with the expected schema, so a message broker
connector can be used in place of these sources.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattshed.session import configure
from wattshed.sources.storage import Location, write_once

# Cap the micro-batch size so that a large backlog does not overwhelm the cluster.
MAX_FILES_PER_BATCH = 10_000

REPLAY_BATCHES = 3
FILES_PER_REPLAYED_BATCH = 4


def read_landing_folder(
    spark: SparkSession,
    folder: str | Location,
    schema: StructType,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, oldest first."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(str(folder))


def replay_table(
    spark: SparkSession,
    path: str | Location,
    schema: StructType,
    spool_dir: Location,
    n_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a Parquet table in about ``n_batches`` micro-batches to backfill a streaming job.

    File streams consume whole files. A table with enough files is read in place; otherwise it
    is first split, preserving row order, into smaller files in the new directory ``spool_dir``,
    which is reused on restart.
    """
    df = configure(spark).read.schema(schema).parquet(str(path))

    def write_split_files(output_dir: Location) -> None:
        rows_per_file = math.ceil(df.count() / (n_batches * FILES_PER_REPLAYED_BATCH))
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(str(output_dir))

    n_files = len(df.inputFiles())
    if n_files < n_batches:
        write_once(spool_dir, write_split_files)
        path = spool_dir
        n_files = len(spark.read.schema(schema).parquet(str(spool_dir)).inputFiles())
    files_per_batch = min(math.ceil(n_files / n_batches), MAX_FILES_PER_BATCH)
    return read_landing_folder(spark, path, schema, files_per_batch)
