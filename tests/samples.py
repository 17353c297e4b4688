"""Helpers for building small test inputs. All test meters, readings and messages are synthetic."""

from __future__ import annotations

import os
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattshed.clock import MINUTE, parse_instant
from wattshed.schemas import LATE_READING, READING
from wattshed.sources.storage import Location
from wattshed.sources.tables import PartitionedTable

A, B = "1000000000", "2000000001"


def utc_ts(text: str) -> datetime:
    """Parse a UTC timestamp such as ``02-01 00:15``, defaulting to 2024 if the year is omitted."""
    return parse_instant(text if text[:4].isdigit() else f"2024-{text}")


def make_reading(
    meter_id: str | None, ts: str | datetime | None, power=None, **extra_fields
) -> dict:
    row = {"meter_id": meter_id, "ts": ts, "power": power, **extra_fields}
    return row | {
        key: utc_ts(row[key])
        for key in ("ts", "received_at")
        if type(row.get(key)) is str
    }


def random_readings(n_rows: int) -> list[dict]:
    """Return unordered readings for three meters on 1-2 February, with many duplicate timestamps."""
    timestamps = [utc_ts("02-01") + n * 77 % 288 * 10 * MINUTE for n in range(n_rows)]
    return [
        make_reading(str(n % 7 % 3), ts, float(n), energy=1.0)
        for n, ts in enumerate(timestamps)
    ]


def assign_missing_ids(rows: Iterable[dict]) -> list[dict]:
    """Use the 1-based row position as the id of any reading that lacks one."""
    return [{"id": position} | row for position, row in enumerate(rows, 1)]


def make_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def readings(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, READING, assign_missing_ids(rows))


def make_late_readings_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, LATE_READING, rows)


def write_landing_files(
    landing_dir: Location, schema: StructType, *batches: Iterable[dict | tuple]
) -> None:
    """Write one Parquet file per batch to the landing directory, each with a later mtime than existing files."""
    path = Path(str(landing_dir))
    path.mkdir(exist_ok=True)
    for rows in batches:
        file_index = len(list(path.iterdir()))
        file = path / f"batch-{file_index}.parquet"
        pq.write_table(make_arrow_table(schema, rows), file)
        os.utime(file, (0, file.stat().st_mtime + file_index))


def list_data_files(table: PartitionedTable, partition: int | None = None) -> set[Path]:
    directory = table.data if partition is None else table.partition_folder(partition)
    return set(Path(str(directory)).rglob("*.parquet"))


# Ten readings on month, day, bucket and lookback window boundaries, relative to EDGE_AS_OF.
EDGE_AS_OF = utc_ts("02-02 00:02")
EDGE_READINGS = [
    make_reading(A, "01-31 23:55", 6.0, energy=0.5),
    make_reading(A, "02-01 00:00", 3.0, energy=0.25),
    make_reading(A, "02-01 00:05", 9.0, energy=0.75),
    make_reading(A, "02-01 00:14:59.999999"),
    make_reading(A, "02-01 00:15", 12.0, energy=1.0),
    make_reading(B, "02-01 00:10", 24.0, energy=2.0),
    make_reading(B, "02-01 00:10", 24.0, energy=2.0),
    make_reading(B, "02-01 01:00"),
    make_reading(A, "02-02 00:00", 6.0, energy=0.5),
    make_reading(A, "02-02 03:00", 1.5, energy=0.125),
]
