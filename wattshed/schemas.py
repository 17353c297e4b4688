"""Explicit schemas for the data the library reads and writes. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parts``, followed by ``columns``."""
    base_fields = [field for part in parts for field in part.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# Units: kW, V, A, Hz and kWh. Energy is the delta since the previous reading, not cumulative.
MEASURES = ("power", "voltage", "current_a", "frequency", "energy")

# Column names used in messages and CSV files. Tables avoid them because they are SQL keywords.
EXTERNAL_COLUMN_NAMES = {"ts": "timestamp", "current_a": "current"}

NEW_READING = struct(meter_id=STRING, ts=TIMESTAMP, **dict.fromkeys(MEASURES, DOUBLE))
READING = struct(struct(id=BIGINT), NEW_READING)
LATE_READING = struct(NEW_READING, received_at=TIMESTAMP)

# Each stored reading records its load id and its source bulk file or message.
PROVENANCE = struct(load_id=STRING, file_name=STRING, message_id=BIGINT)
STORED_READING = struct(READING, PROVENANCE)

MESSAGE = struct(message_id=BIGINT, topic=STRING, payload=BINARY, received_at=TIMESTAMP)
REJECTED_MESSAGE = struct(MESSAGE, reason=STRING)

# Rollups store a sum and a count instead of the mean so that buckets can be re-aggregated.
BUCKET_TOTALS = struct(
    meter_id=STRING,
    bucket=TIMESTAMP,
    n_readings=BIGINT,
    n_power=BIGINT,
    sum_power=DOUBLE,
    max_power=DOUBLE,
    total_energy=DOUBLE,
)

FILE_LINE = struct(file_name=STRING, line_no=BIGINT, line=STRING)

TIMED_RUN = struct(
    query_id=STRING,
    description=STRING,
    run=INT,
    execution_ms=DOUBLE,
    explain_file=STRING,
    ts=TIMESTAMP,
)
QUERY_TIMING = struct(TIMED_RUN, layout=STRING, phase=STRING)

CATALOG_ENTRY = struct(table_name=STRING, chunk_interval=STRING)
CHUNK_FILE = struct(
    file_id=BIGINT,
    phase=STRING,
    table_name=STRING,
    chunk_name=STRING,
    range_start=TIMESTAMP,
    range_end=TIMESTAMP,
    kind=STRING,
    size_bytes=BIGINT,
)
