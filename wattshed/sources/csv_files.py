"""CSV export for reports and downstream systems, and readers for the exported files."""

from __future__ import annotations

from collections.abc import Mapping
from fnmatch import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattshed.operators.filters import union_labelled
from wattshed.schemas import NEW_READING, TIMED_RUN, EXTERNAL_COLUMN_NAMES, struct
from wattshed.sources.storage import Location

# RFC 4180 with whitespace preserved. Timestamps are UTC unless they include an offset.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Quoted fields may contain newlines, so files are not splittable and each is read by one task.
ROWS_PER_FILE = 250_000


def write_csv(df: DataFrame, folder: str | Location, single_file: bool = False) -> None:
    """Write ``df`` as CSV files with a header, overwriting any previous export in ``folder``.

    Files are numbered in row order and hold at most ``ROWS_PER_FILE`` rows. ``single_file``
    removes that limit, so use it only for small reports with one row per query, table or chunk.
    Raises ``FileExistsError`` if the folder contains anything other than a CSV export.
    """
    folder = Location(df.sparkSession, folder)
    unexpected_files = [name for name in folder.children() if not _is_export_file(name)]
    if unexpected_files:
        raise FileExistsError(
            f"{folder} holds {unexpected_files[0]}, which is not part of a CSV export"
        )
    output_df = df.coalesce(1) if single_file else df
    writer = output_df.write.mode("overwrite").options(
        **_CSV_OPTIONS, timestampFormat=_TIME_FORMAT
    )
    writer.option("maxRecordsPerFile", 0 if single_file else ROWS_PER_FILE).csv(
        str(folder)
    )


def read_csv(
    spark: SparkSession, path: str | Location, schema: StructType, **options: str
) -> DataFrame:
    """Read CSV files with a header, applying ``schema`` by position. Fails on malformed rows."""
    csv_schema = struct(
        **{
            EXTERNAL_COLUMN_NAMES.get(field.name, field.name): field.dataType
            for field in schema
        }
    )
    reader = spark.read.schema(csv_schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.options(**options).csv(str(path)).toDF(*schema.names)


def export_readings(readings: DataFrame, folder: str | Location) -> None:
    """Write readings in the bulk-load format. Ids are omitted because loading assigns new ones."""
    write_csv(
        readings.select(*NEW_READING.names).withColumnsRenamed(EXTERNAL_COLUMN_NAMES),
        folder,
    )


def read_exported_readings(spark: SparkSession, folder: str | Location) -> DataFrame:
    """Read back the output of :func:`export_readings` losslessly."""
    # Spark reads a quoted empty field as null. meter_id is never null, so restore the empty string.
    return read_csv(spark, folder, NEW_READING, lineSep="\n").fillna({"meter_id": ""})


def write_timing_log(
    runs: DataFrame, folder: str | Location, single_file: bool = False
) -> None:
    write_csv(
        runs.select(*TIMED_RUN.names).withColumnsRenamed(EXTERNAL_COLUMN_NAMES),
        folder,
        single_file,
    )


def read_timing_logs(
    spark: SparkSession, log_paths: Mapping[str, str | Location]
) -> DataFrame:
    """Read and union the timing logs, adding each log's layout name as a ``layout`` column."""
    runs_by_layout = {
        layout: read_csv(spark, path, TIMED_RUN) for layout, path in log_paths.items()
    }
    return union_labelled("layout", runs_by_layout).fillna("")


def _is_export_file(name: str) -> bool:
    return name in ("_SUCCESS", "_temporary") or fnmatch(name, "part-*.csv")
