"""Bulk load CSV files into the readings table, atomically and exactly once per file.

The table keeps a ledger of loaded files. A file is identified by its name and a digest of its
readings. Size and modification time are only used to skip reading unchanged files.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, xxhash64
from pyspark.sql.types import DecimalType

from wattshed import clock
from wattshed.operators.csv_lines import (
    summarize_file_validation,
    parse_lines,
    aggregate_line_counts,
)
from wattshed.operators.skew import find_hot_keys, salted_join
from wattshed.schemas import BIGINT, NEW_READING, STRING, struct
from wattshed.sources.readings import ReadingsTable
from wattshed.sources.storage import (
    Location,
    materialize,
    empty_dataframe,
    scratch_folder,
    shared_folder,
    unique_work_folder,
    write_once,
)
from wattshed.sources.tables import WriteStep
from wattshed.sources.text_files import (
    BLOCK_KEY,
    list_files,
    add_line_numbers,
    read_listed_lines,
)

log = logging.getLogger(__name__)

FILE_KEY = ["file_name", "file_version"]
CONTENT_KEY = ["file_name", "digest"]
DIGEST_TYPE = DecimalType(38, 0)
LEDGER_SCHEMA = struct(
    file_name=STRING, file_version=STRING, digest=DIGEST_TYPE, n_lines=BIGINT
)

# Writer ID shared by all bulk loads. Step numbers are load start times in epoch microseconds.
CSV_LOADS_WRITER = "csv-loads"


def check_csv(spark: SparkSession, path: str | Location) -> DataFrame:
    """Validate the files at ``path`` without loading them, reporting as :func:`load_csv` does."""
    files_df = list_files(spark, path)
    parsed_df = parse_lines(read_listed_lines(files_df.filter("readable")))
    report_df = summarize_file_validation(
        _line_counts_with_offsets(parsed_df, unique_work_folder(spark, "csv-check")),
        FILE_KEY,
    )
    return _union_unreadable_files(report_df, files_df)


def load_csv(path: str | Location, table: ReadingsTable) -> DataFrame:
    """Load a CSV file or directory tree and return a validation result for each new file.

    Files that Spark cannot open because of their names are reported as not loadable, with a null
    line count.
    """
    files_df = list_files(table.spark, path)
    changed_df = files_df.filter("readable").join(
        _read_ledger(table), FILE_KEY, "left_anti"
    )
    return _union_unreadable_files(
        load_lines(read_listed_lines(changed_df), table), files_df
    )


def load_lines(placed_lines: DataFrame, table: ReadingsTable) -> DataFrame:
    """Append readings from new files with no invalid lines, and return a report on all new files.

    Already loaded files are skipped, so a load can be retried, or rerun after fixing the failed
    files, without creating duplicates. The report is stored with the table. Each line is parsed
    only once.
    """
    ledger_df = _read_ledger(table)
    step = WriteStep(
        CSV_LOADS_WRITER,
        max(
            clock.epoch_micros(clock.now()),
            (table.last_step(CSV_LOADS_WRITER) or 0) + 1,
        ),
    )
    metadata_dir = _load_metadata_location(table, step.number)
    with scratch_folder(shared_folder(table.spark)) as scratch:
        parsed_df = materialize(parse_lines(placed_lines), scratch / "lines")
        line_counts_df = _line_counts_with_offsets(parsed_df, scratch)
        files_df = summarize_file_validation(line_counts_df, FILE_KEY).join(
            _compute_file_digests(parsed_df), FILE_KEY
        )
        files_df = materialize(files_df, scratch / "files")
        new_files_df = files_df.join(
            ledger_df.withColumn("loadable", lit(True)),
            [*CONTENT_KEY, "loadable"],
            "anti",
        )
        report_df = materialize(
            new_files_df.select(files_df.drop("digest").columns),
            metadata_dir / "report",
        )
        updated_ledger_df = ledger_df.unionByName(
            files_df.filter("loadable").select(*LEDGER_SCHEMA.names)
        ).distinct()
        updated_ledger_df.write.parquet(str(metadata_dir / "ledger"))

        # Most headers fail to parse and are filtered out. Anti-join the few that parse as readings.
        parseable_headers_df = line_counts_df.filter(
            (col("line_no") == 1) & ~col("bad")
        )
        large_files = find_hot_keys(
            files_df.withColumnRenamed("n_lines", "n_rows"), "file_name"
        )
        accepted_df = salted_join(
            parsed_df.filter(col("ts").isNotNull()),
            report_df.filter("loadable").select("file_name"),
            large_files,
            by=col("position"),
        ).join(
            materialize(parseable_headers_df, scratch / "headers"),
            "position",
            "left_anti",
        )
        table.append(accepted_df.select("file_name", *NEW_READING.names), step)
    if n_failed := report_df.filter("NOT loadable").count():
        log.warning(
            "%d files were not loaded; see %s", n_failed, metadata_dir / "report"
        )
    return report_df


def loaded_files(table: ReadingsTable) -> DataFrame:
    """Return ``file_name, digest, n_lines`` for every file loaded into ``table``."""
    return _read_ledger(table).drop("file_version").distinct()


def copy_ledger(source: ReadingsTable, destination: ReadingsTable) -> None:
    """Copy the file ledger from ``source`` to ``destination``, to accompany a copy of its rows."""
    ledger_df = _read_ledger(source)
    if (last_load := source.last_step(CSV_LOADS_WRITER)) is not None:
        ledger_path = _load_metadata_location(destination, last_load) / "ledger"
        write_once(
            ledger_path, lambda staging_path: ledger_df.write.parquet(str(staging_path))
        )


def _read_ledger(table: ReadingsTable) -> DataFrame:
    """Read the current ledger. Each load writes a full snapshot that takes effect on commit."""
    table.recover()
    if (last_load := table.last_step(CSV_LOADS_WRITER)) is None:
        return empty_dataframe(table.spark, LEDGER_SCHEMA)
    return table.spark.read.schema(LEDGER_SCHEMA).parquet(
        str(_load_metadata_location(table, last_load) / "ledger")
    )


def _compute_file_digests(parsed_df: DataFrame) -> DataFrame:
    """Compute each file's digest as a sum of row hashes, which is independent of partitioning."""
    null_flags = [isnull(name) for name in NEW_READING.names]
    row_hash = xxhash64(*NEW_READING.names, *null_flags).cast(DIGEST_TYPE)
    return parsed_df.groupBy(*FILE_KEY).agg(F.sum(row_hash).alias("digest"))


def _union_unreadable_files(report_df: DataFrame, files_df: DataFrame) -> DataFrame:
    unreadable_df = files_df.filter("NOT readable").select(
        *FILE_KEY, lit(False).alias("loadable")
    )
    if not unreadable_df.isEmpty():
        log.warning(
            "Spark cannot open files named like %s; rename them",
            unreadable_df.first()[0],
        )
    return report_df.unionByName(unreadable_df, allowMissingColumns=True)


def _line_counts_with_offsets(parsed_df: DataFrame, scratch: Location) -> DataFrame:
    line_counts_df = aggregate_line_counts(
        parsed_df, [*BLOCK_KEY, "file_version"], "position"
    )
    return add_line_numbers(
        materialize(line_counts_df, scratch / "tallies"), scratch / "blocks"
    )


def _load_metadata_location(table: ReadingsTable, step_number: int) -> Location:
    return table.location / "loads" / str(step_number)
