"""Read text files in parallel while preserving line numbers.

Each line is tagged with its ``file_name``, the ``part`` and ``block`` identifying its input split,
and a unique ``position`` that is consecutive within the block. Line numbers are derived from
per-block line counts, so even a multi-terabyte file needs no global sort or single-task read.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    sha2,
    split_part,
    substring_index,
    unix_millis,
)

from wattshed.schemas import BIGINT, BOOLEAN, INT, STRING, struct
from wattshed.sources.storage import Location, materialize, empty_dataframe, write_once

BLOCK_KEY = ["file_name", "part", "block"]

_FILE_IDENTITY = struct(file_name=STRING, file_version=STRING)
_LISTED_FILE = struct(_FILE_IDENTITY, path=STRING, readable=BOOLEAN)
_POSITIONED_LINE = struct(
    _FILE_IDENTITY, part=INT, block=BIGINT, position=BIGINT, line=STRING
)
_FILE_NAME_MAPPING = struct(file=STRING, file_name=STRING)

# Marker, checksum and temporary files left by writers, and hidden files that Spark will not read.
_MARKER_FILE_PATTERN = re.compile(
    r"/(?:_SUCCESS|\.[^/]*\.crc|_temporary/.*)\Z", re.DOTALL
)
_HIDDEN_FILE_PATTERN = re.compile(r"(?:/[_.][^/]*|\._COPYING_)\Z")
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def list_files(spark: SparkSession, path: str | Location) -> DataFrame:
    """List a file, or a directory recursively, as ``file_name, file_version, path, readable``.

    Only checksums, success markers and other jobs' uncommitted output are excluded.
    ``file_version`` changes whenever a file is modified.
    """
    root = Location(spark, path)
    if not root.exists():
        raise FileNotFoundError(f"there is nothing to read at {path}")
    prefix_length = len(root.qualified())
    files = [
        (
            file.uri,
            f"{file.size}@{file.modified_ms}",
            file.path,
            not _HIDDEN_FILE_PATTERN.search(file.path),
        )
        for file in root.files()
        if not _MARKER_FILE_PATTERN.search(file.path, prefix_length)
    ]
    return spark.createDataFrame(files, _LISTED_FILE)


def read_listed_lines(files_df: DataFrame) -> DataFrame:
    """Read lines and their positions from a subset of the files returned by :func:`list_files`."""
    return read_lines(
        files_df.sparkSession, [path for (path,) in files_df.select("path").collect()]
    )


def read_lines(
    spark: SparkSession, paths: Sequence[str | Location], **options: str
) -> DataFrame:
    """Read lines and their positions from files or directories. Glob characters are escaped."""
    if not paths:
        return empty_dataframe(spark, _POSITIONED_LINE)
    reader = spark.read.schema(struct(line=STRING)).options(
        recursiveFileLookup=True, **options
    )
    modified_ms = unix_millis("_metadata.file_modification_time")
    return reader.text(
        [_GLOB_CHARACTER.sub(r"\\\g<0>", str(path)) for path in paths]
    ).select(
        col("_metadata.file_path").alias("file_name"),
        concat_ws("@", "_metadata.file_size", modified_ms).alias("file_version"),
        lit(0).alias("part"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
        "line",
    )


def add_line_numbers(
    line_counts_df: DataFrame, scratch_dir: Location | None = None
) -> DataFrame:
    """Add ``line_no``, the 1-based line number of each row's ``position`` within its file.

    A row may represent ``n`` lines of its block, so lines that need no individual number can be
    pre-aggregated. ``line_counts_df`` must be materialized because it is read twice.
    """
    blocks_df = line_counts_df.groupBy(*BLOCK_KEY).agg(
        F.min("position").alias("start"), F.sum("n").alias("n")
    )
    file_window = Window.partitionBy("file_name").orderBy("part", "block")
    lines_before = F.sum("n").over(file_window) - col("n")
    offsets_df = blocks_df.select(
        *BLOCK_KEY, (lines_before + 1 - col("start")).alias("shift")
    )
    return (
        line_counts_df.join(materialize(offsets_df, scratch_dir), BLOCK_KEY)
        .withColumn("line_no", col("position") + col("shift"))
        .drop("shift")
    )


def unpack_archive(archive_df: DataFrame, folder: Location) -> None:
    """Extract an archive of ``file_name, line_no, line`` rows to text files.

    Each file becomes a directory of numbered part files, so large files can be written in
    parallel. Directories are named by a hash of the file name, which may not be a safe path.
    Does nothing if the archive has already been extracted to ``folder``.
    """
    name_hash = sha2("file_name", 256)

    def write_files(staging_dir: Location) -> None:
        (
            archive_df.repartitionByRange("file_name", "line_no")
            .withColumn("file", name_hash)
            .sortWithinPartitions("file", "line_no")
            .select("file", "line")
            .write.partitionBy("file")
            .text(str(staging_dir / "files"))
        )
        names_df = (
            archive_df.select("file_name").distinct().withColumn("file", name_hash)
        )
        names_df.write.parquet(str(staging_dir / "names"))

    write_once(folder, write_files)


def read_unpacked_lines(spark: SparkSession, folder: Location) -> DataFrame:
    """Read lines and positions from :func:`unpack_archive` output, restoring the file names."""
    # Part file paths end in file=<hash>/part-<number>-<suffix>.
    path = substring_index("file_name", "/file=", -1)
    part = split_part(path, lit("-"), lit(2)).cast("int")
    names_df = spark.read.schema(_FILE_NAME_MAPPING).parquet(str(folder / "names"))
    return (
        read_lines(spark, [folder / "files"], lineSep="\n")
        .withColumns({"file": substring_index(path, "/", 1), "part": part})
        .withColumn("file_version", lit(str(folder)))
        .drop("file_name")
        .join(names_df, "file")
        .drop("file")
    )
