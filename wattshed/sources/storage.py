"""Directory, small-file and scratch-space utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from wattshed.session import configure, is_local_mode

# Session config key for the parent of work directories inside a `temporary_work` block.
_WORK_FOLDER_SETTING = "spark.wattshed.workFolder"


class FileStatus(NamedTuple):
    path: str
    uri: str
    size: int
    modified_ms: int


class Location:
    """A path on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str | Location):
        self.spark = spark
        self.path = str(path).rstrip("/")
        if not self.path:
            raise ValueError("a path must name something below the root folder")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.qualified().rpartition("/")[0])

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def contains(self, other: Location) -> bool:
        """Return whether ``other`` is this location or a descendant, comparing qualified paths."""
        return f"{other.qualified()}/".startswith(f"{self.qualified()}/")

    def shares_file_system(self, other: Location) -> bool:
        """Return whether ``other`` is on the same file system, as a rename requires."""
        return self._resolve()[0].getUri() == other._resolve()[0].getUri()

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it is missing."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        # Join the paths in the JVM to fetch them in one Py4J call instead of several per path.
        jvm = self.spark._jvm
        statuses = file_system.listStatus(path)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(
            child.rpartition("/")[2] for child in joined_paths.split("\0") if child
        )

    def files(self) -> Iterator[FileStatus]:
        """Recursively yield the status of every file at or under this path, even hidden ones."""
        file_system, path = self._resolve()
        stack = [file_system.getFileStatus(path)]
        while stack:
            status = stack.pop()
            path = status.getPath()
            if status.isDirectory():
                stack.extend(file_system.listStatus(path))
            else:
                # Match Spark's file URI format, which omits an empty authority.
                uri = path.toUri().toString().replace(":///", ":/", 1)
                yield FileStatus(
                    str(path), uri, status.getLen(), status.getModificationTime()
                )

    def make_folder(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def move_to(self, target: Location) -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        file_system, path = self._resolve()
        if not file_system.rename(path, target._resolve()[1]):
            raise OSError(f"could not move {self} to {target}")

    def moves_into(self, target: Location) -> list[tuple[Location, Location]]:
        """Return the fewest (source, destination) moves to merge this directory into ``target``."""
        if not target.exists():
            return [(self, target)]
        return [(self / name, target / name) for name in self.children()]

    def read_text(self) -> str:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        file_system, path = self._resolve()
        stream = file_system.create(path, True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def qualified(self) -> str:
        """Return the fully qualified path, including scheme and authority."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def _resolve(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def require_disjoint_paths(source: Location, destination: Location) -> None:
    if destination.contains(source) or source.contains(destination):
        raise ValueError(f"the destination {destination} overlaps the source {source}")


def write_json(file: Location, content: dict) -> None:
    """Write ``content`` to ``file``, then to a backup, so a crash leaves one copy intact."""
    text = json.dumps(content, indent=2)
    file.write_text(text)
    _backup_location(file).write_text(text)


def read_json(file: Location) -> dict | None:
    """Return the last complete copy written by :func:`write_json`, or None if there is none."""
    for candidate in (file, _backup_location(file)):
        if candidate.exists() and (text := candidate.read_text()).endswith("\n}"):
            return json.loads(text)
    return None


def _backup_location(file: Location) -> Location:
    return Location(file.spark, f"{file}.spare")


def shared_folder(spark: SparkSession) -> Location:
    """Return the shared directory for intermediate data, which survives executor loss."""
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wattshed-"))
    return Location(spark, sc.getCheckpointDir())


def unique_work_folder(spark: SparkSession, purpose: str) -> Location:
    """Return a unique work path under the shared directory."""
    parent = spark.conf.get(_WORK_FOLDER_SETTING, None) or shared_folder(spark)
    return Location(spark, parent) / f"wattshed-{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(parent: Location) -> Iterator[Location]:
    """Create a temporary directory in ``parent`` and delete it if the block succeeds.

    It is kept on failure because the next run may need the staged files for recovery.
    """
    folder = parent / f"scratch-{uuid.uuid4().hex}"
    folder.make_folder()
    yield folder
    file_system, path = folder._resolve()
    file_system.delete(path, True)


@contextmanager
def temporary_work(spark: SparkSession) -> Iterator[None]:
    """Store the session's intermediate results in a scratch directory scoped to the block.

    Lazy DataFrames may depend on these files, so write or show them before the block exits.
    """
    previous_work_dir = spark.conf.get(_WORK_FOLDER_SETTING, "")
    with scratch_folder(shared_folder(spark)) as folder:
        spark.conf.set(_WORK_FOLDER_SETTING, str(folder))
        try:
            yield
        finally:
            spark.conf.set(_WORK_FOLDER_SETTING, previous_work_dir)


def write_once(target: Location, write_func: Callable[[Location], None]) -> None:
    """If ``target`` is missing, call ``write_func`` on a staging path and rename it into place.

    The target is therefore never partially written or overwritten.
    """
    if not target.exists():
        with scratch_folder(target.parent) as scratch_dir:
            write_func(scratch_dir / "draft")
            (scratch_dir / "draft").move_to(target)


def materialize(rows: DataFrame, folder: Location | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet table, by default in the shared directory, and read it back.

    The result is computed once, survives executor loss and has accurate size statistics, so
    joins broadcast it only if it is under the threshold and can otherwise split skewed keys.
    """
    spark = configure(rows.sparkSession)
    path = str(folder or unique_work_folder(spark, "step"))
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from the query plan."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)
