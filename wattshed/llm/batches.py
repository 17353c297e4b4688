"""Helpers for running Python functions on size-bounded Arrow batches inside Spark tasks."""

from __future__ import annotations

import io
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import wattshed
from wattshed.schemas import BIGINT, DOUBLE, struct
from wattshed.session import configure
from wattshed.sources.storage import shared_folder

# One list, numpy array or Arrow array for each field of a schema.
Columns = Sequence[Sequence]

SLICE_BYTES = 2**20

_ARCHIVE_NAME = "wattshed.zip"
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the library's source to the executors, once per application."""
    with _ship_lock:
        if not any(
            path.endswith(f"/{_ARCHIVE_NAME}") for path in spark.sparkContext.listFiles
        ):
            # Executors that start later also fetch it, so it must outlive any job's work directory.
            archive_path = (
                shared_folder(spark)
                / f"wattshed-code-{uuid.uuid4().hex}"
                / _ARCHIVE_NAME
            )
            archive_path.write_bytes(_zip_package_source())
            spark.sparkContext.addPyFile(archive_path.qualified())


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split ``texts`` into slices of at most ``max_bytes``, excluding each slice's first text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    split_points = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(texts)])
    ]


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def release_memory_after_task() -> None:
    """Return memory freed by Arrow and numpy to the OS when the current task finishes.

    Spark reuses Python workers across tasks, and their allocators retain freed memory, so even an
    idle worker would otherwise stay at its peak memory usage.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        weakref.finalize(TaskContext.get(), pool.release_unused)


def with_computed_columns(
    df: DataFrame,
    input_col: str,
    compute: Callable[[pa.Array], Columns],
    schema: StructType,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns of ``schema`` by applying ``compute`` to the texts in ``input_col``.

    Nulls are passed as empty strings. Existing columns with the same names are replaced.
    There is no shuffle, and only the input column is sent to the Python workers.
    """
    ship_package(configure(df.sparkSession))
    arrow_schema = to_arrow_schema(schema)

    @arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory_after_task()
        for texts in batches:
            for batch_slice in slices(texts, slice_bytes):
                yield to_record_batch(
                    compute(texts[batch_slice]), arrow_schema
                ).to_struct_array()

    result = compute_udf(coalesce(input_col, lit("")))
    return df.withColumns({name: result[name] for name in schema.names})


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType,
) -> DataFrame:
    """Apply ``transform`` to each partition's Arrow batches and return the columns it yields."""
    ship_package(configure(df.sparkSession))
    arrow_schema = to_arrow_schema(schema)

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        release_memory_after_task()
        for columns in transform(batches):
            yield to_record_batch(columns, arrow_schema)

    return df.mapInArrow(transform_partition, schema)


def sum_batches(
    df: DataFrame, accumulate: Callable[[np.ndarray, pa.RecordBatch], None], size: int
) -> np.ndarray:
    """Aggregate ``df`` into an array of ``size`` sums; ``accumulate`` adds one batch in place.

    Spark merges the partial sums, so the data collected to the driver does not grow with the
    row count.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros(size)
        for batch in batches:
            accumulate(sums, batch)
        yield np.flatnonzero(sums), sums[sums != 0]

    partial_sums = map_batches(df, sum_partition, struct(cell=BIGINT, value=DOUBLE))
    sparse_totals = (
        partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    totals = np.zeros(size)
    totals[sparse_totals["cell"].to_numpy()] = sparse_totals["value"].to_numpy()
    return totals


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _zip_package_source() -> bytes:
    package_dir = Path(wattshed.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
