"""The raw readings table and the quarantine table for rejected messages."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, monotonically_increasing_id, when

from wattshed.clock import DAY, MICROSECOND, WEEK, parse_duration
from wattshed.functions.time import is_on_days
from wattshed.schemas import PROVENANCE, REJECTED_MESSAGE, STORED_READING
from wattshed.sources.slices import Slice, TimeSlices, slice_by_time
from wattshed.sources.storage import Location
from wattshed.sources.tables import (
    PartitionChange,
    ChunkedTable,
    FileLayout,
    WriteStep,
    read_table_settings,
)

# Chunk intervals compared in the experiments, keyed by the name used in reports.
LAYOUTS = {"1-day": DAY, "3-hour": timedelta(hours=3), "1-week": WEEK}

# Sort by meter, newest first, so Parquet statistics allow data skipping on both meter and time.
METER_SORT_ORDER = ("meter_id", "-ts", "id")

# Layout of compacted cold chunks. The codec is reserved so they can be identified by file name.
# Statistics cannot prune on meter_id when sorting by time, so a Bloom filter is used instead.
COMPACTED_LAYOUT = FileLayout(
    ("-ts", "id"), "zstd", across_files=True, bloom_filter="meter_id"
)


class ReadingsTable(ChunkedTable):
    """Append-only table of readings, partitioned into time chunks. Rows are not deduplicated."""

    def __init__(
        self,
        spark: SparkSession,
        path: str | Location,
        interval: timedelta = DAY,
        codec: str = "snappy",
    ):
        if codec == COMPACTED_LAYOUT.codec:
            raise ValueError(f"the {codec} codec is kept for compacted chunks")
        layout = FileLayout(METER_SORT_ORDER, codec)
        super().__init__(
            spark, path, STORED_READING, "ts", interval, layout, {"codec": codec}
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str | Location) -> Self:
        """Open the existing table at ``path`` using its stored chunk interval and codec."""
        settings = read_table_settings(spark, path)
        if settings["columns"] != STORED_READING.simpleString():
            raise ValueError(f"the table at {path} does not hold readings")
        return cls(
            spark, path, parse_duration(settings["chunk_interval"]), settings["codec"]
        )

    @classmethod
    def open_or_create(cls, spark: SparkSession, path: str | Location) -> Self:
        try:
            return cls.open(spark, path).create()
        except FileNotFoundError:
            return cls(spark, path).create()

    def slices(
        self, chunks: Iterable[int] | None = None, step: timedelta = MICROSECOND
    ) -> TimeSlices:
        """Split :meth:`read` into time slices that a chunked table can write without a shuffle.

        Slice boundaries are aligned to buckets of width ``step``.
        """
        df = self.read(chunks)
        if df.isEmpty():
            return TimeSlices([Slice(df, False)])
        return slice_by_time(df, self.time_column, step)

    def overwrite(
        self, readings: DataFrame | TimeSlices, steps: Iterable[WriteStep] = ()
    ) -> Self:
        """Overwrite the table with readings that have ids. Invalid input leaves it unchanged."""
        return self._overwrite(readings, {"steps": dict(steps)})

    def copy_from(self, source: ReadingsTable) -> Self:
        """Overwrite the table with the readings and metadata of ``source``."""
        state = source.recover()
        metadata = {
            key: state[key] for key in ("steps", "last_id", "retired") if key in state
        }
        return self._overwrite(source.slices(), metadata)

    def last_id(self) -> int:
        """Return the id high-water mark. Readings appended later always get a higher id."""
        return self.recover().get("last_id", 0)

    def retire_chunks(self, chunks: Collection[int], archive: Location) -> None:
        """Move ``chunks`` to a new directory in ``archive`` and record their days as retired."""
        state = self.recover()
        state["retired"] = sorted(self.retired_days() | self.days_of_chunks(chunks))
        if not archive.shares_file_system(self.location):
            raise ValueError(f"the archive {archive} is not on the table's file system")
        archive.make_folder()
        self._commit(
            state, PartitionChange(leaving=sorted(chunks), archive=archive.qualified())
        )

    def retired_days(self) -> set[int]:
        """Return the days with archived readings, even if late data has since been appended."""
        return set(self._state().get("retired", ()))

    def is_retired(self, time_column: str = "ts") -> Column:
        """Return a predicate for whether ``time_column`` falls on one of :meth:`retired_days`."""
        return is_on_days(self.retired_days(), time_column)

    def _overwrite(self, readings: DataFrame | TimeSlices, metadata: dict) -> Self:
        id_if_valid = when(_has_meter_and_timestamp(), col("id"))
        prepared = readings.transform(
            lambda df: _with_provenance(df).withColumn("id", id_if_valid)
        )
        self._rebuild(
            prepared,
            lambda staging_dir: {"last_id": self._highest_id(staging_dir)} | metadata,
        )
        return self

    def _stage_load(
        self, df: DataFrame, staging_dir: Location, step: WriteStep
    ) -> dict:
        """Stage new rows with ids above the high-water mark, leaving gaps between tasks.

        Each write task assigns ids from its own range, so they stay unique across task retries
        and require neither a global sort nor a second pass.
        """
        last_id = self.last_id()
        new_columns = {"id": lit(None).cast("long"), "load_id": lit(step.writer)}
        clustered_df = self._clustered(
            _with_provenance(df.withColumns(new_columns)), self.layout
        )
        new_id = when(
            _has_meter_and_timestamp(), monotonically_increasing_id() + (last_id + 1)
        )
        self._write(clustered_df.withColumn("id", new_id), staging_dir, self.layout)
        return {"last_id": max(last_id, self._highest_id(staging_dir))}

    def _highest_id(self, staging_dir: Location) -> int:
        """Return the maximum staged id, or 0 if empty. Raises if any staged row is invalid.

        Invalid rows are staged with a null id, so validation scans only that column and does
        not re-read the source.
        """
        staged_df = self.spark.read.schema(self.schema).parquet(str(staging_dir))
        max_id, n_invalid = staged_df.agg(
            F.max("id"), count_if(col("id").isNull())
        ).first()
        if n_invalid:
            raise ValueError("every reading needs an id, a meter_id and a ts")
        return max_id or 0


def quarantine_table(spark: SparkSession, path: str | Location) -> ChunkedTable:
    """Return the table of rejected messages (raw payload and reason), chunked by arrival day."""
    layout = FileLayout(("reason", "message_id"), "zstd")
    return ChunkedTable(
        spark, path, REJECTED_MESSAGE, "received_at", DAY, layout
    ).create()


def _has_meter_and_timestamp() -> Column:
    return col("meter_id").isNotNull() & col("ts").isNotNull()


def _with_provenance(df: DataFrame) -> DataFrame:
    """Add any missing provenance columns to ``df`` as nulls."""
    existing_columns = set(df.columns)
    missing_fields = [
        field for field in PROVENANCE if field.name not in existing_columns
    ]
    return df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )
