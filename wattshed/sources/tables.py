"""Partitioned Parquet tables with idempotent, recoverable writes.

Each table is stored in a directory::

    table.json                         table settings and the write steps already applied
    data/chunk=1741219200/*.parquet    standard partitions, readable by any Parquet reader
    staging/                           data that has not been published yet
    superseded/                        replaced partitions, which no job reads again

Spark retries failed tasks, but a job interrupted between two writes could load duplicate rows or
lose a partition that it was rewriting in place. To prevent this, a change is written to
``staging`` in its final form, recorded in ``table.json``, and only then moved into place. The
next writer completes any pending change and skips steps that were already applied. Each row is
written once, and nothing is deleted. A table supports only one writer at a time.
"""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import datetime, timedelta
from itertools import chain
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    regexp_extract,
    spark_partition_id,
    timestamp_seconds,
)
from pyspark.sql.types import StructType

from wattshed.clock import DAY, SECOND, epoch_seconds, format_duration
from wattshed.functions.time import intervals_since_epoch
from wattshed.operators.filters import during
from wattshed.schemas import BIGINT, struct
from wattshed.session import configure, run_concurrently
from wattshed.sources.slices import TimeSlices
from wattshed.sources.storage import (
    Location,
    materialize,
    empty_dataframe,
    read_json,
    scratch_folder,
    write_json,
)

log = logging.getLogger(__name__)

MAX_ROWS_PER_FILE = 10_000_000

# A row group is the smallest unit that a meter lookup reads or that one core can be assigned.
ROWS_PER_ROW_GROUP = 125_000

# Parquet picks the smallest Bloom filter that suits a row group, from 256 kB down to 1 kB.
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.max.bytes": 2**18,
    "parquet.bloom.filter.candidates.number#{column}": 9,
    "parquet.bloom.filter.enabled#{column}": True,
}


class UnfinishedWriteError(RuntimeError):
    """The requested data is affected by an in-progress or interrupted write."""


class ConcurrentWriteError(RuntimeError):
    """Another job wrote to the table concurrently. This write had no effect and can be retried."""


class WriteStep(NamedTuple):
    """Idempotency key for a write, such as a load or the n-th micro-batch of a stream."""

    writer: str
    number: int = 0


@dataclass(frozen=True)
class FileLayout:
    """Sort order and compression within a partition. ``-ts`` sorts by ``ts`` descending.

    Rows are sorted within each file. ``across_files`` also orders them across files, at the cost
    of a sampling pass. Lookups can skip row groups using the leading sort column and the
    ``bloom_filter`` column.
    """

    sort_by: tuple[str, ...]
    codec: str = "snappy"
    across_files: bool = False
    bloom_filter: str | None = None
    rows_per_group: int = ROWS_PER_ROW_GROUP

    def order(self) -> list[Column]:
        return [
            desc(key[1:]) if key.startswith("-") else asc(key) for key in self.sort_by
        ]

    def options(self) -> dict:
        bloom_options = _BLOOM_FILTER_OPTIONS if self.bloom_filter else {}
        return {
            "compression": self.codec,
            "maxRecordsPerFile": MAX_ROWS_PER_FILE,
            "parquet.block.row.count.limit": self.rows_per_group,
            **{
                key.format(column=self.bloom_filter): value
                for key, value in bloom_options.items()
            },
        }


@dataclass
class PartitionChange:
    """The partitions a commit removes (``leaving``) and adds (``entering``) from ``staged``.

    Removed partitions are moved to ``archive`` if set, otherwise to the ``superseded`` directory.
    """

    staged: str = ""
    entering: list[int] = field(default_factory=list)
    leaving: list[int] = field(default_factory=list)
    archive: str | None = None
    name: str = field(default_factory=lambda: uuid.uuid4().hex)


def read_table_settings(spark: SparkSession, path: str | Location) -> dict:
    """Return the settings that the table at ``path`` was created with."""
    state = read_json(Location(spark, path) / "table.json")
    if state is None:
        raise FileNotFoundError(f"there is no table at {path}")
    return state["settings"]


class PartitionedTable:
    """A fixed-schema table partitioned by an integer expression, one directory per value.

    An optional ``combine`` function enables merge-on-read. It merges rows that share a key and
    must give the same result however the rows are batched. Updates are then plain appends, whose
    cost is independent of table size. Readers apply ``combine`` to partitions that were appended
    to until :meth:`fold` compacts them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | Location,
        schema: StructType,
        partition_name: str,
        partition_value: Column,
        layout: FileLayout,
        settings: dict | None = None,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = configure(spark)
        self.location = Location(spark, path)
        self.data = self.location / "data"
        self.schema = schema
        self.partition_name = partition_name
        self.partition_value = partition_value
        self.layout = layout
        self.settings = {"columns": schema.simpleString(), **(settings or {})}
        self.combine = combine

    def partitions(self) -> list[int]:
        """Return the stored partitions in ascending order, using a non-recursive listing."""
        return self._partitions_in(self.data)

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values in ``df``, whether or not the partitions exist."""
        return sorted(
            row[0] for row in df.select(self.partition_value).distinct().collect()
        )

    def partition_folder(
        self, partition: int, parent: Location | None = None
    ) -> Location:
        return (parent or self.data) / f"{self.partition_name}={partition}"

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing any other files."""
        partition_filter = None if partitions is None else set(partitions).__contains__
        return self._read_partitioned(partition_filter).drop(self.partition_name)

    def exists(self) -> bool:
        """Return whether the table has been created or has at least one completed write."""
        return (self._stored_state() or {}).get("complete", False)

    def claim(self) -> None:
        """Mark an unused folder as this table's, though there is nothing to read in it yet."""
        if self._stored_state() is None:
            self._save_state(self._blank_state() | {"complete": False})

    def create(self) -> Self:
        """Create an empty table if none exists. An existing table must have matching settings."""
        if not self.exists():
            self._save_state(self._blank_state())
        self.data.make_folder()
        self.recover()
        return self

    def overwrite(
        self, data: DataFrame | TimeSlices, steps: Iterable[WriteStep] = ()
    ) -> Self:
        """Overwrite the table's data and settings, and reset its applied steps to ``steps``."""
        self._rebuild(data, lambda staging_dir: {"steps": dict(steps)})
        return self

    def append(self, df: DataFrame, step: WriteStep) -> bool:
        """Append ``df`` as new files. Return False without writing if ``step`` was already applied.

        If the table has a ``combine`` function, ``df`` must already be combined by key.
        """
        if self.has_applied(step):
            return False
        state = self._state()
        with self._staging() as staging_dir:
            state_updates = self._stage_load(df, staging_dir, step)
            change = self._change_from(staging_dir)
            if self.combine is not None:
                for partition in map(
                    str, set(change.entering) & set(self.partitions())
                ):
                    state["appends"][partition] = state["appends"].get(partition, 0) + 1
            self._commit(state | state_updates, change, step)
        return True

    def replace_partitions(
        self,
        partitions: Iterable[int],
        data: DataFrame | TimeSlices,
        step: WriteStep | None = None,
        layout: FileLayout | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``data``, which may be derived from those partitions."""
        if self.has_applied(step):
            return
        state = self._state()
        replaced = set(partitions)
        layout = layout or self.layout
        with self._staging() as staging_dir:
            self._write(self._clustered(data, layout), staging_dir, layout)
            change = self._change_from(
                staging_dir, leaving=replaced & set(self.partitions())
            )
            if unexpected_partitions := set(change.entering) - replaced:
                raise ValueError(
                    f"some rows belong in other partitions: {unexpected_partitions}"
                )
            self._commit(state, change, step)

    def merge(
        self,
        updates_df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        step: WriteStep | None = None,
    ) -> None:
        """Overwrite only the affected partitions with ``combine(existing_df, updates_df)``."""
        if self.has_applied(step):
            return
        with self._staging() as staging_dir:
            updates_df = materialize(updates_df, staging_dir)
            affected = self.partitions_of(updates_df)
            if affected:
                self.replace_partitions(
                    affected, combine(self.read(affected), updates_df), step
                )

    def upsert(self, df: DataFrame, key_cols: list[str]) -> None:
        """Insert ``df``, replacing existing rows that match on ``key_cols``."""

        def replace_by_key(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return existing_df.join(updates_df, key_cols, "left_anti").unionByName(
                updates_df
            )

        self.merge(df.select(*self.schema.names), replace_by_key)

    def fold(self, min_appends: int = 1) -> list[int]:
        """Compact the partitions with at least ``min_appends`` unmerged appends and return them."""
        appends = self.recover()["appends"]
        to_compact = sorted(
            int(partition) for partition, n in appends.items() if n >= min_appends
        )
        if to_compact:
            self.replace_partitions(to_compact, self.read(to_compact))
        return to_compact

    def record(self, step: WriteStep) -> None:
        """Mark ``step`` as applied. Intended for work that is already idempotent."""
        if not self.has_applied(step):
            state = self._state()
            self._save_state(state | {"steps": state["steps"] | dict([step])})

    def last_step(self, writer: str) -> int | None:
        return self._state()["steps"].get(writer)

    def has_applied(self, step: WriteStep | None) -> bool:
        """Return whether ``step`` has been applied, after recovering any interrupted write."""
        steps = self.recover()["steps"]
        return (
            step is not None
            and step.writer in steps
            and step.number <= steps[step.writer]
        )

    def recover(self) -> dict:
        """Complete any change left pending by an interrupted job and return the table state."""
        return self._finish(self._state())

    def _finish(self, state: dict) -> dict:
        if state["pending"] is None:
            return state
        log.warning(
            "finishing a stopped write to %s: %s", self.location, state["pending"]
        )
        return self._publish(state)

    def _rebuild(
        self, data: DataFrame | TimeSlices, get_updates: Callable[[Location], dict]
    ) -> None:
        """Rebuild the table, keeping the old data until staging and ``get_updates`` succeed."""
        self.claim()
        state = self._blank_state() | {
            "version": self._finish(self._stored_state())["version"]
        }
        with self._staging() as staging_dir:
            self._write(self._clustered(data, self.layout), staging_dir, self.layout)
            self._commit(
                state | get_updates(staging_dir),
                self._change_from(staging_dir, self.partitions()),
            )

    @contextmanager
    def _staging(self) -> Iterator[Location]:
        with scratch_folder(self.location / "staging") as scratch_dir:
            yield scratch_dir / "rows"

    def _change_from(
        self, staging_dir: Location, leaving: Collection[int] = ()
    ) -> PartitionChange:
        relative_path = str(staging_dir).removeprefix(f"{self.location}/")
        return PartitionChange(
            relative_path, self._partitions_in(staging_dir), sorted(leaving)
        )

    def _commit(
        self, state: dict, change: PartitionChange, step: WriteStep | None = None
    ) -> None:
        """Record ``change`` as pending and publish it. Raise if ``state`` has a stale version."""
        if self._stored_state()["version"] != state["version"]:
            raise ConcurrentWriteError(
                f"another job has written to {self.location} meanwhile"
            )
        removed = set(map(str, change.leaving))
        state = state | {
            "version": state["version"] + 1,
            "pending": asdict(change),
            "steps": state["steps"] | dict([step] if step else []),
            "appends": {
                key: n for key, n in state["appends"].items() if key not in removed
            },
        }
        self._save_state(state)
        self._publish(state)

    def _publish(self, state: dict) -> dict:
        """Apply the pending change. Idempotent, so it is safe to retry after a partial failure."""
        change = PartitionChange(**state["pending"])
        staging_dir = self.location / change.staged
        if change.entering and not staging_dir.exists():
            raise FileNotFoundError(f"the staged rows {staging_dir} are gone")
        staged_partitions = self._partitions_in(staging_dir)
        already_published = set(change.entering) - set(staged_partitions)
        self._move_out(set(change.leaving) - already_published, change)
        self._move_in(staged_partitions, staging_dir)
        state = state | {"pending": None}
        self._save_state(state)
        return state

    def _move_out(self, partitions: set[int], change: PartitionChange) -> None:
        if not partitions:
            return
        target = (
            Location(self.spark, change.archive or self.location / "superseded")
            / change.name
        )
        target.make_folder()

        def move_partition(partition: int) -> None:
            self.partition_folder(partition).move_to(
                self.partition_folder(partition, target)
            )

        run_concurrently(
            self.spark, move_partition, partitions & set(self.partitions())
        )

    def _move_in(self, partitions: list[int], staging_dir: Location) -> None:
        def plan_moves(partition: int) -> list[tuple[Location, Location]]:
            source = self.partition_folder(partition, staging_dir)
            return source.moves_into(self.partition_folder(partition))

        self.data.make_folder()
        moves = chain.from_iterable(
            run_concurrently(self.spark, plan_moves, partitions)
        )
        run_concurrently(self.spark, lambda move: Location.move_to(*move), moves)

    def _stage_load(
        self, df: DataFrame, staging_dir: Location, step: WriteStep
    ) -> dict:
        """Write ``df`` to staging and return any additional updates to the table state."""
        self._write(self._clustered(df, self.layout), staging_dir, self.layout)
        return {}

    def _clustered(self, data: DataFrame | TimeSlices, layout: FileLayout) -> DataFrame:
        """Repartition the data into evenly sized tasks and sort within each task.

        A large partition or a hot meter spans many tasks, while a small partition gets one file.
        The input partition ID acts as a salt that spreads even identical rows and is stable
        across task retries. Slices that are already distributed are not shuffled again.
        """
        sort_cols = [col(self.partition_name), *layout.order()]
        columns = [
            *map(col, self.schema.names),
            self.partition_value.alias(self.partition_name),
        ]

        def repartition(df: DataFrame) -> DataFrame:
            if not layout.across_files:
                return df.hint("rebalance", self.partition_name)
            df = df.withColumn("origin", spark_partition_id())
            return df.repartitionByRange(*sort_cols, "origin").drop("origin")

        data = data.transform(lambda df: df.select(*columns))
        repartitioned_df = (
            data.united(repartition)
            if isinstance(data, TimeSlices)
            else repartition(data)
        )
        return repartitioned_df.sortWithinPartitions(*sort_cols)

    def _write(self, df: DataFrame, folder: Location, layout: FileLayout) -> None:
        df.write.options(**layout.options()).partitionBy(self.partition_name).parquet(
            str(folder)
        )

    def _read_partitioned(
        self, partition_filter: Callable[[int], bool] | None
    ) -> DataFrame:
        state = self._state()
        pending_removal = set(PartitionChange(**state["pending"] or {}).leaving)
        all_partitions = set(self.partitions()) | pending_removal
        selected = (
            all_partitions
            if partition_filter is None
            else set(filter(partition_filter, all_partitions))
        )
        if selected & pending_removal:
            raise UnfinishedWriteError(
                f"partitions of {self.location} are being replaced"
            )

        unmerged = selected & set(map(int, state["appends"]))
        df = self._read_folders(selected - unmerged, all_partitions)
        if not unmerged:
            return df
        merged_df = self.combine(
            self._read_folders(unmerged, all_partitions).drop(self.partition_name)
        )
        return df.unionByName(
            merged_df.withColumn(self.partition_name, self.partition_value)
        )

    def _read_folders(self, selected: set[int], all_partitions: set[int]) -> DataFrame:
        schema = struct(self.schema, **{self.partition_name: BIGINT})
        if not selected:
            return empty_dataframe(self.spark, schema)
        folders = (
            [self.data]
            if selected == all_partitions
            else map(self.partition_folder, sorted(selected))
        )
        reader = self.spark.read.schema(schema).option("basePath", str(self.data))
        return reader.parquet(*map(str, folders))

    def _partitions_in(self, folder: Location) -> list[int]:
        prefix = f"{self.partition_name}="
        names = [name for name in folder.children() if name.startswith(prefix)]
        return sorted(int(name.removeprefix(prefix)) for name in names)

    def _blank_state(self) -> dict:
        return dict(
            settings=self.settings,
            complete=True,
            version=0,
            steps={},
            appends={},
            pending=None,
        )

    def _stored_state(self) -> dict | None:
        """Load the state, or return None for an unused path. Raise if it holds unrelated data."""
        state = read_json(self.location / "table.json")
        if state is None and any(
            not n.startswith("table.json") for n in self.location.children()
        ):
            raise FileExistsError(
                f"{self.location} holds something that is not a table"
            )
        if (
            state is not None
            and state["settings"]["columns"] != self.settings["columns"]
        ):
            raise FileExistsError(f"{self.location} holds another kind of table")
        return state and self._blank_state() | state

    def _state(self) -> dict:
        state = self._stored_state()
        if state is None:
            raise FileNotFoundError(f"there is no table at {self.location}")
        if not state["complete"]:
            raise UnfinishedWriteError(
                f"the first write to {self.location} has not finished"
            )
        if state["settings"] != self.settings:
            raise ValueError(
                f"the table at {self.location} has the settings {state['settings']}"
            )
        return state

    def _save_state(self, state: dict) -> None:
        write_json(self.location / "table.json", state)


class ChunkedTable(PartitionedTable):
    """A table partitioned into chunks: half-open time ranges aligned to the Unix epoch.

    Chunks and days are identified by their start time in epoch seconds. Unlike ``datetime``,
    integers do not overflow on the out-of-range dates sent by meters with faulty clocks. Only
    non-empty chunks are stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | Location,
        schema: StructType,
        time_column: str,
        interval: timedelta,
        layout: FileLayout,
        settings: dict | None = None,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ):
        settings = {"chunk_interval": format_duration(interval), **(settings or {})}
        chunk = intervals_since_epoch(interval, time_column) * (interval // SECOND)
        super().__init__(spark, path, schema, "chunk", chunk, layout, settings, combine)
        self.time_column = time_column
        self.interval = interval

    def chunk_of(self, timestamp: datetime) -> int:
        return self.chunks_covering(timestamp, timestamp).start

    def chunks_covering(self, start: datetime, end: datetime) -> range:
        """Return the chunks, stored or not, that cover ``start`` to ``end`` inclusive."""
        return _overlapping_interval_starts(
            epoch_seconds(start), epoch_seconds(end) + 1, self.interval
        )

    def chunks_of_days(self, days: Iterable[int]) -> set[int]:
        """Return the chunks, stored or not, that overlap any of ``days``."""
        return {
            n
            for day in days
            for n in _overlapping_interval_starts(
                day, day + DAY // SECOND, self.interval
            )
        }

    def days_of_chunks(self, chunks: Iterable[int]) -> set[int]:
        chunk_seconds = self.interval // SECOND
        return {
            day
            for chunk in chunks
            for day in _overlapping_interval_starts(chunk, chunk + chunk_seconds, DAY)
        }

    def chunks_ended_by(self, cutoff: datetime) -> list[int]:
        """Return the stored chunks that end at or before ``cutoff``."""
        return [chunk for chunk in self.partitions() if chunk < self.chunk_of(cutoff)]

    def chunk_bounds(self) -> tuple[Column, Column]:
        """Return start and end timestamp expressions derived from the ``chunk`` column."""
        chunk = col("chunk")
        return timestamp_seconds(chunk), timestamp_seconds(
            chunk + self.interval // SECOND
        )

    def scan(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read the rows from ``start`` to ``end`` inclusive. Both bounds are optional.

        Only overlapping chunks are listed and opened. The result includes ``chunk_start`` and
        ``chunk_end``, which the reports' time filters use for further partition pruning.
        """
        first_chunk = -math.inf if start is None else self.chunk_of(start)
        last_chunk = math.inf if end is None else self.chunk_of(end)
        df = self._read_partitioned(lambda chunk: first_chunk <= chunk <= last_chunk)
        chunk_start, chunk_end = self.chunk_bounds()
        df = df.withColumns({"chunk_start": chunk_start, "chunk_end": chunk_end}).drop(
            "chunk"
        )
        return during(df, start, end, self.time_column)

    def files(self, chunks: Iterable[int] | None = None) -> DataFrame:
        """Return ``chunk, path, size_bytes`` for each data file, without reading its contents."""
        folders = [self.data] if chunks is None else map(self.partition_folder, chunks)
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load([str(folder) for folder in folders])
        )
        return files_df.select(
            regexp_extract("path", r"/chunk=(-?\d+)/[^/]*$", 1)
            .cast("long")
            .alias("chunk"),
            "path",
            col("length").alias("size_bytes"),
        )


def _overlapping_interval_starts(start: int, end: int, interval: timedelta) -> range:
    """Return the starts of epoch-aligned intervals overlapping ``[start, end)``, in seconds."""
    seconds = interval // SECOND
    return range(start - start % seconds, end, seconds)
