"""Compaction policy: rewrite cold chunks as compressed, time-ordered files."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    input_file_name,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from wattshed import clock
from wattshed.operators.energy import energy_by_meter_and_month
from wattshed.operators.filters import union_labelled
from wattshed.operators.power import weekly_periods
from wattshed.session import run_concurrently
from wattshed.sources.readings import COMPACTED_LAYOUT, ReadingsTable
from wattshed.sources.storage import materialize, scratch_folder, shared_folder
from wattshed.sources.tables import WriteStep

COLD_AFTER = timedelta(hours=24)

# Chunks are rewritten in batches of about this size, which bounds both the staging space needed
# and the work lost if the job is interrupted.
BYTES_PER_REWRITE = 2**40


def is_compacted(file_path: Column) -> Column:
    """Check whether compaction wrote a file, based on the codec that Spark puts in its name."""
    return file_path.endswith(f".{COMPACTED_LAYOUT.codec}.parquet")


def compact_cold_chunks(
    table: ReadingsTable,
    run_at: datetime,
    older_than: timedelta = COLD_AFTER,
    bytes_per_rewrite: int = BYTES_PER_REWRITE,
) -> list[int]:
    """Compact chunks that ended at least ``older_than`` ago and return the rewritten chunk IDs.

    Only cold chunks with at least one uncompacted file are rewritten. A compacted chunk is skipped
    until it receives late-arriving readings, so an immediate rerun is a no-op.
    """
    table.recover()
    cold_chunks = table.chunks_ended_by(run_at - older_than)
    if not cold_chunks:
        return []
    uncompacted_df = _aggregate_chunk_states(table.files(cold_chunks)).filter(
        ~col("compacted")
    )
    chunk_sizes = dict(sorted(uncompacted_df.select("chunk", "size").collect()))
    for chunks in _group_chunks_by_size(chunk_sizes, bytes_per_rewrite):
        table.replace_partitions(chunks, table.slices(chunks), layout=COMPACTED_LAYOUT)
    return list(chunk_sizes)


def compaction_policy(
    table: ReadingsTable,
    older_than: timedelta = COLD_AFTER,
    now: Callable[[], datetime] = clock.now,
) -> Callable[[], None]:
    """Return a compaction callback for a table's long-running writer to call between writes.

    The callback compacts when the next chunk becomes cold and is otherwise a no-op. This avoids
    rewriting chunks after every batch that contains a few late-arriving readings.
    """
    last_cutoff_chunk = None

    def compact_if_due() -> None:
        nonlocal last_cutoff_chunk
        run_at = now()
        if table.chunk_of(run_at - older_than) != last_cutoff_chunk:
            compact_cold_chunks(table, run_at, older_than)
            last_cutoff_chunk = table.chunk_of(run_at - older_than)

    return compact_if_due


def backfill(
    table: ReadingsTable,
    late: DataFrame,
    step: WriteStep,
    run_at: datetime,
    older_than: timedelta = COLD_AFTER,
) -> list[int]:
    """Append late-arriving readings and recompact the affected cold chunks."""
    table.append(late, step)
    return compact_cold_chunks(table, run_at, older_than)


def backfill_report(table: ReadingsTable, step: WriteStep) -> DataFrame:
    """Report the rows that a backfill added to each chunk and the chunk's compaction status."""
    is_backfilled = col("load_id").eqNullSafe(step.writer)
    by_chunk = (
        table.scan()
        .withColumn("compacted", is_compacted(input_file_name()))
        .groupBy("chunk_start")
    )
    status = (
        when(~bool_and("compacted"), "warm")
        .when(bool_or(is_backfilled), "recompacted")
        .otherwise("untouched")
    )
    return by_chunk.agg(
        count_if(~is_backfilled).alias("n_before"),
        count_if(is_backfilled).alias("n_added"),
        count("*").alias("n_after"),
        F.sum("energy").alias("total_energy"),
        status.alias("status"),
    )


def compression_experiment(
    layouts: Mapping[str, ReadingsTable],
    run_at: datetime,
    older_than: timedelta = COLD_AFTER,
) -> DataFrame:
    """Compact each table and report its compression ratio, based on actual file sizes.

    Raises ``RuntimeError`` if compaction changes the week's 15-minute averages (the input to the
    peak periods query) or the monthly energy per meter.
    """

    def compact_and_measure(table: ReadingsTable) -> DataFrame:
        _, _, bytes_before = _get_storage_stats(table)
        with scratch_folder(shared_folder(table.spark)) as scratch:
            before_df = materialize(
                _run_validation_queries(table, run_at), scratch / "answers"
            )
            compact_cold_chunks(table, run_at, older_than)
            if not _find_mismatches(
                before_df, _run_validation_queries(table, run_at)
            ).isEmpty():
                raise RuntimeError(
                    f"compaction changed the answers of {table.location}"
                )
        n_chunks, n_compacted, bytes_after = _get_storage_stats(table)
        return table.read().agg(
            lit(n_chunks).cast("long").alias("n_chunks"),
            lit(n_compacted).cast("long").alias("n_compacted"),
            count("*").alias("n_rows"),
            lit(bytes_before).cast("long").alias("bytes_before"),
            lit(bytes_after).cast("long").alias("bytes_after"),
        )

    spark = next(iter(layouts.values())).spark
    results = dict(
        zip(layouts, run_concurrently(spark, compact_and_measure, layouts.values()))
    )
    ratio = try_divide("bytes_before", "bytes_after")
    return union_labelled("layout", results).withColumn("ratio", ratio)


def _aggregate_chunk_states(files_df: DataFrame) -> DataFrame:
    return files_df.groupBy("chunk").agg(
        bool_and(is_compacted(col("path"))).alias("compacted"),
        F.sum("size_bytes").alias("size"),
    )


def _group_chunks_by_size(
    chunk_sizes: Mapping[int, int], target_bytes: int
) -> Iterator[list[int]]:
    """Batch consecutive chunks, yielding each batch once it reaches ``target_bytes``."""
    batch, batch_bytes = [], 0
    for chunk, size in chunk_sizes.items():
        batch.append(chunk)
        batch_bytes += size
        if batch_bytes >= target_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _get_storage_stats(table: ReadingsTable) -> tuple[int, int, int]:
    """Return the table's chunk count, compacted chunk count and total size in bytes."""
    states_df = _aggregate_chunk_states(table.files())
    return states_df.agg(
        count("*"), count_if("compacted"), zeroifnull(F.sum("size"))
    ).first()


def _run_validation_queries(table: ReadingsTable, as_of: datetime) -> DataFrame:
    """Union both validation queries as ``meter_id, time, value``; fleet rows have a null meter."""
    readings_df = table.scan()
    monthly_df = energy_by_meter_and_month(readings_df).toDF(
        "meter_id", "time", "value"
    )
    periods_df = weekly_periods(readings_df, as_of).toDF("time", "value")
    return monthly_df.unionByName(periods_df, allowMissingColumns=True)


def _find_mismatches(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return keys missing from one side or whose values differ beyond floating-point tolerance."""
    low, high = F.min("value"), F.max("value")
    is_close = low.eqNullSafe(high) | (high - low <= 1e-9 * (1 + F.abs(high)))
    is_match = (count("*") == 2) & (count("value") != 1) & is_close
    comparison_df = (
        before_df.unionByName(after_df)
        .groupBy("meter_id", "time")
        .agg(is_match.alias("same"))
    )
    return comparison_df.filter(~col("same"))
