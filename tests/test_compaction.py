from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, timestamp_seconds

from tests.compare import assert_rows, rows_of
from tests.metrics import counting_rows
from tests.samples import (
    EDGE_READINGS,
    A,
    utc_ts,
    list_data_files,
    make_reading,
    readings,
)
from wattshed.clock import MICROSECOND, epoch_seconds
from wattshed.jobs import compaction
from wattshed.jobs.chunking import write_chunked
from wattshed.plans.snapshot import AS_OF
from wattshed.sources.dataset import table_path
from wattshed.sources.readings import LAYOUTS, ReadingsTable
from wattshed.sources.tables import WriteStep

JAN_31, FEB_1, FEB_2 = (
    epoch_seconds(utc_ts(day)) for day in ("01-31", "02-01", "02-02")
)

# Exactly 24 hours after the end of the 1 February chunk.
RUN_AT = utc_ts("02-03")


@pytest.fixture
def table(spark, home):
    return ReadingsTable(spark, home / "readings").overwrite(
        readings(spark, EDGE_READINGS)
    )


def test_compacts_cold_chunks_once_and_preserves_rows(table):
    expected = rows_of(table.read())
    warm_files = list_data_files(table, FEB_2)
    assert compaction.compact_cold_chunks(table, RUN_AT - MICROSECOND) == [JAN_31]
    compacted_files = list_data_files(table, JAN_31)
    assert compaction.compact_cold_chunks(table, RUN_AT) == [FEB_1]
    assert compaction.compact_cold_chunks(table, RUN_AT) == []

    assert (list_data_files(table, JAN_31), list_data_files(table, FEB_2)) == (
        compacted_files,
        warm_files,
    )
    assert_rows(table.read(), expected)


def test_compacted_chunk_is_compressed_and_sorted_by_ts_desc_across_files(table):
    compaction.compact_cold_chunks(table, RUN_AT)
    files = sorted(list_data_files(table, FEB_1))
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}
    timestamps = pa.concat_tables(map(pq.read_table, files))["ts"].to_pylist()
    assert timestamps == sorted(timestamps, reverse=True)


def test_compaction_writes_each_row_once_and_allows_data_skipping_by_meter(spark, home):
    n_meters, row_id = 300_000, col("id")
    fleet_df = spark.range(n_meters).join(
        readings(spark, [make_reading(A, "01-31")]).drop("id")
    )
    meter_id = (row_id * 7919 % n_meters).cast("string")
    ts = timestamp_seconds(JAN_31 + row_id / 4)
    table = ReadingsTable(spark, home / "fleet")
    table.overwrite(fleet_df.withColumns({"meter_id": meter_id, "ts": ts}))

    with counting_rows(spark) as compaction_metrics:
        compaction.compact_cold_chunks(table, RUN_AT)
    with counting_rows(spark) as lookup_metrics:
        assert len(table.scan().filter(col("meter_id") == "150000").collect()) == 1
    assert compaction_metrics.written == n_meters
    assert lookup_metrics.read < n_meters / 2


@pytest.mark.parametrize("name", ["_commit", "_move_in", "_save_state"])
def test_crash_between_chunk_groups_causes_no_loss_or_duplicates(
    table, stopped_at, name
):
    expected = rows_of(table.read())
    with stopped_at(ReadingsTable, name, after_calls=1):
        compaction.compact_cold_chunks(table, RUN_AT, bytes_per_rewrite=1)
    compaction.compact_cold_chunks(table, RUN_AT)
    assert_rows(table.read(), expected)
    assert all(
        ".zstd." in file.name
        for file in list_data_files(table) - list_data_files(table, FEB_2)
    )


def test_compaction_policy_triggers_only_when_new_chunk_becomes_cold(spark, table):
    def get_uncompacted_chunks() -> set[int]:
        uncompacted_df = table.files().filter(~compaction.is_compacted(col("path")))
        return {chunk for (chunk,) in rows_of(uncompacted_df.select("chunk"))}

    run_times = iter([utc_ts("02-02 08:00"), utc_ts("02-02 23:59"), RUN_AT])
    run_policy = compaction.compaction_policy(table, now=lambda: next(run_times))
    run_policy()
    assert get_uncompacted_chunks() == {FEB_1, FEB_2}
    table.append(readings(spark, [make_reading(A, "01-31")]), WriteStep("late"))
    run_policy()
    assert get_uncompacted_chunks() == {JAN_31, FEB_1, FEB_2}
    run_policy()
    assert get_uncompacted_chunks() == {FEB_2}


def test_backfill_recompacts_only_affected_chunks_and_is_idempotent(
    spark, table, stopped_at
):
    compaction.compact_cold_chunks(table, RUN_AT)
    untouched_files = list_data_files(table, JAN_31)
    write_step = WriteStep("late")
    late_df = readings(
        spark, [make_reading(A, day, energy=1.0) for day in ("01-05", "02-01", "02-02")]
    )
    with stopped_at(ReadingsTable, "_move_in"):
        compaction.backfill(table, late_df, write_step, RUN_AT)
    for _ in range(2):
        compaction.backfill(table, late_df, write_step, RUN_AT)

    assert list_data_files(table, JAN_31) == untouched_files
    assert_rows(
        compaction.backfill_report(table, write_step),
        [
            (utc_ts("01-05"), 0, 1, 1, 1.0, "recompacted"),
            (utc_ts("01-31"), 1, 0, 1, 0.5, "untouched"),
            (utc_ts("02-01"), 7, 1, 8, 7.0, "recompacted"),
            (utc_ts("02-02"), 2, 1, 3, 1.625, "warm"),
        ],
    )


def test_compression_reduces_size_of_realistic_data(spark, home, datasets):
    source = table_path(str(datasets / "sf0.01"), "meter_readings")
    weekly_table = write_chunked(
        spark, source, home / "weekly", LAYOUTS["1-week"], codec="none"
    )
    assert (
        compaction.compression_experiment({"1-week": weekly_table}, AS_OF).first().ratio
        > 1.2
    )


def test_compression_experiment_fails_when_query_results_change(table, monkeypatch):
    def drop_one_reading(*_):
        table.replace_partitions([FEB_1], table.read([FEB_1]).filter(col("id") != 2))

    monkeypatch.setattr(compaction, "compact_cold_chunks", drop_one_reading)
    with pytest.raises(RuntimeError, match="changed the answers"):
        compaction.compression_experiment({"1-day": table}, RUN_AT)
