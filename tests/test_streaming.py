"""Tests for the streaming jobs with late data, restarts and replayed micro-batches."""

from __future__ import annotations

import os
import signal
import threading
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows, rows_of
from tests.metrics import counting_rows
from tests.samples import (
    EDGE_READINGS,
    A,
    B,
    utc_ts,
    list_data_files,
    write_landing_files,
    assign_missing_ids,
    make_reading,
    readings,
)
from wattshed.cli.streams import run_until_stopped
from wattshed.clock import DAY, MICROSECOND, QUARTER_HOUR, SECOND, epoch_seconds
from wattshed.operators.rollups import finalize_totals, rollup
from wattshed.policies import QUARTER_HOURLY
from wattshed.schemas import LATE_READING, MESSAGE, READING
from wattshed.sources.readings import ReadingsTable, quarantine_table
from wattshed.sources.rollups import RollupTable, rollup_tables
from wattshed.sources.streams import read_landing_folder, replay_table
from wattshed.sources.tables import PartitionedTable, WriteStep
from wattshed.streaming import backlog, batches, fleet, ingest, meters, rollups
from wattshed.streaming.batches import start_small_aggregate, start_stream

NOON = utc_ts("02-01 12:00")


def make_message(
    message_id: int, payload: bytes, topic: str = "energy/meters/7"
) -> tuple:
    return message_id, topic, payload, NOON


@pytest.fixture
def feed(spark, home):
    """Write batches to the landing folder, then run a job from its checkpoint until caught up."""

    def run(job, schema, tables, *batches, checkpoint="checkpoint", **options):
        write_landing_files(home / "landing", schema, *batches)
        stream_df = read_landing_folder(
            spark, home / "landing", schema, files_per_batch=1
        )
        job(stream_df, *tables, home / checkpoint, **options).awaitTermination()

    return run


@pytest.fixture
def feed_and_crash(feed, stopped_at):
    """Like ``feed``, but fail the job after a table records the batch, so Spark replays it."""

    def run(*args, **options):
        with stopped_at(PartitionedTable, "_publish"):
            feed(*args, **options)

    return run


def test_ingestion_is_idempotent_on_batch_replay(spark, home, feed, feed_and_crash):
    table = ReadingsTable(spark, home / "t").create()
    quarantine = quarantine_table(spark, home / "q")
    job = (ingest.ingest_stream, MESSAGE, [table, quarantine])
    feed_and_crash(
        *job,
        [
            make_message(1, b'{"id":7}'),
            make_message(2, b"{"),
            make_message(3, b'{"id":7}'),
        ],
    )
    feed(*job, [make_message(4, b'{"id":8}'), make_message(5, b"{", topic="water")], [])

    assert_rows(
        table.read().select("message_id", "meter_id"), [(1, "7"), (3, "7"), (4, "8")]
    )
    assert table.read().select("id").distinct().count() == 3
    assert_rows(quarantine.read(), [(*make_message(2, b"{"), "invalid_json")])


def test_new_checkpoint_is_not_treated_as_batch_replay(spark, home, feed):
    table = ReadingsTable(spark, home / "t").create()
    quarantine = quarantine_table(spark, home / "q")
    job = (ingest.ingest_stream, MESSAGE, [table, quarantine])
    feed(*job, [make_message(1, b'{"id":7}')])
    feed(*job, checkpoint="another")
    assert table.read().count() == 2


def test_sigterm_stops_stream_and_restart_loses_no_data(spark, home, feed):
    table = ReadingsTable(spark, home / "t").create()
    quarantine = quarantine_table(spark, home / "q")
    write_landing_files(
        home / "landing", MESSAGE, *[[make_message(n, b'{"id":7}')] for n in range(3)]
    )
    stream_df = read_landing_folder(spark, home / "landing", MESSAGE, files_per_batch=1)
    query = ingest.ingest_stream(
        stream_df, table, quarantine, home / "checkpoint", every=SECOND
    )
    threading.Timer(1, os.kill, [os.getpid(), signal.SIGTERM]).start()
    run_until_stopped(query)
    assert not query.isActive

    feed(ingest.ingest_stream, MESSAGE, [table, quarantine])
    assert_rows(table.read().select("message_id"), [(0,), (1,), (2,)])


def test_health_counts_accumulate_across_restart(spark, home, feed, feed_and_crash):
    table = ingest.health_table(spark, home / "health")
    job = (ingest.stream_ingest_health, MESSAGE, [table])
    feed_and_crash(*job, [make_message(1, b'{"id":7}'), make_message(2, b"{")])
    feed(
        *job,
        [
            make_message(3, b'{"id":7,"time":"2020-01-01 00:00:00"}'),
            make_message(4, b"{", "water"),
        ],
    )
    assert_rows(table.read(), [(NOON, 4, 1, 2, 1, 1)])
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_streaming_rollup_matches_batch_rollup(spark, home, feed, feed_and_crash):
    table = RollupTable(spark, home / "rollup", QUARTER_HOURLY)
    job = (rollups.stream_rollup, READING, [table])
    rows = assign_missing_ids([make_reading(A, "2099-01-01", 1.0), *EDGE_READINGS])
    feed(*job, rows[::3])
    future_partition_files = list_data_files(table, epoch_seconds(utc_ts("2099-01-01")))
    feed_and_crash(*job, rows[1::3])
    feed(*job, rows[2::3], [])

    assert_rows(
        finalize_totals(table.read()),
        rows_of(rollup(readings(spark, rows), QUARTER_HOUR)),
    )
    assert future_partition_files <= list_data_files(table)


def test_upsert_writes_only_batch_rows_until_compaction(spark, home, monkeypatch):
    def make_daily_readings(meter_ids) -> list[dict]:
        return [
            make_reading(str(m), NOON - n * DAY, 1.0 * m)
            for m in meter_ids
            for n in range(20)
        ]

    monkeypatch.setattr(batches, "APPENDS_PER_FOLD", 2)
    table = RollupTable(spark, home / "rollup", QUARTER_HOURLY).create()
    input_rows, write_counts = [], []
    for batch_id, rows in enumerate(
        [
            make_daily_readings(range(50)),
            make_daily_readings([7]),
            make_daily_readings([7]),
        ]
    ):
        with counting_rows(spark) as metrics:
            rollups.add_to_rollup(
                table, readings(spark, rows), WriteStep("stream", batch_id)
            )
        input_rows += rows
        write_counts.append(metrics.written)
        assert_rows(
            finalize_totals(table.read()),
            rows_of(rollup(readings(spark, input_rows), QUARTER_HOUR)),
        )
    assert write_counts == [1000, 20, 20 + 1000]
    assert spark.read.parquet(str(table.data)).count() == 1000


def test_small_aggregate_limits_state_partitions_without_changing_session_conf(
    spark, home, monkeypatch
):
    def check_conf_and_start(*args):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        return start_stream(*args)

    monkeypatch.setattr(batches, "start_stream", check_conf_and_start)
    write_landing_files(home / "landing", READING, [make_reading(A, NOON)])
    counts_df = (
        read_landing_folder(spark, home / "landing", READING).groupBy("ts").count()
    )
    start_small_aggregate(counts_df, rows_of, home / "checkpoint").awaitTermination()
    state_partitions = [
        name for name in (home / "checkpoint/state/0").children() if name.isdigit()
    ]
    assert len(state_partitions) == batches.SMALL_STATE_PARTITIONS


def test_allowed_lateness_applies_per_rollup_with_microsecond_precision(
    spark, home, feed, feed_and_crash
):
    raw_table = ReadingsTable(spark, home / "t").create()
    tables = rollup_tables(spark, home / "rollups")
    too_late = rollups.too_late_table(spark, home / "too_late")
    job = (
        rollups.stream_rollups_with_lateness,
        LATE_READING,
        [raw_table, tables, too_late],
    )
    delays = {
        "ahead": -DAY,
        "just": 3 * DAY,
        "missed": 3 * DAY + MICROSECOND,
        "old": 31 * DAY,
    }
    feed_and_crash(
        *job,
        [make_reading(name, NOON - d, received_at=NOON) for name, d in delays.items()],
    )
    feed(*job)

    assert raw_table.read().count() == 4
    assert [t.read().agg(F.sum("n_readings")).first()[0] for t in tables] == [2, 3, 3]
    assert_rows(
        too_late.read().select("meter_id", "width"),
        [
            ("missed", "15 minutes"),
            ("old", "15 minutes"),
            ("old", "1 hour"),
            ("old", "1 day"),
        ],
    )


def test_peaks_are_reranked_as_readings_arrive_and_window_advances(
    spark, home, feed, feed_and_crash
):
    series = fleet.power_series_table(spark, home / "series")
    peaks = fleet.peaks_table(spark, home / "peaks")
    job = (fleet.stream_peak_periods, READING, [series, peaks])
    early_ts = NOON - 6 * DAY
    feed_and_crash(
        *job,
        [make_reading(A, early_ts, 5.0), make_reading(A, NOON, 4.0)],
        now=lambda: NOON,
    )
    feed(*job, [make_reading(B, early_ts, 1.0)], now=lambda: NOON)
    assert_rows(peaks.read(), [(NOON, 1, 4.0, 1), (early_ts, 2, 3.0, 2)])

    feed(*job, [make_reading(B, NOON, 0.0)], now=lambda: NOON + 2 * DAY)
    assert_rows(peaks.read(), [(NOON, 2, 2.0, 1)])


def test_late_reading_updates_month_to_date_for_subsequent_days(
    spark, home, feed, feed_and_crash
):
    table = fleet.region_energy_table(spark, home / "energy")
    job = (fleet.stream_region_energy, READING, [table])
    feed_and_crash(
        *job,
        [make_reading(A, "01-31", energy=1.0), make_reading(A, "02-01", energy=2.0)],
    )
    feed(*job, [make_reading(A, "01-02", energy=4.0), make_reading(A, "01-01")])
    assert_rows(
        table.read().select("day", "total_energy", "month_to_date"),
        [
            (date(2024, 1, 1), None, None),
            (date(2024, 1, 2), 4.0, 4.0),
            (date(2024, 1, 31), 1.0, 5.0),
            (date(2024, 2, 1), 2.0, 2.0),
        ],
    )


def test_out_of_order_reading_does_not_overwrite_latest(
    spark, home, feed, feed_and_crash
):
    table = meters.latest_table(spark, home / "latest")
    job = (meters.stream_latest_readings, READING, [table])
    feed_and_crash(
        *job,
        [make_reading(A, NOON, 1.0, id=1), make_reading(B, "02-01 09:00", 2.0, id=2)],
    )
    feed(
        *job,
        [
            make_reading(A, "01-01", 3.0, id=3),
            make_reading(B, "02-01 09:00", None, id=4),
        ],
    )
    latest_df = meters.flag_silent(table.read(), utc_ts("02-01 13:00"))
    assert_rows(
        latest_df.select("id", "power", "silent"), [(1, 1.0, False), (4, None, True)]
    )


def test_late_reading_merges_two_stored_sessions(spark, home, feed, feed_and_crash):
    table = meters.spells_table(spark, home / "spells")
    job = (meters.stream_online_spells, READING, [table])
    first_ts = utc_ts("01-31 23:45")
    middle_ts = utc_ts("02-01 00:00")
    last_ts = utc_ts("02-01 00:15")
    feed(
        *job,
        [
            make_reading(A, first_ts, energy=1.0),
            make_reading(A, last_ts),
            make_reading(B, last_ts),
        ],
    )
    assert table.read().count() == 3
    feed_and_crash(*job, [make_reading(A, middle_ts, energy=2.0)])
    feed(*job, [make_reading(A, first_ts)], [])
    assert_rows(
        table.read(), [(A, first_ts, last_ts, 4, 3.0), (B, last_ts, last_ts, 1, None)]
    )


def test_backlog_skips_stored_readings_and_keeps_earliest_duplicate(
    spark, home, feed, feed_and_crash
):
    raw_table = ReadingsTable(spark, home / "t").overwrite(
        readings(spark, [make_reading(A, NOON, 1.0)])
    )
    table = backlog.new_readings_table(spark, home / "new")
    job = (backlog.stream_new_readings, LATE_READING, [raw_table, table])

    def make_late_reading(meter_id, power, received_at):
        return make_reading(meter_id, NOON, power, received_at=received_at)

    feed_and_crash(
        *job, [make_late_reading(A, 9.0, "02-02"), make_late_reading(B, 1.0, "02-05")]
    )
    feed(
        *job,
        [
            make_late_reading(B, None, "02-03"),
            make_late_reading(B, 8.0, "02-03"),
            make_late_reading(B, 7.0, "02-03"),
        ],
    )
    assert_rows(
        table.read().select("meter_id", "power", "received_at"),
        [(B, 7.0, utc_ts("02-03"))],
    )


@pytest.mark.parametrize("n_files", [1, 6])
def test_replay_table_emits_all_rows_across_multiple_batches(spark, home, n_files):
    rows = assign_missing_ids(make_reading(A, NOON) for _ in range(60))
    write_landing_files(
        home / "table", READING, *[rows[n::n_files] for n in range(n_files)]
    )
    micro_batches = []
    stream_df = replay_table(spark, home / "table", READING, home / "spool").select(
        "id"
    )
    query = start_stream(
        stream_df, lambda df, _: micro_batches.append(rows_of(df)), home / "checkpoint"
    )
    query.awaitTermination()
    assert len(micro_batches) == 3
    assert sorted(sum(micro_batches, [])) == [(n,) for n in range(1, 61)]
    assert (home / "spool").exists() == (n_files == 1)
