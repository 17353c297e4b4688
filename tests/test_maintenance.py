"""Test that daily maintenance counts each reading once per rollup, even when chunks are dropped."""

from __future__ import annotations

import pytest

from tests.compare import assert_rows, rows_of
from tests.samples import A, utc_ts, list_data_files, make_reading, readings
from wattshed.clock import DAY, HOUR, epoch_seconds
from wattshed.jobs import maintenance
from wattshed.jobs.maintenance import lifecycle_report, maintain
from wattshed.operators.rollups import finalize_totals, rollup
from wattshed.sources.readings import ReadingsTable
from wattshed.sources.rollups import RollupTable, rollup_tables
from wattshed.sources.tables import WriteStep

FIRST_RUN = utc_ts("03-01 06:00")
SECOND_RUN = utc_ts("03-02 06:00")

# Chunk states, in order: dropped by the first run, dropped by the second run, cold, cold, warm.
DAYS = ["01-10", "01-31", "02-10", "02-20", "03-01"]
STORED_READINGS = [make_reading(A, f"{day} 01:00", 2.0, energy=1.0) for day in DAYS]
LATE_READINGS = [
    make_reading(A, f"{day} 01:20", 4.0, energy=10.0)
    for day in ["0001-01-01", "01-10", "01-31", "02-20", "03-01", "9999-12-31"]
]


@pytest.fixture
def rollups(spark, home):
    return rollup_tables(spark, home / "rollups")


@pytest.fixture
def raw(request, spark, home, rollups):
    """Return the raw table with late readings appended after the first maintenance run."""
    table = ReadingsTable(spark, home / "readings", getattr(request, "param", DAY))
    maintain(table.overwrite(readings(spark, STORED_READINGS)), rollups, FIRST_RUN)
    table.append(readings(spark, LATE_READINGS), WriteStep("late"))
    return table


def assert_no_loss_or_duplicates(raw_table, rollups):
    all_readings_df = readings(raw_table.spark, STORED_READINGS + LATE_READINGS)
    for table in rollups:
        assert_rows(
            finalize_totals(table.read()),
            rows_of(rollup(all_readings_df, table.policy.width)),
        )
    archived_df = raw_table.spark.read.parquet(
        str(raw_table.location / "archive"), recursiveFileLookup=True
    )
    assert raw_table.read().count() + archived_df.count() == len(
        STORED_READINGS + LATE_READINGS
    )


def test_late_readings_are_rolled_up_then_follow_chunk_lifecycle(spark, raw, rollups):
    untouched_files = list_data_files(raw, epoch_seconds(utc_ts("02-10")))
    dropped, compacted = maintain(raw, rollups, SECOND_RUN)
    assert dropped == [
        epoch_seconds(utc_ts(day)) for day in ("0001-01-01", "01-10", "01-31")
    ]
    assert compacted == [epoch_seconds(utc_ts("02-20"))]
    assert list_data_files(raw, epoch_seconds(utc_ts("02-10"))) == untouched_files

    raw.append(readings(spark, LATE_READINGS), WriteStep("late"))
    assert maintain(raw, rollups, SECOND_RUN) == ([], [])
    assert_no_loss_or_duplicates(raw, rollups)
    daily_df = lifecycle_report(raw, rollups).filter("width = '1 day'")
    assert_rows(
        daily_df.select("bucket", "total_energy", "chunk_state", "raw_rows"),
        [
            (utc_ts("0001-01-01"), 10.0, "dropped", 0),
            (utc_ts("01-10"), 11.0, "dropped", 0),
            (utc_ts("01-31"), 11.0, "dropped", 0),
            (utc_ts("02-10"), 1.0, "compacted", 1),
            (utc_ts("02-20"), 11.0, "compacted", 2),
            (utc_ts("03-01"), 11.0, "warm", 2),
            (utc_ts("9999-12-31"), 10.0, "warm", 1),
        ],
    )


def test_maintenance_recovers_from_crashes_at_successive_stages(
    raw, rollups, stopped_at
):
    for target, attr_name in [
        (RollupTable, "_move_in"),
        (RollupTable, "record"),
        (ReadingsTable, "_move_out"),
        (maintenance, "compact_cold_chunks"),
    ]:
        with stopped_at(target, attr_name):
            maintain(raw, rollups, SECOND_RUN)
    maintain(raw, rollups, SECOND_RUN)
    assert_no_loss_or_duplicates(raw, rollups)


@pytest.mark.parametrize(
    "raw", [5 * HOUR, 7 * DAY], indirect=True, ids=["5 hours", "1 week"]
)
def test_maintenance_supports_non_daily_chunk_intervals(raw, rollups):
    maintain(raw, rollups, SECOND_RUN)
    assert_no_loss_or_duplicates(raw, rollups)
