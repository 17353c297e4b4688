from __future__ import annotations

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count, count_distinct, udf

from tests.compare import assert_rows, rows_of
from tests.metrics import counting_rows
from tests.samples import (
    EDGE_AS_OF,
    EDGE_READINGS,
    A,
    B,
    utc_ts,
    list_data_files,
    make_reading,
    readings,
)
from wattshed.clock import WEEK, epoch_seconds
from wattshed.jobs import chunking
from wattshed.schemas import READING
from wattshed.sources.readings import LAYOUTS, ReadingsTable, quarantine_table
from wattshed.sources.storage import Location
from wattshed.sources.tables import (
    ConcurrentWriteError,
    WriteStep,
    UnfinishedWriteError,
)

JAN_31, FEB_1, FEB_2 = (
    epoch_seconds(utc_ts(day)) for day in ("01-31", "02-01", "02-02")
)
LATE_READINGS = [
    make_reading(A, "02-01 00:05", 9.0),
    make_reading(B, "1969-12-31"),
    make_reading(B, "1969-12-31"),
]


@pytest.fixture
def edges(spark):
    return readings(spark, EDGE_READINGS)


@pytest.fixture
def table(spark, home, edges):
    return ReadingsTable(spark, home / "readings").overwrite(edges)


@pytest.fixture
def small_tasks(spark):
    """Return a session with the advisory partition size scaled down to match the test tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    return session


def read_csv_rows(folder: Location) -> list[list[str]]:
    (file,) = Path(str(folder)).glob("*.csv")
    return list(csv.reader(file.read_text().splitlines()))


@pytest.mark.parametrize(
    ("layout", "n_chunks"), [("3-hour", 4), ("1-day", 3), ("1-week", 2)]
)
def test_all_layouts_store_same_rows(spark, home, edges, layout, n_chunks):
    ReadingsTable(spark, home / "t", LAYOUTS[layout]).overwrite(edges)
    reopened = ReadingsTable.open(spark, home / "t")
    assert len(reopened.partitions()) == n_chunks
    assert_rows(reopened.scan().select(*READING.names), rows_of(edges))
    in_range_df = reopened.scan(utc_ts("02-01 00:15"), utc_ts("02-02 00:00"))
    assert_rows(in_range_df.select("id"), [(5,), (8,), (9,)])


def test_scan_prunes_chunks_with_open_ended_ranges(table):
    def get_scanned_chunks(df):
        return {
            int(Path(file).parent.name.partition("=")[2]) for file in df.inputFiles()
        }

    assert get_scanned_chunks(table.scan(start=utc_ts("02-02"))) == {FEB_2}
    assert get_scanned_chunks(table.scan(end=utc_ts("02-01"))) == {JAN_31, FEB_1}
    assert table.scan(utc_ts("2030-01-01")).count() == 0


def test_files_are_sorted_by_meter_and_descending_ts_with_min_max_stats(spark, table):
    unsorted_rows = [
        make_reading(meter, f"02-01 0{hour}:00")
        for hour in (2, 5, 3)
        for meter in (B, A)
    ]
    table.append(readings(spark, unsorted_rows), WriteStep("more"))
    for file in list_data_files(table):
        arrow_table = pq.read_table(file, partitioning=None).select(["meter_id", "ts"])
        assert arrow_table == arrow_table.sort_by(
            [("meter_id", "ascending"), ("ts", "descending")]
        )
        assert pq.read_metadata(file).row_group(0).column(2).statistics.has_min_max


def test_overwrite_distributes_skewed_key_across_tasks(small_tasks, home):
    spark = small_tasks
    skewed_df = spark.range(60_000).join(
        readings(spark, [make_reading(A, "02-01")]).drop("id")
    )
    table = ReadingsTable(spark, home / "hot").overwrite(skewed_df)
    assert (
        max(pq.read_metadata(file).num_rows for file in list_data_files(table)) < 20_000
    )


def test_append_distributes_duplicate_rows_across_tasks(small_tasks, home):
    spark, n_copies = small_tasks, 1_200_000
    duplicates_df = spark.range(0, n_copies, 1, 12).join(
        readings(spark, [make_reading(A, "02-01")]).drop("id")
    )
    table = ReadingsTable(spark, home / "hot").create()
    table.append(duplicates_df, WriteStep("resent"))
    assert (
        max(pq.read_metadata(file).num_rows for file in list_data_files(table))
        < n_copies / 3
    )
    assert table.read().select("id").distinct().count() == n_copies


@pytest.mark.parametrize("bad", [make_reading(None, "02-01"), make_reading(A, None)])
def test_null_meter_id_or_ts_is_rejected_and_table_is_unchanged(spark, table, bad):
    files_before = list_data_files(table)
    invalid_df = readings(spark, [*LATE_READINGS, bad])
    with pytest.raises(ValueError):
        table.append(invalid_df, WriteStep("bad"))
    with pytest.raises(ValueError):
        table.overwrite(invalid_df)
    assert list_data_files(table) == files_before
    assert not table.has_applied(WriteStep("bad"))


def test_append_assigns_unique_ids_keeps_existing_files_and_is_idempotent(spark, table):
    files_before = list_data_files(table)
    late_df = readings(spark, LATE_READINGS)
    appended = [
        table.append(late_df, WriteStep(name)) for name in ("first", "second", "first")
    ]
    assert appended == [True, True, False]
    assert files_before < list_data_files(table)
    assert table.partitions() == [-86400, JAN_31, FEB_1, FEB_2]
    assert_rows(table.read().agg(count("*"), count_distinct("id")), [(16, 16)])


@pytest.mark.parametrize(
    ("owner", "name", "after_calls"),
    [
        (ReadingsTable, "_commit", 0),
        (Location, "move_to", 1),
        (ReadingsTable, "_save_state", 1),
    ],
    ids=["after-staging", "between-two-files", "after-the-last-file"],
)
def test_interrupted_append_is_applied_exactly_once_on_retry(
    spark, table, stopped_at, owner, name, after_calls
):
    with stopped_at(owner, name, after_calls):
        table.append(readings(spark, LATE_READINGS), WriteStep("late"))
    reopened = ReadingsTable.open(spark, table.location)
    reopened.append(readings(spark, LATE_READINGS), WriteStep("late"))
    assert_rows(reopened.read().agg(count("*"), count_distinct("id")), [(13, 13)])


def test_replace_partitions_can_empty_a_partition_and_only_modifies_targets(table):
    untouched_files = list_data_files(table, FEB_2)
    table.replace_partitions(
        [JAN_31, FEB_1], table.read([FEB_1]).filter(col("meter_id") == B)
    )
    assert_rows(table.read().select("id"), [(n,) for n in range(6, 11)])
    assert list_data_files(table, FEB_2) == untouched_files
    with pytest.raises(ValueError, match="other partitions"):
        table.replace_partitions([FEB_1], table.read())


def test_recover_restores_partition_after_interrupted_rewrite(table, edges, stopped_at):
    with stopped_at(ReadingsTable, "_move_in"):
        table.replace_partitions([FEB_1], table.read([FEB_1]))
    assert not table.partition_folder(FEB_1).exists()

    with pytest.raises(UnfinishedWriteError):
        table.scan()
    assert table.scan(utc_ts("02-02")).count() == 2
    table.recover()
    assert_rows(table.read().select(*READING.names), rows_of(edges))


def test_rewrite_aborts_on_concurrent_append_without_data_loss(
    spark, table, monkeypatch
):
    def write_with_concurrent_append(*args):
        ReadingsTable.open(spark, table.location).append(
            readings(spark, LATE_READINGS), WriteStep("late")
        )
        ReadingsTable._write(table, *args)

    monkeypatch.setattr(table, "_write", write_with_concurrent_append)
    with pytest.raises(ConcurrentWriteError):
        table.replace_partitions([FEB_1], table.read([FEB_1]))
    assert table.read().count() == 13


def test_recover_keeps_published_partition_after_partial_rewrite(table, stopped_at):
    expected = rows_of(table.read())
    with stopped_at(Location, "move_to", after_calls=3):
        table.replace_partitions([FEB_1, FEB_2], table.read([FEB_1, FEB_2]))
    table.recover()
    assert_rows(table.read(), expected)


def test_source_is_evaluated_once_and_each_row_is_written_once(spark, home, edges):
    eval_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(
        lambda: eval_count.add(1) or True, "boolean"
    ).asNondeterministic()
    with counting_rows(spark) as metrics:
        table = ReadingsTable(spark, home / "t").overwrite(edges.filter(counting_udf()))
        table.replace_partitions([FEB_1], table.read([FEB_1]))
    assert (eval_count.value, metrics.written) == (10, 10 + 7)


def test_replaced_files_are_moved_to_superseded_folder(table, tmp_path):
    file_names = {file.name for file in list_data_files(table, FEB_1)}
    table.replace_partitions([FEB_1], table.read([FEB_1]))
    assert {
        file.name for file in tmp_path.glob("readings/superseded/*/*/*.parquet")
    } == file_names


def test_completed_writes_clean_up_staging(spark, table):
    table.append(readings(spark, LATE_READINGS), WriteStep("late"))
    table.upsert(table.read([FEB_2]), ["id"])
    assert (table.location / "staging").children() == []


def test_overwrite_rejects_non_table_folder_and_other_table_types(
    spark, home, edges, tmp_path
):
    (tmp_path / "documents").mkdir()
    (tmp_path / "documents" / "letter.txt").write_text("keep me")
    quarantine_table(spark, home / "quarantine")
    for name in ("documents", "quarantine"):
        with pytest.raises(FileExistsError):
            ReadingsTable(spark, home / name).overwrite(edges)


def test_mismatched_chunk_interval_or_missing_table_raises(spark, home, table):
    with pytest.raises(ValueError, match="settings"):
        ReadingsTable(spark, table.location, WEEK).scan()
    with pytest.raises(FileNotFoundError):
        ReadingsTable.open(spark, home / "no such table")


def test_rechunk_fully_overwrites_target_after_interruption(
    spark, home, table, edges, stopped_at
):
    source_files = list_data_files(table)
    ReadingsTable(spark, home / "copy").overwrite(readings(spark, LATE_READINGS))
    with stopped_at(ReadingsTable, "_write"):
        chunking.rechunk(table, home / "copy", WEEK)
    assert ReadingsTable.open(spark, home / "copy").read().count() == len(LATE_READINGS)
    with stopped_at(ReadingsTable, "_move_in"):
        chunking.rechunk(table, home / "copy", WEEK)
    with pytest.raises(UnfinishedWriteError):
        ReadingsTable.open(spark, home / "copy").read()

    target_table = chunking.rechunk(table, home / "copy", WEEK)
    assert target_table.partitions() == [epoch_seconds(utc_ts("01-25")), FEB_1]
    assert_rows(target_table.read().select(*READING.names), rows_of(edges))
    assert list_data_files(table) == source_files


def test_write_rejects_target_overlapping_source(spark, table):
    with pytest.raises(ValueError, match="overlaps"):
        chunking.rechunk(table, f"file://{table.location}/", WEEK)
    with pytest.raises(ValueError, match="overlaps"):
        chunking.write_chunked(spark, table.data, table.location)


def test_list_chunks_returns_time_ordered_chunks_with_sizes(table):
    def get_chunk_size(chunk):
        return sum(file.stat().st_size for file in list_data_files(table, chunk))

    expected = [
        (
            f"chunk={JAN_31}",
            utc_ts("01-31"),
            utc_ts("02-01"),
            1,
            get_chunk_size(JAN_31),
        ),
        (f"chunk={FEB_1}", utc_ts("02-01"), utc_ts("02-02"), 7, get_chunk_size(FEB_1)),
        (f"chunk={FEB_2}", utc_ts("02-02"), utc_ts("02-03"), 2, get_chunk_size(FEB_2)),
    ]
    assert_rows(chunking.list_chunks(table), expected, ordered=True)


def test_storage_report_has_null_chunk_count_for_empty_table(spark, home, table):
    tables = {"full": table, "empty": ReadingsTable(spark, home / "empty").create()}
    report_df = chunking.storage_report(spark, tables)
    n_bytes = sum(file.stat().st_size for file in list_data_files(table))
    expected = [("full", 3, n_bytes, n_bytes), ("empty", None, 0, 0)]
    assert_rows(report_df.drop("size"), expected)


def test_chunk_experiment_writes_csv_reports_and_respects_options(table, home):
    def run_experiment(**options) -> list[list[str]]:
        chunking.chunk_experiment(table, home / "out", EDGE_AS_OF, **options)
        return read_csv_rows(home / "out/summary")

    summary = run_experiment()
    assert summary == [
        ["table", "interval", "rows", "chunks", "timestamp"],
        ["energy_readings_3h", "3 hours", "10", "4", "2024-02-02T00:02:00.000000"],
        ["energy_readings_week", "1 week", "10", "2", "2024-02-02T00:02:00.000000"],
    ]
    header, *chunks = read_csv_rows(home / "out/energy_readings_week_chunks")
    assert header == ["chunk_name", "range_start", "range_end"]
    assert [start[:10] for _, start, _ in chunks] == ["2024-01-25", "2024-02-01"]

    assert run_experiment(skip_load=True) == summary
    assert [row[2:4] for row in run_experiment(skip_load=True, recreate=True)[1:]] == [
        ["0", "0"]
    ] * 2
