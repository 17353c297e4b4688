"""End-to-end tests that run CLI commands in sequence against a small deployment."""

from __future__ import annotations

import csv
import shlex
from pathlib import Path

import pytest

from tests.awkward_dataset import write_dataset
from tests.compare import assert_rows, rows_of
from tests.samples import (
    EDGE_READINGS,
    A,
    utc_ts,
    write_landing_files,
    assign_missing_ids,
    make_reading,
)
from wattshed.cli import build_parser, main
from wattshed.cli.reports import CLOCKED_REPORTS, REPORTS, report
from wattshed.cli.streams import LIVE_TABLES
from wattshed.clock import MINUTE
from wattshed.jobs import region_report
from wattshed.plans.snapshot import AS_OF, stored_readings
from wattshed.schemas import LATE_READING, MESSAGE, READING
from wattshed.sources import storage
from wattshed.sources.readings import ReadingsTable

HISTORY_CSV = "header\n1a,2024-02-01T00:00:00,3,,,,0.25\n"
MESSAGES = [
    (1, "energy/meters", b'{"id":"1b","power":6,"energy":0.5}', utc_ts("02-01 12:00")),
    (2, "energy/meters", b"{", utc_ts("02-01 12:00")),
]


@pytest.fixture
def run(spark, home):
    """Run a CLI command and check its exit status, expanding ``~`` to the test directory."""

    def run_command(command: str, status: int = 0) -> None:
        assert main(shlex.split(command.replace("~", str(home))), spark) == status

    return run_command


@pytest.fixture
def ask(run, tmp_path):
    """Run a CLI command and return its CSV output as a list of dicts."""

    def get_result_rows(command: str) -> list[dict]:
        run(f"{command} --csv ~/answer")
        files = sorted(tmp_path.glob("answer/*.csv"))
        return [
            row
            for file in files
            for row in csv.DictReader(file.read_text().splitlines())
        ]

    return get_result_rows


@pytest.fixture
def inputs(home, tmp_path):
    write_landing_files(home / "plain", READING, assign_missing_ids(EDGE_READINGS))
    write_landing_files(
        home / "late",
        LATE_READING,
        [make_reading(A, "02-01 00:20", 2.0, received_at="02-02")],
    )
    write_landing_files(home / "landing", MESSAGE, MESSAGES)
    (tmp_path / "history.csv").write_text(HISTORY_CSV)


@pytest.fixture
def deployment(inputs, run):
    run("write-chunked ~/plain ~/readings")


def test_load_and_maintenance_commands(deployment, run, ask):
    assert ask("check-csv ~/history.csv")[0]["loadable"] == "true"
    run("load-csv ~/history.csv ~/readings")
    run("append ~/late ~/readings backlog-1")
    run("ingest ~/landing ~/readings ~/ingest --once")
    run("compact ~/readings --at 2024-02-02T03:00 --older-than '3 hours'")
    assert [row["n_rows"] for row in ask("list-chunks ~/readings")] == ["1", "10", "2"]

    run("rechunk ~/readings ~/weekly --interval '1 week'")
    run("dedupe ~/readings ~/clean")
    run("export-csv ~/weekly ~/export")
    run("load-csv ~/export ~/elsewhere")
    assert ask("report count-rows ~/elsewhere") == [{"n_readings": "13"}]
    assert [row["chunk_count"] for row in ask("storage a=~/readings b=~/weekly")] == [
        "3",
        "2",
    ]


def test_rollup_refresh_and_query_commands(deployment, run, ask):
    run("refresh-full ~/readings ~/rollups")
    run("refresh-due ~/readings ~/rollups --arrivals ~/late --at 2024-02-02T00:05")
    run("refresh-window ~/readings ~/rollups/1_day --at 2024-02-03")
    run("refresh-range ~/readings ~/rollups/1_hour 2024-01-01 2024-03-01")
    query = "SELECT sum(total_energy) AS kwh FROM rollup_1_day"
    assert ask(f"sql '{query}' ~/readings --rollups ~/rollups") == [{"kwh": "7.125"}]
    assert len(ask("repair ~/readings ~/rollups ~/late again")) == 3
    comparison = ask(
        f"raw-vs-rollup ~/readings ~/rollups --at 2024-02-01 --meter-id {A}"
    )
    assert all(row["raw_avg_power"] == row["rollup_avg_power"] for row in comparison)
    assert {row["meter_id"] for row in comparison} == {A}
    current = ask("current-figures ~/readings ~/rollups/1_hour")
    assert {row["source"] for row in current} == {"raw", "rollup"}

    series = ask(f"meter-series ~/rollups/1_day {A} --at 2024-03-02")
    assert [row["bucket"][:10] for row in series] == ["2024-02-01", "2024-02-02"]

    run("maintain ~/readings ~/rollups --at 2024-03-02")
    assert len(ask("list-chunks ~/readings")) == 2
    run("retain ~/readings ~/rollups/1_day ~/archive --at 2025-01-01")
    assert ask("scan ~/readings") == []
    assert len(ask("monthly-energy ~/rollups/1_day")) == 3


def test_report_and_benchmark_commands(deployment, run, ask, tmp_path):
    assert (
        ask("report peak-periods ~/readings --at 2024-02-02")[1]["avg_power"] == "15.0"
    )
    assert len(ask(f"scan ~/readings --start 2024-02-02 --meter-id {A}")) == 2
    assert len(ask("baseline ~/readings --at 2024-02-02")) == 2 + 6 + 3 + 1
    write_dataset(tmp_path, {"table_catalog": [("t", "1 day")]})
    panels = ask("dashboard ~/readings --dataset ~ --end 2024-02-03")
    assert len({row["panel"] for row in panels}) == 5
    assert ask("performance-panel ~ --dataset") == []

    timings = ask("time-layouts ~/bench 1-day=~/readings --runs 2")
    assert [row["query_id"] for row in timings] == ["Q1", "Q2", "Q3", "Q4"] * 2
    assert all(
        "Physical Plan" in Path(row["explain_file"]).read_text() for row in timings
    )
    assert len(ask("timing-pivot ~/pivot 1-day=~/bench/1-day/timings")) == 4
    run("refresh-full ~/readings ~/rollups")
    query_ids = {
        row["query_id"]
        for row in ask(f"time-rollups ~/readings ~/rollups {A} ~/b --runs 1")
    }
    assert query_ids == {
        prefix + width for prefix in ("RAW_", "CAGG_") for width in ("15M", "1H", "1D")
    }


def test_builds_all_panels_from_csv_without_external_dataset(inputs, run, ask):
    run("load-csv ~/history.csv ~/readings")
    trials = ask("performance-study ~/readings 1a ~/study --at 2024-02-20 --runs 1")
    assert len(trials) == 24
    assert all(int(row["n_compacted"]) == (row["phase"] == "after") for row in trials)

    logs_arg = "--logs 1-day=~/study/before/1-day/timings"
    assert (
        len(
            {
                row["panel"]
                for row in ask(f"dashboard ~/readings {logs_arg} --end 2024-02-20")
            }
        )
        == 6
    )
    assert len({row["panel"] for row in ask("performance-panel ~/study")}) == 4
    timing_changes = ask("time-compaction ~/trial mine=~/readings --runs 1")
    assert sorted(row["query_id"] for row in timing_changes) == ["Q2", "Q3"]
    assert "mine" in {row["subject"] for row in ask("performance-panel ~/trial")}


def test_commands_clean_up_intermediate_files(home, deployment, ask, monkeypatch):
    monkeypatch.setattr(storage, "shared_folder", lambda spark: home / "shared")
    assert ask("report base-load-fit ~/readings") and ask("check-csv ~/history.csv")
    assert (home / "shared").exists() and (home / "shared").children() == []


def test_pruning_scan_to_lookback_window_preserves_report_results(spark, awkward):
    table = stored_readings(spark, awkward)
    for name, report_fn in REPORTS.items():
        if CLOCKED_REPORTS.get(report_fn):
            pruned_df = report.run(
                spark, name, str(table.location), AS_OF, None, None, None
            )
            assert len(pruned_df.inputFiles()) < len(table.scan().inputFiles())
            assert_rows(pruned_df, rows_of(report_fn(table.scan(), AS_OF)))


def test_experiment_commands(deployment, ask):
    assert [row["n_rows"] for row in ask("chunk-experiment ~/readings ~/copies")] == [
        "10"
    ] * 2
    assert [
        row["n_rows"] for row in ask("compression-experiment ~/plain ~/layouts")
    ] == ["10"] * 3


def test_live_table_commands(spark, home, deployment, run):
    for name, (schema, _, _) in LIVE_TABLES.items():
        run(
            f"live {name} ~/{'landing' if schema == MESSAGE else 'plain'} ~/{name} --once"
        )
    run("live-peaks ~/plain ~/peaks --once")
    run("filter-backlog ~/late ~/readings ~/backlog --once")
    run("live-rollups ~/late ~/readings ~/rollups ~/live --once")
    for name in [*LIVE_TABLES, "backlog"]:
        assert not spark.read.parquet(f"{home}/{name}/table/data").isEmpty()
    assert spark.read.parquet(f"{home}/rollups/1_day/data").count() == 1


def test_run_all_is_idempotent_across_restarts(inputs, run, ask, stopped_at):
    command = "run-all ~/history.csv ~/landing ~/system"
    for stage in ("ingest_stream", "refresh_full"):
        with stopped_at(region_report, stage):
            run(command)
    (row,) = ask(command)
    assert list(row.values()) == ["1", "2024-02-01", "1", "1", "2", "6.0", "0.75"]


def test_run_all_fails_on_row_count_mismatch(inputs, run):
    run("append ~/late ~/system/readings stray")
    with pytest.raises(
        RuntimeError, match="holds 3 readings, but 1 were loaded and 1 accepted"
    ):
        run("run-all ~/history.csv ~/landing ~/system")


def test_user_errors_are_reported_without_stack_trace(spark, home, run, capsys):
    ReadingsTable(spark, home / "readings").create()
    run("refresh-full ~/readings ~/rollups")
    for command, expected_error in [
        ("baseline '~/no; such table'", "there is no table"),
        ("load-csv ~/missing.csv ~/readings", "nothing to read"),
        ("append ~/missing ~/readings load", "PATH_NOT_FOUND"),
        ("refresh-window ~/readings ~/readings", "not a rollup"),
        ("raw-vs-rollup ~/readings ~/rollups --meter-id ' '", "blank"),
        ("monthly-energy ~/rollups/1_hour", "not a day"),
    ]:
        run(command, status=1)
        assert expected_error in capsys.readouterr().err


def test_invalid_file_fails_command_but_valid_files_are_loaded(run, ask, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/good.csv").write_text(HISTORY_CSV)
    (tmp_path / "inbox/bad.csv").write_text(HISTORY_CSV + "oops\n")
    run("load-csv ~/inbox ~/readings", status=1)
    assert ask("report count-rows ~/readings") == [{"n_readings": "1"}]


def test_streams_run_continuously_unless_once_flag_is_set():
    parse = build_parser().parse_args
    assert parse(["ingest", "a", "b", "c"]).every == MINUTE
    assert parse(["ingest", "a", "b", "c", "--once"]).every is None
