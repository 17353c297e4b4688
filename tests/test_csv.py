from __future__ import annotations

import gzip
import math
import os

import pytest
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    spark_partition_id,
    substring_index,
)

from tests.compare import assert_rows, rows_of
from tests.samples import utc_ts, make_df, make_reading, readings
from wattshed.clock import WEEK
from wattshed.jobs.benchmark import write_timing_pivot
from wattshed.jobs.bulk_load import check_csv, load_csv, loaded_files
from wattshed.jobs.chunking import rechunk
from wattshed.operators.csv_lines import parse_lines, validate_files
from wattshed.schemas import FILE_LINE, NEW_READING
from wattshed.sources.csv_files import export_readings, read_exported_readings
from wattshed.sources.readings import ReadingsTable
from wattshed.sources.storage import Location, materialize
from wattshed.sources.text_files import (
    add_line_numbers,
    read_unpacked_lines,
    unpack_archive,
)

HEADER = "meter_id,timestamp,power,voltage,current,frequency,energy"
T = "2024-02-01T00:00:00"
VALID_LINE = f"7,{T},1.5,230,6.5,50,0.125"

VALID_LINES = {
    VALID_LINE: ("7", 1.5),
    f" 007 ,{T},,,,,": (" 007 ", None),
    f'"",{T},,,,,': ("", None),
    f'"a,""b"",c"," {T} ","-1e3","2","3","4","5"': ('a,"b",c', -1000.0),
    "Öst, 2024-02-01 01:00:00+01:00 , .5 ,,,,": ("Öst", 0.5),
}
# Synthetic, deliberately malformed lines.
INVALID_LINES = [
    "",
    HEADER,
    f"{VALID_LINE},",
    f"7,{T},1,2,3,4",
    f",{T},1,2,3,4,5",
    "7,,1,2,3,4,5",
    "7,2024-02-30T00:00:00,1,2,3,4,5",
    f"7,{T},fault,2,3,4,5",
    f'7,{T},1,2,3,4,""',
    f"7,{T}, ,2,3,4,5",
    f'7,{T},"1,5",2,3,4',
    f'"7,{T},1,2,3,4,5',
    f'"7"x,{T},1,2,3,4,5',
]


@pytest.fixture
def table(spark, home):
    return ReadingsTable(spark, home / "readings").create()


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def write(path, *lines: str, ending: str = "\n") -> None:
    path.write_bytes("".join(line + ending for line in lines).encode())


def with_file_basename(df):
    return df.withColumn("file_name", substring_index("file_name", "/", -1))


def test_parses_fields_from_valid_lines(spark):
    parsed_df = parse_lines(
        make_df(spark, FILE_LINE, [("f", 2, line) for line in VALID_LINES])
    )
    expected = [
        (meter_id, utc_ts("02-01"), power) for meter_id, power in VALID_LINES.values()
    ]
    assert_rows(parsed_df.select("meter_id", "ts", "power"), expected)


def test_invalid_line_fails_file_and_lowest_numbered_line_is_header(spark):
    lines = [
        (bad, n, line)
        for bad in INVALID_LINES
        for n, line in [(9, bad), (7, VALID_LINE), (5, bad)]
    ]
    validation_df = validate_files(
        make_df(spark, FILE_LINE, [*lines, ("header only", 1, HEADER)])
    )
    expected = [(bad, 2, 1, 9, False) for bad in INVALID_LINES] + [
        ("header only", 0, 0, None, True)
    ]
    assert_rows(validation_df, expected)


def test_header_that_parses_as_reading_does_not_mask_invalid_lines(spark):
    lines = [
        ("f", n, line)
        for n, line in enumerate([VALID_LINE, VALID_LINE, "oops", "oops"], 1)
    ]
    assert_rows(
        validate_files(make_df(spark, FILE_LINE, lines)), [("f", 3, 2, 3, False)]
    )


def test_load_is_atomic_per_file(table, inbox):
    write(inbox / "windows.csv", "", VALID_LINE, VALID_LINE, ending="\r\n")
    write(inbox / "no_header.csv", VALID_LINE, VALID_LINE)
    write(inbox / "broken.csv", HEADER, VALID_LINE, "", VALID_LINE, HEADER)
    (inbox / "latin1.csv").write_bytes(f"{HEADER}\nÖ{VALID_LINE}\n".encode("latin-1"))
    (inbox / "zipped.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{VALID_LINE}".encode())
    )

    assert_rows(
        with_file_basename(load_csv(str(inbox), table)).drop("file_version"),
        [
            ("windows.csv", 2, 0, None, True),
            ("no_header.csv", 1, 0, None, True),
            ("broken.csv", 4, 2, 3, False),
            ("latin1.csv", 1, 1, 2, False),
            ("zipped.csv.gz", 1, 0, None, True),
        ],
    )
    counts_df = (
        with_file_basename(table.read()).groupBy("file_name").agg(count_distinct("id"))
    )
    assert_rows(
        counts_df, [("windows.csv", 2), ("no_header.csv", 1), ("zipped.csv.gz", 1)]
    )


def test_incremental_load_ingests_only_new_and_corrected_files(table, inbox):
    write(inbox / "first.csv", HEADER, VALID_LINE)
    write(inbox / "mended.csv", HEADER, VALID_LINE, "oops")
    load_csv(str(inbox), table)
    write(inbox / "mended.csv", HEADER, VALID_LINE, VALID_LINE)
    write(inbox / "same_content.csv", HEADER, VALID_LINE)
    load_csv(str(inbox), table)

    counts_df = with_file_basename(table.read()).groupBy("file_name").count()
    assert_rows(
        counts_df, [("first.csv", 1), ("mended.csv", 2), ("same_content.csv", 1)]
    )


def test_file_names_are_not_globbed_and_hidden_files_are_reported(spark, table, inbox):
    for name in (
        "x[1].csv",
        "x1.csv",
        "*.csv",
        "{a,b} 100%.csv",
        "_b.csv",
        ".c.csv",
        "_SUCCESS",
    ):
        write(inbox / name, HEADER, f"{name.replace(',', '')},{T},,,,,")
    load_csv(str(inbox / "x[1].csv"), table)
    load_csv(str(inbox / "*.csv"), table)
    assert_rows(table.read().select("meter_id"), [("x[1].csv",), ("*.csv",)])

    for report_df in (check_csv(spark, str(inbox)), load_csv(str(inbox), table)):
        rejected_df = with_file_basename(report_df.filter("NOT loadable")).select(
            "file_name", "n_lines"
        )
        assert_rows(rejected_df, [("_b.csv", None), (".c.csv", None)])
    assert table.read().count() == 4
    assert_rows(load_csv(str(inbox / "_b.csv"), table).select("loadable"), [(False,)])


def test_mtime_change_does_not_reload_and_unchanged_metadata_skips_read(
    home, table, inbox
):
    file = inbox / "Öst 100%.csv"
    write(file, HEADER, VALID_LINE, VALID_LINE)
    load_csv(str(inbox), table)
    os.utime(file, (0, 1_000_000))
    assert load_csv(str(inbox), table).isEmpty()

    file.write_bytes(b"\n" * file.stat().st_size)
    os.utime(file, (0, 1_000_000))
    for target_table in (table, rechunk(table, home / "weekly", WEEK)):
        assert load_csv(str(inbox), target_table).isEmpty()
        assert target_table.read().count() == 2
        assert_rows(loaded_files(target_table).select("n_lines"), [(2,)])


def test_file_is_reloaded_when_content_changes(table, inbox):
    for mtime, line in enumerate([f"7,{T},1,,,,", f"7,{T},,1,,,"]):
        write(inbox / "latest.csv", HEADER, line)
        os.utime(inbox / "latest.csv", (0, mtime))
        load_csv(str(inbox), table)
    assert table.read().count() == 2


@pytest.mark.parametrize(
    ("owner", "name"), [(ReadingsTable, "_commit"), (Location, "move_to")]
)
def test_load_retry_after_crash_is_idempotent(table, inbox, stopped_at, owner, name):
    write(inbox / "a.csv", HEADER, VALID_LINE, VALID_LINE)
    with stopped_at(owner, name):
        load_csv(str(inbox / "a.csv"), table)
    load_csv(str(inbox / "a.csv"), table)
    assert table.read().count() == 2


def test_missing_path_raises_file_not_found(table, inbox):
    with pytest.raises(FileNotFoundError):
        load_csv(str(inbox / "nothing.csv"), table)


def test_line_numbers_are_continuous_across_file_splits(spark, inbox):
    write(inbox / "long.csv", HEADER, *[VALID_LINE] * 700, "oops", *[VALID_LINE] * 299)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    validation_df = check_csv(session, str(inbox)).select(
        "n_lines", "n_bad", "first_bad_line"
    )
    assert_rows(validation_df, [(1000, 1, 702)])


def test_archive_unpacks_to_part_files_for_arbitrary_file_names(spark, home, tmp_path):
    lines = [("../up/ü 100%.csv", n, f"{n} {n**7:x}") for n in range(1, 8001)]
    lines += [("", 1, ""), ("", 2, "a\rb"), ("_hidden", 1, "x")]
    unpack_archive(make_df(spark, FILE_LINE, reversed(lines)), home / "archive")
    assert len(list(tmp_path.rglob("*.txt"))) > 3
    unpacked_df = read_unpacked_lines(spark, home / "archive").withColumn("n", lit(1))
    numbered_df = add_line_numbers(materialize(unpacked_df))
    assert_rows(numbered_df.select(*FILE_LINE.names), lines)


def test_export_is_lossless_and_can_be_bulk_loaded(spark, home, table, tmp_path):
    meter_ids = [
        "",
        " 7 ",
        "007",
        'a,"b"',
        '"',
        "Öst🔌",
        "#1",
        "\\N",
        "back\\",
        "null",
        "\t",
    ]
    power_values = [None, 0.1 + 0.2, -1e-300, 1.7976931348623157e308, 5e-324]
    rows = [
        make_reading(m, "1969-12-31 23:59:59.000001", power)
        for m in meter_ids
        for power in power_values
    ]
    original_df = readings(spark, rows).select(*NEW_READING.names)
    export_readings(original_df, home / "export")

    headers = {
        file.read_text().partition("\n")[0] for file in tmp_path.glob("export/*.csv")
    }
    assert headers == {HEADER}
    load_csv(home / "export", table)
    for reloaded_df in (read_exported_readings(spark, home / "export"), table.read()):
        actual = rows_of(reloaded_df.select(*NEW_READING.names))
        assert sorted(map(str, actual)) == sorted(map(str, rows_of(original_df)))


def test_export_overwrites_previous_export_and_preserves_line_breaks(spark, home):
    export_readings(readings(spark, [make_reading("old", "02-01")]), home / "export")
    rows = [
        make_reading(m, "02-01", x)
        for m in ["a\nb", "a\r\nb", "a\r"]
        for x in [math.nan, math.inf]
    ]
    original_df = readings(spark, rows).select(*NEW_READING.names)
    export_readings(original_df, home / "export")
    assert_rows(read_exported_readings(spark, home / "export"), rows_of(original_df))


def test_export_splits_large_partition_for_parallel_reads(spark, home):
    n_rows = 600_000
    single_row_df = readings(spark, [make_reading("a\nb", "02-01")]).drop("id")
    export_readings(
        spark.range(n_rows).join(single_row_df).coalesce(1), home / "export"
    )
    reloaded_df = read_exported_readings(spark, home / "export").filter(
        col("meter_id") == "a\nb"
    )
    partition_sizes = [
        n for _, n in rows_of(reloaded_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == n_rows
    assert max(partition_sizes) < n_rows / 2


def test_export_rejects_directory_with_unrelated_files(spark, inbox):
    write(inbox / "precious.csv", HEADER)
    with pytest.raises(FileExistsError):
        export_readings(readings(spark, []), str(inbox))
    assert (inbox / "precious.csv").exists()


def test_timing_pivot_has_one_column_per_layout(spark, home, inbox, tmp_path):
    header = "query_id,description,run,execution_ms,explain_file,timestamp"
    started_at = f"{T}+00:00"
    write(
        inbox / "day",
        header,
        f'Q2,"a, b",1,1.5,p,{started_at}',
        f"Q2,b,2,2.5,p,{started_at}",
    )
    write(inbox / "week", header, f"Q2,a,1,,p,{started_at}", f"Q1,a,1,4,p,{started_at}")
    logs = {"1-day": str(inbox / "day"), "1-week": str(inbox / "week")}
    write_timing_pivot(spark, logs, home / "report")
    (file,) = tmp_path.glob("report/*.csv")
    assert file.read_text().splitlines() == [
        "query_id,1-day,1-week",
        "Q1,,4.0",
        "Q2,2.0,",
    ]
