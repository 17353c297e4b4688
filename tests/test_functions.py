from __future__ import annotations

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from tests.compare import rows_of
from tests.samples import utc_ts, make_df
from wattshed.clock import DAY, EPOCH, MICROSECOND, QUARTER_HOUR, WEEK
from wattshed.functions import text, time
from wattshed.schemas import BIGINT, BINARY, STRING, TIMESTAMP, struct


def evaluate(spark, data_type, values, column_fn) -> list:
    df = make_df(spark, struct(x=data_type), [(value,) for value in values])
    return [result for (result,) in rows_of(df.select(column_fn(col("x"))))]


@pytest.fixture(scope="module")
def moments():
    rng = random.Random(1)
    random_timestamps = [
        EPOCH + rng.randint(-(10**15), 3 * 10**15) * MICROSECOND for _ in range(300)
    ]
    boundaries = [EPOCH, utc_ts("03-01"), utc_ts("2025-01-01")]
    return (
        random_timestamps
        + boundaries
        + [boundary - MICROSECOND for boundary in boundaries]
    )


@pytest.mark.parametrize("width", [QUARTER_HOUR, DAY, WEEK])
def test_buckets_are_half_open_before_and_after_origin(spark, moments, width):
    expected = [ts - (ts - time.BUCKET_ORIGIN) % width for ts in moments]
    actual = evaluate(
        spark, TIMESTAMP, moments + [None], lambda ts: time.time_bucket(width, ts)
    )
    assert actual == expected + [None]


def test_weeks_start_on_monday(spark, moments):
    weeks = evaluate(spark, TIMESTAMP, moments, lambda ts: time.time_bucket(WEEK, ts))
    assert {week.strftime("%a %H:%M") for week in weeks} == {"Mon 00:00"}


def test_time_bucket_requires_positive_width():
    with pytest.raises(ValueError):
        time.time_bucket(timedelta(0), "ts")


def test_date_parts_are_extracted_in_utc(spark, moments):
    assert evaluate(spark, TIMESTAMP, moments, time.utc_date) == [
        ts.date() for ts in moments
    ]
    assert evaluate(spark, TIMESTAMP, moments, time.utc_hour) == [
        ts.hour for ts in moments
    ]
    months = [utc_ts(f"{ts:%Y-%m}-01") for ts in moments]
    assert evaluate(spark, TIMESTAMP, moments, time.utc_month) == months


def test_parse_date_time_accepts_only_iso_timestamps(spark):
    cases = {
        "2024-02-01T00:00:00": utc_ts("02-01"),
        "2024-02-01 00:00:00.000001": utc_ts("02-01") + MICROSECOND,
        " 2024-02-01T00:00:00Z\t": utc_ts("02-01"),
        "2024-02-01T05:30:00+05:30": utc_ts("02-01"),
        "2024-01-31T22:00:00.5-02:00": utc_ts("02-01 00:00:00.5"),
        "2024-02-30T00:00:00": None,
        "2024-02-01T24:00:00": None,
        "2024-02-01t00:00:00": None,
        "2024-02-01": None,
        "2024": None,
        "1706745600": None,
        "now": None,
        "": None,
    }
    assert evaluate(spark, STRING, cases, text.parse_date_time) == list(cases.values())


def test_parse_number_accepts_only_decimal_numbers(spark):
    valid_cases = {"1": 1.0, " -1.5 ": -1.5, "+.5": 0.5, "2.": 2.0, "1E-3": 0.001}
    invalid_cases = [
        "",
        " ",
        ".",
        "1,5",
        "1.5d",
        "0x10",
        "1e",
        "1_000",
        "true",
        "Infinity",
        "٣",
    ]
    parsed = evaluate(spark, STRING, [*valid_cases, *invalid_cases], text.parse_number)
    assert parsed == [*valid_cases.values(), *[None] * len(invalid_cases)]


def test_decode_utf8_drops_only_invalid_bytes(spark):
    # Synthetic corrupt input built from valid, truncated, overlong and surrogate UTF-8 sequences.
    fragments = [c.encode() for c in "a$\\ä計🔌�"]
    fragments += [
        b"\x80",
        b"\xff",
        b"\xc3",
        b"\xe8\xa8",
        b"\xf0\x9f",
        b"\xc0\xaf",
        b"\xed\xa0\x80",
    ]
    rng = random.Random(2)
    payloads = [
        b"".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(500)
    ]
    expected = [payload.decode(errors="ignore") for payload in payloads]
    assert evaluate(spark, BINARY, payloads, text.decode_utf8) == expected


def test_pretty_size_uses_next_unit_when_value_rounds_to_10240(spark):
    cases = {
        0: "0 bytes",
        10239: "10239 bytes",
        10240: "10 kB",
        10 * 1024 + 511: "10 kB",
        10 * 1024 + 512: "11 kB",
        10239 * 1024 + 511: "10239 kB",
        10239 * 1024 + 512: "10 MB",
        20 * 2**30: "20 GB",
        2**60: "1048576 TB",
    }
    assert evaluate(spark, BIGINT, cases, text.pretty_size) == list(cases.values())
