from __future__ import annotations

import random
from datetime import date

import pytest

from tests.compare import assert_rows, rows_of
from tests.samples import A, B, utc_ts, assign_missing_ids, make_reading, readings
from wattshed.clock import MICROSECOND, MINUTE, QUARTER_HOUR
from wattshed.operators import continuity, quality
from wattshed.operators.voltage import voltage_excursions

START = utc_ts("02-01")


def test_derive_measures_fills_only_nulls_and_is_idempotent(spark):
    rows = [
        make_reading(A, START, 1.0, voltage=230.0),
        make_reading(A, START, 1.0, voltage=0.0, energy=99.0),
        make_reading(A, START, 1.0),
        make_reading(A, START, None, voltage=230.0),
    ]
    derived_df = quality.derive_measures(readings(spark, rows))
    assert_rows(
        derived_df.select(
            "id", "current_a", "energy", "current_derived", "energy_derived"
        ),
        [
            (1, 4.348, 0.083333, True, True),
            (2, 1000.0, 99.0, True, False),
            (3, None, 0.083333, False, True),
            (4, None, None, False, False),
        ],
    )
    assert (
        quality.derive_measures(derived_df)
        .filter("current_derived OR energy_derived")
        .isEmpty()
    )


def test_derived_energy_uses_reporting_interval(spark):
    derived_df = quality.derive_measures(
        readings(spark, [make_reading(A, START, 2.0)]), QUARTER_HOUR
    )
    assert_rows(derived_df.select("energy"), [(0.5,)])


def test_dedupe_keeps_latest_row_and_flags_null_vs_value_as_conflict(spark):
    rows = [
        make_reading(A, START, 1.0),
        make_reading(A, START),
        make_reading(B, START),
        make_reading(B, START),
    ]
    deduped_df = quality.dedupe_readings(readings(spark, rows))
    expected = [(2, None, 2, True), (4, None, 2, False)]
    assert_rows(deduped_df.select("id", "power", "n_copies", "conflicting"), expected)


def test_duplicates_do_not_raise_completeness_above_one(spark):
    full_day = [make_reading(A, START + slot * 5 * MINUTE) for slot in range(288)]
    readings_df = readings(spark, full_day * 2 + [make_reading(B, "2020-01-01")])
    assert_rows(
        quality.daily_completeness(readings_df, utc_ts("02-03 12:00"), days=2),
        [
            (A, date(2024, 2, 1), 576, 288, 1.0),
            (A, date(2024, 2, 2), 0, 0, 0.0),
            (B, date(2024, 2, 1), 0, 0, 0.0),
            (B, date(2024, 2, 2), 0, 0, 0.0),
        ],
    )


def test_interval_of_exactly_fifteen_minutes_is_not_a_gap(spark):
    timestamps = [START, START + 15 * MINUTE, START + 30 * MINUTE + MICROSECOND]
    timestamps.append(timestamps[-1] + 22.5 * MINUTE)
    readings_df = readings(spark, [make_reading(A, ts) for ts in reversed(timestamps)])
    expected_gaps = [
        (A, timestamps[1], timestamps[2], 2),
        (A, timestamps[2], timestamps[3], 4),
    ]
    assert_rows(continuity.reading_gaps(readings_df), expected_gaps)
    assert_rows(
        continuity.online_spells(readings_df).select("n_readings"), [(2,), (1,), (1,)]
    )


def test_fill_gaps_interpolates_up_to_four_missing_buckets(spark):
    power_by_bucket = {0: 0.0, 2: None, 5: 10.0, 11: 7.0}
    df = readings(
        spark,
        [
            make_reading(A, START + n * QUARTER_HOUR, kw)
            for n, kw in power_by_bucket.items()
        ],
    )
    expected = [(A, START + n * QUARTER_HOUR, 2.0 * n, 0 < n < 5) for n in range(6)]
    assert_rows(
        continuity.fill_gaps(df),
        [*expected, (A, START + 11 * QUARTER_HOUR, 7.0, False)],
    )


def reference_excursions(rows: list[dict]) -> list[tuple]:
    runs: list[tuple[str | None, list[dict]]] = []
    voltage_rows = [row for row in rows if row["voltage"] is not None]
    for row in sorted(
        voltage_rows, key=lambda row: (row["meter_id"], row["ts"], row["id"])
    ):
        kind = (
            "low" if row["voltage"] < 207 else "high" if row["voltage"] > 253 else None
        )
        prev = runs[-1][1][-1] if runs and runs[-1][0] == kind else None
        if (
            prev
            and prev["meter_id"] == row["meter_id"]
            and row["ts"] - prev["ts"] <= QUARTER_HOUR
        ):
            runs[-1][1].append(row)
        else:
            runs.append((kind, [row]))
    return [
        (run[0]["meter_id"], run[0]["id"], kind, run[0]["ts"], run[-1]["ts"], len(run))
        + ((min if kind == "low" else max)(row["voltage"] for row in run),)
        for kind, run in runs
        if kind
    ]


@pytest.mark.parametrize(
    ("minutes", "weights"),
    [
        pytest.param(12_000, [5, 3, 2, 1], id="many-short-episodes"),
        pytest.param(600, [2000, 1, 0, 50], id="episodes-longer-than-a-block"),
        pytest.param(1, [30, 1, 1, 1], id="all-at-one-instant"),
    ],
)
def test_voltage_excursions_match_reference_implementation(spark, minutes, weights):
    rng = random.Random(3)

    def random_voltage() -> float | None:
        return rng.choices(
            [rng.uniform(0, 206), 230.0, rng.uniform(254, 300), None], weights
        )[0]

    rows = assign_missing_ids(
        make_reading(
            meter, START + rng.randrange(minutes) * MINUTE, voltage=random_voltage()
        )
        for meter in rng.choices([A, B], [3, 1], k=8000)
    )
    excursions_df = voltage_excursions(readings(spark, rows))
    assert sorted(rows_of(excursions_df)) == sorted(reference_excursions(rows))
