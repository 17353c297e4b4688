"""A small synthetic dataset of edge-case rows."""

from __future__ import annotations

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.samples import make_arrow_table, utc_ts, assign_missing_ids, make_reading
from wattshed.clock import DAY, HOUR, MICROSECOND, MINUTE, floor_time
from wattshed.plans.snapshot import AS_OF, BENCHMARK_METER, DASHBOARD_METER
from wattshed.sources.dataset import TABLE_SCHEMAS, table_path

METERS = [
    BENCHMARK_METER,
    DASHBOARD_METER,
    "",
    " 7",
    "7 ",
    "m",
    "M",
    "🔌1",
    'a,"b"',
    "#1",
    "\\N",
]
LOOKBACKS = [
    timedelta(0),
    HOUR,
    DAY,
    2 * DAY,
    3 * DAY,
    7 * DAY,
    28 * DAY,
    30 * DAY,
    365 * DAY,
]
TIME_BOUNDARIES = [AS_OF - lookback for lookback in LOOKBACKS] + [
    floor_time(AS_OF, DAY),
    utc_ts("1970-01-01"),
]
TIME_OFFSETS = [n * 5 * MINUTE for n in range(-4, 8)] + [-MICROSECOND, MICROSECOND]

# Timestamps reported by meters whose clock was never set.
SENTINEL_TIMESTAMPS = [utc_ts("0001-01-01"), utc_ts("9999-12-31 23:59:59.999999")]


def write_dataset(output_dir: Path, tables: dict[str, list]) -> str:
    """Write every dataset table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            table_path(str(output_dir), name),
        )
    return str(output_dir)


def generate_edge_case_tables() -> dict[str, list]:
    rng = random.Random(7)
    readings = [_random_reading(rng) for _ in range(1500)]
    readings += rng.sample(readings, 50)
    late_readings = [
        row
        | {
            "received_at": rng.choice(TIME_BOUNDARIES[:3] + [floor_time(AS_OF, DAY)])
            + rng.choice(TIME_OFFSETS)
        }
        for row in [_random_reading(rng) for _ in range(300)] + rng.sample(readings, 30)
    ]
    sentinel_readings = [
        make_reading(BENCHMARK_METER, ts, 3.0, voltage=0.0, energy=0.25)
        for ts in SENTINEL_TIMESTAMPS
    ]
    late_readings += [
        row | {"received_at": floor_time(AS_OF, DAY)} for row in sentinel_readings
    ]
    late_readings += [
        row | {"received_at": AS_OF, "meter_id": "m"} for row in sentinel_readings
    ]
    return {
        "meter_readings": assign_missing_ids(readings + sentinel_readings),
        "late_readings": late_readings + rng.sample(late_readings, 20),
        "meter_messages": [
            _random_message(rng, message_id) for message_id in range(200)
        ],
        "history_lines": _history_lines(),
        "query_timings": [_random_timing(rng) for _ in range(150)],
        "table_catalog": [(name, "1 day") for name in ["t", "T", "t ", "empty"]],
        "chunk_files": [_random_chunk_file(rng, file_id) for file_id in range(40)],
    }


def _random_reading(rng: random.Random) -> dict:
    """Generate a reading with measures in multiples of 0.25, so sums and tied means are exact."""
    return make_reading(
        rng.choice(METERS),
        rng.choice(TIME_BOUNDARIES) + rng.choice(TIME_OFFSETS),
        rng.choice([None, 0.0, -1.5, 0.75, 3.0, 6.0]),
        voltage=rng.choice([None, 0.0, 206.75, 207.0, 230.0, 253.0, 253.25]),
        current_a=rng.choice([None, 13.0]),
        frequency=rng.choice([None, 50.0]),
        energy=rng.choice([None, 0.0, -0.25, 0.25, 0.5]),
    )


def _random_message(rng: random.Random, message_id: int) -> tuple:
    field_values = {
        "meter_id": [*METERS, "0", 0, None, [], False],
        "id": [7, 0, {}],
        "timestamp": [
            "2025-03-06T10:00:00",
            "2025-03-06 10:00:00.5-02:00",
            "",
            None,
            1741255200,
        ],
        "time": ["2025-03-05T23:59:59Z", "", None],
        "power": [1.5, " -2.5e0 ", None, 3, True],
        "energy": [0.25, "0.5", ""],
    }
    document = {
        name: rng.choice(values)
        for name, values in field_values.items()
        if rng.random() < 0.7
    }
    payload = rng.choice(
        [json.dumps(document).encode()] * 6 + [b"", b"[1]", b'{"id": "7\xff"}']
    )
    topic = rng.choice(["energy/meters/7"] * 6 + ["energy/meters", "energy/meters7"])
    return message_id, topic, payload, AS_OF + rng.choice(TIME_OFFSETS)


def _history_lines() -> list[tuple]:
    valid_line = "7,2025-03-01T00:00:00,1.5,230,,50,0.25"
    files = {
        "plain.csv": [
            "header",
            valid_line,
            valid_line,
            '"",2025-03-01 00:00:00+02:00,,,,,',
        ],
        "../sub/ü 100%.csv": [
            valid_line,
            '"a,""b""","2025-03-02T00:00:00Z","1",2,3,4,5',
        ],
        "": ["", valid_line],
        "_header_only": ["header"],
        "blank_line.csv": ["header", valid_line, ""],
        "quoted_empty.csv": ["header", valid_line, '7,2025-03-01T00:00:00,"",,,,'],
    }
    return [
        (name, 10 + 3 * position, line)
        for name, lines in files.items()
        for position, line in reversed(list(enumerate(lines)))
    ]


def _random_timing(rng: random.Random) -> tuple:
    return (
        rng.choice(
            ["Q1", "q1", "", " Q1", "RAW_1H", "CAGG_1H", "RAW_", "RAWX1H", "CAGG_RAW_1"]
        ),
        rng.choice(["", 'has, "quotes"', "two\nlines", "back\\slash"]),
        1,
        rng.choice([None, 0.0, 0.25, 12.5, 3e7]),
        "plan.txt",
        AS_OF,
        rng.choice(["1-day", "3-hour", "1-week", "other"]),
        rng.choice(["before", "after", "during"]),
    )


def _random_chunk_file(rng: random.Random, file_id: int) -> tuple:
    return (
        file_id,
        rng.choice(["before", "after", "during"]),
        rng.choice(["t", "T", "t ", "uncatalogued"]),
        rng.choice(["c1", "c2", "C1"]),
        AS_OF - DAY,
        AS_OF,
        rng.choice(["data", "index"]),
        rng.choice([None, 0, 10239, 2**33]),
    )
