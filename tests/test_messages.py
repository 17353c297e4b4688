from __future__ import annotations

import pytest

from tests.compare import assert_rows, rows_of
from tests.samples import utc_ts, make_df
from wattshed.jobs.quarantine import quarantine_rejects
from wattshed.operators.messages import (
    filter_topic,
    message_field_usage,
    validate_messages,
)
from wattshed.schemas import MESSAGE
from wattshed.sources.readings import quarantine_table
from wattshed.sources.tables import WriteStep

SENT = utc_ts("02-01 00:00")
RECEIVED = utc_ts("02-01 09:00")
TOPIC = "energy/meters/from-the-topic"

# Synthetic payloads, some deliberately corrupted. <T> is a placeholder for SENT as a JSON string.
ACCEPTED_PAYLOADS = {
    b'{"meter_id":"7","timestamp":<T>,"power":1.5}': ("7", SENT, 1.5),
    b'{"id":7,"time":<T>}': ("7", SENT, None),
    b'{"id":12345678901234567890123}': ("12345678901234567890123", RECEIVED, None),
    b'{"x":{"id":1},"id":-%s}' % (b"123" * 14): ("-" + "123" * 14, RECEIVED, None),
    b'{"meter":%s}' % (b"9" * 400): ("9" * 400, RECEIVED, None),
    b'{"meter_id":"1.5E41"}': ("1.5E41", RECEIVED, None),
    b'{"meter_id":"","id":0,"meter":"9","timestamp":<T>}': ("9", SENT, None),
    b'{"meter_id":[],"id":{},"meter":" 9 "}': (" 9 ", RECEIVED, None),
    b'{"meter_id":"0","timestamp":<T>,"extra":1}': ("0", SENT, None),
    b'{"meter_id":"false"}': ("false", RECEIVED, None),
    b'{"meter_id":"null"}': ("null", RECEIVED, None),
    b'{"meter_id":"7","timestamp":""}': ("7", RECEIVED, None),
    b'{"meter_id":"7","timestamp":0,"time":<T>}': ("7", SENT, None),
    b'{"meter_id":"7","timestamp":false,"time":null}': ("7", RECEIVED, None),
    b'{"meter_id":"7","timestamp":<T>,"time":"up 3 days"}': ("7", SENT, None),
    b'{"meter_id":"7","timestamp":" 2024-02-01 02:00:00+02:00 "}': ("7", SENT, None),
    b'{"meter_id":"7","power":" -1.5e1 "}': ("7", RECEIVED, -15.0),
    b'{"meter_id":"7","power":1e-7}': ("7", RECEIVED, 1e-7),
    b'{"meter_id":"7","power":0.30000000000000004}': ("7", RECEIVED, 0.1 + 0.2),
    b'{"meter_id":"7","power":null,"Power":"x","diag":{"power":"x"}}': (
        "7",
        RECEIVED,
        None,
    ),
    b'\xfe\xff\n {"meter_id":"7\xff8",\n"power":1\x802}': ("78", RECEIVED, 12.0),
    b'{"meter_id":"\xef\xbf\xbd\xff"}': ("�", RECEIVED, None),
}
REJECTED_PAYLOADS = {
    b"": "invalid_json",
    b"\xff": "invalid_json",
    b'{"meter_id":"7"': "invalid_json",
    b"{'meter_id':'7'}": "invalid_json",
    b'{"meter_id":"7",}': "invalid_json",
    b'{"meter_id":"7","power":01}': "invalid_json",
    b"[" * 5000: "invalid_json",
    b'[{"meter_id":"7"}]': "not_an_object",
    b'"{}"': "not_an_object",
    b"5": "not_an_object",
    b"null": "not_an_object",
    b"{}": "missing_meter",
    b'{"meter_id":0,"id":false,"meter":null,"time":"never"}': "missing_meter",
    b'{"meter_id":0.00,"id":-0e0}': "missing_meter",
    b'{"Meter_ID":"7","diag":{"meter_id":"7"}}': "missing_meter",
    b'{"meter_id":"7","time":""}': "bad_timestamp",
    b'{"meter_id":"7","time":0}': "bad_timestamp",
    b'{"meter_id":"7","timestamp":"0","time":<T>}': "bad_timestamp",
    b'{"meter_id":"7","timestamp":1706745600,"power":"high"}': "bad_timestamp",
    b'{"meter_id":"7","timestamp":"2024-02-30T00:00:00"}': "bad_timestamp",
    b'{"meter_id":"7","power":"high"}': "bad_measure",
    b'{"meter_id":"7","voltage":"230,1"}': "bad_measure",
    b'{"meter_id":"7","current":[1]}': "bad_measure",
    b'{"meter_id":"7","frequency":false}': "bad_measure",
    b'{"meter_id":"7","energy":""}': "bad_measure",
}
PAYLOADS = [*ACCEPTED_PAYLOADS, *REJECTED_PAYLOADS]


def messages(spark, payloads):
    rendered = [
        payload.replace(b"<T>", b'"2024-02-01T00:00:00"') for payload in payloads
    ]
    return make_df(
        spark,
        MESSAGE,
        [(n, TOPIC, payload, RECEIVED) for n, payload in enumerate(rendered)],
    )


def short(payload: bytes) -> str:
    return repr(payload[:70])


@pytest.fixture(scope="module")
def outcomes(spark) -> dict[bytes, tuple]:
    validated_df = validate_messages(messages(spark, PAYLOADS)).orderBy("message_id")
    return dict(
        zip(PAYLOADS, rows_of(validated_df.select("reason", "meter_id", "ts", "power")))
    )


@pytest.mark.parametrize("payload", ACCEPTED_PAYLOADS, ids=short)
def test_accepts_valid_payload(outcomes, payload):
    assert outcomes[payload] == (None, *ACCEPTED_PAYLOADS[payload])


@pytest.mark.parametrize("payload", REJECTED_PAYLOADS, ids=short)
def test_rejects_invalid_payload_with_first_matching_reason(outcomes, payload):
    assert outcomes[payload][0] == REJECTED_PAYLOADS[payload]


def test_filter_topic_keeps_only_topic_and_subtopics(spark):
    included = [
        "energy/meters",
        "energy/meters/",
        "energy/meters/7/retry",
        "energy/meters/a\nb",
    ]
    excluded = [
        "energy/meters_test/7",
        "Energy/Meters/7",
        "x/energy/meters",
        "energy/meters\n",
        "",
    ]
    df = make_df(
        spark, MESSAGE, [(0, topic, b"", RECEIVED) for topic in included + excluded]
    )
    assert_rows(filter_topic(df).select("topic"), [(topic,) for topic in included])


def test_quarantine_preserves_raw_payloads_and_is_idempotent(spark, home):
    quarantine = quarantine_table(spark, home / "q")
    messages_df = messages(spark, PAYLOADS)
    for _ in range(2):
        counts = quarantine_rejects(messages_df, quarantine, WriteStep("audit"))
    assert counts["accepted"] == len(ACCEPTED_PAYLOADS)
    rejects = rows_of(messages_df)[len(ACCEPTED_PAYLOADS) :]
    assert_rows(
        quarantine.read(),
        [(*row, reason) for row, reason in zip(rejects, REJECTED_PAYLOADS.values())],
    )


def test_field_usage_groups_by_json_type_and_case_sensitive_name(spark):
    payloads = [
        b'{"a":1,"A":"1","":null}',
        b'{"a":1.5e3,"b.c":[{"d":1}]}',
        b'{"a":{},"e":true}',
    ]
    usage_df = message_field_usage(messages(spark, [*payloads, b"[1]", b"7", b"{"]))
    assert_rows(
        usage_df.select("member", "json_type", "n_messages"),
        [
            ("a", "number", 2),
            ("a", "object", 1),
            ("A", "string", 1),
            ("", "null", 1),
            ("b.c", "array", 1),
            ("e", "boolean", 1),
        ],
    )
