"""Parsing and validation of broker messages into readings.

Every parsing step is row-wise and needs no shuffle, so the same code works on batch and
streaming DataFrames. Malformed payloads never raise an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline_outer,
    struct,
    try_parse_json,
    when,
)

from wattshed.clock import QUARTER_HOUR
from wattshed.functions.text import decode_utf8, parse_date_time, parse_number
from wattshed.functions.time import time_bucket
from wattshed.functions.variant import (
    json_type,
    get_field_text,
    null_if_falsy,
    restore_numeric_precision,
)
from wattshed.schemas import (
    MEASURES,
    NEW_READING,
    REJECTED_MESSAGE,
    EXTERNAL_COLUMN_NAMES,
)

METER_TOPIC = "energy/meters"

# JSON fields that may hold the meter id, in order of precedence. It is never taken from the topic.
METER_ID_ALIASES = ("meter_id", "id", "meter")


def on_topic(topic: str = METER_TOPIC) -> Column:
    """Return a predicate matching messages published to ``topic`` or any of its subtopics."""
    return (col("topic") == topic) | col("topic").startswith(f"{topic}/")


def filter_topic(messages: DataFrame, topic: str = METER_TOPIC) -> DataFrame:
    return messages.filter(on_topic(topic))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse the payload into the variant ``document`` (null if not JSON) and add ``is_object``."""
    text = col("text")
    return _with_columns_no_pushdown(
        messages.withColumn("text", decode_utf8(col("payload"))),
        document=try_parse_json(text),
        is_object=text.startswith("{") | text.rlike(r"\A\s+\{"),
    ).drop("text")


def normalize_fields(parsed: DataFrame) -> DataFrame:
    """Extract reading fields by name or alias into ``meter_id`` and ``<column>_text`` columns.

    A missing or falsy ``timestamp`` falls back to ``time``, which is used as is.
    """
    document = col("document")
    field_names = [*METER_ID_ALIASES, "timestamp", "time", *MEASURES]
    text_cols = {
        f"{name}_text": get_field_text(document, EXTERNAL_COLUMN_NAMES.get(name, name))
        for name in field_names
    }

    def truthy_text(name: str) -> Column:
        return null_if_falsy(col(f"{name}_text"), document, name)

    def get_id(name: str) -> Column:
        return restore_numeric_precision(
            col(f"{name}_text"), decode_utf8(col("payload")), name
        )

    meter_ids = [
        when(truthy_text(name).isNotNull(), get_id(name)) for name in METER_ID_ALIASES
    ]
    return _with_columns_no_pushdown(parsed, **text_cols).withColumns(
        {
            "meter_id": coalesce(*meter_ids),
            "ts_text": coalesce(truthy_text("timestamp"), "time_text"),
        }
    )


def convert_fields(normalized: DataFrame) -> DataFrame:
    """Parse ``ts`` and the measures, null if malformed. A missing time defaults to arrival time."""
    ts_text = col("ts_text")
    return _with_columns_no_pushdown(
        normalized,
        ts=when(ts_text.isNull(), col("received_at")).otherwise(
            parse_date_time(ts_text)
        ),
        time_defaulted=ts_text.isNull(),
        **{name: parse_number(col(f"{name}_text")) for name in MEASURES},
    )


def reject_reason() -> Column:
    """Return a converted message's first validation error, or null. Ranges are not checked."""
    reason = (
        when(col("document").isNull(), "invalid_json")
        .when(~col("is_object"), "not_an_object")
        .when(col("meter_id").isNull(), "missing_meter")
        .when(col("ts").isNull(), "bad_timestamp")
    )
    for name in MEASURES:
        is_malformed = col(f"{name}_text").isNotNull() & col(name).isNull()
        reason = reason.when(is_malformed, "bad_measure")
    return reason


def validate_messages(messages: DataFrame) -> DataFrame:
    """Return each message with its reading, ``time_defaulted``, and a ``reason`` if rejected.

    Only rejected messages keep their payload, so the result is cheap to cache or store.
    """
    return (
        convert_fields(normalize_fields(parse_messages(messages)))
        .withColumn("reason", reject_reason())
        .withColumn("payload", when(col("reason").isNotNull(), col("payload")))
        .select(*REJECTED_MESSAGE.names, *NEW_READING.names, "time_defaulted")
    )


def accepted_readings(validated: DataFrame) -> DataFrame:
    return validated.filter(col("reason").isNull()).select(
        "message_id", *NEW_READING.names
    )


def rejected_messages(validated: DataFrame) -> DataFrame:
    return validated.filter(col("reason").isNotNull()).select(*REJECTED_MESSAGE.names)


def ingest_health(messages: DataFrame, topic: str = METER_TOPIC) -> DataFrame:
    """Count received, off-topic, accepted and rejected messages per 15-minute arrival bucket."""
    is_on_topic = on_topic(topic)
    is_valid = col("reason").isNull()
    return (
        validate_messages(messages)
        .groupBy(time_bucket(QUARTER_HOUR, "received_at").alias("period"))
        .agg(
            count("*").alias("n_messages"),
            count_if(~is_on_topic).alias("n_off_topic"),
            count_if(is_on_topic & is_valid).alias("n_accepted"),
            count_if(is_on_topic & ~is_valid).alias("n_rejected"),
            count_if(is_on_topic & is_valid & col("time_defaulted")).alias(
                "n_time_defaulted"
            ),
        )
    )


def message_field_usage(messages: DataFrame, topic: str = METER_TOPIC) -> DataFrame:
    """Return the message count and first and last arrival per top-level field and JSON type."""
    field_map = col("document").try_cast("map<string, variant>")
    return (
        parse_messages(filter_topic(messages, topic))
        .select("received_at", explode(field_map).alias("member", "value"))
        .groupBy("member", json_type(col("value")).alias("json_type"))
        .agg(
            count("*").alias("n_messages"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def _with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive ``columns`` so that each is evaluated only once per row.

    Predicate pushdown inlines a projection's expressions into the filter, which would reparse the
    payload for every field tested. Wrapping the expressions in a generator prevents this.
    """
    computed = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline_outer(array(computed)))
