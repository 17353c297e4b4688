"""Parse timestamps, numbers and bytes from external input, and format byte sizes.

Spark's casts accept values that are not valid meter input (``2024`` as a timestamp, ``1.5d`` as
a number), so strings are validated against a regex before they are cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    decode,
    encode,
    is_valid_utf8,
    lit,
    regexp_replace,
    substring,
    when,
)

_ZONE = r"(?:Z|[+-]\d\d:\d\d)"
DATE_TIME_PATTERN = (
    rf"\s*(?!0000)\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?{_ZONE}?\s*"
)
NUMBER_PATTERN = r"\s*[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*"

# Well-formed UTF-8 multi-byte sequences, as defined in RFC 3629.
_UTF8_SEQUENCE = "|".join(
    [
        r"[\xC2-\xDF][\x80-\xBF]",
        r"\xE0[\xA0-\xBF][\x80-\xBF]",
        r"[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}",
        r"\xED[\x80-\x9F][\x80-\xBF]",
        r"\xF0[\x90-\xBF][\x80-\xBF]{2}",
        r"[\xF1-\xF3][\x80-\xBF]{3}",
        r"\xF4[\x80-\x8F][\x80-\xBF]{2}",
    ]
)

# Size units in powers of 1024, and the threshold for switching to the next unit.
SIZE_UNITS = ("bytes", "kB", "MB", "GB", "TB")
SIZE_UNIT_THRESHOLD = 10240


def date_time_value(text: Column) -> Column:
    """Cast a string already validated against ``DATE_TIME_PATTERN`` to a timestamp.

    Returns null for invalid dates such as 30 February.
    """
    trimmed = btrim(text, lit(" \t\n\x0b\f\r"))
    has_zone = trimmed.endswith("Z") | substring(trimmed, -6, 1).isin("+", "-")
    return (
        when(has_zone, trimmed)
        .otherwise(concat(trimmed, lit("Z")))
        .try_cast("timestamp")
    )


def parse_date_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Returns null if invalid."""
    return when(text.rlike(rf"\A{DATE_TIME_PATTERN}\z"), date_time_value(text))


def parse_number(text: Column) -> Column:
    """Parse a number with optional sign, decimal point and exponent. Returns null if invalid."""
    return when(text.rlike(rf"\A{NUMBER_PATTERN}\z"), text.try_cast("double"))


def decode_utf8(payload: Column) -> Column:
    """Decode a binary payload as UTF-8, dropping invalid bytes.

    Malformed payloads are filtered byte by byte. Decoding with replacement and then stripping
    U+FFFD would also remove any replacement characters present in the original message.
    """
    text = payload.cast("string")
    sanitized = regexp_replace(
        decode(payload, "ISO-8859-1"), rf"({_UTF8_SEQUENCE})|[\x80-\xFF]", "$1"
    )
    return when(is_valid_utf8(text), text).otherwise(
        encode(sanitized, "ISO-8859-1").cast("string")
    )


def pretty_size(n_bytes: Column) -> Column:
    """Format a byte count as ``10239 bytes`` or ``10 kB``, rounding half up in the chosen unit."""
    candidates = []
    for power, unit in enumerate(SIZE_UNITS):
        scaled = F.round(n_bytes / 1024**power).cast("long")
        text = concat(scaled.cast("string"), lit(f" {unit}"))
        candidates.append(
            text if unit == SIZE_UNITS[-1] else when(scaled < SIZE_UNIT_THRESHOLD, text)
        )
    return coalesce(*candidates)
