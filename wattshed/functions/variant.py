"""Extract top-level fields from JSON documents stored as Spark variants.

A variant preserves each field's JSON type, which a fixed ``from_json`` schema would lose:
it distinguishes the number ``0`` from the string ``"0"``.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    get_json_object,
    lit,
    schema_of_variant,
    substring_index,
    try_element_at,
    try_variant_get,
    when,
)

# String representations of false, zero and empty containers.
_EMPTY_VALUES = ("false", "0", "0.0", "-0.0", "[]", "{}")

# Maps Spark type names to JSON types. Numbers are omitted because Spark has several numeric types.
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def get_field_text(document: Column, field: str) -> Column:
    """Return a string field's value or any other field's JSON, or null if missing or null."""
    return try_variant_get(document, f"$.{field}", "string")


def restore_numeric_precision(text: Column, raw_json: Column, field: str) -> Column:
    """Return ``text``, re-extracting ``field`` from ``raw_json`` if it may have lost precision.

    A variant stores integers of over 38 digits as doubles, which render in scientific notation.
    """
    maybe_rounded = text.contains("E") | text.endswith("Infinity")
    return coalesce(when(maybe_rounded, get_json_object(raw_json, f"$.{field}")), text)


def null_if_falsy(text: Column, document: Column, field: str) -> Column:
    """Return ``text``, or null if ``field`` is false, zero or empty. The string ``"0"`` is kept."""
    is_string = (
        schema_of_variant(try_variant_get(document, f"$.{field}", "variant"))
        == "STRING"
    )
    return when((text != "") & (~text.isin(*_EMPTY_VALUES) | is_string), text)


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: object, array, string, boolean, null or number."""
    spark_type = substring_index(schema_of_variant(value), "<", 1)
    type_map = create_map(*map(lit, chain.from_iterable(_JSON_TYPES.items())))
    return coalesce(try_element_at(type_map, spark_type), lit("number"))
