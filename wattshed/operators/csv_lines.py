"""Parsing and validation of bulk CSV lines.

Every line after the header contains the seven ``schemas.NEW_READING`` columns in schema order.
Fields may be double-quoted, with inner quotes doubled. An unquoted empty field is null and is
only valid for measures; a quoted empty field is an empty string and is only valid for the meter id.

Spark's CSV reader cannot enforce these rules: it skips blank lines, reads ``""`` as null and does
not report which line failed. Lines are therefore read as text and matched against a regex built
from the schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    is_valid_utf8,
    length,
    lit,
    min_by,
    replace,
    row_number,
    split,
    substr,
    substring_index,
    when,
)

from wattshed.functions.text import DATE_TIME_PATTERN, NUMBER_PATTERN, date_time_value
from wattshed.schemas import DOUBLE, NEW_READING, STRING, TIMESTAMP
from wattshed.sources.storage import materialize

_FIELD_PATTERNS = {
    STRING: r'(?:"(?:[^"]++|"")*+"|[^",]++)',
    TIMESTAMP: rf'(?:{DATE_TIME_PATTERN}|"{DATE_TIME_PATTERN}")',
    DOUBLE: rf'(?:{NUMBER_PATTERN}|"{NUMBER_PATTERN}"|)',
}
_LINE_PATTERN = (
    r"\A" + ",".join(_FIELD_PATTERNS[field.dataType] for field in NEW_READING) + r"\z"
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into reading columns. ``ts`` is null if and only if the line is invalid."""
    # Only the meter id can contain a comma, so the other fields are located from the right.
    n_trailing = len(NEW_READING) - 1
    line = col("line")
    trailing_text = substring_index(line, ",", -n_trailing)
    first_field = substr(line, lit(1), length(line) - length(trailing_text) - 1)
    well_formed = is_valid_utf8(line) & line.rlike(_LINE_PATTERN)
    fields = when(well_formed, split(replace(trailing_text, lit('"')), ","))

    columns = {"meter_id": _unquote(col("first"))}
    for position, field in enumerate(NEW_READING.fields[1:]):
        text = get("fields", position)
        is_time = field.dataType == TIMESTAMP
        columns[field.name] = (
            date_time_value(text) if is_time else text.try_cast(field.dataType)
        )
    split_lines = lines.withColumns({"first": first_field, "fields": fields})
    return split_lines.withColumns(columns).drop("line", "first", "fields")


def validate_files(lines: DataFrame) -> DataFrame:
    """Validate ``file_name, line_no, line`` rows, reporting each file's status and first error."""
    line_counts = materialize(
        aggregate_line_counts(parse_lines(lines), ["file_name"], "line_no")
    )
    return summarize_file_validation(line_counts, ["file_name"])


def aggregate_line_counts(
    parsed: DataFrame, keys: list[str], line_no_col: str
) -> DataFrame:
    """Aggregate parsed lines by ``keys``: one row per ``bad`` line and one for all valid lines.

    Each row has its line count ``n`` and the minimum ``line_no_col``. Partial aggregation reduces
    the valid lines of even the largest file to one row per task before the shuffle.
    """
    bad_line_no = when(col("ts").isNull(), col(line_no_col))
    return (
        parsed.groupBy(*keys, bad_line_no.alias("bad_number"))
        .agg(F.min(line_no_col).alias(line_no_col), count("*").alias("n"))
        .select(*keys, line_no_col, "n", col("bad_number").isNotNull().alias("bad"))
    )


def summarize_file_validation(
    line_counts: DataFrame, file_keys: list[str]
) -> DataFrame:
    """Return ``n_lines``, ``n_bad``, ``first_bad_line`` and ``loadable`` for each file.

    The header is the line with the lowest ``line_no`` and is excluded from the counts. If it
    fails to parse, as it usually does, ``first_bad_line`` is the second unparsed line.
    """
    file_stats = line_counts.groupBy(*file_keys).agg(
        (F.sum("n") - 1).alias("n_lines"),
        count_if("bad").alias("n_unparsed"),
        F.min(when(col("bad"), col("line_no"))).alias("first_unparsed"),
        min_by("bad", "line_no").alias("bad_header"),
    )
    # Spark pushes down the rank limit, so each task shuffles at most two lines per file.
    second_unparsed = (
        line_counts.filter("bad")
        .withColumn(
            "rank", row_number().over(Window.partitionBy(*file_keys).orderBy("line_no"))
        )
        .filter(col("rank") == 2)
        .select(*file_keys, "line_no")
    )
    bad_header = col("bad_header")
    n_bad = col("n_unparsed") - bad_header.cast("long")
    first_bad_line = when(bad_header, col("line_no")).otherwise(col("first_unparsed"))
    return file_stats.join(second_unparsed, file_keys, "left").select(
        *file_keys,
        "n_lines",
        n_bad.alias("n_bad"),
        first_bad_line.alias("first_bad_line"),
        (n_bad == 0).alias("loadable"),
    )


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
