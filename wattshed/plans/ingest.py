"""Ingestion of a dataset's broker messages and archived CSV files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattshed.jobs import bulk_load, quarantine, region_report
from wattshed.operators import csv_lines, messages
from wattshed.schemas import NEW_READING
from wattshed.sources.dataset import read_table, stream_table, table_path
from wattshed.sources.readings import ReadingsTable, quarantine_table
from wattshed.sources.storage import Location, unique_work_folder
from wattshed.sources.tables import WriteStep
from wattshed.sources.text_files import read_unpacked_lines, unpack_archive
from wattshed.streaming import ingest

_DATE_TIME_PATTERN = (
    r"\s*\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?\s*"
)
_NUMBER_PATTERN = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"

# Expects a timestamp string `time_text` and a list of five measure strings `measures`.
_TYPED_FIELDS_SQL = f"""
    CASE WHEN regexp_full_match(time_text, '{_DATE_TIME_PATTERN}')
         THEN try_cast(trim(time_text) AS TIMESTAMPTZ) END AS ts,
    try_cast(measures[1] AS DOUBLE) AS power,
    try_cast(measures[2] AS DOUBLE) AS voltage,
    try_cast(measures[3] AS DOUBLE) AS current_a,
    try_cast(measures[4] AS DOUBLE) AS frequency,
    try_cast(measures[5] AS DOUBLE) AS energy,
    len(list_filter(measures, lambda m: NOT regexp_full_match(m, '{_NUMBER_PATTERN}'))) > 0 AS bad_measure
"""

VALIDATED_MESSAGES_SQL = f"""
    WITH documents AS (
        SELECT *, try_cast(decode(payload, 'ignore') AS JSON) AS doc,
               ['null', 'false', '0', '0.0', '-0.0', '""', '[]', '{{}}'] AS empty_values
        FROM meter_messages
    ), members AS (
        SELECT *,
               [doc ->> name
                FOR name IN ['meter_id', 'id', 'meter']
                IF NOT list_contains(empty_values, (doc -> name)::VARCHAR)][1] AS meter_id,
               CASE WHEN NOT list_contains(empty_values, (doc -> 'timestamp')::VARCHAR)
                    THEN doc ->> 'timestamp' ELSE doc ->> 'time' END AS time_text,
               doc ->> ['power', 'voltage', 'current', 'frequency', 'energy'] AS measures
        FROM documents
    )
    SELECT *, starts_with(topic || '/', 'energy/meters/') AS on_topic, {_TYPED_FIELDS_SQL},
           CASE WHEN doc IS NULL THEN 'invalid_json'
                WHEN json_type(doc) <> 'OBJECT' THEN 'not_an_object'
                WHEN meter_id IS NULL THEN 'missing_meter'
                WHEN time_text IS NOT NULL AND ts IS NULL THEN 'bad_timestamp'
                WHEN bad_measure THEN 'bad_measure' END AS reason
    FROM members
"""

INGEST_STREAM_SQL = f"""
    SELECT message_id, meter_id, coalesce(ts, received_at) AS ts,
           power, voltage, current_a, frequency, energy
    FROM ({VALIDATED_MESSAGES_SQL})
    WHERE on_topic AND reason IS NULL
"""


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages into an empty table and return the stored readings."""
    work_dir = unique_work_folder(spark, "ingest")
    table = ReadingsTable(spark, work_dir / "readings").create()
    rejects = quarantine_table(spark, work_dir / "quarantine")
    stream = stream_table(spark, data_dir, "meter_messages", work_dir / "spool")
    ingest.ingest_stream(
        stream, table, rejects, work_dir / "checkpoint"
    ).awaitTermination()
    return table.read().select("message_id", *NEW_READING.names)


ACCEPTED_MESSAGES_SQL = INGEST_STREAM_SQL


def accepted_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run ingestion: return the readings parsed from valid messages without writing them."""
    topic_messages = messages.filter_topic(
        read_table(spark, data_dir, "meter_messages")
    )
    return messages.accepted_readings(messages.validate_messages(topic_messages))


INGEST_REJECTS_SQL = f"""
    SELECT message_id, topic, payload, received_at, reason
    FROM ({VALIDATED_MESSAGES_SQL})
    WHERE on_topic AND reason IS NOT NULL
"""


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the messages that fail validation and return them with their rejection reason."""
    table = quarantine_table(spark, unique_work_folder(spark, "quarantine"))
    raw_messages = read_table(spark, data_dir, "meter_messages")
    quarantine.quarantine_rejects(raw_messages, table, WriteStep("message-audit"))
    return table.read()


STREAM_INGEST_HEALTH_SQL = f"""
    SELECT time_bucket(INTERVAL 15 MINUTE, received_at) AS period, count(*) AS n_messages,
           count(*) FILTER (NOT on_topic) AS n_off_topic,
           count(*) FILTER (on_topic AND reason IS NULL) AS n_accepted,
           count(*) FILTER (on_topic AND reason IS NOT NULL) AS n_rejected,
           count(*) FILTER (on_topic AND reason IS NULL AND ts IS NULL) AS n_time_defaulted
    FROM ({VALIDATED_MESSAGES_SQL})
    GROUP BY ALL
"""


def stream_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all messages and return the final counts by outcome and 15-minute window."""
    work_dir = unique_work_folder(spark, "ingest-health")
    table = ingest.health_table(spark, work_dir / "health")
    stream = stream_table(spark, data_dir, "meter_messages", work_dir / "spool")
    ingest.stream_ingest_health(
        stream, table, work_dir / "checkpoint"
    ).awaitTermination()
    return table.read()


MESSAGE_FIELD_USAGE_SQL = f"""
    SELECT entry.key AS "member",
           CASE WHEN entry.type = 'VARCHAR' THEN 'string'
                WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(entry.type) END AS json_type,
           count(*) AS n_messages, min(received_at) AS first_seen, max(received_at) AS last_seen
    FROM ({VALIDATED_MESSAGES_SQL}), LATERAL json_each(doc) AS entry
    WHERE on_topic AND json_type(doc) = 'OBJECT'
    GROUP BY ALL
"""


def message_field_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and types that meters send, to track aliases and schema drift."""
    return messages.message_field_usage(read_table(spark, data_dir, "meter_messages"))


PARSED_LINES_SQL = f"""
    WITH split AS (
        SELECT *, line_no > min(line_no) OVER (PARTITION BY file_name) AS is_data,
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields
        FROM history_lines
    ), unquoted AS (
        SELECT *,
               [if(f LIKE '"%', replace(f[2:-2], '""', '"'), nullif(f, ''))
                FOR f IN fields] AS texts,
               texts[1] AS meter_id, texts[2] AS time_text, texts[3:7] AS measures
        FROM split
    )
    SELECT *, {_TYPED_FIELDS_SQL},
           is_data AND (len(fields) <> 7 OR array_to_string(fields, ',') <> line
                        OR meter_id IS NULL OR ts IS NULL OR bad_measure) AS is_bad
    FROM unquoted
"""

VALIDATE_CSV_FILES_SQL = f"""
    SELECT file_name, count(*) FILTER (is_data) AS n_lines, count(*) FILTER (is_bad) AS n_bad,
           min(line_no) FILTER (is_bad) AS first_bad_line, n_bad = 0 AS loadable
    FROM ({PARSED_LINES_SQL})
    GROUP BY file_name
"""


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archived CSV file is loadable, and its first invalid line if not."""
    return csv_lines.validate_files(read_table(spark, data_dir, "history_lines"))


LOAD_CSV_SQL = f"""
    SELECT file_name, meter_id, ts, power, voltage, current_a, frequency, energy
    FROM ({PARSED_LINES_SQL})
    WHERE is_data
    QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY file_name)
"""


def load_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived CSV files into an empty table and return the stored readings."""
    work_dir = unique_work_folder(spark, "bulk-load")
    table = ReadingsTable(spark, work_dir / "readings").create()
    bulk_load.load_lines(
        _read_history_files(spark, data_dir, work_dir / "history"), table
    )
    return table.read().select("file_name", *NEW_READING.names)


INGEST_TO_REGION_REPORT_SQL = f"""
    SELECT left(meter_id, 1) AS region, ts::DATE AS "day", count(file_name) AS n_bulk,
           count(message_id) AS n_streamed, count(DISTINCT meter_id) AS n_meters,
           max(power) AS max_power, sum(energy) AS total_energy
    FROM (FROM ({LOAD_CSV_SQL}) UNION ALL BY NAME FROM ({INGEST_STREAM_SQL}))
    GROUP BY ALL
"""


def ingest_to_region_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files, stream the messages and return daily metrics per region."""
    work_dir = unique_work_folder(spark, "region-report")
    load_history = partial(
        bulk_load.load_lines, _read_history_files(spark, data_dir, work_dir / "history")
    )
    messages_path = table_path(data_dir, "meter_messages")
    return region_report.ingest_to_region_report(load_history, messages_path, work_dir)


def _read_history_files(
    spark: SparkSession, data_dir: str, staging_dir: Location
) -> DataFrame:
    unpack_archive(read_table(spark, data_dir, "history_lines"), staging_dir)
    return read_unpacked_lines(spark, staging_dir)
