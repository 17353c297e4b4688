"""Write a deduplicated copy of the readings, so reports do not double-count resent readings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from wattshed.clock import DAY
from wattshed.operators.quality import dedupe_readings
from wattshed.schemas import BIGINT, BOOLEAN, READING, struct
from wattshed.sources.readings import METER_SORT_ORDER
from wattshed.sources.storage import Location
from wattshed.sources.tables import ChunkedTable, FileLayout

CLEAN_READING_SCHEMA = struct(READING, n_copies=BIGINT, conflicting=BOOLEAN)


def write_deduplicated_copy(
    readings_df: DataFrame, path: str | Location, interval: timedelta = DAY
) -> ChunkedTable:
    """Overwrite the table at ``path`` with the last stored reading per meter and timestamp."""
    layout = FileLayout(METER_SORT_ORDER)
    table = ChunkedTable(
        readings_df.sparkSession, path, CLEAN_READING_SCHEMA, "ts", interval, layout
    )
    return table.overwrite(dedupe_readings(readings_df))
