from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from tests.compare import assert_rows, rows_of
from tests.samples import EDGE_AS_OF, EDGE_READINGS, A, utc_ts, readings
from wattshed.clock import HOUR, parse_duration
from wattshed.functions.time import time_bucket
from wattshed.jobs.refresh import refresh_full
from wattshed.operators.power import peak_periods
from wattshed.operators.rollups import rollup
from wattshed.policies import HOURLY
from wattshed.sources.readings import ReadingsTable
from wattshed.sources.rollups import rollup_tables
from wattshed.sources.views import register_views


@pytest.fixture(scope="module")
def edges(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("views")
    readings_df = readings(spark, EDGE_READINGS)
    raw_table = ReadingsTable(spark, str(base_dir / "readings")).overwrite(readings_df)
    rollups = rollup_tables(spark, str(base_dir / "rollups"), [HOURLY])
    refresh_full(raw_table, rollups)
    register_views(raw_table, rollups)
    return readings_df


@pytest.mark.parametrize(
    "width", ["15 minutes", "3 hours", "1 day", "1 week", "200 days"]
)
def test_sql_time_bucket_matches_dataframe_api(spark, edges, width):
    sql_df = spark.sql("SELECT time_bucket(:width, ts) FROM readings", {"width": width})
    assert_rows(sql_df, rows_of(edges.select(time_bucket(parse_duration(width), "ts"))))


def test_sql_time_bucket_rejects_month_width(spark, edges):
    with pytest.raises(PySparkException, match="date_trunc"):
        spark.sql("SELECT time_bucket('1 month', ts) FROM readings").collect()


def test_sql_report_matches_dataframe_api(spark, edges):
    sql = """
        SELECT time_bucket('15 minutes', ts) AS period, avg(power) AS avg_power
        FROM readings
        WHERE ts >= :now - INTERVAL 7 DAYS
        GROUP BY period
    """
    assert_rows(
        spark.sql(sql, {"now": EDGE_AS_OF}), rows_of(peak_periods(edges, EDGE_AS_OF))
    )


def test_rollup_view_exposes_averages_instead_of_sums(spark, edges):
    view_df = spark.table("rollup_1_hour").drop("chunk_start", "chunk_end")
    assert (A, utc_ts("02-01"), 8.0, 12.0, 2.0) in rows_of(view_df)
    assert_rows(view_df, rows_of(rollup(edges, HOUR)))
