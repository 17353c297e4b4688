"""Test jobs that number rows or depend on partitioning under executor loss and recomputation."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, when

from tests.compare import assert_matches_sql
from wattshed.plans import ingest, quality, tables
from wattshed.sources.storage import materialize


@contextmanager
def losing_executors(spark: SparkSession) -> Iterator[list[int]]:
    """Simulate losing the worker that holds the map output of each new shuffle.

    Yields the list of affected shuffle IDs, which is populated while the block runs.
    """
    context = spark.sparkContext._jsc.sc()
    tracker = context.env().mapOutputTracker()
    first_shuffle_id = context.newShuffleId()
    host = context.env().blockManager().blockManagerId().host()
    lost_shuffles, stop_event = [], threading.Event()

    def inject_worker_loss() -> None:
        while not stop_event.wait(0.02):
            for shuffle_id in map(
                int, tracker.shuffleStatuses().keys().mkString(" ").split()
            ):
                is_new = (
                    shuffle_id > first_shuffle_id and shuffle_id not in lost_shuffles
                )
                if is_new and tracker.getNumAvailableOutputs(shuffle_id):
                    context.dagScheduler().workerRemoved(
                        "worker", host, "lost by the test"
                    )
                    lost_shuffles.append(shuffle_id)

    injector_thread = threading.Thread(target=inject_worker_loss)
    injector_thread.start()
    try:
        yield lost_shuffles
    finally:
        stop_event.set()
        injector_thread.join()


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        pytest.param(ingest.load_csv, ingest.LOAD_CSV_SQL, id="load_csv"),
        pytest.param(
            quality.voltage_excursions, quality.VOLTAGE_EXCURSIONS_SQL, id="excursions"
        ),
    ],
)
def test_results_are_correct_when_shuffle_output_is_lost(spark, datasets, plan, sql):
    data_dir = str(datasets / "sf0.01")
    with losing_executors(spark) as lost_shuffles:
        result_df = materialize(plan(spark, data_dir))
    assert lost_shuffles
    assert_matches_sql(result_df, sql, data_dir)


def test_ids_stay_unique_when_shuffle_output_is_lost(spark, datasets):
    data_dir = str(datasets / "sf0.01")
    with losing_executors(spark) as lost_shuffles:
        result_df = tables.append_readings(spark, data_dir)
    assert lost_shuffles
    assert result_df.select("id").distinct().count() == result_df.count()
    without_new_ids_df = result_df.withColumn("id", when(~col("appended"), col("id")))
    assert_matches_sql(without_new_ids_df, tables.STORED_AND_APPENDED_SQL, data_dir)
