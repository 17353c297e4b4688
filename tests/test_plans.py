"""Verify that every plan with a SQL definition returns the same rows as that SQL."""

from __future__ import annotations

import importlib
import inspect
import itertools
import pkgutil
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit, when

from tests.awkward_dataset import write_dataset
from tests.compare import assert_matches_sql, assert_rows, rows_of
from wattshed import plans
from wattshed.operators.timings import rollup_speedup
from wattshed.plans import tables, timings
from wattshed.sources.readings import LAYOUTS
from wattshed.sources.storage import materialize


class Comparison(NamedTuple):
    plan: Callable[..., DataFrame]
    sql: str
    dataset: str


def generate_comparisons(dataset: str, module_names: list[str]) -> Iterator[Comparison]:
    for name in module_names:
        module = importlib.import_module(f"{plans.__name__}.{name}")
        for plan_name, plan in inspect.getmembers(module, inspect.isfunction):
            is_plan = plan.__module__ == module.__name__ and not plan_name.startswith(
                "_"
            )
            if is_plan and (sql := getattr(module, f"{plan_name.upper()}_SQL", None)):
                yield Comparison(plan, sql, dataset)


ALL_MODULES = [module.name for module in pkgutil.iter_modules(plans.__path__)]
REPORT_MODULES = ["power", "energy", "dashboard", "quality", "footprint"]
COMPARISONS = [
    *generate_comparisons("sf0.001", ALL_MODULES),
    *generate_comparisons("awkward", ALL_MODULES),
    *generate_comparisons("empty", REPORT_MODULES),
]


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def verdicts(
    request, spark, datasets, awkward, empty
) -> Iterator[dict[Comparison, Future]]:
    """Run the selected comparisons on four threads, since one small job leaves most cores idle."""
    data_dirs = {
        "sf0.001": str(datasets / "sf0.001"),
        "awkward": awkward,
        "empty": empty,
    }

    def run_comparison(plan: Callable[..., DataFrame], sql: str, dataset: str) -> None:
        assert_matches_sql(plan(spark, data_dirs[dataset]), sql, data_dirs[dataset])

    tests = [item for item in request.session.items if "verdicts" in item.fixturenames]
    selected = [test.callspec.params["comparison"] for test in tests]
    pool = ThreadPoolExecutor(4)
    yield {
        comparison: pool.submit(run_comparison, *comparison) for comparison in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "comparison", COMPARISONS, ids=lambda c: f"{c.plan.__name__}-{c.dataset}"
)
def test_plan_matches_reference_sql(verdicts, comparison):
    verdicts[comparison].result()


def test_chunk_experiment_returns_zero_counts_for_empty_source(spark, empty):
    assert_matches_sql(
        tables.chunk_experiment(spark, empty), tables.CHUNK_EXPERIMENT_SQL, empty
    )


def test_append_preserves_all_rows_and_assigns_unique_ids(spark, awkward):
    result_df = tables.append_readings(spark, awkward)
    n_rows, n_ids = result_df.agg(count("*"), count_distinct("id")).first()
    assert n_ids == n_rows
    masked_ids_df = result_df.withColumn("id", when(~col("appended"), col("id")))
    assert_matches_sql(masked_ids_df, tables.STORED_AND_APPENDED_SQL, awkward)


def test_list_chunks_returns_ranges_and_sizes(spark, awkward):
    chunks_df = tables.list_chunks(spark, awkward)
    assert_matches_sql(
        chunks_df.drop("chunk_name", "chunk_size"), tables.CHUNK_RANGES_SQL, awkward
    )
    chunk_rows = rows_of(chunks_df.select("layout", "chunk_name", "chunk_size"))
    assert len({(layout, name) for layout, name, _ in chunk_rows}) == len(chunk_rows)
    assert all(size > 0 for _, _, size in chunk_rows)


def test_compression_experiment_counts_compacted_chunks(spark, awkward):
    result_df = tables.compression_experiment(spark, awkward)
    counts_df = result_df.select("layout", "n_chunks", "n_compacted", "n_rows")
    assert_matches_sql(counts_df, tables.COMPACTED_COUNTS_SQL, awkward)
    for before, after, ratio in rows_of(
        result_df.select("bytes_before", "bytes_after", "ratio")
    ):
        assert ratio == before / after


def test_shorter_chunk_intervals_use_more_storage(spark, awkward):
    stats_df = tables.layout_storage_stats(spark, awkward).orderBy("bytes_total")
    assert rows_of(stats_df.select("table_name")) == [
        ("1-week",),
        ("1-day",),
        ("3-hour",),
    ]


def test_compression_latency_compares_both_phases_on_every_layout(spark, awkward):
    latencies = timings.compression_latency_benchmark(spark, awkward).collect()
    assert sorted(row[:2] for row in latencies) == sorted(
        itertools.product(LAYOUTS, ["Q2", "Q3"])
    )
    assert all(row.before_ms > 0 and row.after_ms > 0 for row in latencies)


def test_layout_benchmark_logs_three_runs_of_four_queries_per_layout(spark, awkward):
    log_df = timings.layout_latency_benchmark(spark, awkward).filter("execution_ms > 0")
    expected = itertools.product(LAYOUTS, ["Q1", "Q2", "Q3", "Q4"], [1, 2, 3])
    assert_rows(log_df.select("layout", "query_id", "run"), expected)


def test_rollup_benchmark_output_is_valid_input_for_speedup_report(spark, awkward):
    log_df = timings.rollup_latency_benchmark(spark, awkward).withColumn(
        "phase", lit("before")
    )
    pairs_df = rollup_speedup(log_df).filter("speedup > 0").select("pair")
    assert_rows(pairs_df, [("15M",), ("1H",), ("1D",)])


def test_performance_study_times_all_trials_with_expected_counts(spark, awkward):
    trials_df = materialize(timings.performance_study(spark, awkward))
    is_valid = "n_runs = 3 AND bytes_table > 0 AND 0 < min_ms AND avg_ms BETWEEN min_ms AND max_ms"
    assert trials_df.count() == trials_df.filter(is_valid).count() == 24
    assert trials_df.filter("(phase = 'before') = (pct_change IS NULL)").count() == 24
    assert trials_df.filter("phase = 'before' AND n_compacted > 0").isEmpty()

    after_df = (
        trials_df.filter("phase = 'after'")
        .select("layout", "n_chunks", "n_compacted")
        .distinct()
    )
    chunk_counts_sql = f"SELECT * EXCLUDE (n_rows) FROM ({tables.COMPACTED_COUNTS_SQL})"
    assert_matches_sql(after_df, chunk_counts_sql, awkward)
    row_counts_df = (
        trials_df.filter("query_id LIKE 'Q%'")
        .select("layout", "query_id", "n_rows")
        .distinct()
    )
    row_counts_sql = f"SELECT layout, query_id, count(*) AS n_rows FROM ({timings.BASELINE_WORKLOAD_SQL})"
    assert_matches_sql(row_counts_df, f"{row_counts_sql} GROUP BY ALL", awkward)
