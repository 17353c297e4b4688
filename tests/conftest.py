from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_dataset import generate_edge_case_tables, write_dataset
from wattshed.session import build_session
from wattshed.sources.storage import Location

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a SparkSession in an unusual time zone to catch time-zone-dependent results."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        # The executor-loss tests force far more recomputation than a real cluster would.
        "spark.stage.maxConsecutiveAttempts": "100",
        # Listing local directories is faster on the driver than in a Spark job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        # Small writes are dominated by file count, so keep enough partitions to use every core.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    }
    session = build_session("wattshed-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def datasets() -> Path:
    """The folder that holds the datasets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture
def home(spark: SparkSession, tmp_path: Path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def stopped_at(monkeypatch: pytest.MonkeyPatch) -> Callable:
    """Simulate a crash: ``with stopped_at(owner, "name"):`` fails just before ``owner.name`` runs."""

    @contextmanager
    def inject_failure(
        owner: object, name: str, after_calls: int = 0
    ) -> Iterator[None]:
        original, calls = getattr(owner, name), []

        def failing_wrapper(*args, **kwargs):
            calls.append(name)
            if len(calls) > after_calls:
                raise RuntimeError("stopped by the test")
            return original(*args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(owner, name, failing_wrapper)
            yield

    return inject_failure
