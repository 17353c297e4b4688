"""Tests for Python worker memory usage during and after a task."""

from __future__ import annotations

import os
import subprocess
import time

import pyarrow as pa
from pyspark.sql.functions import lit, repeat

from tests.compare import rows_of
from wattshed.llm.batches import map_batches
from wattshed.schemas import BIGINT, struct

MB = 2**20


def test_batch_size_is_bounded_for_long_texts(spark):
    def measure_batches(batches):
        for batch in batches:
            yield [len(batch)], [batch.nbytes]

    texts = spark.range(1000, numPartitions=1).select(
        repeat(lit("word "), 4000).alias("text")
    )
    row_counts, byte_sizes = zip(
        *rows_of(map_batches(texts, measure_batches, struct(n=BIGINT, size=BIGINT)))
    )
    assert sum(row_counts) == 1000 and max(byte_sizes) < 3 * MB


def test_idle_worker_releases_task_memory(spark):
    def get_rss_bytes(pid: int) -> int:
        return 1024 * int(subprocess.check_output(["ps", "-o", "rss=", "-p", str(pid)]))

    def allocate_memory(batches):
        arrays = [pa.repeat(1, MB // 8) for batch in batches for _ in range(len(batch))]
        yield [os.getpid()], [get_rss_bytes(os.getpid()) - len(arrays) * MB // 2]

    df = spark.range(200, numPartitions=1)
    ((pid, rss_threshold),) = rows_of(
        map_batches(df, allocate_memory, struct(pid=BIGINT, size=BIGINT))
    )
    deadline = time.monotonic() + 5
    while get_rss_bytes(pid) >= rss_threshold and time.monotonic() < deadline:
        time.sleep(0.05)
    assert get_rss_bytes(pid) < rss_threshold
