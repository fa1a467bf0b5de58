"""Fault injection for recovery tests: failures around a commit and executor data loss."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from fraudsieve.sources import filesystem


@contextmanager
def stopped_at_commit(number: int = 1, just_after: bool = False) -> Iterator[None]:
    """Inject a failure just before the block's ``number``-th commit, or after if ``just_after``."""
    original_mark = filesystem.mark
    commit_counter = count(1)

    def failing_mark(*args) -> None:
        should_fail = next(commit_counter) == number
        if just_after or not should_fail:
            original_mark(*args)
        if should_fail:
            raise OSError("stopped by the test")

    with (
        patch.object(filesystem, "mark", failing_mark),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield


@contextmanager
def losing_executor_data(spark: SparkSession, seconds: float) -> Iterator[None]:
    """Drop all shuffle output and cached partitions at an interval of ``seconds``."""
    jsc = spark.sparkContext._jsc
    stop_event = threading.Event()

    def drop_data_periodically() -> None:
        while not stop_event.wait(seconds):
            spark_env = jsc.env()
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(jsc.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_data_periodically)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
