"""Shared fixtures for Spark sessions and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.builders import make_dirty_tables, write_tables

# Force a few hundred rows through the large-data code paths: no broadcast joins, a low hot key
# threshold, split files, uncoalesced shuffle partitions and small Arrow batches.
LARGE_DATA_CONF = {
    "spark.fraudsieve.broadcastBytes": "0",
    "spark.fraudsieve.hotKeyRows": "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    "spark.sql.files.maxPartitionBytes": "64k",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.stage.maxConsecutiveAttempts", "100")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """A session with ``LARGE_DATA_CONF``, in a time zone with DST and a half-hour UTC offset."""
    session = spark.newSession()
    for key, value in (
        LARGE_DATA_CONF | {"spark.sql.session.timeZone": "America/St_Johns"}
    ).items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """A data directory with about 1,000 transactions."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """A data directory with about 10,000 transactions, enough for statistical assertions."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_dirty_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
