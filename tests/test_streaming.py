"""Test that streaming results match batch results despite out-of-order input and restarts."""

import random
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from fraudsieve.schema import FEED, VERDICTS
from fraudsieve.sources import tables
from fraudsieve.specifications import load_specification
from fraudsieve.streaming import (
    bursts,
    monitoring,
    new_devices,
    outcomes,
    scoring,
    sessions,
)
from fraudsieve.streaming.launch import run_stream
from tests.builders import format_timestamp, make_dataframe, message, verdict
from tests.comparison import assert_matches_sql, select, collect_sorted_tuples
from tests.faults import stopped_at_commit

# Job name -> (input table, result reader, SQL specification name).
JOBS = {
    "scoring": ("txn_feed", scoring.read_predictions, "stream_score_feed"),
    "profile": ("device_txns", monitoring.read_profile, "stream_profile"),
    "feed-health": ("txn_feed", monitoring.read_feed_health, "stream_feed_health"),
    "bursts": ("txn_feed", bursts.read_bursts, "stream_device_bursts"),
    "sessions": ("txn_feed", sessions.read_sessions, "stream_device_sessions"),
    "new-devices": ("txn_feed", new_devices.read_new_devices, "stream_new_devices"),
    "outcomes": ("txn_feed", outcomes.read_outcomes, "stream_alert_outcomes"),
}


def write_random_half(
    data_dir: str, table_name: str, output_dir: Path, half_index: int
) -> None:
    """Write a random half of a table's rows to a directory so that duplicates span both batches."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    shuffled_indices = random.Random(5).sample(range(len(table)), len(table))
    output_dir.mkdir(exist_ok=True)
    pq.write_table(
        table.take(shuffled_indices[half_index::2]),
        output_dir / f"{half_index}.parquet",
    )


@pytest.fixture
def catch_up(spark, odd_dir, tmp_path):
    def run_job(job: str) -> None:
        paths = (
            f"{tmp_path}/input",
            f"{tmp_path}/job",
            odd_dir,
            f"{tmp_path}/verdicts",
        )
        run_stream(spark, job, *paths)

    return run_job


@pytest.fixture
def land(spark, tmp_path):
    def append_rows(
        rows: list[dict], table_name: str = "txn_feed", subdir: str = "input"
    ) -> None:
        make_dataframe(spark, rows, table_name).write.parquet(
            f"{tmp_path}/{subdir}", mode="append"
        )

    return append_rows


@pytest.mark.parametrize("job", JOBS)
def test_processing_is_exactly_once_with_failures_before_and_after_commit(
    spark, odd_dir, tmp_path, catch_up, job
):
    table_name, read_result, spec_name = JOBS[job]
    for half_index in (0, 1):
        write_random_half(odd_dir, table_name, tmp_path / "input", half_index)
        write_random_half(odd_dir, "fraud_verdicts", tmp_path / "verdicts", half_index)
        with stopped_at_commit(just_after=half_index == 0):
            catch_up(job)
        catch_up(job)
    result_df = read_result(spark, f"{tmp_path}/job")
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, load_specification(spec_name), odd_dir)


def test_late_message_merges_sessions_across_midnight(spark, tmp_path, catch_up, land):
    def collect_sessions() -> list[tuple]:
        sessions_df = sessions.read_sessions(spark, f"{tmp_path}/job")
        return collect_sorted_tuples(
            sessions_df.selectExpr(
                "timestampdiff(MINUTE, session_start, session_end)", "txns"
            )
        )

    land(
        [
            message(i, i, timestamp=format_timestamp(minute))
            for i, minute in enumerate((-45, -15, 45, 76))
        ]
    )
    catch_up("sessions")
    assert collect_sessions() == [(0, 1), (0, 1), (30, 2)]
    land([message(9, txn_id=0, timestamp=format_timestamp(15))])
    catch_up("sessions")
    assert collect_sessions() == [(0, 1), (90, 3)]


def test_long_running_session_rereads_only_overlapping_rows(
    spark, tmp_path, catch_up, land
):
    original_logged, rows_read = sessions._logged, []

    def spy_logged(*args):
        df = original_logged(*args)
        rows_read[-1] += df.count()
        return df

    with patch.object(sessions, "_logged", spy_logged):
        for batch_start in range(0, 2000, 500):
            rows_read.append(0)
            txn_ids = range(batch_start - 3, batch_start + 500)
            land([message(i, i, timestamp=format_timestamp(10 * i)) for i in txn_ids])
            catch_up("sessions")

    assert rows_read == [0, 3, 3, 3]
    assert collect_sorted_tuples(
        sessions.read_sessions(spark, f"{tmp_path}/job"), "txns"
    ) == [(2003,)]


def test_verdict_matches_only_within_seven_day_window(spark, tmp_path, catch_up, land):
    week_minutes = 7 * 24 * 60
    land([message(i, i, anomaly_score=0.9) for i in (1, 2, 3)])
    land(
        [verdict(1, 1, -0.01, "yes"), verdict(2, 2, 0, None)],
        "fraud_verdicts",
        "verdicts",
    )
    catch_up("outcomes")
    boundary_verdict = verdict(3, 2, week_minutes, "No")
    late_verdict = verdict(4, 3, week_minutes + 0.01, "yes")
    land([boundary_verdict, late_verdict], "fraud_verdicts", "verdicts")
    catch_up("outcomes")
    actual = collect_sorted_tuples(
        outcomes.read_outcomes(spark, f"{tmp_path}/job"), "txn_id", "outcome"
    )
    assert actual == [(1, "undecided"), (2, "cleared"), (3, "undecided")]


def state_keys(spark, job_dir: str) -> list[DataFrame]:
    """Return the state store (and shuffle) keys of the bursts count and deduplication operators."""
    reader = spark.read.format("statestore")
    return [
        reader.load(f"{job_dir}/checkpoint", operatorId=i).select("key.*")
        for i in (0, 1)
    ]


def test_burst_state_keys_are_bigint_or_boolean_except_device_id(
    spark, tmp_path, catch_up, land
):
    land([message(i, i) for i in range(50)])
    catch_up("bursts")
    count_keys_df, dedup_keys_df = state_keys(spark, f"{tmp_path}/job")
    for keys_df in (count_keys_df, dedup_keys_df):
        assert {dtype for _, dtype in keys_df.drop("device_id").dtypes} <= {
            "bigint",
            "boolean",
        }
    assert (count_keys_df.count(), dedup_keys_df.count()) == (2, 2 * 51)


def test_bursts_count_distinct_non_null_ids(spark, tmp_path, catch_up, land):
    before_epoch = "31-12-1969 23:59"
    at_epoch = "01-01-1970 00:00"
    land([message(i, i % 5, user_id=None, timestamp=before_epoch) for i in range(10)])
    land([message(i, i, device_id=None, timestamp=before_epoch) for i in range(10, 15)])
    land([message(i, i, timestamp=None) for i in range(15, 20)])
    catch_up("bursts")
    land(
        [
            message(20 + user_id, txn_id=1, user_id=user_id, timestamp=at_epoch)
            for user_id in (1, 2)
        ]
    )
    catch_up("bursts")
    bursts_df = bursts.read_bursts(spark, f"{tmp_path}/job")
    assert collect_sorted_tuples(
        bursts_df.selectExpr("device_id", "unix_seconds(window_start)", "txns", "users")
    ) == [
        ("d", -600, 5, 0),
        ("d", -300, 5, 2),
    ]


def test_run_stream_error_names_missing_input(spark, tmp_path):
    with pytest.raises(ValueError, match="data folder"):
        run_stream(spark, "scoring", str(tmp_path), f"{tmp_path}/job")
