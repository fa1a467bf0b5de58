"""Test that every report with a SQL specification returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import IllegalArgumentException

import fraudsieve
from fraudsieve.plans.ingestion import merges, quarantine
from fraudsieve.plans.profiling import charts
from fraudsieve.plans.scoring import imputation, saved_forests
from fraudsieve.reports import REPORTS
from fraudsieve.specifications import load_specification
from fraudsieve.streaming import (
    bursts,
    monitoring,
    new_devices,
    outcomes,
    scoring,
    sessions,
)
from tests.comparison import assert_same_table, run_sql

JOBS = (
    charts.profile_transactions,
    quarantine.quarantine_unusable_rows,
    merges.merge_feed_into_history,
    merges.merge_verdicts_into_labels,
    imputation.impute_and_score,
    saved_forests.backfill_daily_scores,
    scoring.stream_score_feed,
    monitoring.stream_profile,
    monitoring.stream_feed_health,
    bursts.stream_device_bursts,
    sessions.stream_device_sessions,
    new_devices.stream_new_devices,
    outcomes.stream_alert_outcomes,
)
RUNNABLE_BY_NAME = REPORTS | {job.__name__: job for job in JOBS}
SPECIFICATION_NAMES = sorted(
    file.stem for file in Path(fraudsieve.__file__).parent.glob("*/**/*.sql")
)

# Spark session and data directory fixture names for each test case.
CASES = {
    "sample": ("spark", "sample_dir"),
    "odd": ("strained_spark", "odd_dir"),
    "empty": ("spark", "empty_dir"),
}
ENCODER_FITTING_REPORTS = ("assembled_features", "one_hot_blocks")
COMPARISONS = [
    (case, name)
    for case in CASES
    for name in SPECIFICATION_NAMES
    if case != "empty" or name not in ENCODER_FITTING_REPORTS
]


@pytest.fixture(scope="module")
def results(request):
    """Yield futures for the selected reports, run concurrently as small jobs leave most cores idle."""

    def run_report(name, spark, data_dir):
        return RUNNABLE_BY_NAME[name](spark, data_dir).toArrow()

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["case"])
        for item in request.session.items
        if item.function is test_report_matches_its_sql
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, case): pool.submit(
            run_report, name, *map(request.getfixturevalue, CASES[case])
        )
        for name, case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("case", "name"), COMPARISONS)
def test_report_matches_its_sql(request, results, name, case):
    expected = run_sql(
        load_specification(name), request.getfixturevalue(CASES[case][1])
    )
    assert_same_table(results[name, case].result(), expected)


@pytest.mark.parametrize("name", ENCODER_FITTING_REPORTS)
def test_encoder_fit_raises_on_empty_input(spark, empty_dir, name):
    with pytest.raises(IllegalArgumentException, match="device_type"):
        RUNNABLE_BY_NAME[name](spark, empty_dir)
