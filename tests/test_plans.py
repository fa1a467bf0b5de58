"""Test physical plan properties that matter at scale but are not visible in query results."""

import re

import pytest

from fraudsieve.reports import REPORTS
from tests.comparison import physical_plan


@pytest.fixture
def plan(spark, small_dir):
    return lambda name: physical_plan(REPORTS[name](spark, small_dir))


def plan_operators(plan: str) -> list[str]:
    """Return the plan's operator names, from the scans upwards."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("class_counts", "flagged_fraud:string"),
        ("avg_amount_by_weekday", "timestamp:string,transaction_amount:double"),
        ("split_and_folds", "txn_id:bigint,flagged_fraud:string"),
        ("approx_heavy_devices", "device_id:string"),
    ],
)
def test_scans_prune_unused_columns(plan, name, columns):
    assert re.findall(r"ReadSchema: struct<(.*)>", plan(name)) == [columns]


def test_feature_preparation_avoids_shuffles_and_python_udfs(plan):
    assert set(plan_operators(plan("prepared_features"))) <= {
        "Scan",
        "ColumnarToRow",
        "Project",
    }


def test_random_row_avoids_sort_and_shuffle(plan):
    operators = plan_operators(plan("random_row"))
    assert "TakeOrderedAndProject" in operators
    assert not {"Sort", "Exchange"} & set(operators)


def test_scoring_parses_once_and_shuffles_only_its_result(plan):
    plan_text = plan("score_saved_forest")
    expensive_operators = [
        name
        for name in plan_operators(plan_text)
        if name in ("Scan", "ArrowEvalPython", "Exchange")
    ]
    assert expensive_operators == ["Scan", "ArrowEvalPython", "Exchange"]
    assert plan_text.count("regexp_extract(") == 4


def test_review_queue_applies_window_group_limit_before_shuffle(plan):
    assert plan_operators(plan("daily_review_queue")).count("WindowGroupLimit") == 2


@pytest.mark.parametrize(
    "name", ["user_velocity", "impossible_travel", "amount_against_history"]
)
def test_user_windows_use_blocks(plan, name):
    window_specs = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe", plan(name)
    )
    assert window_specs
    assert all("_block" in spec for spec in window_specs)
