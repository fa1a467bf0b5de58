"""Tests for reports that train, sample or estimate: exact where possible, otherwise within bounds.

Each report runs on the sample data and on dirty data. The dirty data has random labels, so
predictive performance is checked only on the sample data.
"""

import math

import numpy as np
import pandas as pd
import pytest
from fraudsieve.plans.anomalies.outliers import (
    BEHAVIOUR_FEATURES,
    score_mahalanobis_distance,
)
from fraudsieve.plans.profiling.devices import (
    estimate_active_counts,
    find_heavy_hitter_devices,
)
from fraudsieve.plans.scoring import trained_model
from fraudsieve.plans.training.baseline import train_baseline_model
from fraudsieve.plans.training.promotion import retrain_and_promote
from fraudsieve.reports import REPORTS
from fraudsieve.schema import INPUTS, NUMERIC_FEATURES
from fraudsieve.sources import tables
from tests.builders import make_dataframe, message, txn
from tests.comparison import run_sql, select, collect_sorted_tuples

report = pytest.mark.report


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def learnable(data_dir, sample_dir) -> bool:
    return data_dir == sample_dir


@pytest.fixture(scope="module")
def rows(data_dir) -> pd.DataFrame:
    return select("FROM history_rows ORDER BY txn_id", data_dir)


@pytest.fixture(scope="module")
def usable(rows) -> pd.DataFrame:
    txns = rows[rows.usable].drop_duplicates("txn_id").reset_index(drop=True)
    return txns.astype(dict.fromkeys(NUMERIC_FEATURES, float))


@pytest.fixture(scope="module")
def deliveries(data_dir) -> pd.DataFrame:
    query = "FROM deliveries LEFT JOIN final_verdicts USING (txn_id) WHERE usable"
    return select(query, data_dir)


@pytest.fixture(scope="module")
def probabilities(data_dir):
    """Return a reference scorer for pandas DataFrames that recursively walks the saved trees."""
    saved_nodes = run_sql("FROM forest_nodes", data_dir).to_pandas().itertuples()
    nodes = {
        (node.model_name, node.tree_no, node.node_no): node for node in saved_nodes
    }

    def walk(columns: dict, tree: tuple, node_no: int):
        node = nodes[*tree, node_no]
        if node.node_kind == "leaf":
            return node.seen_frauds / node.seen_rows
        x = columns[node.feature]
        go_right = (
            x > node.threshold if node.node_kind == "number" else x == node.category
        )
        return np.where(
            go_right, *(walk(columns, tree, i) for i in (node.right_no, node.left_no))
        )

    def predict_proba(txns: pd.DataFrame, model: str = "champion") -> np.ndarray:
        columns = {name: txns[name].to_numpy() for name in INPUTS}
        trees = sorted({key[:2] for key in nodes if key[0] == model})
        return np.round(sum(walk(columns, tree, 0) for tree in trees) / len(trees), 9)

    return predict_proba


def is_plausible(count: int, trials: int, p: float) -> bool:
    return abs(count - trials * p) <= 5 * math.sqrt(trials * p * (1 - p))


def rank_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    n_pos = labels.sum()
    return (
        (ranks[labels == 1].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (len(labels) - n_pos)
    )


def assert_valid_predictions(predictions: pd.DataFrame) -> None:
    class_probs = np.stack(predictions.probability)
    assert class_probs.min() >= 0
    assert class_probs.sum(axis=1) == pytest.approx(1, abs=1e-9)
    expected_classes = np.where(
        class_probs[:, 1] > class_probs[:, 0], "Fraud", "Not Fraud"
    )
    assert (predictions.prediction_class == expected_classes).all()


def test_sketches_stay_within_error_bounds_when_cardinality_exceeds_capacity(spark):
    skew_sql = "if(id % 3 = 0, 'third', if(id % 150 = 1, 'heavy', if(id % 300 = 2, 'light', NULL)))"
    traffic = spark.range(180_000).selectExpr(
        f"coalesce({skew_sql}, string(id)) AS device_id",
        "id % 90000 AS user_id",
        "array('01-07-2024', '30-07-2024', '31-07-2024')[int(id div 60000)] AS timestamp",
    )
    heavy_hitters = dict(
        collect_sorted_tuples(
            find_heavy_hitter_devices(traffic), "device_id", "estimated_messages"
        )
    )
    assert heavy_hitters == pytest.approx({"third": 60_000, "heavy": 1200}, abs=180)
    active = collect_sorted_tuples(
        estimate_active_counts(traffic), "event_date", "users", "users_30d"
    )
    expected = [60_000, 60_000, 60_000, 90_000, 60_000, 90_000]
    assert [count for day in active for count in day[1:]] == pytest.approx(
        expected, rel=0.05
    )
    active_with_duplicates = estimate_active_counts(
        traffic.union(traffic).repartition(3)
    )
    assert (
        collect_sorted_tuples(
            active_with_duplicates, "event_date", "users", "users_30d"
        )
        == active
    )


def test_mahalanobis_distance_is_null_for_collinear_features(spark):
    values = (
        np.random.default_rng(9).integers(0, 50, (30, len(BEHAVIOUR_FEATURES))).tolist()
    )
    history = [
        txn(i, **dict(zip(BEHAVIOUR_FEATURES, row, strict=True)))
        for i, row in enumerate(values)
    ]
    history = [row | {"click_rate": row["frequency"] / 3} for row in history]
    feed = make_dataframe(spark, [message(1, 99)], "txn_feed")
    assert collect_sorted_tuples(
        score_mahalanobis_distance(make_dataframe(spark, history), feed)
    ) == [(99, None, None)]


@pytest.mark.parametrize(
    ("job", "row_count"),
    [
        (trained_model.score_random_record, 0),
        (trained_model.score_and_append_prediction, 0),
        (REPORTS["logistic_scorecard"], 0),
        (REPORTS["binned_roc_curve"], 0),
        (REPORTS["partial_dependence"], 0),
        (REPORTS["device_behaviour_clusters"], 0),
        (REPORTS["random_review_sample"], 0),
        (REPORTS["approx_heavy_devices"], 0),
        (REPORTS["approx_measure_quantiles"], 0),
        (REPORTS["bootstrap_auc_errors"], 3),
        (REPORTS["permutation_importance"], 20),
    ],
)
def test_empty_input_returns_no_rows_or_null_metrics(spark, empty_dir, job, row_count):
    actual = job(spark, empty_dir).collect()
    assert [set(row[1:]) for row in actual] == [{None}] * row_count
