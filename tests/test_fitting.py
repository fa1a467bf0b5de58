"""Tests that fits sharing computation produce the same models as independent fits."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)

from fraudsieve.models import fitting
from fraudsieve.models.fitting import prepare_training_table
from fraudsieve.models.predictions import fraud_probability, roc_auc, score
from fraudsieve.operators.features import labelled_transactions
from fraudsieve.operators.sampling import fold_column
from fraudsieve.schema import NUMERIC_FEATURES
from fraudsieve.sources import tables
from tests.builders import csv_line, txn, write_tables


def noisy_history() -> list[dict]:
    """Return synthetic transactions with enough label noise to produce deep trees."""
    rng = random.Random(3)
    return [
        txn(
            txn_id,
            anomaly_score=(risk := rng.random()),
            transaction_amount=float(rng.randrange(500)),
            currency=rng.choice(["EUR", "USD", "JPY"]),
            flagged_fraud="yes" if rng.random() < risk else "no",
        )
        for txn_id in range(300)
    ]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("noisy"), device_txns=noisy_history())


@pytest.fixture(scope="module")
def txns(spark, data_dir):
    return labelled_transactions(tables.history(spark, data_dir))


@pytest.fixture
def job_paths(tmp_path) -> list[str]:
    """Write the history as a CSV file and return the input, model and metrics paths."""
    history = noisy_history()
    lines = [csv_line(history[0]), *(csv_line(row.values()) for row in history)]
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "history.csv").write_text("\n".join(lines) + "\n")
    return [str(tmp_path / name) for name in ("files", "model", "metrics")]


@pytest.fixture
def grown(monkeypatch) -> list[tuple[int, int]]:
    """Record the tree count and maximum depth of every fitted forest."""
    sizes = []
    original_fit = RandomForestClassifier._fit

    def fit_spy(estimator, df):
        sizes.append((estimator.getNumTrees(), estimator.getMaxDepth()))
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestClassifier, "_fit", fit_spy)
    return sizes


def test_each_tree_batch_reads_all_rows_grouped_by_category(txns, monkeypatch):
    train_df = prepare_training_table(txns.union(txns))
    fit_inputs = []
    original_fit = RandomForestClassifier._fit

    def fit_spy(estimator, df):
        fit_inputs.append(df.collect())
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestClassifier, "_fit", fit_spy)
    monkeypatch.setattr(fitting, "_FULL_TASK_ROWS", 100)
    parallelism = train_df.sparkSession.sparkContext.defaultParallelism
    model = fitting.fit_forest_in_batches(train_df, 12, 2, fits=parallelism)

    first, second = fit_inputs
    assert first == second
    assert Counter(first) == Counter(
        model.transform(train_df).select("features", "label").collect()
    )
    categories = [
        tuple(row.features.toArray()[len(NUMERIC_FEATURES) :]) for row in first
    ]
    assert len(list(groupby(categories))) == len(set(categories)) == 3
