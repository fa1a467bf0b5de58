"""Tests that the untuned model's reports are consistent with each other on dirty data."""

import numpy as np
import pandas as pd
import pytest

from fraudsieve.models.fitting import run_in_parallel
from fraudsieve.reports import BY_SUBJECT, REPORTS
from fraudsieve.schema import CATEGORIES
from fraudsieve.specifications import load_specification
from tests.builders import make_dirty_tables, write_tables
from tests.comparison import assert_same_table, run_sql, select


@pytest.fixture(scope="module")
def results(spark, odd_dir) -> dict:
    reports = [*BY_SUBJECT["the untuned model"], *BY_SUBJECT["trial outputs"]]
    reports.append(REPORTS["grid_forest_sizes"])
    tables = run_in_parallel(
        spark, lambda report: report(spark, odd_dir).toArrow(), reports
    )
    return {
        report.__name__: table for report, table in zip(reports, tables, strict=True)
    }


@pytest.fixture(scope="module")
def scores(results) -> pd.DataFrame:
    return results["holdout_scores"].to_pandas().set_index("txn_id").sort_index()


def score_forest_in_sql(nodes, directory) -> pd.Series:
    """Return each dirty transaction's fraud probability, scored with the given node table."""
    data_dir = write_tables(
        directory, **make_dirty_tables(), forest_nodes=nodes.to_pylist()
    )
    return select("FROM scored_txns", data_dir).set_index("txn_id").probability


def test_holdout_scores_match_sql_scoring_of_forest_structure(
    results, scores, tmp_path
):
    expected = score_forest_in_sql(results["forest_structure"], tmp_path)
    assert 0.1 < len(scores) / len(expected) < 0.3
    assert list(scores.fraud_probability) == pytest.approx(
        list(expected[scores.index]), abs=1e-9
    )


def test_loaded_model_scores_match_sql_scoring_of_saved_nodes(results, tmp_path):
    expected = score_forest_in_sql(results["saved_model_nodes"], tmp_path)
    report = results["loaded_model_report"].to_pandas()
    assert (report.scored == report.txn_id.isin(expected.index)).all()
    scored = report[report.scored]
    actual = np.stack(scored.probability)[:, 1]
    assert actual == pytest.approx(list(expected[scored.txn_id]), abs=1e-9)


def test_predictions_round_trip_through_document_store(results, odd_dir):
    expected = run_sql(load_specification("score_saved_forest"), odd_dir)
    assert_same_table(results["stored_predictions"], expected)
