"""Test that upload scoring returns a result for every accepted line without redundant reads."""

import pytest

from fraudsieve.plans.scoring.uploads import run_upload_scoring
from fraudsieve.sources import tables
from tests.builders import csv_line, txn
from tests.comparison import collect_sorted_tuples

HEADER = csv_line(txn(0))
ALERT_LINE = csv_line(txn("007", user_id="u-7", anomaly_score=0.9).values())


@pytest.fixture
def score(empty_dir, tmp_path):
    def score_files(spark, files: dict[str, list[str]]):
        (tmp_path / "landing").mkdir()
        for name, lines in files.items():
            (tmp_path / "landing" / name).write_text("\r\n".join(lines))
        paths = (
            f"{tmp_path}/landing",
            tables.forests_path(empty_dir),
            f"{tmp_path}/store",
        )
        return run_upload_scoring(spark, *paths)

    return score_files


def test_keeps_duplicates_and_null_ids_and_drops_malformed_lines(strained_spark, score):
    # Synthetic data with deliberately malformed lines and headers.
    null_ids_line = csv_line(txn(None, user_id=None, device_id=None).values())
    files = {
        "a.csv": [
            HEADER,
            ALERT_LINE,
            "",
            ALERT_LINE,
            HEADER,
            ALERT_LINE[:30],
            null_ids_line,
        ],
        "bare.csv": [HEADER],
        "blank.csv": ["", HEADER, ALERT_LINE],
        "empty.csv": [],
        "ids.csv": ["USER_ID,txn_id", " u,007"],
    }
    assert collect_sorted_tuples(
        score(strained_spark, files).drop("fraud_probability")
    ) == [
        ("a.csv", 2, "007", "u-7", "d", "Fraud"),
        ("a.csv", 4, "007", "u-7", "d", "Fraud"),
        ("a.csv", 7, None, None, None, "Not Fraud"),
        ("ids.csv", 2, "007", " u", None, None),
    ]
