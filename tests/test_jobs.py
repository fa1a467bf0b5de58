"""End-to-end tests that run jobs through the CLI on CSV files."""

import inspect
from pathlib import Path

import pytest

from fraudsieve import cli
from fraudsieve.models.forest import load_forests
from fraudsieve.plans.scoring.saved_forests import classify_transactions
from fraudsieve.plans.scoring.trained_model import save_untuned_model
from fraudsieve.reports import REPORTS
from fraudsieve.sources import tables
from tests.builders import csv_line, make_dataframe, message, txn, write_tables
from tests.comparison import select, collect_sorted_tuples


def run_cli(*args: str, **options) -> None:
    cli.main(
        [
            *args,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_exported_forest_matches_model_on_row_with_string_ids(spark, odd_dir, tmp_path):
    model_path, nodes_path, scores_path = (
        tmp_path / name for name in ("model", "nodes", "scores")
    )
    save_untuned_model(tables.history(spark, odd_dir), str(model_path))
    row = txn(1, user_id="u-7", frequency="1.0", currency="never seen")
    (tmp_path / "row.csv").write_text(f"{csv_line(row)}\n{csv_line(row.values())}\n")
    run_cli(
        "score-all", input=tmp_path / "row.csv", model=model_path, output=scores_path
    )
    run_cli("export", model=model_path, model_name="champion", store=nodes_path)
    with pytest.raises(SystemExit, match="already has"):
        run_cli("export", model=model_path, model_name="champion", store=nodes_path)

    (forest,) = load_forests(spark.read.parquet(str(nodes_path))).values()
    exported = classify_transactions(
        make_dataframe(spark, [txn(1, currency="never seen")]), forest
    ).first()
    (scored,) = spark.read.parquet(str(scores_path)).collect()
    assert scored.user_id == "u-7"
    assert scored.probability[1] == pytest.approx(exported.fraud_probability, abs=1e-9)


@pytest.fixture
def uploads(tmp_path) -> Path:
    """Write CSVs with 3 fraud rows, 20 other usable rows and a deliberate error of each type."""
    rows = [txn(i, anomaly_score=0.9, flagged_fraud="yes") for i in range(3)]
    rows += [*map(txn, range(3, 23)), txn(23, location=""), txn(24, user_id="u-7")]
    unlabelled = {
        name: value for name, value in txn("007").items() if name != "flagged_fraud"
    }
    (tmp_path / "uploads").mkdir()
    for name, file_rows in (
        ("a.csv", rows),
        ("b.csv", [dict(reversed(unlabelled.items()))]),
    ):
        lines = [
            csv_line(file_rows[0]),
            *(csv_line(row.values()) for row in file_rows),
            "cut,short",
        ]
        (tmp_path / "uploads" / name).write_text("\n".join(lines))
    return tmp_path / "uploads"


def test_row_is_unscored_only_if_nulls_cannot_be_imputed_from_history(spark, tmp_path):
    history = [
        txn(i, anomaly_score=x, currency=None) for i, x in enumerate([0.9, 0.6, None])
    ]
    feed = [message(1, 1, anomaly_score=None), message(2, 2, currency=None)]
    common_options = {
        "data": write_tables(tmp_path, device_txns=history, txn_feed=feed)
    }
    run_cli("learn-fills", **common_options, fills=tmp_path / "fills")
    run_cli(
        "score-filled",
        **common_options,
        fills=tmp_path / "fills",
        output=tmp_path / "scores",
    )
    scores = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/scores").drop("fraud_probability")
    )
    assert scores == [(1, ["anomaly_score"], "Fraud"), (2, ["currency"], None)]


def test_report_command_saves_named_report(spark, small_dir, tmp_path):
    run_cli("report", "class_counts", data=small_dir, output=tmp_path / "report")
    saved_df = spark.read.parquet(str(tmp_path / "report"))
    assert collect_sorted_tuples(saved_df) == collect_sorted_tuples(
        REPORTS["class_counts"](spark, small_dir)
    )


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_command_help_includes_docstring(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.parse_command([command, "--help"])
    assert inspect.getdoc(cli.COMMANDS[command]) in capsys.readouterr().out
