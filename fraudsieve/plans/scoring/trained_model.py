"""Scoring jobs that load a trained model, classify transactions and write the predictions."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fraudsieve.models.fitting import (
    NotEnoughDataError,
    fit_forest,
    prepare_training_table,
)
from fraudsieve.models.predictions import prediction_report, predict_all_rows, score
from fraudsieve.operators.features import labelled_rows, usable_inputs
from fraudsieve.operators.sampling import sample_rows
from fraudsieve.plans.training.fraud_model import default_registry
from fraudsieve.schema import IDS, RAW_INPUTS
from fraudsieve.sources import tables
from fraudsieve.sources.csv_files import read_for_model
from fraudsieve.sources.model_store import model_load, model_save
from fraudsieve.sources.sinks import prediction_sink
from fraudsieve.sources.workspace import (
    materialize,
    scratch_folder,
    create_local_dataframe,
)

SCORING_COLUMNS = ("user_id", "device_id", *RAW_INPUTS)

_REPORT_SCHEMA = (
    "txn_id bigint, user_id bigint, device_id string, "
    "prediction_class string, probability array<double>"
)


def sample_usable_rows(df: DataFrame, n: int = 1, seed: int | None = None) -> DataFrame:
    """Return the ids and features of ``n`` valid rows, sampled uniformly at random."""
    return sample_rows(usable_inputs(df, *(c for c in IDS if c in df.columns)), n, seed)


def score_job(
    df: DataFrame, model_path: str, n: int = 1, seed: int | None = None
) -> DataFrame:
    """Return predictions for a random sample of ``n`` valid rows. Labels are not required.

    The sample is materialized before scoring, so the tasks that scan the input need no model.
    """
    sample = materialize(sample_usable_rows(df, n, seed))
    id_cols = [name for name in IDS if name in sample.columns]
    return prediction_report(score(model_load(model_path), sample), id_cols)


def run_scoring(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    n: int = 1,
    seed: int | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Run the scoring job on transactions in CSV or Parquet files."""
    df = read_for_model(spark, input_path, SCORING_COLUMNS, multi_line)
    return score_job(df, model_path, n, seed)


def run_scoring_into_store(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    store_path: str,
    run_no: int,
    n: int = 1,
    store_format: str = "parquet",
    multi_line: bool = False,
) -> DataFrame:
    """Run the scoring job and append its predictions to a store, tagged with ``run_no``."""
    report = run_scoring(spark, input_path, model_path, n, multi_line=multi_line)
    report = materialize(report.select(lit(run_no).alias("run_no"), "*"))
    prediction_sink(report, store_format, store_path)
    return report


def run_bulk_scoring(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    multi_line: bool = False,
) -> DataFrame:
    """Score CSV or Parquet files and write a result for every row, valid or not, to a new table."""
    df = read_for_model(spark, input_path, SCORING_COLUMNS, multi_line)
    predict_all_rows(model_load(model_path), df, IDS).write.parquet(output_path)
    return spark.read.parquet(output_path)


def score_feed_job(feed: DataFrame, model_path: str, store_path: str) -> None:
    """Append a prediction for every message to a Parquet store, with nulls for invalid messages."""
    report = predict_all_rows(model_load(model_path), feed, ["message_id", *IDS])
    prediction_sink(report, "parquet", store_path)


def run_feed_scoring(
    spark: SparkSession, data_dir: str, model_path: str, store_path: str
) -> DataFrame:
    """Score the feed, append the predictions to a store, and return the store's contents."""
    score_feed_job(tables.feed(spark, data_dir), model_path, store_path)
    return spark.read.parquet(store_path)


def save_untuned_model(history: DataFrame, model_path: str) -> None:
    """Train a forest with default hyperparameters on all valid rows and save it."""
    model_save(_fit_untuned(history), model_path)


def score_random_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify one random history row with the current model, falling back to an untuned one."""
    model_path = _resolve_model_path(spark, data_dir)
    if model_path is None:
        return create_local_dataframe(spark, [], _REPORT_SCHEMA)
    return run_scoring(spark, tables.history_path(data_dir), model_path)


def score_and_append_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two scoring runs on the history table to a new store and return its contents."""
    model_path = _resolve_model_path(spark, data_dir)
    if model_path is None:
        return create_local_dataframe(spark, [], f"run_no int, {_REPORT_SCHEMA}")
    store_path = scratch_folder(spark, "predictions")
    for run_no in (1, 2):
        run_scoring_into_store(
            spark, tables.history_path(data_dir), model_path, store_path, run_no
        )
    return spark.read.parquet(store_path)


def score_unlabelled_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the history table, save and reload the model, and store its feed predictions."""
    scratch_dir = scratch_folder(spark, "feed-scores")
    save_untuned_model(tables.history(spark, data_dir), f"{scratch_dir}/model")
    return run_feed_scoring(
        spark, data_dir, f"{scratch_dir}/model", f"{scratch_dir}/predictions"
    )


def _resolve_model_path(spark: SparkSession, data_dir: str) -> str | None:
    """Return the current model's path, training and promoting an untuned model if there is none.

    Returns None if there is no model and no valid row to train on.
    """
    registry = default_registry(spark, data_dir)
    if registry.current() is None:
        try:
            registry.promote(
                registry.register(_fit_untuned(tables.history(spark, data_dir)))
            )
        except NotEnoughDataError:
            return None
    return registry.current().model_path


def _fit_untuned(history: DataFrame) -> PipelineModel:
    return fit_forest(prepare_training_table(labelled_rows(history)))
