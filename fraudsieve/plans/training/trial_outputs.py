"""Reports that write each output type to shared storage and read it back.

These preview what downstream consumers will get, without waiting for a full training run.
"""

import time

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from fraudsieve.models.export import export_nodes
from fraudsieve.models.fitting import fit_forest, split_train_test
from fraudsieve.models.predictions import predict_all_rows, roc_auc, score
from fraudsieve.operators.features import labelled_transactions
from fraudsieve.plans.scoring.saved_forests import score_saved_forest
from fraudsieve.plans.scoring.trained_model import save_untuned_model
from fraudsieve.sources import tables
from fraudsieve.sources.model_store import model_load
from fraudsieve.sources.sinks import METRICS_SCHEMA, metrics_sink, prediction_sink
from fraudsieve.sources.workspace import scratch_folder


def saved_model_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the trees and vocabularies of a saved untuned model as a node table."""
    return export_nodes(spark, _save_and_reload_model(spark, data_dir), "saved")


def loaded_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload an untuned model, then return its predictions for every history row."""
    model = _save_and_reload_model(spark, data_dir)
    return predict_all_rows(model, tables.history(spark, data_dir), ["txn_id"])


def stored_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an untuned model, write its metrics to CSV and read them back."""
    train_df, test_df = split_train_test(
        labelled_transactions(tables.history(spark, data_dir))
    )
    start_time = time.perf_counter()
    model = fit_forest(train_df)
    training_seconds = time.perf_counter() - start_time
    path = scratch_folder(spark, "metrics")
    metrics_sink(spark, roc_auc(score(model, test_df)), training_seconds, path)
    return spark.read.csv(path, METRICS_SCHEMA, header=True)


def stored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the champion model's predictions on the history to JSON and read them back."""
    predictions_df = score_saved_forest(spark, data_dir)
    path = scratch_folder(spark, "documents")
    prediction_sink(predictions_df, "json", path)
    return spark.read.json(path, predictions_df.schema)


def _save_and_reload_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    path = scratch_folder(spark, "model")
    save_untuned_model(tables.history(spark, data_dir), path)
    return model_load(path)
