"""Baseline training job: an untuned forest on five numeric features to benchmark the fraud model."""

from collections import Counter

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fraudsieve.functions.columns import all_of
from fraudsieve.functions.numbers import is_finite
from fraudsieve.models.fitting import NotEnoughDataError, prepare_training_table
from fraudsieve.models.predictions import accuracy
from fraudsieve.models.stages import assemble_features, index_label, random_forest
from fraudsieve.operators.sampling import TEST, TRAIN, random_split_column
from fraudsieve.sources import tables
from fraudsieve.sources.csv_files import read_for_model
from fraudsieve.sources.model_store import model_save
from fraudsieve.sources.workspace import scratch_folder, create_local_dataframe

# Features and tree count of the baseline forest.
BASELINE_MEASURES = (
    "transaction_amount",
    "frequency",
    "response_time",
    "anomaly_score",
    "fraud_risk_score",
)
BASELINE_TREES = 50

_COLUMNS = (*BASELINE_MEASURES, "flagged_fraud")
_REPORT_SCHEMA = (
    "accuracy double, class_labels array<string>, "
    "train_rows bigint, test_rows bigint, skipped_rows bigint"
)


def baseline_job(df: DataFrame, model_path: str) -> DataFrame:
    """Train and evaluate on an 80/20 split of the complete rows, overwriting the saved model.

    Each distinct raw flag value is a separate class. ``class_labels`` lists them by prediction
    index, most frequent first. A label unseen during training counts as a misclassification.
    """
    is_complete = (
        all_of(map(is_finite, BASELINE_MEASURES)) & col("flagged_fraud").isNotNull()
    )
    table = prepare_training_table(
        df.select(*_COLUMNS, random_split_column(is_complete).alias("side"))
    )
    split_counts = Counter(dict(table.groupBy("side").count().collect()))
    train, test = (table.filter(col("side") == split) for split in (TRAIN, TEST))
    if not split_counts[TRAIN]:
        raise NotEnoughDataError("There are no complete rows to learn from")

    stages = [
        index_label(handle_invalid="keep"),
        assemble_features(BASELINE_MEASURES),
        random_forest(numTrees=BASELINE_TREES),
    ]
    model = Pipeline(stages=stages).fit(train)
    model_save(model, model_path)

    class_labels = list(model.stages[0].labelsArray[0])
    row_counts = (split_counts[TRAIN], split_counts[TEST], split_counts[None])
    report_row = (accuracy(model.transform(test)), class_labels, *row_counts)
    return create_local_dataframe(df.sparkSession, [report_row], _REPORT_SCHEMA)


def run_baseline(
    spark: SparkSession, input_path: str, model_path: str, multi_line: bool = False
) -> DataFrame:
    """Run the baseline job on transactions in CSV or Parquet files."""
    return baseline_job(
        read_for_model(spark, input_path, _COLUMNS, multi_line), model_path
    )


def train_baseline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the baseline job end to end on the history table."""
    return run_baseline(
        spark, tables.history_path(data_dir), scratch_folder(spark, "baseline")
    )
