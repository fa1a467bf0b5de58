"""Batch scoring of the history table with a saved forest, in one run or as a resumable backfill."""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from fraudsieve.functions.labels import is_alert, probability_class
from fraudsieve.functions.times import event_date
from fraudsieve.models.forest import Forest
from fraudsieve.models.forest_scores import CHALLENGER, load_saved_forest
from fraudsieve.operators.features import usable_inputs
from fraudsieve.operators.records import deduplicate_transactions
from fraudsieve.operators.reshape import with_columns_evaluated_once
from fraudsieve.schema import IDS
from fraudsieve.sources import filesystem, tables
from fraudsieve.sources.dated_table import DatedTable
from fraudsieve.sources.workspace import scratch_folder

DATES_PER_COMMIT = 7

_DAILY_SCORES_SCHEMA = (
    "txn_id bigint, user_id bigint, device_id string, "
    "prediction_class string, fraud_probability double, event_date date"
)


def classify_transactions(df: DataFrame, forest: Forest, *extra_cols: str) -> DataFrame:
    """Return ids, ``extra_cols``, predicted class and fraud probability per valid transaction."""
    return _classify_inputs(usable_inputs(df, *IDS, *extra_cols), forest, *extra_cols)


def daily_scores_table(spark: SparkSession, path: str) -> DatedTable:
    """Return the backfill table, whose date partitions can be read or overwritten individually."""
    return DatedTable(spark, path, _DAILY_SCORES_SCHEMA)


def backfill(
    history: DataFrame,
    forest: Forest,
    store: DatedTable,
    dates_per_commit: int = DATES_PER_COMMIT,
) -> None:
    """Score the dates missing from the store, newest first, in batches of ``dates_per_commit``.

    The history is scanned once to stage the pending features, partitioned by date. Each batch
    then reads only its own partitions, and an interruption loses at most one uncommitted batch.
    """
    spark = history.sparkSession
    staging_dir = scratch_folder(history.sparkSession, "by-date")
    with_dates = with_columns_evaluated_once(history, event_date=event_date()).dropna(
        subset="event_date"
    )
    pending = with_dates.filter(~col("event_date").isin(sorted(store.finished_dates())))
    inputs = usable_inputs(pending, *IDS, "event_date").hint("rebalance", "event_date")
    inputs.write.parquet(staging_dir, partitionBy="event_date")

    reader = spark.read.schema(inputs.schema).option("basePath", staging_dir)
    partition_dirs = [
        f"{staging_dir}/{name}"
        for name in filesystem.children(spark, staging_dir)
        if "=" in name
    ]
    for batch in batched(reversed(partition_dirs), dates_per_commit):
        store.replace(_classify_inputs(reader.parquet(*batch), forest, "event_date"))


def run_backfill(
    spark: SparkSession,
    data_dir: str,
    store_path: str,
    model_name: str = CHALLENGER,
    dates_per_commit: int = DATES_PER_COMMIT,
) -> DataFrame:
    """Start or resume a backfill of the history, and summarise each date in the store.

    Committed dates are never rescored, so each model needs its own store.
    """
    store = daily_scores_table(spark, store_path)
    forest = load_saved_forest(spark, data_dir, model_name)
    backfill(tables.history(spark, data_dir), forest, store, dates_per_commit)
    return (
        store.read()
        .groupBy("event_date")
        .agg(
            count("*").alias("txns"),
            count_if(is_alert("fraud_probability")).alias("alerts"),
            avg("fraud_probability").alias("mean_probability"),
            F.min("txn_id").alias("min_txn_id"),
            F.max("txn_id").alias("max_txn_id"),
        )
    )


def score_saved_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid transaction in the history table with the champion."""
    return classify_transactions(
        tables.history(spark, data_dir), load_saved_forest(spark, data_dir)
    )


def backfill_daily_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the history table with the challenger and write the scores to a new store."""
    return run_backfill(spark, data_dir, scratch_folder(spark, "backfill"))


def _classify_inputs(inputs: DataFrame, forest: Forest, *extra_cols: str) -> DataFrame:
    columns = ("user_id", "device_id", *extra_cols)
    scored = deduplicate_transactions(
        inputs, *columns, fraud_probability=forest.probability()
    )
    predicted = probability_class("fraud_probability").alias("prediction_class")
    return scored.select("txn_id", *columns, predicted, "fraud_probability")
