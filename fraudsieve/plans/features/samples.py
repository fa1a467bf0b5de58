"""Reproducible splits, folds and samples of the history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, when

from fraudsieve.functions.labels import binary_label
from fraudsieve.operators.records import deduplicate_transactions
from fraudsieve.operators.sampling import (
    SEED,
    fold_column,
    is_training,
    sample_rows,
    sample_distinct,
    train_test_split,
)
from fraudsieve.sources import tables

_SAMPLED_COLUMNS = (
    "user_id",
    "device_id",
    "timestamp",
    "transaction_amount",
    "flagged_fraud",
)


def assign_splits_and_folds(history: DataFrame, seed: int = SEED) -> DataFrame:
    """Return ``txn_id, label, side, fold`` for an 80/20 split with three training folds."""
    is_train = is_training("txn_id", seed=seed)
    return deduplicate_transactions(history, label=binary_label()).withColumns(
        {
            "side": when(is_train, "train").otherwise("test"),
            "fold": when(is_train, fold_column("txn_id", seed=seed)),
        }
    )


def sample_transactions(
    history: DataFrame, size: int = 100, seed: int = SEED
) -> DataFrame:
    """Sample distinct transactions uniformly for spot checks, regardless of duplicate rows."""
    return sample_distinct(
        history.select("txn_id", *_SAMPLED_COLUMNS), size, "txn_id", seed
    )


def split_and_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train/test and fold assignment of each transaction in the history."""
    return assign_splits_and_folds(tables.history(spark, data_dir))


def random_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 100 transactions from the history."""
    return sample_transactions(tables.history(spark, data_dir))


def random_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one full row of the history, resampled on each call."""
    return sample_rows(tables.history(spark, data_dir))


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``txn_id, side`` for a row-level 80/20 split. Duplicates may land in both sets."""
    train, test = train_test_split(tables.history(spark, data_dir).select("txn_id"))
    return train.withColumn("side", lit("train")).union(
        test.withColumn("side", lit("test"))
    )
