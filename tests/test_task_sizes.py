"""Test that model training scales by adding partitions while keeping partition sizes bounded."""

import threading

import pytest
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from fraudsieve.models import fitting
from fraudsieve.plans.training import experiments
from tests.builders import forest_nodes, make_dataframe, txn, write_tables


class FitReached(Exception):
    """Raised to abort a job at its first fit, optionally with per-partition row counts as args."""


def count_rows_per_partition(df) -> list[int]:
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def assert_fits_in_bounded_tasks(job, spark, data_dir, monkeypatch) -> None:
    def fake_fit(_, df):
        raise FitReached(*count_rows_per_partition(df))

    monkeypatch.setattr(fitting, "_FULL_TASK_ROWS", 50)
    for classifier in (RandomForestClassifier, GBTClassifier, LogisticRegression):
        monkeypatch.setattr(classifier, "_fit", fake_fit)
    # Synthetic transactions.
    history = [txn(i, flagged_fraud="no" if i % 3 else "yes") for i in range(300)]
    with pytest.raises(FitReached) as exc_info:
        job(
            spark,
            write_tables(data_dir, device_txns=history, forest_nodes=forest_nodes()),
        )
    assert max(exc_info.value.args) <= 100
    assert sum(exc_info.value.args) > 200


@pytest.mark.parametrize("rows_per_core", [200_000, 400_000])
def test_large_partitions_are_split_and_stay_bounded_after_coalesce(
    spark, rows_per_core
):
    num_cores = spark.sparkContext.defaultParallelism
    num_rows = num_cores * rows_per_core
    train_df = fitting.prepare_training_table(
        spark.range(num_rows, numPartitions=num_cores)
    )
    assert train_df.agg(count("*"), F.sum("id")).first() == (
        num_rows,
        num_rows * (num_rows - 1) // 2,
    )
    assert max(count_rows_per_partition(train_df)) <= 101_000
    assert (
        max(
            count_rows_per_partition(
                fitting.coalesce_for_parallel_fits(train_df.filter("id % 5 > 0"), 3)
            )
        )
        <= 101_000
    )


def test_single_skewed_partition_is_split(spark):
    small_df = spark.range(100, numPartitions=2 * spark.sparkContext.defaultParallelism)
    partition_sizes = count_rows_per_partition(
        fitting.prepare_training_table(
            spark.range(400_000, numPartitions=1).union(small_df)
        )
    )
    assert sum(partition_sizes) == 400_100
    assert max(partition_sizes) <= 101_000


def test_prepare_training_table_handles_empty_input(spark):
    assert fitting.prepare_training_table(spark.range(0)).isEmpty()


def test_variants_are_fitted_sequentially_when_one_saturates_cluster(
    spark, monkeypatch
):
    thread_ids = []

    def fake_fit(*_):
        thread_ids.append(threading.get_ident())
        raise FitReached

    # Synthetic transactions.
    history_df = make_dataframe(
        spark, map(txn, range(100 * spark.sparkContext.defaultParallelism))
    )
    assert fitting.choose_fit_parallelism(history_df) == fitting.PARALLEL_FITS
    monkeypatch.setattr(fitting, "_FULL_TASK_ROWS", 30)
    monkeypatch.setattr(RandomForestClassifier, "_fit", fake_fit)
    with pytest.raises(FitReached):
        experiments.ablate_supplied_scores(history_df)
    assert (len(thread_ids), len(set(thread_ids))) == (3, 1)
