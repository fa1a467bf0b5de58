"""Measure data drift between the incoming feed and the history used for training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, try_divide, when

from fraudsieve.operators.ordered import with_running_totals, materialize_range_blocks
from fraudsieve.operators.records import deduplicate_transactions, latest_deliveries
from fraudsieve.operators.reshape import unpivot_categories, unpivot_finite_values
from fraudsieve.schema import CATEGORIES, MEASURES
from fraudsieve.sources import tables
from fraudsieve.sources.workspace import materialize, create_local_dataframe

_DATASETS = ("history", "feed")


def compute_numeric_drift(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute each measure's count and mean per dataset and exact Kolmogorov-Smirnov distance."""
    values = unpivot_finite_values(
        _union_history_and_feed(history, feed, MEASURES), MEASURES, "measure", "side"
    )
    counts = values.groupBy("measure", "value").agg(*_dataset_counts())
    counts = materialize_range_blocks(counts, ["measure"], ["value"])

    def weighted_mean(ds: str) -> Column:
        return try_divide(F.sum(col("value") * col(f"{ds}_txns")), F.sum(f"{ds}_txns"))

    totals = counts.groupBy("measure").agg(
        *_dataset_totals(), *(weighted_mean(ds).alias(f"{ds}_mean") for ds in _DATASETS)
    )
    running_total_columns = {f"{ds}_so_far": f"{ds}_txns" for ds in _DATASETS}
    history_cdf, feed_cdf = (
        try_divide(f"{ds}_so_far", f"{ds}_values") for ds in _DATASETS
    )
    ks_distances = (
        with_running_totals(counts, ["measure"], ["value"], running_total_columns)
        .join(broadcast(totals), "measure")
        .groupBy(totals.columns)
        .agg(F.max(F.abs(history_cdf - feed_cdf)).alias("max_cdf_gap"))
    )
    measures = create_local_dataframe(
        history.sparkSession, zip(MEASURES), "measure string"
    )
    return measures.join(broadcast(ks_distances), "measure", "left").fillna(
        0, [f"{ds}_values" for ds in _DATASETS]
    )


def compute_category_drift(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute each category's count and share per dataset and its status: unseen, gone or known."""
    counts = materialize(
        unpivot_categories(_union_history_and_feed(history, feed, CATEGORIES), "side")
        .filter(col("category").isNotNull())
        .groupBy("column_name", "category")
        .agg(*_dataset_counts())
    )
    column_totals = counts.groupBy("column_name").agg(*_dataset_totals())
    status = when(col("history_txns") == 0, "unseen").when(
        col("feed_txns") == 0, "gone"
    )
    return counts.join(broadcast(column_totals), "column_name").select(
        *counts.columns,
        *(
            try_divide(f"{ds}_txns", f"{ds}_values").alias(f"{ds}_share")
            for ds in _DATASETS
        ),
        status.otherwise("known").alias("status"),
    )


def measure_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drift of each measure in the feed relative to the history."""
    return compute_numeric_drift(
        tables.history(spark, data_dir), tables.feed(spark, data_dir)
    )


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new category values in the feed and shifts in the frequency of known ones."""
    return compute_category_drift(
        tables.history(spark, data_dir), tables.feed(spark, data_dir)
    )


def _union_history_and_feed(
    history: DataFrame, feed: DataFrame, columns: Sequence[str]
) -> DataFrame:
    baseline = deduplicate_transactions(history, *columns).select(
        *columns, lit("history").alias("side")
    )
    return baseline.union(
        latest_deliveries(feed, *columns).select(*columns, lit("feed"))
    )


def _dataset_counts() -> list[Column]:
    return [count_if(col("side") == ds).alias(f"{ds}_txns") for ds in _DATASETS]


def _dataset_totals() -> list[Column]:
    return [F.sum(f"{ds}_txns").alias(f"{ds}_values") for ds in _DATASETS]
