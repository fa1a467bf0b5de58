"""Analyst review of new transactions: review queue, alert explanations and similar fraud cases."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    isnan,
    lit,
    map_from_arrays,
    min_by,
    row_number,
    struct,
    when,
)

from fraudsieve.functions.labels import is_alert
from fraudsieve.functions.times import event_date
from fraudsieve.models.forest import Forest
from fraudsieve.models.forest_scores import (
    load_saved_forest,
    score_latest_deliveries,
    score_messages,
)
from fraudsieve.operators.features import labelled_rows
from fraudsieve.operators.moments import column_scales
from fraudsieve.operators.neighbours import find_nearest_neighbours
from fraudsieve.operators.records import deduplicate_transactions, latest_deliveries
from fraudsieve.schema import INPUTS, MEASURES
from fraudsieve.sources import tables
from fraudsieve.sources.workspace import materialize


def current_alerts(feed: DataFrame, forest: Forest, *feature_cols: str) -> DataFrame:
    """Return ``txn_id, fraud_probability`` and ``feature_cols`` for latest deliveries that alert.

    Non-alert messages carry a null payload to reduce shuffle size.
    """
    scored = score_messages(feed, fraud_probability=forest)
    alert = when(
        is_alert("fraud_probability"), struct("fraud_probability", *feature_cols)
    )
    deliveries = latest_deliveries(scored.withColumn("alert", alert), "alert")
    return deliveries.filter(col("alert").isNotNull()).select("txn_id", "alert.*")


def queue_riskiest_users(
    feed: DataFrame, forest: Forest, users_per_day: int = 20
) -> DataFrame:
    """Rank each day's highest-risk users, each with their top-scoring transaction of that day.

    Spark applies the limit in each task before the shuffle, so a day is never sorted in full.
    """
    scored = score_latest_deliveries(
        feed.withColumn("event_date", event_date()),
        "event_date",
        "user_id",
        "device_id",
        fraud_probability=forest,
    )
    riskiest_txn = min_by(
        struct("txn_id", "device_id", "fraud_probability"),
        struct(-col("fraud_probability"), "txn_id"),
    )
    risk_window = Window.partitionBy("event_date").orderBy(
        desc("txn.fraud_probability"), "user_id"
    )
    return (
        scored.filter(col("user_id").isNotNull())
        .groupBy("event_date", "user_id")
        .agg(riskiest_txn.alias("txn"), count("*").alias("user_txns"))
        .withColumn("queue_no", row_number().over(risk_window))
        .filter(col("queue_no") <= users_per_day)
        .select("event_date", "queue_no", "user_id", "txn.*", "user_txns")
    )


def explain_alerts(feed: DataFrame, forest: Forest) -> DataFrame:
    """Compute the contribution of each feature on an alert's decision paths.

    Each split attributes the change in fraud probability to its feature. An alert's
    contributions and the base probability therefore sum to its predicted probability.
    """
    contributions = forest.column(forest.contributions, "array<double>")
    contribution_by_feature = map_from_arrays(lit(list(INPUTS)), contributions)
    return (
        current_alerts(feed, forest, *INPUTS)
        .select(
            "txn_id",
            explode(contribution_by_feature).alias("feature", "contribution"),
            lit(float(forest.value[forest.roots].mean())).alias("base_probability"),
            "fraud_probability",
        )
        .filter(~isnan("contribution"))
    )


def find_similar_frauds(
    feed: DataFrame, history: DataFrame, forest: Forest, num_neighbours: int = 5
) -> DataFrame:
    """Find each alert's nearest neighbours among past frauds, using standardised measures."""
    txns = materialize(
        deduplicate_transactions(labelled_rows(history, "txn_id"), "label", *MEASURES)
    )
    scales = column_scales(txns, MEASURES)
    id_and_vector = (
        col("txn_id").alias("id"),
        array(*(scale.standardise(name) for name, scale in scales.items())).alias(
            "vector"
        ),
    )
    alerts = current_alerts(feed, forest, *MEASURES).select(*id_and_vector)
    frauds = txns.filter(col("label") == 1).select(*id_and_vector)
    neighbours = find_nearest_neighbours(alerts, frauds, num_neighbours)
    return neighbours.toDF("txn_id", "neighbour_no", "case_txn_id", "distance")


def daily_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's 20 highest-risk users per day, as scored by the champion."""
    return queue_riskiest_users(
        tables.feed(spark, data_dir), load_saved_forest(spark, data_dir)
    )


def alert_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature contributions for each of the champion's alerts on the feed."""
    return explain_alerts(
        tables.feed(spark, data_dir), load_saved_forest(spark, data_dir)
    )


def similar_fraud_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar historical frauds for each of the champion's alerts."""
    return find_similar_frauds(
        tables.feed(spark, data_dir),
        tables.history(spark, data_dir),
        load_saved_forest(spark, data_dir),
    )
