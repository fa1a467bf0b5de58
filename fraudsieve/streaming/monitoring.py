"""Streaming aggregations that profile labelled transactions and monitor feed health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, unix_micros, window
from pyspark.sql.streaming import StreamingQuery

from fraudsieve.functions.labels import binary_label, class_name, is_alert
from fraudsieve.functions.numbers import finite_or_null
from fraudsieve.functions.times import MICROS_PER_MINUTE, day_of_week, event_time
from fraudsieve.models.forest import Forest
from fraudsieve.models.forest_scores import load_saved_forest, score_messages
from fraudsieve.operators.records import deduplicate_within_batches
from fraudsieve.sources import tables
from fraudsieve.sources.workspace import scratch_folder
from fraudsieve.streaming.replay import Recording, replay
from fraudsieve.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    start_updates,
    updates_table,
)

_PROFILED_COLUMNS = ("txn_id", "timestamp", "transaction_amount", "flagged_fraud")
_PROFILE_KEYS = ("day_of_week", "label")
_HEALTH_KEYS = ("hour_start",)


def start_profile(
    df: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Count transactions and average their amounts by weekday and class.

    Every ``txn_id`` is kept in state, so duplicates are dropped however late they arrive.
    """
    parsed_df = df.select(
        "txn_id",
        day_of_week().alias("day_of_week"),
        class_name(binary_label()).alias("label"),
        finite_or_null("transaction_amount").alias("amount"),
    )
    summary_df = (
        deduplicate_within_batches(parsed_df)
        .dropDuplicates(["txn_id"])
        .groupBy(*_PROFILE_KEYS)
        .agg(count("*").alias("txns"), avg("amount").alias("avg_amount"))
    )
    return start_updates(summary_df, folder, _PROFILE_KEYS, trigger)


def read_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current profile as ``day_of_week, label, txns, avg_amount``."""
    return updates_table(spark, folder, _PROFILE_KEYS).read().drop("batch_id")


def start_feed_health(
    feed_df: DataFrame,
    forest: Forest,
    folder: str,
    late_threshold_minutes: int = 60,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Count late, early, unusable and alerting messages by arrival hour."""
    delay = col("delay_micros")
    hourly_metrics_df = (
        score_messages(feed_df, probability=forest)
        .withColumn(
            "delay_micros", unix_micros("received_at") - unix_micros(event_time())
        )
        .groupBy(window("received_at", "1 hour")["start"].alias("hour_start"))
        .agg(
            count("*").alias("messages"),
            count_if(delay > late_threshold_minutes * MICROS_PER_MINUTE).alias(
                "late_messages"
            ),
            count_if(delay < 0).alias("early_messages"),
            count_if(~col("usable")).alias("unusable_messages"),
            count_if(is_alert("probability")).alias("alerts"),
            avg(is_alert("probability").cast("int")).alias("alert_rate"),
        )
    )
    return start_updates(hourly_metrics_df, folder, _HEALTH_KEYS, trigger)


def read_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current health metrics for each hour with at least one message."""
    return updates_table(spark, folder, _HEALTH_KEYS).read().drop("batch_id")


def stream_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the transaction history and return the resulting profile."""
    folder = scratch_folder(spark, "live-profile")
    history_df = tables.history(spark, data_dir).select(*_PROFILED_COLUMNS)
    replay(lambda df: start_profile(df, folder), Recording.dealt(history_df))
    return read_profile(spark, folder)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return hourly health metrics, using the champion model for alerts."""
    folder = scratch_folder(spark, "feed-health")
    champion = load_saved_forest(spark, data_dir)
    recording = Recording.shuffled(tables.feed(spark, data_dir), "message_id")
    replay(lambda df: start_feed_health(df, champion, folder), recording)
    return read_feed_health(spark, folder)
