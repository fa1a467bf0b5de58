"""Detect bursts: devices that send many transactions within a few minutes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, window, window_time
from pyspark.sql.streaming import StreamingQuery

from fraudsieve.functions.times import (
    event_time,
    timestamp_to_epoch_minute,
    epoch_minute_to_timestamp,
)
from fraudsieve.operators.records import deduplicate_within_batches
from fraudsieve.operators.reshape import with_columns_evaluated_once
from fraudsieve.sources import tables
from fraudsieve.sources.workspace import scratch_folder
from fraudsieve.streaming.replay import Recording, replay
from fraudsieve.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    start_updates,
    updates_table,
)

WINDOW, SLIDE = "10 minutes", "5 minutes"

_REQUIRED_COLUMNS = ("device_id", "timestamp", "txn_id", "user_id")
_KEYS = ("device_id", "window_start")


def start_bursts(
    feed_df: DataFrame,
    folder: str,
    min_txns: int = 5,
    watermark_delay: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Store each device's sliding event-time windows with at least ``min_txns`` transactions.

    Each distinct transaction and user in a window has its own small state entry, so entry size
    does not grow with a burst. A ``watermark_delay`` such as ``"7 days"`` lets Spark evict state
    for older windows and drop messages that arrive late for them.
    """
    events_df = deduplicate_within_batches(
        with_columns_evaluated_once(feed_df, sent_at=event_time())
        .unpivot(["device_id", "sent_at"], ["txn_id", "user_id"], "kind", "id")
        .dropna()
    )
    # Every event is shuffled twice for each of its windows, so keep the rows narrow.
    group_keys = ["device_id", "start_minute"]
    if watermark_delay:
        events_df = events_df.withWatermark("sent_at", watermark_delay)
        # Spark only evicts state whose key includes an event-time column.
        group_keys.append("window_time")
    compact_columns = {
        "start_minute": timestamp_to_epoch_minute("window.start"),
        "window_time": window_time("window"),
        "is_txn": col("kind") == "txn_id",
    }
    bursts_df = (
        events_df.select("*", window("sent_at", WINDOW, SLIDE))
        .withColumns(compact_columns)
        .select(*group_keys, "is_txn", "id")
        .dropDuplicates()
        .groupBy(*group_keys)
        .agg(count_if("is_txn").alias("txns"), count_if(~col("is_txn")).alias("users"))
        .filter(col("txns") >= min_txns)
        .select(
            "device_id",
            epoch_minute_to_timestamp("start_minute").alias("window_start"),
            "txns",
            "users",
        )
    )
    return start_updates(bursts_df, folder, _KEYS, trigger)


def read_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``device_id, window_start, txns, users`` for each burst detected so far."""
    return updates_table(spark, folder, _KEYS).read("txns", "users")


def stream_device_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the detected bursts."""
    folder = scratch_folder(spark, "bursts")
    feed_df = tables.feed(spark, data_dir).select("message_id", *_REQUIRED_COLUMNS)
    replay(
        lambda df: start_bursts(df, folder), Recording.shuffled(feed_df, "message_id")
    )
    return read_bursts(spark, folder)
