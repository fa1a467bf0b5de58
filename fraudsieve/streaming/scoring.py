"""Streaming scoring that maintains the latest prediction for each transaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fraudsieve.functions.labels import probability_class
from fraudsieve.models.forest import Forest
from fraudsieve.models.forest_scores import load_saved_forest, score_messages
from fraudsieve.operators.records import DELIVERY_ORDER, latest_deliveries
from fraudsieve.sources import tables
from fraudsieve.sources.keyed_table import KeyedTable
from fraudsieve.sources.workspace import scratch_folder
from fraudsieve.streaming.replay import Recording, replay
from fraudsieve.streaming.runner import AVAILABLE_NOW, Trigger, start

_PREDICTION_COLUMNS = ("user_id", "device_id", "prediction_class", "fraud_probability")


def start_scoring(
    feed: DataFrame, forest: Forest, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Score each message and upsert its prediction, which is null if the message is invalid.

    The table keeps the latest delivery regardless of arrival order, so the query is stateless.
    """
    table = _predictions_table(feed.sparkSession, folder)
    scored = score_messages(feed, fraud_probability=forest).withColumn(
        "prediction_class", probability_class("fraud_probability")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(latest_deliveries(batch_df, *_PREDICTION_COLUMNS), batch_id)

    predictions = scored.select("txn_id", *DELIVERY_ORDER, *_PREDICTION_COLUMNS)
    return start(predictions, folder, write_batch, trigger)


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the prediction for each transaction's latest delivery so far."""
    return _predictions_table(spark, folder).read("message_id", *_PREDICTION_COLUMNS)


def stream_score_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the champion model's predictions."""
    folder = scratch_folder(spark, "live-scores")
    champion = load_saved_forest(spark, data_dir)
    feed = Recording.shuffled(tables.feed(spark, data_dir), "message_id")
    replay(lambda messages: start_scoring(messages, champion, folder), feed)
    return read_predictions(spark, folder)


def _predictions_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/table", ["txn_id"], DELIVERY_ORDER)
