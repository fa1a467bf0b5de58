"""Upsert feed messages and verdicts into the history and label tables.

Each stored row records its source message or verdict and is only overwritten by a later one.
Merges are therefore idempotent and independent of batch order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from fraudsieve.functions.labels import binary_label
from fraudsieve.operators.joins import Lookup
from fraudsieve.operators.records import (
    DELIVERY_ORDER,
    VERDICT_ORDER,
    deduplicate_transactions,
    final_verdicts,
    latest_per_key,
)
from fraudsieve.schema import FEED, TRANSACTIONS, VERDICTS
from fraudsieve.sources import tables
from fraudsieve.sources.keyed_table import KeyedTable
from fraudsieve.sources.workspace import scratch_folder


def history_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the history table: transaction columns, latest message metadata and ``outcome``."""
    return KeyedTable(spark, path, ["txn_id"], DELIVERY_ORDER)


def store_history(history: DataFrame, path: str) -> KeyedTable:
    """Initialize the history table with one row per transaction, unless already initialized."""
    table = history_table(history.sparkSession, path)
    null_metadata = {
        name: lit(None).cast(FEED[name].dataType) for name in DELIVERY_ORDER
    }
    df = history.dropDuplicates(["txn_id"]).withColumns(
        null_metadata | {"outcome": lit("kept")}
    )
    table.upsert(df, batch_id=0)
    return table


def merge_feed(table: KeyedTable, feed: DataFrame) -> None:
    """Upsert the latest message per transaction, preserving any existing label."""
    feed_keys = Lookup.of(feed.select("txn_id").distinct())
    existing = table.read("flagged_fraud", "outcome", matching=feed_keys)
    was_in_history = col("outcome").isin("kept", "updated")
    table.upsert(
        latest_per_key(feed, ["txn_id"], DELIVERY_ORDER)
        .join(existing, "txn_id", "left")
        .withColumn("outcome", when(was_in_history, "updated").otherwise("inserted"))
    )


def label_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the label table: ``txn_id, old_label, new_label, verdict_id, decided_at``."""
    return KeyedTable(spark, path, ["txn_id"], VERDICT_ORDER)


def store_labels(history: DataFrame, path: str) -> KeyedTable:
    """Initialize the label table from the historical labels, unless already initialized."""
    table = label_table(history.sparkSession, path)
    df = deduplicate_transactions(history, old_label=binary_label()).select(
        "*",
        col("old_label").alias("new_label"),
        *(
            lit(None).cast(VERDICTS[c].dataType).alias(c)
            for c in ("verdict_id", "decided_at")
        ),
    )
    table.upsert(df, batch_id=0)
    return table


def merge_verdicts(table: KeyedTable, verdicts: DataFrame) -> None:
    """Update stored labels from the final verdicts, ignoring verdicts for unknown transactions."""
    updates = Lookup.of(
        final_verdicts(verdicts).withColumnRenamed("verdict_label", "new_label")
    )
    table.upsert(table.read("old_label", matching=updates).join(updates.rows, "txn_id"))


def run_feed_merge(spark: SparkSession, data_dir: str, store_path: str) -> DataFrame:
    """Initialize the history table from ``data_dir`` if needed, then merge in the feed."""
    table = store_history(tables.history(spark, data_dir), store_path)
    merge_feed(table, tables.feed(spark, data_dir))
    return table.read().select(*TRANSACTIONS.names, "message_id", "outcome")


def run_verdict_merge(spark: SparkSession, data_dir: str, store_path: str) -> DataFrame:
    """Initialize the label table from ``data_dir`` if needed, then merge in the verdicts."""
    table = store_labels(tables.history(spark, data_dir), store_path)
    merge_verdicts(table, tables.verdicts(spark, data_dir))
    return table.read()


def merge_feed_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into a new history table and return the result."""
    return run_feed_merge(spark, data_dir, scratch_folder(spark, "history"))


def merge_verdicts_into_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the verdicts into a new table of historical labels and return the result."""
    return run_verdict_merge(spark, data_dir, scratch_folder(spark, "labels"))
