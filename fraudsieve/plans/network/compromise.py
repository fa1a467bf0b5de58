"""Common points of compromise: devices that accounts used shortly before their first fraud."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from fraudsieve.functions.labels import binary_label
from fraudsieve.functions.times import (
    MINUTES_PER_DAY,
    event_minute,
    epoch_minute_to_timestamp,
)
from fraudsieve.operators.joins import lookup_join
from fraudsieve.operators.reshape import with_columns_evaluated_once
from fraudsieve.sources import tables
from fraudsieve.sources.workspace import materialize


def find_compromised_devices(history: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Return user counts, first and last fraud onset, and ``lift`` for each device with victims.

    A user's onset is the time of their first fraud. A user is exposed to every device they used
    before onset (or at any time if they have no fraud), and is a victim of those used within
    ``lookback_days`` before onset. ``lift`` is the device's victim rate divided by the overall rate.
    """
    txns = with_columns_evaluated_once(history, minute=event_minute()).dropna(
        subset=["user_id", "minute"]
    )
    onsets = (
        txns.filter(binary_label() == 1)
        .groupBy("user_id")
        .agg(F.min("minute").alias("onset"))
    )
    lead_time = col("onset") - col("minute")
    usage = txns.select("txn_id", "user_id", "device_id", "minute").dropna(
        subset="device_id"
    )
    device_stats = materialize(
        lookup_join(usage, onsets, "user_id", "txn_id", "left")
        .filter(lead_time.isNull() | (lead_time > 0))
        .groupBy("device_id", "user_id")
        .agg(
            F.max(
                when(lead_time <= lookback_days * MINUTES_PER_DAY, col("onset"))
            ).alias("onset")
        )
        .groupBy("device_id")
        .agg(
            count("*").alias("exposed_users"),
            count("onset").alias("victims"),
            epoch_minute_to_timestamp(F.min("onset")).alias("first_onset"),
            epoch_minute_to_timestamp(F.max("onset")).alias("last_onset"),
        )
    )
    baseline_rate = device_stats.agg(F.sum("victims") / F.sum("exposed_users")).scalar()
    lift = col("victims") / col("exposed_users") / baseline_rate
    return device_stats.filter(col("victims") > 0).withColumn("lift", lift)


def compromised_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices in the history that were used shortly before a user's first fraud."""
    return find_compromised_devices(tables.history(spark, data_dir))
