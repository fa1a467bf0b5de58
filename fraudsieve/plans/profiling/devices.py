"""Device profiles, active user and device counts, and heavy-hitter detection."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    count,
    count_distinct,
    date_add,
    explode,
    inline,
    lit,
    min_by,
    sequence,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from fraudsieve.functions.labels import binary_label
from fraudsieve.functions.numbers import finite_or_null
from fraudsieve.functions.times import event_date, event_time
from fraudsieve.operators.records import deduplicate_transactions
from fraudsieve.operators.reshape import with_columns_evaluated_once
from fraudsieve.sources import tables

# Distinct-count sketches keep 2**14 hashes: exact up to that size, 0.8% standard error above it.
SKETCH_BITS = 14


def profile_devices(history: DataFrame) -> DataFrame:
    """Compute summary statistics for each device.

    Includes transaction, user and fraud counts, mean anomaly score, first and last seen times,
    and the most frequent device type.
    """
    txns = deduplicate_transactions(
        history.filter(F.col("device_id").isNotNull()),
        "device_id",
        "user_id",
        "device_type",
        label=binary_label(),
        anomaly=finite_or_null("anomaly_score"),
        seen=event_time(),
    )
    device_stats = txns.groupBy("device_id").agg(
        count("*").alias("txns"),
        count_distinct("user_id").alias("users"),
        F.sum("label").alias("frauds"),
        avg("anomaly").alias("mean_anomaly"),
        F.min("seen").alias("first_seen"),
        F.max("seen").alias("last_seen"),
    )
    most_frequent_types = (
        txns.groupBy("device_id", "device_type")
        .agg(count("device_type").alias("uses"))
        .groupBy("device_id")
        .agg(
            min_by("device_type", struct(-F.col("uses"), "device_type")).alias(
                "main_type"
            )
        )
    )
    return device_stats.join(most_frequent_types, "device_id")


def estimate_active_counts(history: DataFrame) -> DataFrame:
    """Estimate distinct users and devices per day and over a trailing 30-day window.

    A single scan builds two sketches per day, which are then merged across each window. Theta
    sketches depend only on the set of IDs, so duplicates and row order do not affect the estimates.
    """
    ids = {"users": "user_id", "devices": "device_id"}
    # Hash the IDs first because the sketch ignores empty strings.
    hashed = {
        name: when(F.col(col).isNotNull(), xxhash64(col)) for name, col in ids.items()
    }
    same_day = F.col("days_later") == 0
    return (
        with_columns_evaluated_once(history, day=event_date())
        .filter(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            count("*").alias("row_count"),
            *(theta_sketch_agg(hashed[name], SKETCH_BITS).alias(name) for name in ids),
        )
        .withColumn("days_later", explode(sequence(lit(0), lit(29))))
        .groupBy(date_add("day", "days_later").alias("event_date"))
        .agg(
            F.max(when(same_day, F.col("row_count"))).alias("row_count"),
            *(
                F.max(when(same_day, theta_sketch_estimate(name))).alias(name)
                for name in ids
            ),
            *(
                theta_sketch_estimate(theta_union_agg(name, SKETCH_BITS)).alias(
                    f"{name}_30d"
                )
                for name in ids
            ),
        )
        .filter(F.col("row_count").isNotNull())
    )


def find_heavy_hitter_devices(feed: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return all devices that send at least ``min_share`` of the messages, with estimated counts.

    A single scan builds fixed-size frequent-item sketches, which avoids shuffling all device IDs.
    The count error is below ``min_share / 10`` of the total, and devices just under the threshold
    may also be returned.
    """
    tolerance = min_share / 10
    cutoff = min_share - tolerance
    max_items_tracked = math.ceil(4 / tolerance)
    sketch = call_function(
        "approx_top_k",
        F.col("device_id"),
        lit(math.ceil(2 / cutoff)),
        lit(max_items_tracked),
    )
    return (
        feed.filter(F.col("device_id").isNotNull())
        .agg(sketch.alias("heaviest"), count("*").alias("total_messages"))
        .select(
            inline("heaviest").alias("device_id", "estimated_messages"),
            "total_messages",
        )
        .filter(F.col("estimated_messages") >= cutoff * F.col("total_messages"))
    )


def device_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a risk profile for each device in the history."""
    return profile_devices(tables.history(spark, data_dir))


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and 30-day active users and devices in the history."""
    return estimate_active_counts(tables.history(spark, data_dir))


def approx_heavy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter devices in the feed."""
    return find_heavy_hitter_devices(tables.feed(spark, data_dir))
