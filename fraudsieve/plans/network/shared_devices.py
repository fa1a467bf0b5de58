"""Account rings, distance to known fraud and risk propagation on the shared-device graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from fraudsieve.functions.columns import sum_columns
from fraudsieve.functions.labels import binary_label
from fraudsieve.operators.graph import find_user_components, propagate_risk
from fraudsieve.operators.hops import find_nearest_sources
from fraudsieve.operators.joins import lookup_join
from fraudsieve.operators.records import deduplicate_transactions
from fraudsieve.sources import tables
from fraudsieve.sources.workspace import materialize


def find_rings(history: DataFrame) -> DataFrame:
    """Return each user's ring with its user, device, transaction and fraud counts.

    A ring is a connected component of the shared-device graph, identified by its minimum user ID.
    A user with no shared devices forms a single-user ring.
    """
    usage = _device_usage(history)
    members = materialize(
        lookup_join(
            usage, find_user_components(_links(usage)), "user_id", "device_id", "left"
        ).withColumn("component", coalesce("component", "user_id"))
    )
    users = members.groupBy("user_id", "component").agg(*sum_columns("txns", "frauds"))
    devices = members.select("component", "device_id").dropna().distinct()
    rings = (
        users.unionByName(devices, allowMissingColumns=True)
        .groupBy("component")
        .agg(
            F.min("user_id").alias("ring_id"),
            count("user_id").alias("ring_users"),
            count("device_id").alias("ring_devices"),
            F.sum("txns").alias("ring_txns"),
            F.sum("frauds").alias("ring_frauds"),
        )
    )
    user_rings = lookup_join(
        users.select("user_id", "component"), rings, "component", "user_id"
    )
    return user_rings.drop("component")


def count_hops_to_fraud(history: DataFrame) -> DataFrame:
    """Return each user's nearest user with fraud and the distance in hops.

    Ties are broken by the lowest user ID. Both values are null if no such user is reachable.
    """
    has_fraud = F.max(binary_label()).alias("fraud")
    usage = materialize(history.groupBy("user_id", "device_id").agg(has_fraud))
    fraud_users = usage.filter(col("fraud") == 1).select("user_id").dropna().distinct()
    users = usage.select("user_id").dropna().distinct()
    return users.join(
        find_nearest_sources(_links(usage), fraud_users), "user_id", "left"
    )


def propagate_fraud_risk(history: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Return each user's own fraud rate and their risk after propagation over shared devices."""
    usage = _device_usage(history)
    rates = usage.groupBy("user_id").agg(
        (F.sum("frauds") / F.sum("txns")).alias("own_rate")
    )
    risks = rates.join(
        propagate_risk(_links(usage), rates, num_iterations), "user_id", "left"
    )
    return risks.withColumn("risk", coalesce("risk", "own_rate"))


def device_sharing_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of accounts that share devices in the history."""
    return find_rings(tables.history(spark, data_dir))


def hops_to_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hops from each account in the history to the nearest account with fraud."""
    return count_hops_to_fraud(tables.history(spark, data_dir))


def fraud_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the propagated fraud risk for each account in the history."""
    return propagate_fraud_risk(tables.history(spark, data_dir))


def _device_usage(history: DataFrame) -> DataFrame:
    """Aggregate to ``user_id, device_id, txns, frauds``, keeping rows with a null device ID."""
    user_txns = history.filter(col("user_id").isNotNull())
    return materialize(
        deduplicate_transactions(
            user_txns, "user_id", "device_id", label=binary_label()
        )
        .groupBy("user_id", "device_id")
        .agg(count("*").alias("txns"), F.sum("label").alias("frauds"))
    )


def _links(usage: DataFrame) -> DataFrame:
    return usage.select("user_id", "device_id").dropna()
