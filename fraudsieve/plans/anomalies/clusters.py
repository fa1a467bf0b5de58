"""Unsupervised clustering of devices by behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit

from fraudsieve.operators.features import labelled_rows
from fraudsieve.operators.moments import column_scales, stable_mean
from fraudsieve.operators.records import deduplicate_transactions
from fraudsieve.operators.sampling import SEED
from fraudsieve.sources import tables
from fraudsieve.sources.workspace import materialize

CLUSTERING_FEATURES = (
    "frequency",
    "response_time",
    "access_frequency",
    "click_rate",
    "average_session_duration",
)


def cluster_devices(
    history: DataFrame, num_clusters: int = 6, seed: int = SEED
) -> DataFrame:
    """Cluster devices with k-means on their standardised feature means.

    Returns ``device_id, txns, frauds, cluster_no``. Labels are not used for fitting; they only
    supply the fraud counts, which show which clusters are associated with fraud.
    """
    labelled = labelled_rows(
        history.filter(col("device_id").isNotNull()), "txn_id", "device_id"
    )
    devices = materialize(
        deduplicate_transactions(labelled, "device_id", "label", *CLUSTERING_FEATURES)
        .groupBy("device_id")
        .agg(
            count("*").alias("txns"),
            F.sum("label").alias("frauds"),
            *(stable_mean(name).alias(name) for name in CLUSTERING_FEATURES),
        )
    )
    scales = column_scales(devices, CLUSTERING_FEATURES)
    output_cols = ("device_id", "txns", "frauds")
    if not any(scale.stddev for scale in scales.values()):
        return devices.select(*output_cols, lit(0).alias("cluster_no"))

    scaled_features = array(
        *(scale.standardise(name) for name, scale in scales.items())
    )
    vectors = devices.select(
        *output_cols, array_to_vector(scaled_features).alias("features")
    )
    k_means = KMeans(
        k=num_clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster_no"
    )
    return k_means.fit(vectors).transform(vectors).drop("features")


def device_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the devices in the history into six behavioural clusters."""
    return cluster_devices(tables.history(spark, data_dir))
