"""Mahalanobis and isolation forest scores for new transactions, to cross-check supplied scores."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from fraudsieve.models.forest_scores import score_latest_deliveries
from fraudsieve.models.isolation import (
    fit_isolation_forest,
    isolation_score,
    load_isolation_forest,
)
from fraudsieve.operators.features import labelled_rows, with_inputs
from fraudsieve.operators.moments import Covariance, covariance_matrix
from fraudsieve.operators.ordered import with_running_totals
from fraudsieve.operators.records import deduplicate_transactions, latest_deliveries
from fraudsieve.schema import MEASURES, SUPPLIED_SCORES
from fraudsieve.sources import tables

BEHAVIOUR_FEATURES = tuple(name for name in MEASURES if name not in SUPPLIED_SCORES)

# The 99.9th percentile of the chi-squared distribution with six degrees of freedom.
OUTLIER_THRESHOLD = 22.458

# A correlation matrix with an eigenvalue at or below this is numerically singular.
_SINGULARITY_TOLERANCE = 1e-12


def score_mahalanobis_distance(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Score usable latest deliveries by squared Mahalanobis distance from the non-fraud history.

    Distances are null if the history's covariance is undefined or singular.
    """
    non_fraud = labelled_rows(history, "txn_id").filter(F.col("label") == 0)
    cov = covariance_matrix(
        deduplicate_transactions(non_fraud, *BEHAVIOUR_FEATURES), BEHAVIOUR_FEATURES
    )
    scored = with_inputs(feed).withColumn(
        "squared_distance", _squared_mahalanobis_distance(cov)
    )
    is_outlier = F.col("squared_distance") > OUTLIER_THRESHOLD
    return (
        latest_deliveries(scored, "usable", "squared_distance")
        .filter("usable")
        .select("txn_id", "squared_distance", is_outlier.alias("is_outlier"))
    )


def rank_by_isolation_score(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Rank usable latest deliveries by ``isolation_score``, most anomalous first.

    The model is unsupervised, so it can detect fraud patterns that have not been labelled.
    """
    forest = load_isolation_forest(fit_isolation_forest(history))
    scored = score_latest_deliveries(
        feed, "user_id", "device_id", relative_depth=forest
    ).select(
        "txn_id",
        "user_id",
        "device_id",
        isolation_score("relative_depth").alias("isolation_score"),
    )
    return with_running_totals(
        scored, [], [desc("isolation_score"), "txn_id"], {"rank_no": lit(1)}
    )


def multivariate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers in the feed by Mahalanobis distance from the non-fraud history."""
    return score_mahalanobis_distance(
        tables.history(spark, data_dir), tables.feed(spark, data_dir)
    )


def isolation_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank feed transactions with an isolation forest trained on the history."""
    return rank_by_isolation_score(
        tables.history(spark, data_dir), tables.feed(spark, data_dir)
    )


def _squared_mahalanobis_distance(cov: Covariance) -> Column:
    """Compute the squared distance via correlations so it and the singularity check are unitless."""
    if cov.stddevs.all() and np.isfinite(cov.matrix).all():
        eigenvalues, eigenvectors = np.linalg.eigh(
            cov.matrix / np.outer(cov.stddevs, cov.stddevs)
        )
        if eigenvalues.min() > _SINGULARITY_TOLERANCE:
            whitening = (eigenvectors / np.sqrt(eigenvalues)).T / cov.stddevs
            means = zip(BEHAVIOUR_FEATURES, cov.means.tolist(), strict=True)
            centred_cols = [F.col(name) - mean for name, mean in means]
            return sum(
                sum(
                    col * weight
                    for col, weight in zip(centred_cols, weights, strict=True)
                )
                ** 2
                for weights in whitening.tolist()
            )
    return lit(None).cast("double")
