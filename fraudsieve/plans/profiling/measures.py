"""Profile numeric features: distributions, correlations and predictive power for fraud."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    floor,
    percentile_approx,
    posexplode,
    stddev_samp,
    struct,
)

from fraudsieve.functions.labels import binary_label
from fraudsieve.functions.numbers import finite_or_null
from fraudsieve.operators.distributions import (
    histograms,
    contains_position,
    value_positions,
)
from fraudsieve.operators.features import derived_features, labelled_rows
from fraudsieve.operators.moments import covariance_matrix, zero_if_constant
from fraudsieve.operators.records import deduplicate_transactions
from fraudsieve.operators.reshape import unpivot_finite_values
from fraudsieve.operators.roc import area_under_roc, score_counts
from fraudsieve.schema import MEASURES, NUMERIC_FEATURES
from fraudsieve.sources import tables
from fraudsieve.sources.workspace import create_local_dataframe

# Quantile sketches have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def summarise_measures(history: DataFrame) -> DataFrame:
    """Compute summary statistics per measure and class.

    Includes null, non-finite and finite counts, min, max, mean, sample standard deviation and
    exact median.
    """
    df = history.select(
        binary_label().alias("label"), *(col(name).cast("double") for name in MEASURES)
    )
    group_keys = ["measure", "label"]
    summaries = (
        df.unpivot("label", list(MEASURES), "measure", "raw")
        .withColumn("value", finite_or_null("raw"))
        .groupBy(group_keys)
        .agg(
            count_if(col("raw").isNull()).alias("null_rows"),
            (count("raw") - count("value")).alias("non_finite_rows"),
            count("value").alias("finite_rows"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
            zero_if_constant("value", stddev_samp("value")).alias("stddev_value"),
        )
    )
    median_rank = (col("group_rows") + 1) / 2
    medians = (
        value_positions(
            unpivot_finite_values(df, MEASURES, "measure", "label"), group_keys
        )
        .filter(
            contains_position(floor(median_rank)) | contains_position(ceil(median_rank))
        )
        .groupBy(group_keys)
        .agg(avg("value").alias("median_value"))
    )
    return summaries.join(broadcast(medians), group_keys, "left")


def class_histograms(history: DataFrame, num_bins: int = 20) -> DataFrame:
    """Compute a histogram of each measure, using the same bins for fraud and non-fraud rows."""
    is_fraud = binary_label() == 1
    return histograms(
        history, MEASURES, {"frauds": is_fraud, "non_frauds": ~is_fraud}, num_bins
    )


def estimate_cut_points(history: DataFrame, num_bins: int = 32) -> DataFrame:
    """Estimate equal-frequency bin boundaries per measure in one scan using quantile sketches."""
    probs = [i / num_bins for i in range(1, num_bins)]
    sketches = history.agg(
        *(
            struct(
                percentile_approx(finite_or_null(name), probs, QUANTILE_ACCURACY).alias(
                    "cuts"
                ),
                count(finite_or_null(name)).alias("finite_rows"),
            ).alias(name)
            for name in MEASURES
        )
    )
    return (
        sketches.unpivot([], list(MEASURES), "measure", "sketch")
        .select("measure", "sketch.finite_rows", posexplode("sketch.cuts"))
        .select(
            "measure",
            (col("pos") + 1).alias("cut_no"),
            col("col").alias("cut_value"),
            "finite_rows",
        )
    )


def correlate_features(history: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations among the numeric features and the label.

    The correlation is null if either variable is constant across the valid transactions.
    """
    variables = sorted([*NUMERIC_FEATURES, "label"])
    txns = deduplicate_transactions(labelled_rows(history, "txn_id"), *variables)
    covariance = covariance_matrix(txns, variables)
    return create_local_dataframe(
        history.sparkSession,
        [
            (variables[i], variables[j], covariance.correlation(i, j))
            for i, j in combinations(range(len(variables)), 2)
        ],
        "feature_a string, feature_b string, correlation double",
    )


def compute_univariate_auc(history: DataFrame) -> DataFrame:
    """Compute the univariate ROC-AUC of each numeric feature over its finite values.

    An AUC near 0.5 indicates a weak feature, and one near 0 or 1 suggests label leakage.
    """
    txns = deduplicate_transactions(
        history, *MEASURES, label=binary_label(), **derived_features()
    )
    values = unpivot_finite_values(txns, NUMERIC_FEATURES, "feature", "label")
    aucs = area_under_roc(score_counts(values, ["feature"], "value"), ["feature"])
    features = create_local_dataframe(
        history.sparkSession, zip(NUMERIC_FEATURES), "feature string"
    )
    return features.join(broadcast(aucs), "feature", "left").fillna(
        0, ["frauds", "non_frauds"]
    )


def measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics by class for each measure in the history."""
    return summarise_measures(tables.history(spark, data_dir))


def histograms_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-bin histograms by class for each measure in the history."""
    return class_histograms(tables.history(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 31 random forest split candidates for each measure in the history."""
    return estimate_cut_points(tables.history(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations in the history to identify redundant features."""
    return correlate_features(tables.history(spark, data_dir))


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's ROC-AUC against the fraud labels in the history."""
    return compute_univariate_auc(tables.history(spark, data_dir))
