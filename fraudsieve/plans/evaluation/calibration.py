"""Probability calibration: reliability bins and isotonic regression."""

from collections.abc import Mapping

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, lit

from fraudsieve.functions.columns import sum_columns
from fraudsieve.functions.labels import probability_bin
from fraudsieve.models.forest import Forest
from fraudsieve.models.forest_scores import (
    load_saved_forest,
    load_saved_forests,
    score_history,
    score_history_by_model,
)
from fraudsieve.operators.ordered import with_running_totals
from fraudsieve.sources import tables
from fraudsieve.sources.workspace import materialize


def bin_by_probability(
    history: DataFrame, forests: Mapping[str, Forest], num_bins: int = 10
) -> DataFrame:
    """Compute mean probability, fraud rate and Brier score per model and probability bin."""
    return (
        score_history_by_model(history, forests)
        .groupBy("model_name", probability_bin("probability", num_bins).alias("bin"))
        .agg(
            count("*").alias("txns"),
            avg("probability").alias("mean_probability"),
            avg("label").alias("fraud_rate"),
            avg((col("probability") - col("label")) ** 2).alias("brier_score"),
        )
    )


def fit_calibration(scored: DataFrame) -> DataFrame:
    """Fit an isotonic regression of ``label`` on ``probability`` and return its steps.

    MLlib pools the distinct probabilities within range partitions and then across them.
    Floating-point error can split equal rates into separate steps, so the steps are regrouped by
    the fraud rate computed from their exact counts.
    """
    fraud_rate = col("frauds") / col("txns")
    points = materialize(
        scored.groupBy("probability")
        .agg(count("*").alias("txns"), F.sum("label").alias("frauds"))
        .withColumn("label", fraud_rate)
    )
    model = IsotonicRegression(featuresCol="probability", weightCol="txns").fit(points)
    steps = materialize(
        model.transform(points)
        .groupBy("prediction")
        .agg(
            F.min("probability").alias("low"),
            F.max("probability").alias("high"),
            *sum_columns("txns", "frauds"),
        )
        .groupBy(fraud_rate.alias("calibrated"))
        .agg(
            F.min("low").alias("min_probability"),
            F.max("high").alias("max_probability"),
            *sum_columns("txns", "frauds"),
        )
    )
    block = floor(col("calibrated") * 100)
    return with_running_totals(
        steps, [], ["calibrated"], {"step_no": lit(1)}, block
    ).select(
        col("step_no").cast("int"),
        "min_probability",
        "max_probability",
        "txns",
        "frauds",
        "calibrated",
    )


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each saved model's probabilities with observed fraud rates in the history."""
    return bin_by_probability(
        tables.history(spark, data_dir), load_saved_forests(spark, data_dir)
    )


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a monotonic mapping from the champion's probabilities to historical fraud rates."""
    history = tables.history(spark, data_dir)
    return fit_calibration(score_history(history, load_saved_forest(spark, data_dir)))
