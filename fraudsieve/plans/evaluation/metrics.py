"""Saved model metrics on the labelled history: overall, by segment, and with standard errors."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, stddev_samp, struct, try_divide, when

from fraudsieve.models.forest import Forest
from fraudsieve.models.forest_scores import (
    CHALLENGER,
    CHAMPION,
    history_score_counts,
    load_saved_forest,
    load_saved_forests,
    score_history,
    score_history_by_model,
)
from fraudsieve.operators.bootstrap import resampled_auc
from fraudsieve.operators.reshape import unpivot_categories
from fraudsieve.operators.roc import (
    CONFUSION_COUNTS,
    area_under_roc,
    confusion_terms,
    probability_block,
    score_counts,
)
from fraudsieve.schema import CATEGORIES
from fraudsieve.sources import tables
from fraudsieve.sources.workspace import materialize, create_local_dataframe


def evaluate_forests(history: DataFrame, forests: Mapping[str, Forest]) -> DataFrame:
    """Compute each model's confusion matrix, accuracy and exact ROC-AUC in a single scan."""
    counts = history_score_counts(history, forests)
    metrics = area_under_roc(
        counts, ["model_name"], probability_block(), confusion_terms()
    )
    num_correct = col("true_pos") + col("true_neg")
    return (
        create_local_dataframe(history.sparkSession, zip(forests), "model_name string")
        .join(broadcast(metrics), "model_name", "left")
        .fillna(0, list(CONFUSION_COUNTS))
        .select(
            "model_name",
            *CONFUSION_COUNTS,
            try_divide(num_correct, col("frauds") + col("non_frauds")).alias(
                "accuracy"
            ),
            "roc_auc",
        )
    )


def evaluate_segments(history: DataFrame, forest: Forest) -> DataFrame:
    """Compute alert count, recall, false positive rate and exact ROC-AUC per category value."""
    keys = ["column_name", "category"]
    segments = unpivot_categories(
        score_history(history, forest, *CATEGORIES), "label", "probability"
    )
    counts = score_counts(segments, keys, "probability")
    return area_under_roc(counts, keys, probability_block(), confusion_terms()).select(
        *keys,
        (col("frauds") + col("non_frauds")).alias("txns"),
        "frauds",
        (col("true_pos") + col("false_pos")).alias("alerts"),
        try_divide("true_pos", "frauds").alias("recall"),
        try_divide("false_pos", "non_frauds").alias("false_alarm_rate"),
        "roc_auc",
    )


def bootstrap_comparison(
    history: DataFrame, champion: Forest, challenger: Forest, num_resamples: int = 200
) -> DataFrame:
    """Compute both models' exact ROC-AUC and their difference, with bootstrap standard errors."""
    forests = {CHAMPION: champion, CHALLENGER: challenger}
    scored = materialize(score_history_by_model(history, forests))
    counts = score_counts(scored, ["model_name"], "probability")
    exact_auc = area_under_roc(counts, ["model_name"], probability_block())
    is_exact = col("resample").isNull()
    summary = (
        resampled_auc(scored, num_resamples)
        .unionByName(exact_auc, allowMissingColumns=True)
        .groupBy("resample")
        .pivot("model_name", list(forests))
        .agg(F.max("roc_auc"))
        .withColumn("difference", col(CHALLENGER) - col(CHAMPION))
        .agg(
            *(
                struct(
                    F.max(when(is_exact, col(subject))).alias("estimate"),
                    stddev_samp(when(~is_exact, col(subject))).alias("std_error"),
                ).alias(subject)
                for subject in (*forests, "difference")
            )
        )
    )
    return summary.unpivot([], summary.columns, "subject", "auc").select(
        "subject", "auc.*"
    )


def saved_forest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each saved model on the history."""
    return evaluate_forests(
        tables.history(spark, data_dir), load_saved_forests(spark, data_dir)
    )


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the champion on each segment of the history."""
    return evaluate_segments(
        tables.history(spark, data_dir), load_saved_forest(spark, data_dir)
    )


def bootstrap_auc_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare champion and challenger ROC-AUC on the history, with bootstrap standard errors."""
    forests = load_saved_forests(spark, data_dir)
    history = tables.history(spark, data_dir)
    return bootstrap_comparison(history, forests[CHAMPION], forests[CHALLENGER])
