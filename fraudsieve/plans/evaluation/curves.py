"""ROC, precision-recall and loss curves, for choosing an alert threshold."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    lag,
    lit,
    row_number,
    sequence,
    when,
)

from fraudsieve.functions.labels import probability_bin
from fraudsieve.models.forest import Forest
from fraudsieve.models.forest_scores import (
    CHAMPION,
    history_score_counts,
    load_saved_forest,
    load_saved_forests,
    score_history,
)
from fraudsieve.operators.ordered import with_previous_row
from fraudsieve.operators.roc import probability_block, roc_points
from fraudsieve.sources import tables
from fraudsieve.sources.workspace import materialize


def compute_threshold_metrics(history: DataFrame, forest: Forest) -> DataFrame:
    """Compute ROC and precision-recall metrics using each distinct probability as a threshold."""
    points = roc_points(materialize(history_score_counts(history, {CHAMPION: forest})))
    return points.select(
        "step_no",
        col("score").alias("threshold"),
        "true_pos",
        "false_pos",
        "recall",
        "false_alarm_rate",
        (col("true_pos") / (col("true_pos") + col("false_pos"))).alias("hit_rate"),
    )


def downsample_roc_curves(counts: DataFrame, max_points: int = 1000) -> DataFrame:
    """Return up to ``max_points`` exact points of each model's ROC curve, and their AUC.

    Half are spaced evenly among the distinct probabilities. The rest lie on both sides of evenly
    spaced boundaries along the curve itself, which limits the AUC error from downsampling to
    ``2 / max_points``. The result is empty unless both classes are present.
    """
    curve = roc_points(materialize(counts)).dropna()
    curve = curve.withColumn("travelled", (col("recall") + col("false_alarm_rate")) / 2)
    # The previous row by ascending score is the next point along the curve.
    curve = with_previous_row(
        materialize(curve),
        ["model_name"],
        ["score"],
        ["travelled"],
        probability_block(),
    )

    def crosses_boundary(start: Column, end: Column, num_intervals: int) -> Column:
        return floor(start * num_intervals) < floor(end * num_intervals)

    step, num_steps = col("step_no"), col("steps")
    start_position = (
        (col("true_pos") - col("frauds")) / col("all_frauds")
        + (col("false_pos") - col("non_frauds")) / col("all_non_frauds")
    ) / 2
    downsampled = curve.filter(
        (num_steps <= max_points)
        | crosses_boundary((step - 1) / num_steps, step / num_steps, max_points // 2)
        | crosses_boundary(start_position, col("previous.travelled"), max_points // 4)
    )

    model_window = Window.partitionBy("model_name")
    step_window = model_window.orderBy("step_no")
    width = col("false_alarm_rate") - lag("false_alarm_rate", default=0.0).over(
        step_window
    )
    height = (col("recall") + lag("recall", default=0.0).over(step_window)) / 2
    return downsampled.withColumn("area", width * height).select(
        "model_name",
        row_number().over(step_window).alias("point_no"),
        col("score").alias("threshold"),
        "recall",
        "false_alarm_rate",
        F.sum("area").over(model_window).alias("roc_auc"),
    )


def compute_roc_curves(history: DataFrame, forests: Mapping[str, Forest]) -> DataFrame:
    """Compute each model's ROC curve on the usable transactions, downsampled for plotting."""
    return downsample_roc_curves(history_score_counts(history, forests))


def compute_threshold_costs(
    history: DataFrame, forest: Forest, num_steps: int = 20
) -> DataFrame:
    """Compute alert volume and fraud amounts stopped and lost, per currency and threshold.

    Thresholds are ``0, 1 / num_steps, ...`` and are inclusive. Refunds do not count as losses.
    """
    loss = col("label") * greatest("transaction_amount", lit(0.0))
    is_alerted = col("bin") >= col("step")

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(name)).otherwise(0))

    return (
        score_history(history, forest, "currency", "transaction_amount")
        .groupBy("currency", probability_bin("probability", num_steps).alias("bin"))
        .agg(
            count("*").alias("txns"),
            F.sum("label").alias("frauds"),
            F.sum(loss).alias("loss"),
        )
        .withColumn("step", explode(sequence(lit(0), lit(num_steps - 1))))
        .groupBy("currency", (col("step") / num_steps).alias("threshold"))
        .agg(
            sum_if("txns", is_alerted).alias("alerts"),
            sum_if("frauds", is_alerted).alias("frauds_stopped"),
            sum_if("loss", is_alerted).alias("amount_stopped"),
            sum_if("loss", ~is_alerted).alias("amount_lost"),
        )
    )


def threshold_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the fraud amounts the champion would stop and miss at each alert threshold."""
    return compute_threshold_costs(
        tables.history(spark, data_dir), load_saved_forest(spark, data_dir)
    )


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion's full ROC and precision-recall curves on the history."""
    return compute_threshold_metrics(
        tables.history(spark, data_dir), load_saved_forest(spark, data_dir)
    )


def binned_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's downsampled ROC curve on the history."""
    return compute_roc_curves(
        tables.history(spark, data_dir), load_saved_forests(spark, data_dir)
    )
