"""Exact ROC statistics for any number of groups at once.

All statistics are derived from ``score_counts``, which has one row per distinct score. Heavily
tied scores therefore add no extra cost.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    lit,
    try_divide,
    when,
)

from fraudsieve.functions.columns import ColumnOrName, as_column, sum_columns
from fraudsieve.functions.labels import is_alert
from fraudsieve.operators.ordered import (
    BLOCK,
    preceding_blocks_window,
    assign_range_blocks,
    with_running_totals,
)

CONFUSION_COUNTS = ("true_pos", "false_pos", "false_neg", "true_neg")


def score_counts(
    df: DataFrame, keys: Sequence[str], score: ColumnOrName, label_col: str = "label"
) -> DataFrame:
    """Return ``keys, score, frauds, non_frauds`` for each distinct score in each group."""
    return df.groupBy(*keys, as_column(score).alias("score")).agg(
        count_if(col(label_col) == 1).alias("frauds"),
        count_if(col(label_col) == 0).alias("non_frauds"),
    )


def probability_block() -> Column:
    """Bucket nine-decimal scores in [0, 1] into blocks of at most a million distinct scores."""
    return floor(col("score") * 1000)


def confusion_terms() -> dict[str, Column]:
    """Return a ``score_counts`` row's contribution to the confusion matrix at the alert threshold."""
    alert = is_alert("score")
    return {
        "true_pos": when(alert, col("frauds")).otherwise(0),
        "false_pos": when(alert, col("non_frauds")).otherwise(0),
        "false_neg": when(~alert, col("frauds")).otherwise(0),
        "true_neg": when(~alert, col("non_frauds")).otherwise(0),
    }


def area_under_roc(
    counts: DataFrame,
    keys: Sequence[str],
    block: Column | None = None,
    also_sum: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return ``keys, frauds, non_frauds, roc_auc`` and the totals of ``also_sum`` for each group.

    AUC is the fraction of fraud/non-fraud pairs in which the fraud scores higher, with ties
    counting as half. It is null unless both classes are present. Pairs are counted within blocks
    of adjacent scores and then across blocks, so no task sorts a whole group. Pair counts use
    doubles because they can overflow 64-bit integers.
    """
    also_sum = dict(also_sum or {})
    totals = ("frauds", "non_frauds", "wins", *also_sum)
    if block is None:
        num_partitions = int(
            counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        blocked = assign_range_blocks(counts, keys, ["score"]).repartitionById(
            num_partitions, BLOCK
        )
    else:
        blocked = counts.withColumn(BLOCK, block)

    frauds = col("frauds").cast("double")
    score_window = Window.partitionBy(*keys, BLOCK).orderBy("score")
    negatives_below_in_block = (
        F.sum("non_frauds").over(score_window) - col("non_frauds") / 2
    )
    negatives_in_prior_blocks = coalesce(
        F.sum("non_frauds").over(preceding_blocks_window(keys)), lit(0)
    )
    return (
        blocked.withColumns({"wins": frauds * negatives_below_in_block} | also_sum)
        .groupBy(*keys, BLOCK)
        .agg(*sum_columns(*totals))
        .withColumn("wins", col("wins") + frauds * negatives_in_prior_blocks)
        .groupBy(*keys)
        .agg(*sum_columns(*totals))
        .withColumn("roc_auc", try_divide("wins", frauds * col("non_frauds")))
        .drop("wins")
    )


def roc_points(counts: DataFrame) -> DataFrame:
    """Compute every point of each model's ROC curve from materialized counts per ``model_name``.

    Adds ``step_no``, the rank by descending probability; ``true_pos`` and ``false_pos`` at or
    above that threshold; the corresponding rates, ``recall`` and ``false_alarm_rate``; and the
    per-model totals ``steps``, ``all_frauds`` and ``all_non_frauds``.
    """
    model_totals = counts.groupBy("model_name").agg(
        count("*").alias("steps"),
        F.sum("frauds").alias("all_frauds"),
        F.sum("non_frauds").alias("all_non_frauds"),
    )
    totals = {"step_no": lit(1), "true_pos": "frauds", "false_pos": "non_frauds"}
    return (
        with_running_totals(
            counts, ["model_name"], [desc("score")], totals, -probability_block()
        )
        .join(broadcast(model_totals), "model_name")
        .withColumn("recall", try_divide("true_pos", "all_frauds"))
        .withColumn("false_alarm_rate", try_divide("false_pos", "all_non_frauds"))
    )
