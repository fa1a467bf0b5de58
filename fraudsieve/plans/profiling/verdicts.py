"""Label quality metrics: verdict delay and how often verdicts overturn the fraud flag."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from fraudsieve.functions.labels import binary_label
from fraudsieve.functions.times import (
    MINUTES_PER_DAY,
    event_date,
    event_minute,
    timestamp_to_epoch_minute,
    week_start,
)
from fraudsieve.operators.records import (
    decided_verdicts,
    deduplicate_transactions,
    final_verdicts,
)
from fraudsieve.sources import tables


def compute_verdict_delays(
    history: DataFrame, verdicts: DataFrame, threshold_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count transactions per event week: total, reviewed, and reviewed within each threshold.

    This shows how long to wait before a week's labels are complete enough for training.
    """
    txns = deduplicate_transactions(
        history, week_start=week_start(event_date()), minute=event_minute()
    ).dropna()
    first_decisions = (
        decided_verdicts(verdicts)
        .groupBy("txn_id")
        .agg(F.min("decided_at").alias("decided_at"))
    )
    delay_minutes = timestamp_to_epoch_minute("decided_at") - col("minute")
    return (
        txns.join(first_decisions, "txn_id", "left")
        .groupBy("week_start")
        .agg(
            count("*").alias("txns"),
            count("decided_at").alias("reviewed"),
            *(
                count_if(delay_minutes <= n * MINUTES_PER_DAY).alias(f"within_{n}d")
                for n in threshold_days
            ),
            (avg(delay_minutes) / MINUTES_PER_DAY).alias("mean_delay_days"),
        )
    )


def check_flags_against_verdicts(history: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the derived label and the verdict overturn rate for each raw flag value.

    Only an exact ``yes`` counts as fraud, so this shows label errors from variants such as ``Yes``.
    """
    is_overturned = col("verdict_label") != binary_label()
    return (
        deduplicate_transactions(history, "flagged_fraud")
        .join(final_verdicts(verdicts), "txn_id", "left")
        .groupBy("flagged_fraud")
        .agg(
            binary_label().alias("label"),
            count("*").alias("txns"),
            count("verdict_label").alias("reviewed"),
            count_if(is_overturned).alias("overturned"),
            avg(is_overturned.cast("int")).alias("overturn_rate"),
        )
    )


def verdict_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time to first verdict for each week in the history table."""
    return compute_verdict_delays(
        tables.history(spark, data_dir), tables.verdicts(spark, data_dir)
    )


def flag_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well each raw flag value in the history table agrees with the final verdicts."""
    history = tables.history(spark, data_dir)
    verdicts = tables.verdicts(spark, data_dir)
    return check_flags_against_verdicts(history, verdicts)
