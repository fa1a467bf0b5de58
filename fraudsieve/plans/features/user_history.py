"""Point-in-time user features for each transaction, with no leakage of future data.

Timestamps have minute granularity, so each user's rows are first aggregated per minute. The
aggregates are partitioned into four-week blocks, so a task sorts at most one block of a user's
minutes regardless of volume. The results are joined back to the transactions on user and minute,
with salting to handle skewed keys caused by stuck clocks.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lag,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
)

from fraudsieve.functions.columns import sum_columns
from fraudsieve.functions.numbers import finite_or_null
from fraudsieve.functions.times import (
    MINUTES_PER_DAY,
    MINUTES_PER_HOUR,
    event_minute,
    timestamp_to_epoch_minute,
)
from fraudsieve.operators.joins import salted_join
from fraudsieve.operators.moments import compute_prior_moments
from fraudsieve.operators.ordered import BLOCK, with_running_totals, with_previous_row
from fraudsieve.operators.records import (
    VERDICT_ORDER,
    decided_verdicts,
    deduplicate_transactions,
    latest_per_key,
)
from fraudsieve.sources import tables
from fraudsieve.sources.workspace import materialize

BLOCK_MINUTES = 28 * MINUTES_PER_DAY


def compute_velocity_features(history: DataFrame) -> DataFrame:
    """Compute each user's rolling 1h and 24h transaction counts, 24h spend, and idle time.

    Windows end with the transaction's own minute. Spend is in the transaction's currency.
    """
    txns = deduplicate_transactions(
        history,
        "user_id",
        "currency",
        minute=event_minute(),
        amount=finite_or_null("transaction_amount"),
    ).dropna(subset=["user_id", "minute"])
    # Wrap currency in a struct to make the join key null-safe.
    txns = materialize(txns.withColumn("currency", struct("currency")))
    minute_totals = txns.groupBy("user_id", "currency", "minute").agg(
        count("*").alias("txns"), F.sum("amount").alias("amount")
    )

    user_window = Window.partitionBy("user_id", BLOCK).orderBy("minute")
    currency_window = Window.partitionBy("user_id", BLOCK, "currency").orderBy("minute")

    def cumulative_window(minutes_ago: int):
        return user_window.rangeBetween(Window.unboundedPreceding, -minutes_ago)

    def rolling_txn_count(window_minutes: int) -> Column:
        expired_count = coalesce(
            F.sum("txns").over(cumulative_window(window_minutes)), lit(0)
        )
        return F.sum("txns").over(cumulative_window(0)) - expired_count

    spend = F.sum("amount").over(currency_window.rangeBetween(1 - MINUTES_PER_DAY, 0))
    velocities = (
        _with_lookback_rows(minute_totals, MINUTES_PER_DAY)
        .withColumns(
            {
                "txns_1h": rolling_txn_count(MINUTES_PER_HOUR),
                "txns_24h": rolling_txn_count(MINUTES_PER_DAY),
                "idle_minutes": col("minute")
                - F.max("minute").over(cumulative_window(1)),
            }
        )
        .withColumn("amount_24h", F.round(coalesce(spend, lit(0.0)), 2))
        .filter(col(BLOCK) == _block_index(col("minute")))
    )
    return salted_join(
        txns, velocities, ["user_id", "currency", "minute"], "txn_id"
    ).select("txn_id", "user_id", "txns_1h", "txns_24h", "amount_24h", "idle_minutes")


def compute_amount_z_scores(history: DataFrame) -> DataFrame:
    """Compute amount z-scores against the user's strictly earlier amounts in the same currency."""
    keys = ["user_id", "currency"]
    txns = deduplicate_transactions(
        history,
        *keys,
        minute=event_minute(),
        amount=finite_or_null("transaction_amount"),
    )
    txns = materialize(txns.dropna())
    prior_moments = compute_prior_moments(
        txns, keys, "minute", "amount", _block_index(col("minute"))
    )
    stddev = sqrt(try_divide("m2", col("n") - 1))
    return salted_join(txns, prior_moments, [*keys, "minute"], "txn_id").select(
        "txn_id",
        coalesce("n", lit(0)).alias("prior_txns"),
        col("mean").alias("prior_mean"),
        stddev.alias("prior_stddev"),
        try_divide(col("amount") - col("mean"), stddev).alias("z_score"),
    )


def count_known_fraud(history: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Count the user's other reviewed and confirmed-fraud transactions as of each transaction.

    Each verdict is converted to a delta on the user's two counts. The running totals are taken at
    each transaction's minute, minus the contribution of that transaction's own verdicts.
    """
    txns = deduplicate_transactions(
        history.filter(col("user_id").isNotNull()), "user_id", minute=event_minute()
    )
    txns = materialize(txns)
    deltas = materialize(_verdict_deltas(verdicts).join(txns, "txn_id"))
    count_cols = ("reviewed", "frauds")

    timestamped = txns.filter(col("minute").isNotNull())
    txn_events = timestamped.select(
        "user_id", "minute", *(lit(0).alias(name) for name in count_cols)
    )
    timeline = (
        txn_events.union(deltas.select("user_id", "known_from", *count_cols))
        .groupBy("user_id", "minute")
        .agg(*sum_columns(*count_cols))
    )
    total_cols = {f"all_{name}": name for name in count_cols}
    running_totals = with_running_totals(
        timeline, ["user_id"], ["minute"], total_cols, _block_index(col("minute"))
    )
    known_deltas = deltas.filter(col("known_from") <= col("minute"))
    own_counts = known_deltas.groupBy("txn_id").agg(*sum_columns(*count_cols))
    return (
        salted_join(
            timestamped,
            running_totals.drop(*count_cols),
            ["user_id", "minute"],
            "txn_id",
        )
        .join(own_counts, "txn_id", "left")
        .fillna(0, list(count_cols))
        .select(
            "txn_id",
            "user_id",
            *(
                (col(f"all_{name}") - col(name)).alias(f"{name}_before")
                for name in count_cols
            ),
        )
    )


def user_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user velocity features for each transaction in the history."""
    return compute_velocity_features(tables.history(spark, data_dir))


def amount_against_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each historical amount's z-score against the user's prior amounts."""
    return compute_amount_z_scores(tables.history(spark, data_dir))


def known_fraud_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's reviewed and confirmed fraud counts as of each historical transaction."""
    return count_known_fraud(
        tables.history(spark, data_dir), tables.verdicts(spark, data_dir)
    )


def _block_index(minute: Column) -> Column:
    return floor(minute / BLOCK_MINUTES)


def _with_lookback_rows(minute_totals: DataFrame, lookback_minutes: int) -> DataFrame:
    """Assign rows to blocks, adding each block's lookback rows and last prior active minute."""
    minute = col("minute")
    target_block = explode(
        sequence(_block_index(minute), _block_index(minute + lookback_minutes))
    )
    prior_activity = (
        minute_totals.groupBy("user_id", _block_index(minute).alias(BLOCK))
        .agg(F.max("minute").alias("minute"))
        .withColumn(
            "minute", lag("minute").over(Window.partitionBy("user_id").orderBy(BLOCK))
        )
        .dropna()
    )
    return minute_totals.withColumn(BLOCK, target_block).unionByName(
        prior_activity, allowMissingColumns=True
    )


def _verdict_deltas(verdicts: DataFrame) -> DataFrame:
    """Return ``txn_id, known_from, reviewed, frauds`` deltas, effective the next full minute."""
    timestamped = decided_verdicts(verdicts).withColumn(
        "known_from", timestamp_to_epoch_minute("decided_at") + 1
    )
    latest_per_minute = latest_per_key(
        timestamped, ["txn_id", "known_from"], VERDICT_ORDER
    )
    with_previous = with_previous_row(
        latest_per_minute,
        ["txn_id"],
        ["known_from"],
        ["verdict_label"],
        _block_index(col("known_from")),
    )
    return with_previous.select(
        "txn_id",
        "known_from",
        col("previous").isNull().cast("int").alias("reviewed"),
        (col("verdict_label") - coalesce("previous.verdict_label", lit(0))).alias(
            "frauds"
        ),
    )
