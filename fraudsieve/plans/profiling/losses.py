"""Ledger of confirmed fraud in USD, tracking how monthly losses develop as verdicts arrive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    floor,
    isnull,
    lit,
    trunc,
    when,
)

from fraudsieve.functions.times import (
    MINUTES_PER_DAY,
    event_date,
    timestamp_to_epoch_minute,
)
from fraudsieve.operators.currency import with_usd_amount
from fraudsieve.operators.joins import lookup_join
from fraudsieve.operators.ordered import with_previous_row
from fraudsieve.operators.records import (
    VERDICT_ORDER,
    decided_verdicts,
    latest_deliveries,
)
from fraudsieve.sources import tables
from fraudsieve.sources.workspace import stage

_PRICING_COLUMNS = ("timestamp", "currency", "transaction_amount")


def book_losses(
    history: DataFrame, feed: DataFrame, verdicts: DataFrame, exchange_rates: DataFrame
) -> DataFrame:
    """Aggregate loss bookings and reversals by transaction month and verdict month.

    A verdict that changes a transaction's label to fraud books its USD amount, and one that changes
    it back reverses the booking. Entries with no USD amount are counted and valued at 0. The latest
    feed message takes precedence over the history row. ``standing_usd`` is the cumulative net loss
    for the event month as of each booking month.
    """
    entries = stage(_monthly_entries(verdicts))
    versions = feed.unionByName(history, allowMissingColumns=True)
    projected = versions.select(
        "txn_id", "received_at", "message_id", *_PRICING_COLUMNS
    )
    booked = lookup_join(
        projected, entries.select("txn_id").distinct(), "txn_id", "message_id"
    )
    txns = latest_deliveries(booked, *_PRICING_COLUMNS).select(
        "txn_id",
        "currency",
        event_date().alias("event_date"),
        col("transaction_amount").alias("amount"),
    )

    usd = coalesce("usd", lit(0.0))
    entry_count = col("bookings") + col("reversals")
    monthly_totals = (
        entries.join(with_usd_amount(stage(txns), exchange_rates), "txn_id")
        .groupBy(trunc("event_date", "month").alias("event_month"), "booking_month")
        .agg(
            F.sum("bookings").alias("bookings"),
            F.sum("reversals").alias("reversals"),
            F.sum(when(isnull("usd"), entry_count).otherwise(0)).alias(
                "unpriced_entries"
            ),
            F.sum(usd * col("bookings")).alias("booked_usd"),
            F.sum(usd * col("reversals")).alias("reversed_usd"),
        )
    )
    cumulative_window = Window.partitionBy("event_month").orderBy("booking_month")
    sums = {name: col(name) for name in ("booked_usd", "reversed_usd")}
    sums["standing_usd"] = F.sum(sums["booked_usd"] - sums["reversed_usd"]).over(
        cumulative_window
    )
    return monthly_totals.withColumns(
        {name: F.round(total, 2) for name, total in sums.items()}
    )


def fraud_loss_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booked and reversed fraud losses in USD by transaction month and verdict month."""
    readers = (tables.history, tables.feed, tables.verdicts, tables.exchange_rates)
    return book_losses(*(read(spark, data_dir) for read in readers))


def _monthly_entries(verdicts: DataFrame) -> DataFrame:
    """Aggregate label-changing verdicts to ``txn_id, booking_month, bookings, reversals``."""
    decided = decided_verdicts(verdicts).distinct()
    delta = col("verdict_label") - coalesce("previous.verdict_label", lit(0))
    utc_date = date_from_unix_date(
        floor(timestamp_to_epoch_minute("decided_at") / MINUTES_PER_DAY).cast("int")
    )
    return (
        with_previous_row(decided, ["txn_id"], VERDICT_ORDER, ["verdict_label"])
        .filter(delta != 0)
        .groupBy("txn_id", trunc(utc_date, "month").alias("booking_month"))
        .agg(
            count_if(delta > 0).alias("bookings"),
            count_if(delta < 0).alias("reversals"),
        )
    )
