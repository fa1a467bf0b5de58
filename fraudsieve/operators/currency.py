"""Convert amounts to USD using the exchange rate as of each transaction date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from fraudsieve.functions.numbers import finite_or_null
from fraudsieve.operators.joins import lookup_join

BASE_CURRENCY = "USD"


def with_usd_amount(txns: DataFrame, rates: DataFrame) -> DataFrame:
    """Add a ``usd`` column, which is null if the amount cannot be converted.

    ``txns`` must be materialized and contain ``txn_id, currency, event_date, amount``. The rate is
    the currency's latest finite, positive quote on or before the date, with no staleness limit.
    Quotes are forward-filled over the distinct dates in use to avoid sorting the transactions.
    """
    quotes = rates.filter(finite_or_null("usd_per_unit") > 0).select(
        "currency",
        col("rate_date").alias("event_date"),
        struct("rate_date", "rate_id", "usd_per_unit").alias("quote"),
    )
    keys = ["currency", "event_date"]
    latest_quote = F.max("quote").over(
        Window.partitionBy("currency").orderBy("event_date")
    )
    daily_rates = (
        txns.select(keys)
        .dropna()
        .distinct()
        .unionByName(quotes, allowMissingColumns=True)
        .groupBy(keys)
        .agg(F.max("quote").alias("quote"))
        .select(struct(*keys).alias("day"), latest_quote.usd_per_unit.alias("rate"))
    )
    joined = lookup_join(
        txns.withColumn("day", struct(*keys)), daily_rates, "day", "txn_id", "left"
    )
    rate = when(col("currency") == BASE_CURRENCY, 1.0).otherwise(col("rate"))
    return joined.select(*txns.columns, (finite_or_null("amount") * rate).alias("usd"))
