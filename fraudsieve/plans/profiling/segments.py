"""Fraud profiling by category, time and location."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    grouping_id,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
)

from fraudsieve.functions.columns import all_of, sum_columns
from fraudsieve.functions.geo import (
    parse_coordinate_decimal,
    extract_coordinates,
    is_valid_coordinate,
)
from fraudsieve.functions.labels import binary_label
from fraudsieve.functions.numbers import finite_or_null
from fraudsieve.functions.times import day_of_week, event_date, hour_of_day
from fraudsieve.operators.records import deduplicate_transactions
from fraudsieve.operators.reshape import unpivot_categories, with_columns_evaluated_once
from fraudsieve.schema import CATEGORIES
from fraudsieve.sources import tables
from fraudsieve.sources.workspace import materialize


def compute_category_fraud_rates(history: DataFrame) -> DataFrame:
    """Compute transaction count, user count, fraud rate and lift for each category value."""
    txns = deduplicate_transactions(
        history, "user_id", *CATEGORIES, label=binary_label()
    )
    overall_rate = txns.agg(avg("label")).scalar()
    return (
        unpivot_categories(txns, "user_id", "label")
        .groupBy("column_name", "category")
        .agg(
            count("*").alias("txns"),
            count_distinct("user_id").alias("users"),
            F.sum("label").alias("frauds"),
        )
        .withColumn("fraud_rate", col("frauds") / col("txns"))
        .withColumn("lift", try_divide("fraud_rate", overall_rate))
    )


def mine_risky_combinations(
    history: DataFrame, support_denominator: int = 200, min_lift: float = 2
) -> DataFrame:
    """Find frequent combinations of category values with a high fraud rate.

    A combination needs a support of at least ``1 / support_denominator`` and at least ``min_lift``
    times the overall fraud rate. A null category in the result matches any value. Transactions
    are pre-aggregated by all six categories, so the cube expands the counts, not the full table.
    """
    category_counts = materialize(
        deduplicate_transactions(history, *CATEGORIES, label=binary_label())
        .groupBy(*CATEGORIES)
        .agg(count("*").alias("txns"), F.sum("label").alias("frauds"))
    )
    # Use decimals: a product of two counts can overflow 64 bits, and the comparison must be exact.
    total_txns, total_frauds = (
        lit(total).cast("decimal(16,0)")
        for total in category_counts.agg(*sum_columns("txns", "frauds")).first()
    )
    observed = col("frauds").cast("decimal(16,0)") * total_txns
    expected = col("txns").cast("decimal(16,0)") * total_frauds
    group_keys_not_null = all_of(
        (grouping(name) == 1) | col(name).isNotNull() for name in CATEGORIES
    )
    return (
        category_counts.cube(*CATEGORIES)
        .agg(
            (len(CATEGORIES) - bit_count(grouping_id())).alias("conditions"),
            *sum_columns("txns", "frauds"),
            group_keys_not_null.alias("is_combination"),
        )
        .filter(col("is_combination") & (col("conditions") > 0) & (col("frauds") > 0))
        .filter(col("txns") * support_denominator >= total_txns)
        .filter(observed >= expected * lit(min_lift).cast("decimal(4,2)"))
        .withColumn(
            "lift", try_divide(observed.cast("double"), expected.cast("double"))
        )
        .drop("is_combination")
    )


def summarise_weekdays_and_hours(history: DataFrame) -> DataFrame:
    """Compute row count, fraud rate and mean amount over a cube of weekday and hour.

    ``grain`` distinguishes subtotal nulls from nulls caused by an unparseable event time.
    """
    grains = lit(["weekday_hour", "weekday", "hour", "total"])
    amount = finite_or_null("transaction_amount")
    return (
        history.groupBy(day_of_week().alias("day_of_week"), hour_of_day().alias("hour"))
        .agg(
            count("*").alias("row_count"),
            F.sum(binary_label()).alias("frauds"),
            F.sum(amount).alias("amount"),
            count(amount).alias("amounts"),
        )
        .cube("day_of_week", "hour")
        .agg(
            grains[grouping_id().cast("int")].alias("grain"),
            *sum_columns("row_count", "frauds", "amount", "amounts"),
        )
        .select(
            "grain",
            "day_of_week",
            "hour",
            "row_count",
            "frauds",
            (col("frauds") / col("row_count")).alias("fraud_rate"),
            try_divide("amount", "amounts").alias("avg_amount"),
        )
    )


def compute_daily_fraud_trend(history: DataFrame) -> DataFrame:
    """Compute daily fraud counts, losses and the rolling 7-calendar-day fraud rate per currency."""
    txns = deduplicate_transactions(
        history,
        "currency",
        event_date=event_date(),
        label=binary_label(),
        loss=when(binary_label() == 1, finite_or_null("transaction_amount")),
    )
    window_7d = (
        Window.partitionBy("currency")
        .orderBy(unix_date("event_date"))
        .rangeBetween(-6, 0)
    )
    return (
        txns.filter(col("event_date").isNotNull())
        .groupBy("currency", "event_date")
        .agg(
            count("*").alias("txns"),
            F.sum("label").alias("frauds"),
            F.round(coalesce(F.sum("loss"), lit(0.0)), 2).alias("fraud_amount"),
        )
        .withColumn(
            "fraud_rate_7d",
            F.sum("frauds").over(window_7d) / F.sum("txns").over(window_7d),
        )
    )


def aggregate_fraud_by_grid_cell(history: DataFrame) -> DataFrame:
    """Aggregate transactions, users, fraud and arrivals from other cells per 1-degree grid cell."""
    with_coordinates = with_columns_evaluated_once(
        history,
        here=array(*extract_coordinates("location")),
        before=array(*extract_coordinates("previous_login_location")),
    )

    def to_grid_cell(coordinates_col: str):
        lat = col(coordinates_col)[0]
        lon = col(coordinates_col)[1]
        degrees = struct(
            parse_coordinate_decimal(lat).try_cast("int").alias("latitude"),
            parse_coordinate_decimal(lon).try_cast("int").alias("longitude"),
        )
        return when(
            is_valid_coordinate(lat.try_cast("double"), lon.try_cast("double")), degrees
        )

    with_cells = with_columns_evaluated_once(
        with_coordinates,
        cell=to_grid_cell("here"),
        previous_cell=to_grid_cell("before"),
    )
    return (
        deduplicate_transactions(
            with_cells.filter(col("cell").isNotNull()),
            "user_id",
            "cell.*",
            label=binary_label(),
            arrived=col("previous_cell") != col("cell"),
        )
        .groupBy("latitude", "longitude")
        .agg(
            count("*").alias("txns"),
            count_distinct("user_id").alias("users"),
            F.sum("label").alias("frauds"),
            avg("label").alias("fraud_rate"),
            count_if("arrived").alias("arrivals"),
        )
    )


def fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical fraud rate for each device type, currency and other category value."""
    return compute_category_fraud_rates(tables.history(spark, data_dir))


def risky_category_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent category combinations with at least twice the historical fraud rate."""
    return mine_risky_combinations(tables.history(spark, data_dir))


def weekday_hour_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the history table by weekday and hour, with subtotals."""
    return summarise_weekdays_and_hours(tables.history(spark, data_dir))


def daily_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical fraud metrics by day and currency."""
    return compute_daily_fraud_trend(tables.history(spark, data_dir))


def fraud_by_map_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical fraud metrics on the 1-degree grid used for model features."""
    return aggregate_fraud_by_grid_cell(tables.history(spark, data_dir))
