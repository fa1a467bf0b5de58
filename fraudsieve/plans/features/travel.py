"""Distances between a user's locations, at full precision."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, when

from fraudsieve.functions.geo import (
    parse_coordinates,
    great_circle_km,
    is_valid_coordinate,
)
from fraudsieve.functions.times import MINUTES_PER_HOUR, event_minute
from fraudsieve.operators.ordered import with_previous_row
from fraudsieve.operators.records import deduplicate_transactions
from fraudsieve.sources import tables


def compute_login_distance(history: DataFrame) -> DataFrame:
    """Return transaction and previous login coordinates, and the distance between them in km."""
    current = _coordinate_columns("location")
    previous = _coordinate_columns("previous_login_location", "prev_")
    valid_coords = {
        name: when(is_valid_coordinate(*pair), col(name))
        for pair in (current, previous)
        for name in pair
    }
    return (
        deduplicate_transactions(history, **current, **previous)
        .withColumns(valid_coords)
        .withColumn("distance_km", great_circle_km(*valid_coords))
    )


def find_impossible_travel(
    history: DataFrame, min_km: float = 100, max_km_per_hour: float = 900
) -> DataFrame:
    """Return transactions too far from the user's previous one to reach in the elapsed time.

    To handle skew, high-volume users' transactions are sorted in evenly sized blocks across tasks.
    """
    located_txns = (
        deduplicate_transactions(
            history, "user_id", minute=event_minute(), **_coordinate_columns("location")
        )
        .dropna()
        .filter(is_valid_coordinate("lat", "lon"))
    )
    txn_pairs = with_previous_row(
        located_txns, ["user_id"], ["minute", "txn_id"], ["lat", "lon"]
    ).select(
        "txn_id",
        "user_id",
        col("previous.txn_id").alias("prev_txn_id"),
        great_circle_km("lat", "lon", "previous.lat", "previous.lon").alias(
            "distance_km"
        ),
        (col("minute") - col("previous.minute")).alias("gap_minutes"),
    )
    max_travel_km = col("gap_minutes") * (max_km_per_hour / MINUTES_PER_HOUR)
    return txn_pairs.filter(col("distance_km") > greatest(lit(min_km), max_travel_km))


def login_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each historical transaction's distance from the previous login location."""
    return compute_login_distance(tables.history(spark, data_dir))


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consecutive transactions in the history that imply travel faster than an airliner."""
    return find_impossible_travel(tables.history(spark, data_dir))


def _coordinate_columns(location_col: str, prefix: str = "") -> dict[str, Column]:
    return dict(
        zip(
            (f"{prefix}lat", f"{prefix}lon"),
            parse_coordinates(location_col),
            strict=True,
        )
    )
