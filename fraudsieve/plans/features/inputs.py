"""Features derived from the history, as one table or individually with their raw values."""

from pyspark.sql import DataFrame, SparkSession

from fraudsieve.functions.columns import alias_columns
from fraudsieve.functions.geo import parse_coordinate_decimal, extract_coordinates
from fraudsieve.functions.labels import binary_label, class_name
from fraudsieve.functions.times import day_of_week, hour_of_day
from fraudsieve.operators.features import prepare_features
from fraudsieve.sources import tables

_COORDINATES = ("latitude", "longitude", "prev_latitude", "prev_longitude")


def prepared_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a binary label, whole-degree coordinates, hour and weekday to each row."""
    return prepare_features(tables.history(spark, data_dir))


def binary_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw fraud flag and binary label."""
    label = binary_label().alias("label")
    return tables.history(spark, data_dir).select("txn_id", "flagged_fraud", label)


def class_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw fraud flag and the class name used in charts."""
    name = class_name(binary_label()).alias("class_name")
    return tables.history(spark, data_dir).select("txn_id", "flagged_fraud", name)


def coordinate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each row's four coordinates as strings."""
    raw_coords = (
        *extract_coordinates("location"),
        *extract_coordinates("previous_login_location"),
    )
    coords_by_name = dict(zip(_COORDINATES, raw_coords, strict=True))
    return tables.history(spark, data_dir).select(
        "txn_id", *alias_columns(coords_by_name)
    )


def coordinate_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's four coordinates in whole degrees."""
    degrees = {name: parse_coordinate_decimal(name) for name in _COORDINATES}
    return coordinate_texts(spark, data_dir).withColumns(degrees)


def event_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw timestamp and hour of day."""
    hour = hour_of_day().alias("hour")
    return tables.history(spark, data_dir).select("txn_id", "timestamp", hour)


def event_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw timestamp and day of week."""
    weekday = day_of_week().alias("day_of_week")
    return tables.history(spark, data_dir).select("txn_id", "timestamp", weekday)
