"""Column groups and the declared schemas of the input tables."""

from collections.abc import Mapping

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

IDS = ("txn_id", "user_id", "device_id")

# Numeric and categorical model inputs, each in feature vector order.
SUPPLIED_SCORES = ("anomaly_score", "fraud_risk_score")
MEASURES = (
    "transaction_amount",
    "frequency",
    "response_time",
    "access_frequency",
    "click_rate",
    "average_session_duration",
    *SUPPLIED_SCORES,
)
NUMERIC_FEATURES = (
    *MEASURES,
    "latitude",
    "longitude",
    "prev_latitude",
    "prev_longitude",
    "hour",
    "day_of_week",
)
CATEGORIES = (
    "device_type",
    "connection_type",
    "transaction_type",
    "currency",
    "authentication_method",
    "vpn_usage",
)

# All model inputs in feature vector order, and the raw columns they are derived from.
INPUTS = (*NUMERIC_FEATURES, *CATEGORIES)
RAW_INPUTS = (
    "timestamp",
    "location",
    "previous_login_location",
    *CATEGORIES,
    *MEASURES,
)

TRANSACTIONS = StructType(
    [
        StructField("txn_id", LongType()),
        StructField("user_id", LongType()),
        StructField("device_id", StringType()),
        StructField("timestamp", StringType()),
        StructField("location", StringType()),
        StructField("previous_login_location", StringType()),
        *(StructField(name, StringType()) for name in CATEGORIES),
        StructField("transaction_amount", DoubleType()),
        StructField("frequency", IntegerType()),
        StructField("response_time", DoubleType()),
        StructField("access_frequency", IntegerType()),
        StructField("click_rate", DoubleType()),
        StructField("average_session_duration", DoubleType()),
        StructField("anomaly_score", DoubleType()),
        StructField("fraud_risk_score", DoubleType()),
        StructField("flagged_fraud", StringType()),
    ]
)

FEED = StructType(
    [
        StructField("message_id", LongType()),
        StructField("received_at", TimestampType()),
        *(field for field in TRANSACTIONS if field.name != "flagged_fraud"),
    ]
)

VERDICTS = StructType(
    [
        StructField("verdict_id", LongType()),
        StructField("txn_id", LongType()),
        StructField("decided_at", TimestampType()),
        StructField("flagged_fraud", StringType()),
    ]
)

UPLOAD_LINES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)

FOREST_NODES = StructType(
    [
        StructField("model_name", StringType()),
        StructField("tree_no", LongType()),
        StructField("node_no", LongType()),
        StructField("node_kind", StringType()),
        StructField("feature", StringType()),
        StructField("threshold", DoubleType()),
        StructField("category", StringType()),
        StructField("left_no", LongType()),
        StructField("right_no", LongType()),
        StructField("seen_rows", LongType()),
        StructField("seen_frauds", LongType()),
    ]
)

EXCHANGE_RATES = StructType(
    [
        StructField("rate_id", LongType()),
        StructField("currency", StringType()),
        StructField("rate_date", DateType()),
        StructField("usd_per_unit", DoubleType()),
    ]
)


def with_column_types(
    schema: StructType, overrides: Mapping[str, DataType]
) -> StructType:
    """Return a new schema with the types of the given columns overridden."""
    return StructType(
        [StructField(f.name, overrides.get(f.name, f.dataType)) for f in schema]
    )
