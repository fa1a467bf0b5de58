"""Expressions for binary labels, alerts and the class names used in reports."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, least, lit, when

from fraudsieve.functions.columns import ColumnOrName, as_column

ALERT_THRESHOLD = 0.5


def binary_label(flag: ColumnOrName = "flagged_fraud", positive: str = "yes") -> Column:
    """Return 1 if the flag exactly equals ``positive``, and 0 otherwise, including for null."""
    return as_column(flag).eqNullSafe(positive).cast("int")


def class_name(label: ColumnOrName) -> Column:
    """Map an observed label to the class name used in charts."""
    return when(as_column(label) == 1, "Fraud").otherwise("Non-Fraud")


def prediction_class(prediction: ColumnOrName) -> Column:
    """Map a predicted label to the class name used in prediction reports."""
    return when(as_column(prediction) == 1, "Fraud").otherwise("Not Fraud")


def is_alert(probability: ColumnOrName) -> Column:
    """Check whether a fraud probability exceeds the alert threshold; null for unscored rows."""
    return as_column(probability) > ALERT_THRESHOLD


def probability_class(probability: ColumnOrName) -> Column:
    """Map a fraud probability to its predicted class name; null for unscored rows."""
    alert = is_alert(probability)
    return when(alert.isNotNull(), prediction_class(alert.cast("int")))


def probability_bin(probability: ColumnOrName, num_bins: int) -> Column:
    """Return the index of a probability's equal-width bin. The last bin includes 1."""
    return least(floor(as_column(probability) * num_bins), lit(num_bins - 1)).cast(
        "int"
    )
