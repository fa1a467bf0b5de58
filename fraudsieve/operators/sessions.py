"""Sessionization of device messages, with an inactivity timeout of ``gap`` minutes.

Time is bucketed into slots of ``gap`` minutes. Messages in one slot always share a session, and an
empty slot always ends one, so a session is a run of whole slots. Sorting therefore needs only
one row per device and slot (48 a day for a 30-minute gap), regardless of message volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

from fraudsieve.functions.columns import ColumnOrName, as_column
from fraudsieve.functions.numbers import finite_or_null
from fraudsieve.functions.times import event_minute
from fraudsieve.operators.reshape import with_columns_evaluated_once

GAP_MINUTES = 30
SLOT_KEY = ["device_id", "slot"]


def slot_index(minute: ColumnOrName, gap: int) -> Column:
    """Return the index of the slot that contains ``minute``."""
    return floor(as_column(minute) / gap)


def device_activity(messages: DataFrame, gap: int = GAP_MINUTES) -> DataFrame:
    """Return ``device_id, slot, minute, txn_id, risk`` for messages with a device and event time."""
    return (
        with_columns_evaluated_once(messages, minute=event_minute())
        .dropna(subset=["device_id", "minute"])
        .groupBy(
            "device_id", slot_index("minute", gap).alias("slot"), "minute", "txn_id"
        )
        .agg(F.max(finite_or_null("fraud_risk_score")).alias("risk"))
    )


def slot_spans(activity: DataFrame) -> DataFrame:
    """Return ``device_id, slot, first_minute, last_minute, max_risk`` for each active slot."""
    return activity.groupBy(SLOT_KEY).agg(
        F.min("minute").alias("first_minute"),
        F.max("minute").alias("last_minute"),
        F.max("risk").alias("max_risk"),
    )


def with_session_start(spans: DataFrame, gap: int = GAP_MINUTES) -> DataFrame:
    """Add the session ``start`` to each span (a slot or an existing session). Spans may overlap."""
    device_window = Window.partitionBy("device_id").orderBy("first_minute")
    prior_window = device_window.rowsBetween(Window.unboundedPreceding, -1)
    idle_minutes = col("first_minute") - F.max("last_minute").over(prior_window)
    with_starts = spans.withColumn(
        "start", when(idle_minutes.isNull() | (idle_minutes > gap), col("first_minute"))
    )
    return with_starts.withColumn("start", F.max("start").over(device_window))
