"""Deduplication of exact duplicates, redeliveries and superseded verdicts by transaction.

Each task aggregates its own rows before the shuffle, so a transaction reaches its reducer at most
once per task, however many duplicates it has.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, max_by, min_by, struct

from fraudsieve.functions.labels import binary_label
from fraudsieve.operators.reshape import with_columns_evaluated_once

DELIVERY_ORDER = ("received_at", "message_id")
VERDICT_ORDER = ("decided_at", "verdict_id")


def deduplicate_transactions(
    history: DataFrame, *columns: str, **derived: Column
) -> DataFrame:
    """Return one row per ``txn_id``, assuming rows that share an id are exact duplicates.

    Columns are derived and selected first, to avoid shuffling raw text that the caller does
    not need.
    """
    return (
        with_columns_evaluated_once(history, **derived)
        .select("txn_id", *columns, *derived)
        .distinct()
    )


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` has no map-side step and would send all of a row's duplicates
    to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema.toNullable())


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``. Nulls sort first."""
    return _select_row_per_key(df, keys, order_by, max_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest row for each key according to ``order_by``."""
    return _select_row_per_key(df, keys, order_by, min_by)


def latest_deliveries(feed: DataFrame, *columns: str) -> DataFrame:
    """Return ``txn_id, received_at, message_id`` and ``columns`` of each transaction's last message."""
    return latest_per_key(
        feed.select("txn_id", *DELIVERY_ORDER, *columns), ["txn_id"], DELIVERY_ORDER
    )


def decided_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return ``txn_id, decided_at, verdict_id, verdict_label``, excluding undecided verdicts."""
    return verdicts.filter(col("flagged_fraud").isNotNull()).select(
        "txn_id", *VERDICT_ORDER, binary_label().alias("verdict_label")
    )


def final_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return the latest decided verdict for each transaction."""
    return latest_per_key(decided_verdicts(verdicts), ["txn_id"], VERDICT_ORDER)


def apply_verdict_labels(txns: DataFrame, latest_verdicts: DataFrame) -> DataFrame:
    """Override ``label`` with the ``verdict_label`` from ``latest_verdicts``, where one exists."""
    joined = txns.join(
        latest_verdicts.select("txn_id", "verdict_label"), "txn_id", "left"
    )
    return joined.withColumn("label", coalesce("verdict_label", "label")).drop(
        "verdict_label"
    )


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    payload = struct(*(name for name in df.columns if name not in keys))
    selected = df.groupBy(*keys).agg(
        agg_func(payload, struct(*order_by)).alias("chosen")
    )
    return selected.select(
        *(name if name in keys else f"chosen.{name}" for name in df.columns)
    )
