"""Incremental device sessionization that handles late messages extending or merging sessions.

Spark's built-in session windows either drop late rows or rewrite every session in every batch.
Instead, this job merges each micro-batch with the aggregates of the stored sessions it affects.

Only the distinct transaction count needs row-level data. The largest session in a merge keeps its
count, and the IDs from the other sessions and the batch are looked up in an activity log, with
file skipping on time and ID. This avoids rescanning a session that stays open indefinitely.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_and,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    sequence,
    shiftright,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from fraudsieve.functions.times import MINUTES_PER_DAY, epoch_minute_to_timestamp
from fraudsieve.operators.joins import Lookup, lookup_join, salted_join
from fraudsieve.operators.periods import Periods
from fraudsieve.operators.records import latest_per_key
from fraudsieve.operators.sessions import (
    GAP_MINUTES,
    SLOT_KEY,
    device_activity,
    slot_index,
    slot_spans,
    with_session_start,
)
from fraudsieve.sources import tables
from fraudsieve.sources.keyed_table import KeyedTable
from fraudsieve.sources.workspace import materialize, scratch_folder
from fraudsieve.streaming.replay import Recording, replay
from fraudsieve.streaming.runner import AVAILABLE_NOW, Trigger, start

_REQUIRED_COLUMNS = ("device_id", "timestamp", "txn_id", "fraud_risk_score")
_ACTIVITY_KEYS = ("device_id", "minute", "txn_id")
_SESSION_KEYS = ("device_id", "first_minute")
_MERGED_SESSION_KEYS = ["device_id", "start"]
_ID_RANGE_BITS = 4


def start_sessions(
    feed: DataFrame,
    folder: str,
    gap: int = GAP_MINUTES,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the device sessions table. More than ``gap`` idle minutes start a new session."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        sessions = _sessions_table(spark, folder)
        new_activity = materialize(device_activity(batch_df, gap))
        log = KeyedTable(
            spark, f"{folder}/activity", _ACTIVITY_KEYS, ["slot"], sorted_by="minute"
        )
        if not sessions.has_batch(batch_id):
            updates = _merge_batch(new_activity, log, sessions, gap)
            batch_id_col = lit(batch_id)
            sessions.upsert(
                updates.withColumn("batch_id", batch_id_col.cast("bigint")), batch_id
            )
        # Write the log last so a retried batch does not treat its own IDs as already counted.
        log.upsert(new_activity.drop("risk"), batch_id)

    return start(feed.select(*_REQUIRED_COLUMNS), folder, write_batch, trigger)


def read_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``device_id, session_start, session_end, txns, max_risk``, including open sessions."""
    current = _sessions_table(spark, folder).read().filter("is_current")
    return current.select(
        "device_id",
        epoch_minute_to_timestamp("first_minute").alias("session_start"),
        epoch_minute_to_timestamp("last_minute").alias("session_end"),
        "txns",
        "max_risk",
    )


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the resulting device sessions."""
    folder = scratch_folder(spark, "sessions")
    feed = Recording.as_received(
        tables.feed(spark, data_dir).select("received_at", *_REQUIRED_COLUMNS)
    )
    replay(lambda messages: start_sessions(messages, folder), feed)
    return read_sessions(spark, folder)


def _sessions_table(spark: SparkSession, folder: str) -> KeyedTable:
    path = f"{folder}/table"
    return KeyedTable(spark, path, _SESSION_KEYS, ["batch_id"], sorted_by="last_minute")


def _merge_batch(
    arrived: DataFrame, log: KeyedTable, sessions: KeyedTable, gap: int
) -> DataFrame:
    """Return sessions with new activity, plus tombstones for the stored sessions they supersede."""
    intervals = slot_spans(arrived).withColumn("txns", lit(None).cast("bigint"))
    if sessions.exists():
        time_filter = (
            Periods.covering(arrived)
            .widened(gap, gap)
            .overlap("first_minute", "last_minute")
        )
        stored = (
            sessions.read(where=time_filter)
            .filter("is_current")
            .drop("is_current", "batch_id")
        )
        devices = arrived.select("device_id").distinct()
        candidates = lookup_join(
            stored, devices, "device_id", "first_minute", "left_semi", hot_keys=()
        )
        intervals = intervals.unionByName(candidates, allowMissingColumns=True)
    intervals = materialize(with_session_start(intervals, gap))

    is_stored = isnotnull("txns")
    summary = struct("txns", "first_minute", "last_minute")
    merged = materialize(
        intervals.groupBy(_MERGED_SESSION_KEYS)
        .agg(
            F.max("last_minute").alias("last_minute"),
            F.max("max_risk").alias("max_risk"),
            F.max(when(is_stored, summary)).alias("largest"),
            bool_and(is_stored).alias("is_untouched"),
        )
        .filter(~col("is_untouched"))
    )
    segments = intervals.join(
        merged.select(*_MERGED_SESSION_KEYS, "largest"), _MERGED_SESSION_KEYS
    )
    new_txn_counts = (
        _new_transactions(arrived, segments, log, gap)
        .groupBy(_MERGED_SESSION_KEYS)
        .count()
    )
    current = merged.join(new_txn_counts, _MERGED_SESSION_KEYS, "left").select(
        "device_id",
        col("start").alias("first_minute"),
        "last_minute",
        (coalesce("largest.txns", lit(0)) + coalesce("count", lit(0))).alias("txns"),
        "max_risk",
        lit(True).alias("is_current"),
    )
    superseded = segments.filter(is_stored).select(*_SESSION_KEYS, "last_minute")
    tombstones = superseded.withColumn("is_current", lit(False))
    updates = current.unionByName(tombstones, allowMissingColumns=True)
    return latest_per_key(updates, _SESSION_KEYS, ["is_current"])


def _new_transactions(
    arrived: DataFrame, segments: DataFrame, log: KeyedTable, gap: int
) -> DataFrame:
    """Return ``device_id, start`` per transaction not in its merged session's largest segment."""
    is_largest = struct("txns", "first_minute", "last_minute").eqNullSafe(
        col("largest")
    )
    slot_range = sequence(
        slot_index("first_minute", gap), slot_index("last_minute", gap)
    )
    slots = segments.filter(~is_largest).withColumn("slot", explode(slot_range))
    activity = arrived.drop("risk")
    if log.exists():
        slots = materialize(slots)
        superseded_slots = slots.filter(isnotnull("txns")).withColumn(
            "minute", col("slot") * gap
        )
        periods = Periods.covering(superseded_slots).widened(after=gap)
        activity = activity.unionByName(_logged(log, periods.contain()))
    session_slots = slots.select(*SLOT_KEY, "start", "largest").distinct()
    candidates = (
        salted_join(activity, session_slots, SLOT_KEY, "txn_id")
        .drop("slot", "minute")
        .distinct()
    )
    return (
        _exclude_counted_transactions(Lookup.of(candidates), log)
        if log.exists()
        else candidates
    )


def _exclude_counted_transactions(candidates: Lookup, log: KeyedTable) -> DataFrame:
    first = col("largest.first_minute")
    last = col("largest.last_minute")
    possible_duplicates = candidates.rows.filter(isnotnull("largest"))
    each_day = explode(array_append(sequence(first, last, lit(MINUTES_PER_DAY)), last))
    periods = Periods.covering(
        possible_duplicates.select("largest")
        .distinct()
        .select(each_day.alias("minute"))
    )
    log_lookup = Lookup(
        _logged(log, periods.contain() & _txn_id_range_filter(possible_duplicates)),
        is_small=False,
    )
    logged_txns = log_lookup.narrowed_to(candidates, "device_id", "txn_id").rows
    join_key = struct("device_id", "txn_id")
    is_counted = (col("known") == join_key) & col("minute").between(first, last)
    return candidates.rows.join(
        logged_txns.select(join_key.alias("known"), "minute"), is_counted, "left_anti"
    )


def _txn_id_range_filter(rows: DataFrame) -> Column:
    """Build a Parquet pushdown filter from a few ranges covering every ``txn_id`` in ``rows``."""
    min_max_aggs = (F.min("txn_id"), F.max("txn_id"))
    min_id, max_id = rows.agg(*min_max_aggs).first()
    shift = (
        0 if min_id is None else max((max_id - min_id).bit_length() - _ID_RANGE_BITS, 0)
    )
    ranges = rows.groupBy(shiftright("txn_id", shift)).agg(*min_max_aggs).collect()
    predicates = (f"txn_id BETWEEN {start} AND {end}" for _, start, end in ranges)
    return expr(" OR ".join(predicates) or "false")


def _logged(log: KeyedTable, condition: Column) -> DataFrame:
    return log.read_all_versions().filter(condition)
