"""Streaming alert outcomes: confirmed, cleared, or undecided after seven days.

A stream-stream outer join requires watermarks and drops matches when one stream lags behind the
other. Instead, this job persists both sides in narrow tables and joins only each micro-batch's
new rows against the other side's rows from the surrounding days.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from fraudsieve.functions.labels import is_alert
from fraudsieve.functions.times import (
    MICROS_PER_MINUTE,
    MINUTES_PER_DAY,
    timestamp_to_epoch_minute,
)
from fraudsieve.models.forest import Forest
from fraudsieve.models.forest_scores import load_saved_forest, score_messages
from fraudsieve.operators.joins import salted_join
from fraudsieve.operators.periods import Periods
from fraudsieve.operators.records import decided_verdicts, latest_per_key
from fraudsieve.sources import tables
from fraudsieve.sources.keyed_table import KeyedTable
from fraudsieve.sources.workspace import materialize, scratch_folder
from fraudsieve.streaming.replay import Recording, arrival_cuts, replay
from fraudsieve.streaming.runner import AVAILABLE_NOW, Trigger, start

_ALERT_COLUMNS = ("message_id", "txn_id", "received_at")
_VERDICT_COLUMNS = ("verdict_id", "txn_id", "decided_at", "verdict_label")
_OUTCOME_KEYS = ("message_id", "verdict_id")


def start_outcomes(
    feed: DataFrame,
    verdicts: DataFrame,
    forest: Forest,
    folder: str,
    window_days: int = 7,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Match each alert to its transaction's verdicts within ``window_days`` after it arrives.

    An alert is written as undecided immediately, and its first match soft-deletes that row.
    """
    alerts = score_messages(feed, probability=forest).filter(is_alert("probability"))
    events = (
        alerts.select(*_ALERT_COLUMNS)
        .unionByName(decided_verdicts(verdicts), allowMissingColumns=True)
        .withColumn(
            "minute", timestamp_to_epoch_minute(coalesce("received_at", "decided_at"))
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        alert_log = _log_table(spark, f"{folder}/alerts", "message_id")
        verdict_log = _log_table(spark, f"{folder}/verdicts", "verdict_id")
        batch_df = materialize(batch_df.distinct())
        new_alerts = batch_df.filter(col("message_id").isNotNull()).select(
            *_ALERT_COLUMNS, "minute"
        )
        new_verdicts = batch_df.filter(col("verdict_id").isNotNull()).select(
            *_VERDICT_COLUMNS, "minute"
        )
        alert_log.upsert(new_alerts, batch_id)
        verdict_log.upsert(new_verdicts, batch_id)

        window_minutes = window_days * MINUTES_PER_DAY
        time_filter = (
            Periods.covering(batch_df).widened(window_minutes, window_minutes).contain()
        )
        candidate_alerts = alert_log.read_all_versions().filter(time_filter)
        candidate_verdicts = verdict_log.read_all_versions().filter(time_filter)
        matches = _join_alerts_to_verdicts(
            new_alerts, candidate_verdicts, window_days
        ).union(_join_alerts_to_verdicts(candidate_alerts, new_verdicts, window_days))
        _outcomes_table(spark, folder).upsert(
            _build_outcome_updates(new_alerts, matches), batch_id
        )

    return start(events, folder, write_batch, trigger)


def read_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``message_id, verdict_id, txn_id, decided_at, outcome`` for all alerts so far."""
    outcomes = _outcomes_table(spark, folder).read(
        "txn_id", "decided_at", "outcome", "withdrawn"
    )
    return outcomes.filter(~col("withdrawn")).drop("withdrawn")


def stream_alert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and verdicts, and return the outcomes of the champion model's alerts."""
    folder = scratch_folder(spark, "outcomes")
    champion = load_saved_forest(spark, data_dir)
    feed = tables.feed(spark, data_dir)
    batch_boundaries = arrival_cuts(feed)
    replay(
        lambda messages, verdicts: start_outcomes(messages, verdicts, champion, folder),
        Recording.cut_at(feed, "received_at", batch_boundaries),
        Recording.cut_at(
            tables.verdicts(spark, data_dir), "decided_at", batch_boundaries
        ),
    )
    return read_outcomes(spark, folder)


def _log_table(spark: SparkSession, path: str, key: str) -> KeyedTable:
    return KeyedTable(spark, path, [key], ["minute"], sorted_by="minute")


def _outcomes_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/table", _OUTCOME_KEYS, ["withdrawn"])


def _join_alerts_to_verdicts(
    alerts: DataFrame, verdicts: DataFrame, window_days: int
) -> DataFrame:
    """Run a range join as an equi-join: a match is in the alert's time bucket or the next one."""
    window_micros = window_days * MINUTES_PER_DAY * MICROS_PER_MINUTE

    def time_bucket(timestamp_col: str) -> Column:
        return floor(unix_micros(timestamp_col) / window_micros)

    candidate_buckets = explode(
        array(time_bucket("received_at"), time_bucket("received_at") + 1)
    )
    alerts = alerts.withColumn("span_no", candidate_buckets)
    verdicts = verdicts.withColumn("span_no", time_bucket("decided_at"))
    return (
        salted_join(alerts, verdicts, ["txn_id", "span_no"], "message_id")
        .filter(
            (unix_micros("decided_at") - unix_micros("received_at")).between(
                0, window_micros
            )
        )
        .select("message_id", *_VERDICT_COLUMNS)
    )


def _build_outcome_updates(new_alerts: DataFrame, matches: DataFrame) -> DataFrame:
    """Build one row per match and one undecided row per alert, marked withdrawn if it matched."""
    verdict = struct("verdict_id", "decided_at", "verdict_label")
    with_tombstones = matches.select(
        "message_id", "txn_id", inline(array(verdict, lit(None)))
    )
    no_verdict = col("verdict_id").isNull()
    updates = with_tombstones.withColumn("withdrawn", no_verdict).unionByName(
        new_alerts.select("message_id", "txn_id", lit(False).alias("withdrawn")),
        allowMissingColumns=True,
    )
    outcome = when(no_verdict, "undecided").when(col("verdict_label") == 1, "confirmed")
    updates = updates.withColumn("outcome", outcome.otherwise("cleared")).drop(
        "verdict_label"
    )
    return latest_per_key(updates, _OUTCOME_KEYS, ["withdrawn"])
