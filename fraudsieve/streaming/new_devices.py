"""Alert when a known user appears on a device they have not used before."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from fraudsieve.operators.joins import Lookup, lookup_join
from fraudsieve.operators.records import DELIVERY_ORDER, earliest_per_key
from fraudsieve.sources import tables
from fraudsieve.sources.keyed_table import KeyedTable
from fraudsieve.sources.workspace import scratch_folder
from fraudsieve.streaming.replay import Recording, replay
from fraudsieve.streaming.runner import AVAILABLE_NOW, Trigger, start

_USER_DEVICE_KEYS = ["user_id", "device_id"]
_REQUIRED_COLUMNS = (*_USER_DEVICE_KEYS, "txn_id", *DELIVERY_ORDER)


class KnownDevices:
    """User and device lookup tables, built from the history once rather than per micro-batch."""

    def __init__(self, history_df: DataFrame):
        self._pairs = Lookup.of(
            history_df.select(_USER_DEVICE_KEYS).dropna(subset="user_id").distinct()
        )
        pairs_df = self._pairs.rows
        self._users = Lookup.of(pairs_df.select("user_id").distinct())
        self._devices = Lookup.of(
            pairs_df.dropna().groupBy("device_id").agg(count("*").alias("other_users"))
        )

    def first_sightings(self, messages_df: DataFrame) -> DataFrame:
        """Return the earliest message per known user and new device, with ``other_users``."""
        first_messages = Lookup.of(
            earliest_per_key(
                messages_df.dropna(subset=_USER_DEVICE_KEYS),
                _USER_DEVICE_KEYS,
                DELIVERY_ORDER,
            )
        )
        pair_lookup = self._pairs.narrowed_to(first_messages, *_USER_DEVICE_KEYS)
        user_lookup = self._users.narrowed_to(first_messages, "user_id")
        device_lookup = self._devices.narrowed_to(first_messages, "device_id")

        new_pairs_df = first_messages.rows.join(
            pair_lookup.rows, _USER_DEVICE_KEYS, "left_anti"
        )
        known_users_df = lookup_join(
            new_pairs_df, user_lookup, "user_id", "device_id", "left_semi"
        )
        alerts_df = lookup_join(
            known_users_df, device_lookup, "device_id", "user_id", "left"
        )
        return alerts_df.fillna(0, "other_users")


def start_new_devices(
    feed_df: DataFrame,
    known_devices: KnownDevices,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert one alert per user and new device, keeping the earliest message even if it is late."""
    table = _alerts_table(feed_df.sparkSession, folder)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(known_devices.first_sightings(batch_df), batch_id)

    return start(feed_df.select(*_REQUIRED_COLUMNS), folder, upsert_batch, trigger)


def read_new_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the new-device alerts stored so far."""
    return _alerts_table(spark, folder).read(
        "message_id", "txn_id", "received_at", "other_users"
    )


def stream_new_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed against the history and return the new-device alerts."""
    folder = scratch_folder(spark, "new-devices")
    known_devices = KnownDevices(tables.history(spark, data_dir))
    recording = Recording.shuffled(
        tables.feed(spark, data_dir).select(*_REQUIRED_COLUMNS), "message_id"
    )
    replay(lambda df: start_new_devices(df, known_devices, folder), recording)
    return read_new_devices(spark, folder)


def _alerts_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{folder}/table", _USER_DEVICE_KEYS, DELIVERY_ORDER, smallest_wins=True
    )
