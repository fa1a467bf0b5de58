"""Helpers for starting streaming queries, and the upsert table that most of them write to."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from fraudsieve.sources.keyed_table import KeyedTable
from fraudsieve.sources.workspace import discarding_scratch, is_single_machine

# Keyword arguments for ``DataStreamWriter.trigger``, such as ``{"processingTime": "1 minute"}``.
Trigger = Mapping[str, object]

# Process all available data, then stop.
AVAILABLE_NOW: Trigger = {"availableNow": True}

# Use RocksDB so state can exceed the heap, with changelog checkpointing so each batch uploads only
# its changes. Tracking row counts for progress metrics would cost a lookup before every write.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    stream: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], None],
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``write_batch`` on each micro-batch. An interrupted batch is reprocessed on restart."""

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with discarding_scratch(batch_df.sparkSession):
            write_batch(batch_df, batch_id)

    writer = (
        stream.writeStream.foreachBatch(run_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
    )
    spark = stream.sparkSession
    conf = dict(_STATE_STORE_CONF)
    if is_single_machine(spark):
        # The state partition count can never change, so size it by cores only on a single machine.
        conf["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _with_default_conf(spark, conf):
        return writer.start()


def updates_table(spark: SparkSession, folder: str, keys: Sequence[str]) -> KeyedTable:
    """Return a job's output table, where the latest batch's row wins for each key."""
    return KeyedTable(spark, f"{folder}/table", keys, ["batch_id"])


def start_updates(
    aggregates: DataFrame, folder: str, keys: Sequence[str], trigger: Trigger
) -> StreamingQuery:
    """Upsert a streaming aggregation into its ``updates_table``, writing only changed groups."""
    table = updates_table(aggregates.sparkSession, folder, keys)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # The rows are already committed, but the batch must still run to advance the state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(
                batch_df.withColumn("batch_id", lit(batch_id).cast("bigint")), batch_id
            )

    return start(aggregates, folder, write_batch, trigger, "update")


@contextmanager
def _with_default_conf(
    spark: SparkSession, defaults: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A streaming query copies them on start."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
