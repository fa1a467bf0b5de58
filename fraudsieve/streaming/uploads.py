"""Exactly-once ingestion of CSV files that land in the upload directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fraudsieve.plans.ingestion.uploads import UploadStore
from fraudsieve.sources.text_files import (
    TextFiles,
    number_lines,
    collect_split_metadata,
)
from fraudsieve.streaming.runner import AVAILABLE_NOW, Trigger, start


def start_upload_ingestion(
    spark: SparkSession,
    input_path: str,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW,
    chunked: bool = False,
    **options,
) -> StreamingQuery:
    """Watch ``input_path`` for complete files and ingest those whose paths are not in the ledger.

    ``options`` are passed to the file source, e.g. ``maxBytesPerTrigger`` to limit batch size.
    Chunked uploads (directories of chunks) accept no options, because a size limit could split
    an upload across batches.
    """
    if chunked and options:
        raise ValueError("Chunked uploads take no source options")

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        split_metadata = collect_split_metadata(batch_df)
        upload_store(batch_df.sparkSession, folder).load(
            number_lines(batch_df, split_metadata), split_metadata
        )

    stream = TextFiles(spark, input_path, chunked).scan(
        spark.readStream.options(**options)
    )
    return start(stream, folder, write_batch, trigger)


def upload_store(spark: SparkSession, folder: str) -> UploadStore:
    """Return the store holding the job's transactions, quarantine and ingestion ledger."""
    return UploadStore(spark, f"{folder}/store")
