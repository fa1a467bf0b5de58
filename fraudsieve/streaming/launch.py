"""Run a streaming job by name on the files that land in its input directories."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fraudsieve.models.forest import Forest
from fraudsieve.models.forest_scores import load_saved_forest
from fraudsieve.schema import FEED, TRANSACTIONS, VERDICTS
from fraudsieve.sources import tables
from fraudsieve.streaming.bursts import start_bursts
from fraudsieve.streaming.monitoring import start_feed_health, start_profile
from fraudsieve.streaming.new_devices import KnownDevices, start_new_devices
from fraudsieve.streaming.outcomes import start_outcomes
from fraudsieve.streaming.refresh import ModelRefresh
from fraudsieve.streaming.replay import parquet_stream
from fraudsieve.streaming.runner import AVAILABLE_NOW, Trigger
from fraudsieve.streaming.scoring import start_scoring
from fraudsieve.streaming.sessions import start_sessions
from fraudsieve.streaming.uploads import start_upload_ingestion

_POLL_SECONDS = 1


@dataclass(frozen=True)
class _JobContext:
    """A job's input and output paths and trigger. Inputs are opened lazily."""

    spark: SparkSession
    input_path: str
    folder: str
    data_dir: str | None
    verdicts_path: str | None
    trigger: Trigger

    def feed(self) -> DataFrame:
        return parquet_stream(self.spark, self.input_path, FEED)

    def transactions(self) -> DataFrame:
        return parquet_stream(self.spark, self.input_path, TRANSACTIONS)

    def verdicts(self) -> DataFrame:
        return parquet_stream(
            self.spark, _require_path(self.verdicts_path, "verdicts path"), VERDICTS
        )

    def history(self) -> DataFrame:
        return tables.history(self.spark, _require_path(self.data_dir, "data folder"))

    def champion(self) -> Forest:
        return load_saved_forest(
            self.spark, _require_path(self.data_dir, "data folder")
        )


def _start_refresh(at: _JobContext) -> list[StreamingQuery]:
    feed_df, verdicts_df = at.feed(), at.verdicts()
    job = ModelRefresh(at.history(), at.folder)
    return [
        job.start_scoring(feed_df, at.trigger),
        job.start_training(verdicts_df, at.trigger),
    ]


JOBS: dict[str, Callable[[_JobContext], list[StreamingQuery]]] = {
    "uploads": lambda at: [
        start_upload_ingestion(at.spark, at.input_path, at.folder, at.trigger)
    ],
    "profile": lambda at: [start_profile(at.transactions(), at.folder, at.trigger)],
    "scoring": lambda at: [
        start_scoring(at.feed(), at.champion(), at.folder, at.trigger)
    ],
    "feed-health": lambda at: [
        start_feed_health(at.feed(), at.champion(), at.folder, trigger=at.trigger)
    ],
    "bursts": lambda at: [start_bursts(at.feed(), at.folder, trigger=at.trigger)],
    "sessions": lambda at: [start_sessions(at.feed(), at.folder, trigger=at.trigger)],
    "new-devices": lambda at: [
        start_new_devices(at.feed(), KnownDevices(at.history()), at.folder, at.trigger)
    ],
    "outcomes": lambda at: [
        start_outcomes(
            at.feed(), at.verdicts(), at.champion(), at.folder, trigger=at.trigger
        )
    ],
    "refresh": _start_refresh,
}


def run_stream(
    spark: SparkSession,
    job: str,
    input_path: str,
    folder: str,
    data_dir: str | None = None,
    verdicts_path: str | None = None,
    every: str | None = None,
) -> None:
    """Start or resume a streaming job and block until it terminates.

    If ``every`` sets a trigger interval such as ``"1 minute"``, the job runs until stopped;
    otherwise it processes the available data and exits. If one query fails, the rest are stopped.
    """
    trigger = {"processingTime": every} if every else AVAILABLE_NOW
    queries = JOBS[job](
        _JobContext(spark, input_path, folder, data_dir, verdicts_path, trigger)
    )
    try:
        while queries:
            queries = [
                query for query in queries if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


def _require_path(path: str | None, description: str) -> str:
    if path is None:
        raise ValueError(f"This streaming job needs a {description}")
    return path
