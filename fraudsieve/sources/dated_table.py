"""A date-partitioned Parquet table whose partitions can be read or overwritten independently."""

import uuid
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fraudsieve.sources import filesystem
from fraudsieve.sources.manifest import Manifest
from fraudsieve.sources.workspace import create_local_dataframe

DATE_COLUMN = "event_date"


@dataclass(frozen=True)
class DatedTable:
    """A table that reads each date partition from its latest committed write.

    Each write goes to a new directory and is committed once the manifest lists it. Readers
    therefore never see a partially written partition, and keep reading the previous version
    during an overwrite. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str

    def finished_dates(self) -> set[date]:
        """Return the dates of all committed partitions."""
        return set(self._current_folders())

    def replace(self, df: DataFrame, dates: Collection[date] = ()) -> None:
        """Overwrite the partitions in ``df``, and commit any other ``dates`` as empty.

        Rebalancing writes a small partition as one file and splits a large one across tasks.
        """
        write_dir = f"write={uuid.uuid4().hex}"
        rebalanced_df = df.hint("rebalance", DATE_COLUMN)
        rebalanced_df.write.parquet(f"{self.path}/{write_dir}", partitionBy=DATE_COLUMN)
        partition_dirs = dict.fromkeys(map(date.isoformat, dates)) | {
            name.partition("=")[2]: f"{write_dir}/{name}"
            for name in filesystem.children(self.spark, f"{self.path}/{write_dir}")
            if name.startswith(f"{DATE_COLUMN}=")
        }
        manifest = Manifest(self.spark, self.path)
        manifest.publish(sorted((dict(manifest.entries()) | partition_dirs).items()))

    def read(self, *dates: date) -> DataFrame:
        """Read the committed partitions for ``dates`` (default: all) without listing others."""
        partitions = self._current_folders()
        paths = [
            partitions[day]
            for day in sorted(set(dates or partitions))
            if partitions.get(day)
        ]
        if not paths:
            return create_local_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(f"{self.schema}, write string")
        return reader.option("basePath", self.path).parquet(*paths).drop("write")

    def _current_folders(self) -> dict[date, str | None]:
        """Map each committed date to its partition path, or to None if the partition is empty."""
        return {
            date.fromisoformat(day): partition_dir and f"{self.path}/{partition_dir}"
            for day, partition_dir in Manifest(self.spark, self.path).entries()
        }
