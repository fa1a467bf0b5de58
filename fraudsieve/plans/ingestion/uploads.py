"""Audit uploaded CSV files and load them into a single typed table."""

import uuid
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    col,
    count,
    count_if,
    lit,
    lower,
    posexplode,
    sort_array,
    transform,
    when,
)
from pyspark.sql.types import StructType

from fraudsieve.functions.csv_text import VALUE_TYPES, narrowest_type
from fraudsieve.functions.labels import binary_label
from fraudsieve.functions.times import event_date
from fraudsieve.operators.joins import Lookup, lookup_join
from fraudsieve.operators.uploads import (
    ACCEPTED,
    BAD_NUMBER,
    MALFORMED,
    SKIPPED,
    SOUND,
    classify_lines,
    file_headers,
    parse_lines,
)
from fraudsieve.schema import TRANSACTIONS, UPLOAD_LINES
from fraudsieve.sources import tables
from fraudsieve.sources.keyed_table import KeyedTable
from fraudsieve.sources.text_files import TextFiles, number_lines
from fraudsieve.sources.workspace import create_local_dataframe

_FILES_PER_LOAD = 10_000
_PARSED_LINES_SCHEMA = StructType([*UPLOAD_LINES, *TRANSACTIONS]).add(
    "status", "string"
)
_LEDGER_SCHEMA = "file_name string, accepted_rows bigint, rejected_lines bigint, frauds bigint, last_date date"


@dataclass(frozen=True)
class UploadStore:
    """Storage for accepted transactions, quarantined lines and a ledger of ingested files.

    Each load writes its lines to a new directory, then commits by recording its files in the
    ledger. Only committed lines are visible, so loading a file is atomic and idempotent. Files are
    identified by their path relative to the input root.
    """

    spark: SparkSession
    path: str

    def load(self, lines: DataFrame, split_metadata: DataFrame | None = None) -> None:
        """Load ``file_name, line_no, line_text`` rows from files not yet in the ledger.

        Pass ``split_metadata`` from ``collect_split_metadata`` to avoid an extra scan for headers.
        """
        headers = self.new_files(
            file_headers(lines if split_metadata is None else split_metadata)
        )
        if headers.rows.isEmpty():
            return
        load_id = f"lines-{uuid.uuid4().hex}"
        load_dir = f"{self.path}/lines/load={load_id}"
        parse_lines(lines, headers).filter(col("status") != SKIPPED).write.parquet(
            load_dir
        )
        written_lines = self.spark.read.schema(_PARSED_LINES_SCHEMA).parquet(load_dir)
        ledger_entries = written_lines.groupBy("file_name").agg(
            count_if(col("status") == ACCEPTED).alias("accepted_rows"),
            count_if(col("status").isin(MALFORMED, BAD_NUMBER)).alias("rejected_lines"),
            F.sum(binary_label()).alias("frauds"),
            F.max(event_date()).alias("last_date"),
        )
        self._ledger.upsert(ledger_entries.withColumn("load", lit(load_id)))

    def new_files(self, files: DataFrame) -> Lookup:
        """Return the files not yet in the ledger. Expects one row per ``file_name``."""
        candidates = Lookup.of(files)
        if not self._ledger.exists():
            return candidates
        loaded_files = Lookup(
            self._ledger.read_all_versions().select("file_name"), is_small=False
        )
        already_loaded = loaded_files.narrowed_to(candidates, "file_name").rows
        return Lookup.of(candidates.rows.join(already_loaded, "file_name", "left_anti"))

    def transactions(self) -> DataFrame:
        """Return accepted lines as ``file_name, line_no`` and the typed transaction columns."""
        accepted = self._lines().filter(col("status") == ACCEPTED)
        return accepted.select("file_name", "line_no", *TRANSACTIONS.names)

    def quarantine(self) -> DataFrame:
        """Return rejected lines as ``file_name, line_no, line_text, reason``."""
        rejected = self._lines().filter(col("status").isin(MALFORMED, BAD_NUMBER))
        return rejected.select(*UPLOAD_LINES.names, col("status").alias("reason"))

    def ledger(self) -> DataFrame:
        """Return accepted, rejected and fraud counts and the latest event date per loaded file."""
        if not self._ledger.exists():
            return create_local_dataframe(self.spark, [], _LEDGER_SCHEMA)
        return self._ledger.read_all_versions().drop("load")

    @property
    def _ledger(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.path}/ledger", ["file_name"], ["load"])

    def _lines(self) -> DataFrame:
        if not self._ledger.exists():
            return create_local_dataframe(self.spark, [], _PARSED_LINES_SCHEMA.toDDL())
        lines = self.spark.read.schema(_PARSED_LINES_SCHEMA).parquet(
            f"{self.path}/lines"
        )
        committed_loads = self._ledger.read_all_versions().select("load").distinct()
        return lookup_join(lines, committed_loads, "load", "line_no", "left_semi")


def run_upload_ingestion(
    spark: SparkSession, input_path: str, store_path: str, chunked: bool = False
) -> DataFrame:
    """Incrementally load new CSV files and return all transactions in the store.

    Files already in the ledger are skipped without being opened.
    """
    store = UploadStore(spark, store_path)
    files = TextFiles(spark, input_path, chunked)
    for batch in batched(
        store.new_files(files.listing()).rows.toLocalIterator(), _FILES_PER_LOAD
    ):
        store.load(
            number_lines(files.scan(uris=[uri for file in batch for uri in file.uris]))
        )
    return store.transactions()


def audit_uploads(lines: DataFrame) -> DataFrame:
    """Report each file's missing and extra columns and line counts by status.

    ``can_score`` and ``can_train`` indicate whether the file is usable for scoring and training.
    """
    headers = Lookup.of(file_headers(lines))
    status = col("status")
    line_counts = (
        classify_lines(lines, headers)
        .groupBy("file_name")
        .agg(
            *(
                count_if(status == s).alias(f"{s}_lines")
                for s in (SOUND, SKIPPED, MALFORMED)
            ),
            F.min(when(status == MALFORMED, col("line_no"))).alias("first_malformed"),
        )
    )
    actual = transform("names", lambda name: lower(name))
    expected = lit(TRANSACTIONS.names)
    schema_diffs = headers.rows.select(
        "file_name",
        sort_array(array_except(expected, actual)).alias("missing_columns"),
        sort_array(array_except(actual, expected)).alias("extra_columns"),
    )

    def is_usable(*optional_columns: str):
        missing_required = array_except("missing_columns", lit(list(optional_columns)))
        return (col("sound_lines") > 0) & (array_size(missing_required) == 0)

    return schema_diffs.join(line_counts, "file_name").withColumns(
        {
            "can_score": is_usable("txn_id", "flagged_fraud"),
            "can_train": is_usable("txn_id"),
        }
    )


def infer_upload_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type per file and column that fits all values on well-formed lines."""
    headers = Lookup.of(file_headers(lines))
    values = (
        classify_lines(lines, headers)
        .filter(col("status") == SOUND)
        .select("file_name", posexplode("fields").alias("position", "text"))
    )
    # Numeric types can be widened, but a mix of booleans and numbers falls back to string.
    widest_type = F.max("type_no")
    is_compatible = (widest_type < VALUE_TYPES.index("boolean")) | (
        F.min("type_no") == widest_type
    )
    column_stats = (
        values.withColumn("type_no", narrowest_type("text"))
        .groupBy("file_name", "position")
        .agg(
            when(is_compatible, lit(list(VALUE_TYPES))[widest_type]).alias(
                "inferred_type"
            ),
            count("type_no").alias("filled_values"),
            count_if(col("type_no").isNull()).alias("empty_values"),
        )
    )
    return (
        headers.rows.select(
            "file_name", posexplode("names").alias("position", "column_name")
        )
        .join(column_stats, ["file_name", "position"], "left")
        .fillna({"inferred_type": "string", "filled_values": 0, "empty_values": 0})
        .withColumn("position", col("position") + 1)
        .withColumnRenamed("position", "column_no")
    )


def audit_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each archived upload is usable for scoring and training."""
    return audit_uploads(tables.upload_lines(spark, data_dir))


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for each archived upload to reveal schema mismatches between files."""
    return infer_upload_types(tables.upload_lines(spark, data_dir))
