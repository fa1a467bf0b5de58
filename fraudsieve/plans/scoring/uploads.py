"""Line-by-line scoring of uploaded CSV files with a saved forest, accepting ids in any format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from fraudsieve.functions.labels import probability_class
from fraudsieve.models.forest import Forest, load_forest
from fraudsieve.models.forest_scores import CHAMPION, score_messages
from fraudsieve.operators.joins import Lookup
from fraudsieve.operators.uploads import ACCEPTED, file_headers, parse_lines
from fraudsieve.schema import IDS, TRANSACTIONS, with_column_types
from fraudsieve.sources.sinks import prediction_sink
from fraudsieve.sources.text_files import (
    TextFiles,
    number_lines,
    collect_split_metadata,
)

_STRING_ID_SCHEMA = with_column_types(TRANSACTIONS, dict.fromkeys(IDS, StringType()))


def score_lines(
    lines: DataFrame, forest: Forest, split_metadata: DataFrame | None = None
) -> DataFrame:
    """Return the file name, line number, raw ids, class and probability of each accepted line.

    Class and probability are null for lines with invalid features, including every line of a file
    that lacks a feature column. Passing ``split_metadata`` from ``collect_split_metadata`` avoids
    an extra scan to find the headers.
    """
    headers = Lookup.of(
        file_headers(lines if split_metadata is None else split_metadata)
    )
    parsed = parse_lines(lines, headers, _STRING_ID_SCHEMA)
    scored = score_messages(
        parsed.filter(col("status") == ACCEPTED), fraud_probability=forest
    )
    predicted = probability_class("fraud_probability").alias("prediction_class")
    return scored.select("file_name", "line_no", *IDS, predicted, "fraud_probability")


def run_upload_scoring(
    spark: SparkSession,
    input_path: str,
    forests_path: str,
    store_path: str,
    model_name: str = CHAMPION,
    chunked: bool = False,
) -> DataFrame:
    """Append a saved forest's predictions for CSV uploads to a store and return its contents."""
    forest = load_forest(spark.read.parquet(forests_path), model_name)
    raw_lines = TextFiles(spark, input_path, chunked).scan()
    split_metadata = collect_split_metadata(raw_lines)
    prediction_sink(
        score_lines(number_lines(raw_lines, split_metadata), forest, split_metadata),
        "parquet",
        store_path,
    )
    return spark.read.parquet(store_path)
