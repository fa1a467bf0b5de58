"""Vocabulary and feature vector tables for downstream tools, plus MLlib stage outputs."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fraudsieve.functions.columns import all_of
from fraudsieve.functions.numbers import is_finite
from fraudsieve.models.stages import (
    feature_pipeline,
    index_categories,
    index_label,
    one_hot,
)
from fraudsieve.operators.encoding import encode, build_vocabularies
from fraudsieve.operators.features import labelled_rows, with_inputs
from fraudsieve.schema import CATEGORIES, NUMERIC_FEATURES
from fraudsieve.sources import tables


def vectorize_history(history: DataFrame) -> DataFrame:
    """Return ``txn_id, label, features`` per usable transaction, with ``k - 1`` dummy encoding."""
    usable = labelled_rows(history, "txn_id")
    encoded = encode(
        usable.distinct(), build_vocabularies(usable), "txn_id", drop_last=True
    )
    return encoded.select("txn_id", "label", "features")


def vectorize_messages(messages: DataFrame, vocabularies: DataFrame) -> DataFrame:
    """Return ``message_id, features, unknown_categories`` for messages with all-finite features.

    No category is dropped, so an all-zero one-hot vector always means a null or unseen value.
    """
    valid_messages = with_inputs(messages).filter(
        all_of(map(is_finite, NUMERIC_FEATURES))
    )
    encoded = encode(valid_messages, vocabularies, "message_id", drop_last=False)
    return encoded.select("message_id", "features", "unknown_categories")


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six category vocabularies from the history, indexed by descending frequency."""
    return build_vocabularies(tables.history(spark, data_dir))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature vector of each usable transaction in the history."""
    return vectorize_history(tables.history(spark, data_dir))


def encode_new_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode feed messages using vocabularies built from the history."""
    return vectorize_messages(
        tables.feed(spark, data_dir), category_indexes(spark, data_dir)
    )


def indexed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's six MLlib category indexes. Nulls map to an extra final index."""
    history = tables.history(spark, data_dir)
    indexer = index_categories(handle_invalid="keep").fit(history)
    return indexer.transform(history).select("txn_id", *indexer.getOutputCols())


def indexed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw flag and baseline model label. Nulls map to an extra final index."""
    history = tables.history(spark, data_dir)
    indexer = index_label(handle_invalid="keep").fit(history)
    return indexer.transform(history).select("txn_id", "flagged_fraud", "label")


def one_hot_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's six MLlib one-hot vectors. Nulls are encoded as all zeros."""
    history = tables.history(spark, data_dir)
    encoded = one_hot(handle_invalid="keep").fit(history).transform(history)
    one_hot_cols = (
        vector_to_array(col(f"{name}_vector")).alias(name) for name in CATEGORIES
    )
    return encoded.select("txn_id", *one_hot_cols)


def assembled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable row's vector exactly as the MLlib pipeline passes it to a classifier."""
    usable = labelled_rows(tables.history(spark, data_dir), "txn_id")
    assembled = feature_pipeline().fit(usable).transform(usable)
    return assembled.select(
        "txn_id", vector_to_array(col("features")).alias("features")
    )
