"""Score the transaction history and the message feed with saved forests.

Rows are scored before any shuffle. Duplicates and redeliveries are removed afterwards, when only
a few narrow columns are left to shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, map_from_arrays, when

from fraudsieve.models.forest import Forest, load_forest, load_forests
from fraudsieve.operators.features import labelled_rows, with_inputs
from fraudsieve.operators.records import deduplicate_transactions, latest_deliveries
from fraudsieve.operators.reshape import with_columns_evaluated_once
from fraudsieve.operators.roc import area_under_roc, probability_block, score_counts
from fraudsieve.sources import tables

CHAMPION = "champion"
CHALLENGER = "challenger"


def load_saved_forest(
    spark: SparkSession, data_dir: str, model_name: str = CHAMPION
) -> Forest:
    """Load a saved model from ``data_dir``, defaulting to the champion."""
    return load_forest(tables.forest_nodes(spark, data_dir), model_name)


def load_saved_forests(spark: SparkSession, data_dir: str) -> dict[str, Forest]:
    """Load all saved models from ``data_dir``, keyed by model name."""
    return load_forests(tables.forest_nodes(spark, data_dir))


def score_history(history: DataFrame, forest: Forest, *keep_cols: str) -> DataFrame:
    """Return ``txn_id, label, probability`` and the ``keep_cols`` inputs per usable transaction."""
    labelled = labelled_rows(history, "txn_id")
    return deduplicate_transactions(
        labelled, "label", *keep_cols, probability=forest.probability()
    )


def score_history_by_model(
    history: DataFrame, forests: Mapping[str, Forest]
) -> DataFrame:
    """Return ``txn_id, label, model_name, probability`` for each usable transaction and model."""
    scores = _score_columns(forests)
    scored = deduplicate_transactions(
        labelled_rows(history, "txn_id"), "label", **scores
    )
    return _unpivot_scores(scored, forests)


def history_score_counts(
    history: DataFrame, forests: Mapping[str, Forest]
) -> DataFrame:
    """Aggregate the usable transactions into ``model_name, score, frauds, non_frauds``."""
    return score_counts(
        score_history_by_model(history, forests), ["model_name"], "probability"
    )


def forest_auc(df: DataFrame, forest: Forest) -> float | None:
    """Compute the exact ROC-AUC from ``label`` and the model inputs; None if a class is missing."""
    counts = score_counts(
        df.withColumn("probability", forest.probability()), [], "probability"
    )
    return area_under_roc(counts, [], probability_block()).first().roc_auc


def score_messages(messages: DataFrame, **forests: Forest) -> DataFrame:
    """Add the model inputs, ``usable`` and a probability column per keyword (null if unusable)."""
    usable = col("usable")
    scores = {
        name: when(usable, forest.probability()) for name, forest in forests.items()
    }
    return with_columns_evaluated_once(with_inputs(messages), **scores)


def score_latest_deliveries(
    feed: DataFrame, *keep_cols: str, **forests: Forest
) -> DataFrame:
    """Score the latest delivery of each transaction.

    Returns ``txn_id``, ``keep_cols`` and a probability column per keyword. A transaction whose
    latest message is unusable is dropped, even if an earlier message was usable.
    """
    deliveries = latest_deliveries(
        score_messages(feed, **forests), "usable", *keep_cols, *forests
    )
    return deliveries.filter("usable").select("txn_id", *keep_cols, *forests)


def score_latest_deliveries_by_model(
    feed: DataFrame, forests: Mapping[str, Forest], *keep_cols: str
) -> DataFrame:
    """Return ``txn_id, keep_cols, model_name, probability`` by usable latest delivery and model."""
    forests_by_col = dict(zip(_score_names(forests), forests.values(), strict=True))
    return _unpivot_scores(
        score_latest_deliveries(feed, *keep_cols, **forests_by_col), forests
    )


def _score_names(forests: Mapping[str, Forest]) -> list[str]:
    return [f"_score_{i}" for i in range(len(forests))]


def _score_columns(forests: Mapping[str, Forest]) -> dict[str, Column]:
    probabilities = (forest.probability() for forest in forests.values())
    return dict(zip(_score_names(forests), probabilities, strict=True))


def _unpivot_scores(scored: DataFrame, forests: Mapping[str, Forest]) -> DataFrame:
    names = _score_names(forests)
    by_model = map_from_arrays(
        lit(list(forests)).cast("array<string>"), array(*names).cast("array<double>")
    )
    return scored.select(
        "*", explode(by_model).alias("model_name", "probability")
    ).drop(*names)
