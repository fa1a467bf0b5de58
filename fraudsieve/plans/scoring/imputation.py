"""Scoring with median and mode imputation of missing or invalid features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    lit,
    min_by,
    struct,
    when,
)

from fraudsieve.functions.columns import all_of
from fraudsieve.functions.labels import probability_class
from fraudsieve.models.forest import Forest
from fraudsieve.models.forest_scores import CHAMPION, load_saved_forest
from fraudsieve.operators.distributions import contains_position, value_positions
from fraudsieve.operators.encoding import count_categories
from fraudsieve.operators.features import input_checks, with_inputs
from fraudsieve.operators.records import deduplicate_transactions, latest_deliveries
from fraudsieve.operators.reshape import (
    with_columns_evaluated_once,
    unpivot_finite_values,
)
from fraudsieve.schema import CATEGORIES, INPUTS, NUMERIC_FEATURES
from fraudsieve.sources import tables
from fraudsieve.sources.workspace import scratch_folder, stage


def fit_imputation_values(history: DataFrame) -> DataFrame:
    """Compute a fill value (``number`` or ``category``) for each ``feature`` that has any values.

    Numeric features use the lower median of the finite values. Categorical features use the mode,
    with ties broken by lowest code point. Each transaction counts once, even with invalid features.
    """
    txns = stage(deduplicate_transactions(with_inputs(history), *INPUTS))
    medians = (
        value_positions(
            unpivot_finite_values(txns, NUMERIC_FEATURES, "feature"), ["feature"]
        )
        .filter(contains_position(ceil(col("group_rows") / 2)))
        .select("feature", col("value").alias("number"))
    )
    most_frequent = min_by("category", struct(-col("row_count"), "category")).alias(
        "category"
    )
    modes = (
        count_categories(txns)
        .groupBy(col("column_name").alias("feature"))
        .agg(most_frequent)
    )
    return medians.unionByName(modes, allowMissingColumns=True)


def score_with_imputation(
    feed: DataFrame, fill_values: DataFrame, forest: Forest
) -> DataFrame:
    """Impute and score each transaction's latest delivery, and list its ``missing_inputs``.

    The class and probability are null only if a missing feature has no fill value.
    """
    fill_by_feature = {
        row.feature: row.category if row.feature in CATEGORIES else row.number
        for row in fill_values.collect()
    }
    checks = input_checks()
    missing = array_compact(
        array(*(when(~is_valid, name) for name, is_valid in checks.items()))
    )
    imputed_columns = {
        name: when(is_valid, col(name)).otherwise(lit(fill_by_feature.get(name)))
        for name, is_valid in checks.items()
    }
    imputed = with_inputs(feed).withColumns(
        {"missing_inputs": missing} | imputed_columns
    )
    probability = when(all_of(checks.values()), forest.probability())
    scored = with_columns_evaluated_once(imputed, fraud_probability=probability)
    predicted = probability_class("fraud_probability").alias("prediction_class")
    return latest_deliveries(scored, "missing_inputs", "fraud_probability").select(
        "txn_id", "missing_inputs", predicted, "fraud_probability"
    )


def run_fill_learning(spark: SparkSession, data_dir: str, fills_path: str) -> DataFrame:
    """Fit imputation values on the history table in ``data_dir`` and write them to a new path."""
    fit_imputation_values(tables.history(spark, data_dir)).write.parquet(fills_path)
    return spark.read.parquet(fills_path)


def run_filled_scoring(
    spark: SparkSession,
    data_dir: str,
    fills_path: str,
    output_path: str,
    model_name: str = CHAMPION,
) -> DataFrame:
    """Score the feed with saved fill values and a saved forest, and write to a new table."""
    forest = load_saved_forest(spark, data_dir, model_name)
    fill_values = spark.read.parquet(fills_path)
    report = score_with_imputation(tables.feed(spark, data_dir), fill_values, forest)
    report.write.parquet(output_path)
    return spark.read.parquet(output_path)


def impute_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every feed transaction with the champion, using fill values fitted on the history."""
    scratch_dir = scratch_folder(spark, "imputation")
    run_fill_learning(spark, data_dir, f"{scratch_dir}/fills")
    return run_filled_scoring(
        spark, data_dir, f"{scratch_dir}/fills", f"{scratch_dir}/predictions"
    )
