"""Model deployment: export, retraining and champion/challenger promotion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from fraudsieve.models.export import export_nodes
from fraudsieve.models.fitting import fit_forest, prepare_training_table
from fraudsieve.models.forest import load_forest, load_forests
from fraudsieve.models.forest_scores import CHAMPION, score_latest_deliveries_by_model
from fraudsieve.operators.features import labelled_transactions
from fraudsieve.operators.records import final_verdicts, apply_verdict_labels
from fraudsieve.operators.roc import area_under_roc, probability_block, score_counts
from fraudsieve.sources import filesystem, tables
from fraudsieve.sources.model_store import ModelRegistry, model_load
from fraudsieve.sources.workspace import scratch_folder, create_local_dataframe, stage

CANDIDATE = "candidate"

_REPORT_SCHEMA = (
    "train_txns bigint, train_frauds bigint, test_txns bigint, test_frauds bigint, "
    "champion_auc double, candidate_auc double, promoted boolean"
)


def run_export(
    spark: SparkSession, model_path: str, model_name: str, store_path: str
) -> DataFrame:
    """Append a trained model to a table of saved forests and count each model's trees and nodes."""
    if filesystem.children(spark, store_path):
        if (
            not spark.read.parquet(store_path)
            .filter(col("model_name") == model_name)
            .isEmpty()
        ):
            raise FileExistsError(
                f"{store_path} already has a model named {model_name!r}"
            )
    export_nodes(spark, model_load(model_path), model_name).write.parquet(
        store_path, mode="append"
    )
    count_exprs = (count_distinct("tree_no").alias("trees"), count("*").alias("nodes"))
    return spark.read.parquet(store_path).groupBy("model_name").agg(*count_exprs)


def open_registry(path: str, forest_nodes: DataFrame) -> ModelRegistry:
    """Open the registry at ``path``, promoting the saved champion if there is no current model."""
    registry = ModelRegistry(forest_nodes.sparkSession, path)
    if registry.current() is None:
        champion = forest_nodes.filter(col("model_name") == CHAMPION)
        registry.promote(registry.register(nodes=champion))
    return registry


def train_and_promote_if_better(
    registry: ModelRegistry,
    history: DataFrame,
    feed: DataFrame,
    verdicts: DataFrame,
    num_trees: int = 50,
    max_depth: int = 10,
) -> DataFrame:
    """Train and register a forest on corrected labels, and promote it if it improves ROC-AUC.

    The candidate and the current model are evaluated on reviewed feed transactions that are not in
    the history, so neither has seen them. Returns the comparison, also saved with the new version.
    """
    spark = registry.spark
    verdict_labels = stage(final_verdicts(verdicts).select("txn_id", "verdict_label"))
    train = prepare_training_table(
        apply_verdict_labels(labelled_transactions(history), verdict_labels)
    )
    model = fit_forest(train, num_trees, max_depth)
    nodes = export_nodes(spark, model, CANDIDATE)

    (champion,) = load_forests(registry.current().table(spark, "nodes")).values()
    forests = {CHAMPION: champion, CANDIDATE: load_forest(nodes, CANDIDATE)}
    holdout_labels = verdict_labels.join(
        history.select("txn_id").distinct(), "txn_id", "left_anti"
    )
    holdout_scores = score_latest_deliveries_by_model(feed, forests).join(
        holdout_labels, "txn_id"
    )
    counts = score_counts(
        holdout_scores, ["model_name"], "probability", "verdict_label"
    )
    auc_rows = area_under_roc(counts, ["model_name"], probability_block()).collect()

    auc = {row.model_name: row.roc_auc for row in auc_rows}
    test_counts = (
        (auc_rows[0].frauds + auc_rows[0].non_frauds, auc_rows[0].frauds)
        if auc_rows
        else (0, 0)
    )
    should_promote = auc.get(CANDIDATE) is not None and auc[CANDIDATE] > auc[CHAMPION]
    train_counts = train.agg(count("*"), F.sum("label")).first()
    report_row = (
        *train_counts,
        *test_counts,
        auc.get(CHAMPION),
        auc.get(CANDIDATE),
        should_promote,
    )
    report = create_local_dataframe(spark, [report_row], _REPORT_SCHEMA)

    version = registry.register(model, nodes=nodes, metrics=report)
    if should_promote:
        registry.promote(version)
    return report


def run_retraining(spark: SparkSession, data_dir: str, registry_path: str) -> DataFrame:
    """Retrain on the tables in ``data_dir`` and promote the model if it beats the current one."""
    return train_and_promote_if_better(
        open_registry(registry_path, tables.forest_nodes(spark, data_dir)),
        tables.history(spark, data_dir),
        tables.feed(spark, data_dir),
        tables.verdicts(spark, data_dir),
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run retraining and promotion in a new registry seeded with the saved champion."""
    return run_retraining(spark, data_dir, scratch_folder(spark, "registry"))
