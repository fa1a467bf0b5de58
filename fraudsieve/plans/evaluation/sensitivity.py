"""Sensitivity analysis for saved models: partial dependence and permutation importance.

Perturbed copies of a row are generated and scored within the task that holds it. They are never
shuffled or serialised to Python individually.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    posexplode,
    sequence,
    struct,
)

from fraudsieve.functions.labels import is_alert
from fraudsieve.functions.numbers import keyed_uniform
from fraudsieve.models.forest import Forest
from fraudsieve.models.forest_scores import load_saved_forest
from fraudsieve.operators.distributions import contains_position, value_positions
from fraudsieve.operators.features import labelled_transactions
from fraudsieve.operators.ordered import materialize_range_blocks, with_previous_row
from fraudsieve.operators.reshape import unpivot_finite_values
from fraudsieve.operators.roc import area_under_roc, probability_block, score_counts
from fraudsieve.operators.sampling import SEED
from fraudsieve.schema import INPUTS, MEASURES
from fraudsieve.sources import tables
from fraudsieve.sources.workspace import materialize, create_local_dataframe


def compute_partial_dependence(history: DataFrame, forest: Forest) -> DataFrame:
    """Compute mean probability and alert count with each measure fixed at each of its deciles."""
    txns = materialize(labelled_transactions(history))
    grid = (
        value_positions(unpivot_finite_values(txns, MEASURES, "measure"), ["measure"])
        .withColumn("decile", explode(sequence(lit(1), lit(9))))
        .filter(contains_position(ceil(col("decile") * col("group_rows") / 10)))
        .select("measure", "decile", "value")
        .collect()
    )
    overrides = [(INPUTS.index(point.measure), point.value) for point in grid]
    probabilities = forest.column(
        lambda inputs: forest.what_if(inputs, overrides), "array<double>"
    )
    responses = (
        txns.select(posexplode(probabilities).alias("point_no", "probability"))
        .groupBy("point_no")
        .agg(
            avg("probability").alias("mean_probability"),
            count_if(is_alert("probability")).alias("alerts"),
        )
    )
    grid_df = create_local_dataframe(
        history.sparkSession,
        [(point_no, *point) for point_no, point in enumerate(grid)],
        "point_no int, measure string, decile int, grid_value double",
    )
    return grid_df.join(broadcast(responses), "point_no").drop("point_no")


def compute_permutation_importance(
    history: DataFrame, forest: Forest, seed: int = SEED
) -> DataFrame:
    """Compute the exact baseline ROC-AUC and its drop when each feature is permuted.

    Transactions are put in a single random order, and each takes its replacement values from the
    previous row, with the first wrapping around to the last. This global permutation depends on
    the seed, not on partitioning or batch size.
    """
    txns = labelled_transactions(history).withColumn(
        "draw", keyed_uniform("txn_id", seed, "place")
    )
    order_cols = ["draw", "txn_id"]
    txns = materialize_range_blocks(txns, [], order_cols)
    donor = coalesce("previous", txns.agg(F.max(struct(*order_cols, *INPUTS))).scalar())
    paired = with_previous_row(txns, [], order_cols, INPUTS).withColumn("donor", donor)

    def score_permutations(paired_inputs: np.ndarray) -> np.ndarray:
        original, permuted = np.hsplit(paired_inputs, 2)
        return forest.what_if(original, [*enumerate(permuted.T), (0, original[:, 0])])

    probabilities = forest.column(
        score_permutations, "array<double>", forest.inputs("donor.")
    )
    scored = paired.select(
        "label", posexplode(probabilities).alias("variant", "probability")
    )
    counts = score_counts(scored, ["variant"], "probability")
    auc_df = area_under_roc(counts, ["variant"], probability_block())
    aucs = dict(auc_df.select("variant", "roc_auc").dropna().collect())
    base_auc = aucs.get(len(INPUTS))
    return create_local_dataframe(
        history.sparkSession,
        [
            (name, base_auc, base_auc - aucs[i] if aucs else None)
            for i, name in enumerate(INPUTS)
        ],
        "feature string, base_auc double, auc_drop double",
    )


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion's partial dependence on each measure, over the history."""
    return compute_partial_dependence(
        tables.history(spark, data_dir), load_saved_forest(spark, data_dir)
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion's permutation feature importance (ROC-AUC drop) on the history."""
    history = tables.history(spark, data_dir)
    return compute_permutation_importance(history, load_saved_forest(spark, data_dir))
