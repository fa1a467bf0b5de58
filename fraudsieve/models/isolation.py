"""Isolation forests (Liu, Ting and Zhou, ICDM 2008) over numeric and categorical inputs.

Random splits isolate anomalies at a shallower depth than normal rows. Each tree chooses its splits
from a small uniform sample. Every usable transaction is then routed through the trees, and each
leaf's path length is adjusted for its row count. The result is a node table like that of any other
saved forest.
"""

from collections import deque

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    floor,
    lit,
    log,
    row_number,
    sequence,
    transform,
    when,
)

from fraudsieve.functions.numbers import keyed_uniform
from fraudsieve.models.fitting import NotEnoughDataError
from fraudsieve.models.forest import Forest, load_forest
from fraudsieve.operators.features import usable_inputs
from fraudsieve.operators.sampling import SEED, sample_distinct
from fraudsieve.schema import CATEGORIES, INPUTS
from fraudsieve.sources.workspace import stage

MODEL_NAME = "isolation"

_NODE_SCHEMA = (
    "tree_no bigint, node_no bigint, node_kind string, feature string, threshold double, "
    "category string, left_no bigint, right_no bigint, depth int"
)


def fit_isolation_forest(
    history: DataFrame, trees: int = 100, rows_per_tree: int = 256, seed: int = SEED
) -> DataFrame:
    """Fit a forest on the 20 model inputs of the usable transactions and return its nodes.

    A leaf's ``relative_depth`` is its expected path length, normalised by the average path length
    for the total number of transactions.
    """
    txns = stage(usable_inputs(history, "txn_id").distinct())
    txn_count = txns.count()
    if txn_count < 2:
        raise NotEnoughDataError(
            "An isolation forest needs at least two usable transactions"
        )
    nodes = stage(_sample_and_grow_trees(txns, txn_count, trees, rows_per_tree, seed))
    leaf_sizes = load_forest(nodes, MODEL_NAME, col("depth")).leaf_sizes(txns)
    join_keys = ["tree_no", "node_no"]
    joined = nodes.join(leaf_sizes.toDF(*join_keys, "leaf_rows"), join_keys, "left")
    path_length = col("depth") + _average_path_length(col("leaf_rows"))
    return joined.withColumn(
        "relative_depth", path_length / _average_path_length(lit(txn_count))
    )


def load_isolation_forest(nodes: DataFrame) -> Forest:
    """Load a forest whose ``probability`` is a row's mean relative depth."""
    return load_forest(nodes, MODEL_NAME, col("relative_depth"))


def isolation_score(relative_depth_col: str) -> Column:
    """Return an anomaly score from 0 to 1: near 1 for anomalies, 0.5 or less for normal rows."""
    return F.pow(2.0, -col(relative_depth_col))


def _sample_and_grow_trees(
    txns: DataFrame, txn_count: int, trees: int, rows_per_tree: int, seed: int
) -> DataFrame:
    """Fit each tree on a subsample, cycling through the sampled rows to fill all sample slots."""
    num_slots = trees * rows_per_tree
    sampled = sample_distinct(txns, num_slots, "txn_id", seed, txn_count)
    first_slot = (
        row_number().over(Window.orderBy(keyed_uniform("txn_id", seed, "tree"))) - 1
    )
    slots = sequence(first_slot, lit(num_slots - 1), lit(min(txn_count, num_slots)))
    tree_ids = array_distinct(
        transform("seats", lambda slot: floor(slot / rows_per_tree))
    )
    assigned = (
        sampled.withColumn("seats", slots)
        .withColumn("tree_no", explode(tree_ids))
        .drop("seats")
    )

    def fit_tree(key: tuple, sample: pd.DataFrame) -> pd.DataFrame:
        return _grow_tree(int(key[0]), sample.sort_values("txn_id"), seed)

    nodes = (
        assigned.repartition("tree_no")
        .groupBy("tree_no")
        .applyInPandas(fit_tree, _NODE_SCHEMA)
    )
    return nodes.select(lit(MODEL_NAME).alias("model_name"), "*")


def _grow_tree(tree_no: int, sample: pd.DataFrame, seed: int) -> pd.DataFrame:
    rng = np.random.default_rng([seed, tree_no])
    columns = {name: sample[name].to_numpy() for name in INPUTS}
    max_depth = (len(sample) - 1).bit_length()
    nodes = []
    queue = deque([(np.arange(len(sample)), 0)])
    while queue:
        indices, depth = queue.popleft()
        split = (
            _choose_random_split(columns, indices, rng) if depth < max_depth else None
        )
        if split is None:
            nodes.append((tree_no, len(nodes), "leaf", "", 0.0, "", -1, -1, depth))
        else:
            *split_rule, right_mask = split
            left_no = len(nodes) + len(queue) + 1
            nodes.append(
                (tree_no, len(nodes), *split_rule, left_no, left_no + 1, depth)
            )
            queue.extend(
                [(indices[~right_mask], depth + 1), (indices[right_mask], depth + 1)]
            )
    return pd.DataFrame(nodes)


def _choose_random_split(
    columns: dict[str, np.ndarray], indices: np.ndarray, rng: np.random.Generator
) -> tuple | None:
    """Return (node kind, feature, threshold, category, right-child mask), or None if no split."""
    for feature_idx in rng.permutation(len(INPUTS)) if len(indices) > 1 else ():
        name = INPUTS[feature_idx]
        values = columns[name][indices]
        if (values == values[0]).all():
            continue
        if name in CATEGORIES:
            category = rng.choice(np.unique(values))
            return "category", name, 0.0, category, values == category
        fraction = rng.random()
        threshold = (1 - fraction) * values.min() + fraction * values.max()
        return "number", name, threshold, "", values > threshold
    return None


def _average_path_length(num_rows: Column) -> Column:
    """Return the mean depth at which random splits isolate one of ``num_rows`` rows; 0 if empty."""
    estimate = 2 * (log(num_rows - 1) + np.euler_gamma) - 2 * (num_rows - 1) / num_rows
    return when(num_rows > 2, estimate).when(num_rows == 2, 1.0).otherwise(0.0)
