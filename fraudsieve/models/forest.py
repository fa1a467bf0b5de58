"""Scoring with random forests stored as node tables.

A forest is loaded into flat arrays and serialized with the tasks, so both batch and streaming
scoring are a projection with no join or shuffle. Tree traversal uses an Arrow UDF because nested
``CASE`` expressions exceed the JVM's method size limits and run several times slower.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, arrow_udf, col, lit

from fraudsieve.schema import CATEGORIES, INPUTS, NUMERIC_FEATURES

# Session config key and its default, which allows 100 full trees of depth 15 (about 400 MB).
MAX_NODES = ("spark.fraudsieve.maxForestNodes", "8000000")

# Number of traversals (one per row and tree) per vectorized batch, sized to fit the CPU cache.
_TRAVERSAL_BATCH_SIZE = 1 << 14

# A subset of traversals, as parallel arrays of tree and row indices.
Paths = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True, eq=False)
class Forest:
    """Decision trees stored as parallel arrays, with one entry per node.

    A row goes to the right child if ``above < x <= up_to``, where ``x`` is the numeric feature
    value or the category's position in ``vocabularies``. A leaf's children point back to itself.
    """

    vocabularies: dict[str, list[str]]
    roots: np.ndarray
    depth: int
    input_no: np.ndarray
    above: np.ndarray
    up_to: np.ndarray
    children: np.ndarray
    value: np.ndarray

    def probability(self) -> Column:
        """Return the mean leaf value, rounded to nine decimals. Requires the 20 input columns."""
        return self.column(self.probabilities)

    def column(
        self,
        compute: Callable[[np.ndarray], np.ndarray],
        return_type: str = "double",
        extra_cols: Sequence[Column] = (),
    ) -> Column:
        """A ``double`` or ``array<double>`` from batches of inputs and ``more`` numbers."""

        @arrow_udf(return_type)
        def apply_forest(*inputs: pa.Array) -> pa.Array:
            result = compute(_as_matrix(inputs))
            if result.ndim == 1:
                return pa.array(result)
            offsets = np.arange(len(result) + 1, dtype=np.int32) * result.shape[1]
            return pa.ListArray.from_arrays(offsets, result.ravel())

        return apply_forest(*self.inputs(), *extra_cols)

    def inputs(self, prefix: str = "") -> list[Column]:
        """Return the 20 input columns with the given prefix, encoding categories as indices."""
        vocab = {
            name: lit(self.vocabularies[name]).cast("array<string>")
            for name in CATEGORIES
        }
        codes = [array_position(vocab[name], col(prefix + name)) for name in CATEGORIES]
        return [col(prefix + name) for name in NUMERIC_FEATURES] + codes

    def leaf_sizes(self, df: DataFrame) -> DataFrame:
        """Count rows per leaf as ``tree, place, leaf_rows``; ``place`` is the index in the tree."""

        def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sizes = np.zeros(len(self.value), np.int64)
            for batch in batches:
                for chunk in self.parts(_as_matrix(batch.columns)):
                    np.add.at(sizes, self.leaves(chunk).ravel(), 1)
            leaves = np.flatnonzero(sizes)
            trees = np.searchsorted(self.roots, leaves, "right") - 1
            leaf_offsets = leaves - self.roots[trees]
            yield pa.record_batch(
                {"tree": trees, "place": leaf_offsets, "rows": sizes[leaves]}
            )

        counts = df.select(self.inputs()).mapInArrow(
            count_rows, "tree long, place long, rows long"
        )
        return counts.groupBy("tree", "place").agg(F.sum("rows").alias("leaf_rows"))

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the rounded mean leaf value for each input row."""
        totals = [
            self.value.take(self.leaves(chunk)).sum(axis=0)
            for chunk in self.parts(inputs)
        ]
        return round_probabilities(np.concatenate(totals) / len(self.roots))

    def what_if(
        self, inputs: np.ndarray, changes: Sequence[tuple[int, ArrayLike]]
    ) -> np.ndarray:
        """Return each row's probability under each change, which overrides one feature's values.

        Only the decision paths that split on the changed feature are traversed again.
        """
        totals = np.empty((len(inputs), len(changes)))
        for rows in self.parts(np.arange(len(inputs))):
            chunk = inputs[rows]
            baseline = self.value.take(self.leaves(chunk))
            used_mask = np.zeros(baseline.shape, np.int64)
            for _, nodes, children in self._steps(chunk):
                used_mask |= (children != nodes) << self.input_no.take(nodes)
            paths = {
                feature: np.nonzero(used_mask & (1 << feature))
                for feature in dict(changes)
            }
            for change_idx, (feature, values) in enumerate(changes):
                changed = chunk.copy()
                leaf_values = baseline.copy()
                changed[:, feature] = np.broadcast_to(values, len(inputs))[rows]
                leaf_values[paths[feature]] = self.value.take(
                    self.leaves(changed, paths[feature])
                )
                totals[rows, change_idx] = leaf_values.sum(axis=0)
        return round_probabilities(totals / len(self.roots))

    def contributions(self, inputs: np.ndarray) -> np.ndarray:
        """Return per-row feature contributions, with NaN for features on no decision path."""
        results = []
        for chunk in self.parts(inputs):
            totals = np.zeros(chunk.size)
            is_used = np.zeros(chunk.size, bool)
            for flat_idx, nodes, children in self._steps(chunk):
                delta = self.value.take(children) - self.value.take(nodes)
                totals += np.bincount(flat_idx.ravel(), delta.ravel(), chunk.size)
                is_used[flat_idx[children != nodes]] = True
            results.append(
                np.where(is_used, totals / len(self.roots), np.nan).reshape(chunk.shape)
            )
        return np.concatenate(results)

    def leaves(self, inputs: np.ndarray, paths: Paths | None = None) -> np.ndarray:
        """Return leaf indices with shape ``(trees, rows)``, or one per path if given ``paths``."""
        nodes, _ = np.broadcast_arrays(*self._starts(inputs, paths))
        for _, _, children in self._steps(inputs, paths):
            nodes = children
        return nodes

    def parts(self, inputs: np.ndarray) -> list[np.ndarray]:
        """Split the input rows into chunks sized for the fastest traversal."""
        return np.array_split(
            inputs, len(inputs) * len(self.roots) // _TRAVERSAL_BATCH_SIZE + 1
        )

    def splits_by_level(self) -> list[np.ndarray]:
        """Return the internal nodes at each depth, starting from the roots."""
        return _splits_by_level(self.roots, self.children)

    def _starts(
        self, inputs: np.ndarray, paths: Paths | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each path's root node and its row's offset in the flattened ``inputs``."""
        trees, rows = paths or np.indices((len(self.roots), len(inputs)), sparse=True)
        return self.roots.take(trees), rows * inputs.shape[1]

    def _steps(
        self, inputs: np.ndarray, paths: Paths | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each level's flat indices into ``inputs``, current nodes and chosen children."""
        nodes, row_offsets = self._starts(inputs, paths)
        for _ in range(self.depth):
            flat_idx = row_offsets + self.input_no.take(nodes)
            x = inputs.take(flat_idx)
            go_right = (x > self.above.take(nodes)) & (x <= self.up_to.take(nodes))
            children = self.children.take(2 * nodes + go_right)
            yield flat_idx, nodes, children
            nodes = children


def round_probabilities(probabilities: np.ndarray) -> np.ndarray:
    """Round half up to nine decimals, as in SQL, so that summation order does not break ties."""
    return np.floor(probabilities * 1e9 + 0.5) / 1e9


def load_forests(nodes: DataFrame, value: Column | None = None) -> dict[str, Forest]:
    """Load every model in a node table. ``value`` defaults to each node's fraud rate."""
    value = col("seen_frauds") / col("seen_rows") if value is None else value
    limit = int(nodes.sparkSession.conf.get(*MAX_NODES))
    table = nodes.withColumn("value", value).limit(limit + 1).toArrow()
    if len(table) > limit:
        raise ValueError(
            f"Cannot hold more than {limit} nodes; load fewer or raise {MAX_NODES[0]}"
        )
    return {
        name: _compile_forest(model)
        for name, model in table.to_pandas().groupby("model_name")
    }


def load_forest(
    nodes: DataFrame, model_name: str, value: Column | None = None
) -> Forest:
    """Load the named model from a node table."""
    forests = load_forests(nodes.where(col("model_name") == model_name), value)
    if not forests:
        raise LookupError(f"There is no saved model named {model_name!r}")
    return forests[model_name]


def _as_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    return np.stack(
        [c.to_numpy(zero_copy_only=False) for c in columns], axis=1, dtype=np.float64
    )


def _compile_forest(nodes: pd.DataFrame) -> Forest:
    nodes = nodes.sort_values(["tree_no", "node_no"], ignore_index=True)
    is_leaf = (nodes.node_kind == "leaf").to_numpy()
    node_index = pd.MultiIndex.from_frame(nodes[["tree_no", "node_no"]])
    children = np.column_stack(
        [
            node_index.get_indexer(
                pd.MultiIndex.from_frame(nodes[["tree_no", child_col]])
            )
            for child_col in ("left_no", "right_no")
        ]
    )
    children[is_leaf] = np.flatnonzero(is_leaf)[:, None]
    feature_idx = np.where(is_leaf, 0, pd.Index(INPUTS).get_indexer(nodes.feature))
    if children.min() < 0 or feature_idx.min() < 0:
        raise ValueError(
            "A node of the saved model has a missing child or tests an unknown input"
        )

    lower_bound = nodes.threshold.to_numpy(copy=True)
    upper_bound = np.full(len(nodes), np.inf)
    vocabularies = {}
    for name in CATEGORIES:
        split_mask = ~is_leaf & (feature_idx == INPUTS.index(name))
        codes, categories = pd.factorize(nodes.category[split_mask], sort=True)
        lower_bound[split_mask], upper_bound[split_mask] = codes, codes + 1
        vocabularies[name] = categories.tolist()

    roots = np.flatnonzero(nodes.node_no == 0)
    depth = len(_splits_by_level(roots, children))
    value = nodes.value.to_numpy()
    return Forest(
        vocabularies,
        roots,
        depth,
        feature_idx,
        lower_bound,
        upper_bound,
        children,
        value,
    )


def _splits_by_level(roots: np.ndarray, children: np.ndarray) -> list[np.ndarray]:
    levels, nodes = [], roots
    while len(splits := nodes[children[nodes, 0] != nodes]):
        levels.append(splits)
        if sum(map(len, levels)) > len(children):
            raise ValueError("The nodes of the saved model do not form trees")
        nodes = children[splits].ravel()
    return levels
