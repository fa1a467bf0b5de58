"""An exact k-nearest-neighbour join for low-dimensional vectors.

A k-d tree built from a sample partitions the space into balanced cells, which become shuffle keys.
Each query first searches its own cell, which gives an upper bound on its neighbours' distances.
It then searches only the other cells that intersect that radius. Within each task, a local k-d
tree prunes the comparisons in the same way.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from fraudsieve.operators.sampling import SEED
from fraudsieve.sources.workspace import materialize

GROUP_ROWS = 200_000
_MIN_CELL_POINTS = 1_000
_MAX_DEPTH = 17
_SAMPLES_PER_CELL = 16
_LEAF_POINTS = 128
_MAX_DISTANCES_PER_BATCH = 1 << 20


def find_nearest_neighbours(
    queries: DataFrame, points: DataFrame, k: int, group_rows: int = GROUP_ROWS
) -> DataFrame:
    """Find the ``k`` nearest points to each query, excluding any point with the query's own id.

    Both inputs have a unique bigint ``id`` and a ``vector`` of finite doubles. Returns
    ``query_id, rank, point_id, distance``, ranked by Euclidean distance and then by id. No task
    holds much more than ``group_rows`` rows of either input.
    """
    num_candidates = k + 1
    # Among duplicate vectors, only those with the smallest ids can be nearest neighbours.
    points = materialize(
        _top_n_per_key(points, "vector", ["id"], num_candidates).drop("rank")
    )
    tree = _build_partition_tree(points, group_rows)

    @arrow_udf("bigint")
    def assign_cell(vector: pa.Array) -> pa.Array:
        return pa.array(tree.home(_to_matrix(vector)))

    @arrow_udf("array<bigint>")
    def find_nearby_cells(vector: pa.Array, radius: pa.Array) -> pa.Array:
        row_indices, cells = tree.others_within(_to_matrix(vector), radius.to_numpy())
        order = np.argsort(row_indices, kind="stable")
        offsets = np.searchsorted(row_indices[order], np.arange(len(vector) + 1))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), cells[order])

    indexed_points = materialize(points.withColumn("cell", assign_cell("vector")))
    indexed_queries = materialize(
        queries.select("id", "vector", assign_cell("vector").alias("cell"))
    )
    unbounded_queries = indexed_queries.withColumn("radius", lit(math.inf))
    local_matches = materialize(
        _search_cells(unbounded_queries, indexed_points, num_candidates, group_rows)
    )

    radii = local_matches.groupBy(col("query_id").alias("id")).agg(
        when(count("*") >= num_candidates, F.max("distance")).alias("radius")
    )
    probes = (
        indexed_queries.join(radii, "id", "left")
        .fillna({"radius": math.inf})
        .withColumn("cell", explode(find_nearby_cells("vector", "radius")))
    )
    candidates = local_matches.unionByName(
        _search_cells(materialize(probes), indexed_points, num_candidates, group_rows)
    )
    non_self_matches = candidates.filter(col("query_id") != col("point_id"))
    ranked = _top_n_per_key(non_self_matches, "query_id", ["distance", "point_id"], k)
    return ranked.select("query_id", "rank", "point_id", "distance")


class KdTree:
    """A complete median-split tree in heap layout: node ``n`` has children ``2n`` and ``2n + 1``."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth = depth
        self.axis = np.zeros(1 << depth, np.intp)
        self.cut = np.zeros(1 << depth)
        points_by_node = {1: sample}
        for node in range(1, 1 << depth):
            points = points_by_node.pop(node)
            if len(points):
                self.axis[node] = (
                    np.abs(points - points.mean(axis=0)).sum(axis=0).argmax()
                )
                self.cut[node] = np.median(points[:, self.axis[node]])
            is_right = points[:, self.axis[node]] > self.cut[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[~is_right],
                points[is_right],
            )

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf that contains each vector."""
        row_indices = np.arange(len(vectors))
        nodes = np.ones(len(vectors), np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (
                vectors[row_indices, self.axis[nodes]] > self.cut[nodes]
            )
        return nodes

    def others_within(
        self, vectors: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return paired row indices and leaves within each vector's radius, excluding its own leaf."""
        row_indices = np.arange(len(vectors))
        nodes = np.ones(len(vectors), np.int64)
        sq_offsets = np.zeros_like(vectors)
        sq_radii = radii**2 * (1 + 1e-9)
        for _ in range(self.depth):
            split_offsets = vectors[row_indices, self.axis[nodes]] - self.cut[nodes]
            far_sq_offsets = sq_offsets.copy()
            far_sq_offsets[np.arange(len(row_indices)), self.axis[nodes]] = (
                split_offsets**2
            )
            intersects_far = far_sq_offsets.sum(axis=1) <= sq_radii[row_indices]
            near_children = 2 * nodes + (split_offsets > 0)
            row_indices = np.concatenate([row_indices, row_indices[intersects_far]])
            nodes = np.concatenate([near_children, near_children[intersects_far] ^ 1])
            sq_offsets = np.concatenate([sq_offsets, far_sq_offsets[intersects_far]])
        return row_indices[len(vectors) :], nodes[len(vectors) :]


def _top_n_per_key(df: DataFrame, key: str, order_by: list[str], n: int) -> DataFrame:
    """Keep the top ``n`` rows per key. Spark also applies the limit per task before the shuffle."""
    rank = row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def _build_partition_tree(points: DataFrame, group_rows: int) -> KdTree:
    """Build a tree from a bounded sample, with enough cells to fit in tasks and use all cores."""
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    num_points = points.count()
    num_cells = max(
        2 * num_points / group_rows,
        min(2 * parallelism, num_points / _MIN_CELL_POINTS),
        1,
    )
    depth = min(math.ceil(math.log2(num_cells)), _MAX_DEPTH)
    fraction = min(max(_SAMPLES_PER_CELL << depth, 10_000) / max(num_points, 1), 1.0)
    return KdTree(_to_matrix(points.sample(fraction, SEED).toArrow()["vector"]), depth)


def _search_cells(
    queries: DataFrame, points: DataFrame, k: int, group_rows: int
) -> DataFrame:
    """Find each query's ``k`` nearest points within its radius, across its assigned cells.

    Oversized cells are salted on both sides: points by ``shard`` and queries by ``lane``, with every
    combination cogrouped. The broadcast bucket counts have one row per cell, so at most 2**17 rows.
    """

    def count_buckets(df: DataFrame, output_col: str) -> DataFrame:
        return broadcast(
            df.groupBy("cell").agg(ceil(count("*") / group_rows).alias(output_col))
        )

    def salt_and_group(df: DataFrame, salt_col: str, replica_col: str):
        return (
            df.join(count_buckets(points, "shard"), "cell")
            .join(count_buckets(queries, "lane"), "cell")
            .withColumn(salt_col, pmod(xxhash64("id"), salt_col))
            .withColumn(
                replica_col,
                explode(sequence(lit(0).cast("bigint"), col(replica_col) - 1)),
            )
            .groupBy("cell", "shard", "lane")
        )

    candidates = (
        salt_and_group(queries, "lane", "shard")
        .cogroup(salt_and_group(points, "shard", "lane"))
        .applyInArrow(
            _make_group_search(k), "query_id bigint, point_id bigint, distance double"
        )
    )
    return _top_n_per_key(candidates, "query_id", ["distance", "point_id"], k).drop(
        "rank"
    )


def _make_group_search(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(queries: pa.Table, points: pa.Table) -> pa.Table:
        best_dists = np.full((len(queries), k), np.inf)
        best_ids = np.zeros(best_dists.shape, np.int64)
        radii = queries["radius"].to_numpy()
        if len(queries) and len(points):
            query_vectors = _to_matrix(queries["vector"])
            point_ids = points["id"].to_numpy()
            point_vectors = _to_matrix(points["vector"])
            tree = KdTree(
                point_vectors, (len(point_vectors) // _LEAF_POINTS).bit_length()
            )
            points_by_leaf = dict(
                _group_by_leaf(np.arange(len(point_vectors)), tree.home(point_vectors))
            )

            def search_leaves(row_indices: np.ndarray, leaves: np.ndarray) -> None:
                for leaf, query_indices in _group_by_leaf(row_indices, leaves):
                    point_indices = points_by_leaf.get(leaf, query_indices[:0])
                    candidates = (
                        point_vectors[point_indices],
                        point_ids[point_indices],
                    )
                    num_batches = (
                        len(query_indices)
                        * len(point_indices)
                        // _MAX_DISTANCES_PER_BATCH
                        + 1
                    )
                    for batch in np.array_split(query_indices, num_batches):
                        best_dists[batch], best_ids[batch] = _merge_nearest(
                            best_dists[batch],
                            best_ids[batch],
                            query_vectors[batch],
                            *candidates,
                        )

            search_leaves(np.arange(len(query_vectors)), tree.home(query_vectors))
            search_leaves(
                *tree.others_within(query_vectors, np.minimum(radii, best_dists[:, -1]))
            )
        row_indices, ranks = np.nonzero(
            np.isfinite(best_dists) & (best_dists <= radii[:, None])
        )
        return pa.table(
            {
                "query_id": queries["id"].to_numpy()[row_indices],
                "point_id": best_ids[row_indices, ranks],
                "distance": best_dists[row_indices, ranks],
            }
        )

    return search


def _merge_nearest(
    best_dists: np.ndarray,
    best_ids: np.ndarray,
    queries: np.ndarray,
    points: np.ndarray,
    point_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge candidate points into each query's sorted top-k distances and ids."""
    sq_dists = np.zeros((len(queries), len(points)))
    for axis in range(queries.shape[1]):
        sq_dists += (queries[:, axis, None] - points[:, axis]) ** 2
    dists = np.sqrt(sq_dists)
    improved = (dists <= best_dists[:, -1:]).any(axis=1)
    merged_dists = np.hstack([best_dists[improved], dists[improved]])
    merged_ids = np.hstack(
        [best_ids[improved], np.tile(point_ids, (len(merged_dists), 1))]
    )
    nearest = np.lexsort((merged_ids, merged_dists))[:, : best_dists.shape[1]]
    best_dists[improved] = np.take_along_axis(merged_dists, nearest, axis=1)
    best_ids[improved] = np.take_along_axis(merged_ids, nearest, axis=1)
    return best_dists, best_ids


def _group_by_leaf(
    row_indices: np.ndarray, leaves: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(leaves, kind="stable")
    unique_leaves, starts = np.unique(leaves[order], return_index=True)
    return zip(
        unique_leaves.tolist(), np.split(row_indices[order], starts[1:]), strict=False
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy()
    return values.reshape(len(vectors), -1) if len(vectors) else values.reshape(0, 1)
