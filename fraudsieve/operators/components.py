"""Connected components of a graph whose nodes are 64-bit integers."""

from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from fraudsieve.operators.joins import Lookup, lookup_join
from fraudsieve.sources.workspace import stage

# Maximum number of edges a task holds in memory at once.
MAX_EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = MAX_EDGES_PER_TASK
) -> Lookup:
    """Return ``node, component`` for nodes linked to another in ``edges`` (``node, neighbour``).

    A component's ID is an arbitrary member node. Each iteration merges every node into the node
    with the lowest hash reachable within any single task, which covers all of its neighbours.
    Rehashing shrinks the graph by a constant factor per iteration regardless of its shape, so long
    chains converge in O(log n) iterations (Bögeholz, Brand and Todor, ICDE 2020). Iterations are
    checkpointed to shared storage, which keeps query plans short and limits recomputation after
    an executor failure to the current iteration.
    """
    edges = stage(_distinct_edges(edges))
    mappings: list[Lookup] = []
    while not mappings or not edges.isEmpty():
        mappings.append(
            Lookup.of(_choose_representatives(edges, len(mappings), edges_per_task))
        )
        edges = stage(_contract_edges(edges, mappings[-1]))

    roots = mappings.pop()
    for mapping in reversed(mappings):
        resolved = _map_to_representatives(
            mapping.rows, "leader", roots, spread_by="node"
        )
        roots = Lookup.of(resolved.select("node", "leader"))
    return roots.part(roots.rows.toDF("node", "component"))


def map_in_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    max_rows: int,
) -> DataFrame:
    """Apply ``func`` to each partition in chunks of at most ``max_rows`` consecutive rows."""
    batch_size = int(
        df.sparkSession.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, max(max_rows // max(batch_size, 1), 1)):
            table = pa.Table.from_batches(chunk).combine_chunks()
            yield from map(func, table.to_batches(max_rows))

    return df.mapInArrow(process_partition, schema)


def find_component_roots(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Map each node in ``range(num_nodes)`` to the lowest node reachable via ``edges`` (2 x n)."""
    roots = np.arange(num_nodes)
    while (roots[edges[0]] != roots[edges[1]]).any():
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _distinct_edges(edges: DataFrame) -> DataFrame:
    endpoints = ("node", "neighbour")
    canonical = edges.select(least(*endpoints), greatest(*endpoints)).toDF(*endpoints)
    return canonical.filter(col("node") != col("neighbour")).distinct()


def _choose_representatives(
    edges: DataFrame, iteration: int, edges_per_task: int
) -> DataFrame:
    def hash_node(column: str) -> Column:
        return xxhash64(lit(iteration), column)

    hashed = edges.select(
        "node", "neighbour", hash_node("node"), hash_node("neighbour")
    )
    candidates = map_in_chunks(
        hashed,
        _find_local_representatives,
        "node bigint, leader bigint",
        edges_per_task,
    )
    return candidates.groupBy("node").agg(
        min_by("leader", hash_node("leader")).alias("leader")
    )


def _find_local_representatives(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node to the node with the lowest hash reachable within this batch of edges."""
    endpoints, hashes = np.stack(
        [column.to_numpy() for column in edges.columns]
    ).reshape(2, -1)
    nodes, first_indices, inverse = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    hash_order = np.argsort(hashes[first_indices])
    nodes = nodes[hash_order]
    pairs = np.argsort(hash_order)[inverse].reshape(2, -1)
    return pa.record_batch(
        {"node": nodes, "leader": nodes[find_component_roots(pairs, len(nodes))]}
    )


def _contract_edges(edges: DataFrame, mapping: Lookup) -> DataFrame:
    edges = edges.withColumn("edge", xxhash64("node", "neighbour"))
    for endpoint in ("node", "neighbour"):
        edges = _map_to_representatives(edges, endpoint, mapping, spread_by="edge")
    return _distinct_edges(edges)


def _map_to_representatives(
    df: DataFrame, column: str, mapping: Lookup, spread_by: str
) -> DataFrame:
    """Replace each node in ``column`` with its representative, leaving unmapped nodes unchanged."""
    lookup = mapping.part(mapping.rows.toDF(column, "_leader"))
    joined = lookup_join(df, lookup, column, spread_by, "left")
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")
