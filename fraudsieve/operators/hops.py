"""Multi-source shortest paths over the bipartite user-device graph.

In each iteration the frontier (users whose distance just improved) propagates its distances to its
devices. Every task then relaxes its local edges until convergence, and each user keeps the minimum
candidate distance. An iteration thus advances at least one hop and writes only the improved users.

After iterations 4, 8, 16 and so on, the links of settled users are dropped and the rest are
repartitioned by connected component. A long chain attached to a large cluster can then be
traversed within a single task.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, pmod, struct, xxhash64

from fraudsieve.operators.components import MAX_EDGES_PER_TASK, map_in_chunks
from fraudsieve.operators.graph import find_user_components, get_shared_device_links
from fraudsieve.operators.joins import Lookup, lookup_join
from fraudsieve.sources.workspace import stage

_DISTANCE_COLUMNS = ("hops", "source_user_id")
_FIRST_REPARTITION_STEP = 4
_UNREACHED = np.iinfo(np.int64).max


def find_nearest_sources(
    links: DataFrame, sources: DataFrame, task_links: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return ``user_id, hops, source_user_id`` for users linked to ``sources`` by shared devices.

    Ties are broken by the smallest source id. A task holds at most ``task_links`` links at once.
    """
    links = stage(get_shared_device_links(links).select("user_id", "device_id"))
    initial_distances = sources.select("user_id", lit(0), "user_id").toDF(
        "user_id", *_DISTANCE_COLUMNS
    )
    frontier = Lookup.of(initial_distances)
    distances = frontier.rows
    for step in count():
        if frontier.rows.isEmpty():
            return _min_distance_by_key(distances, "user_id")
        if step >= _FIRST_REPARTITION_STEP and step.bit_count() == 1:
            distances = stage(_min_distance_by_key(distances, "user_id"))
            settled_users = distances.filter(col("hops") < step).select("user_id")
            unsettled_links = stage(
                lookup_join(links, settled_users, "user_id", "device_id", "left_anti")
            )
            links = _partition_by_component(unsettled_links, frontier, task_links)
        frontier = Lookup.of(
            _filter_improved_distances(
                Lookup.of(_offers(links, frontier, task_links)), distances
            )
        )
        distances = distances.union(frontier.rows)


def _min_distance_by_key(distances: DataFrame, key: str) -> DataFrame:
    min_distance = F.min(struct(*_DISTANCE_COLUMNS)).alias("best")
    return distances.groupBy(key).agg(min_distance).select(key, "best.*")


def _offers(links: DataFrame, frontier: Lookup, task_links: int) -> DataFrame:
    device_distances = _min_distance_by_key(
        lookup_join(links, frontier, "user_id", "device_id"), "device_id"
    )
    seeded_links = lookup_join(links, device_distances, "device_id", "user_id", "left")
    schema = "user_id bigint, hops int, source_user_id bigint"
    return _min_distance_by_key(
        map_in_chunks(seeded_links, _relax_edges, schema, task_links), "user_id"
    )


def _filter_improved_distances(candidates: Lookup, distances: DataFrame) -> DataFrame:
    known = Lookup(distances, is_small=False).narrowed_to(candidates, "user_id").rows
    known = known.select(
        col("user_id").alias("known_user"), struct(*_DISTANCE_COLUMNS).alias("known")
    )
    not_improved = (col("known_user") == col("user_id")) & (
        col("known") <= struct(*_DISTANCE_COLUMNS)
    )
    return candidates.rows.join(known, not_improved, "left_anti")


def _partition_by_component(
    links: DataFrame, frontier: Lookup, task_links: int
) -> DataFrame:
    """Keep components with a frontier user, co-locating each one's links in as few tasks as needed."""
    component_links = stage(
        lookup_join(
            links, find_user_components(links, task_links), "user_id", "device_id"
        )
    )
    active_components = (
        lookup_join(component_links, frontier, "user_id", "device_id", "left")
        .groupBy("component")
        .agg(
            ceil(F.count("*") / task_links).alias("tasks"),
            F.count("hops").alias("entries"),
        )
        .filter(col("entries") > 0)
    )
    partition_keys = ("component", pmod(xxhash64("device_id"), col("tasks")))
    partitioned = lookup_join(
        component_links, active_components, "component", "user_id"
    ).repartition(*partition_keys)
    return stage(
        partitioned.sortWithinPartitions(*partition_keys).select(links.columns)
    )


def _relax_edges(links: pa.RecordBatch) -> pa.RecordBatch:
    """Compute user distances within a batch of links, starting from the known device distances.

    Users and devices share one node index space. Each distance is packed into a single integer
    that sorts by half hops, then by source rank.
    """
    user_ids, user_nodes = np.unique(links["user_id"].to_numpy(), return_inverse=True)
    device_nodes = links["device_id"].dictionary_encode().indices.to_numpy() + len(
        user_ids
    )
    src = np.concatenate([user_nodes, device_nodes])
    dst = np.concatenate([device_nodes, user_nodes])
    offsets = np.append(0, np.bincount(src).cumsum()).astype(np.int32)
    adjacency = pa.ListArray.from_arrays(offsets, dst[np.argsort(src)])

    hops, source_ids = (
        links[name].drop_null().to_numpy().astype(np.int64)
        for name in _DISTANCE_COLUMNS
    )
    sources, source_rank = np.unique(source_ids, return_inverse=True)
    improved = device_nodes[np.asarray(links["hops"].is_valid())]
    half_hop_cost = max(len(sources), 1)
    distances = np.full(len(adjacency), _UNREACHED)
    distances[improved] = (2 * hops + 1) * half_hop_cost + source_rank
    while len(frontier := np.unique(improved)):
        neighbours = adjacency.take(frontier)
        targets = neighbours.values.to_numpy()
        candidates = np.repeat(
            distances[frontier] + half_hop_cost, neighbours.value_lengths().to_numpy()
        )
        improved = targets[candidates < distances[targets]]
        np.minimum.at(distances, targets, candidates)

    reached = np.flatnonzero(distances[: len(user_ids)] != _UNREACHED)
    half_hops, source_rank = np.divmod(distances[reached], half_hop_cost)
    columns = [
        user_ids[reached],
        (half_hops // 2).astype(np.int32),
        sources[source_rank],
    ]
    return pa.record_batch(columns, names=["user_id", *_DISTANCE_COLUMNS])
