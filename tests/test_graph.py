"""Tests for graph algorithms against a reference BFS, with components too large for one task."""

import random
from collections import defaultdict
from unittest.mock import patch

import pytest

from fraudsieve.operators import hops
from fraudsieve.operators.graph import find_user_components
from fraudsieve.sources.workspace import create_local_dataframe
from tests.comparison import collect_sorted_tuples


def chain_links(users: list[int]) -> list[tuple[int, str]]:
    return [
        (user, f"after-{users[i]}")
        for i in range(len(users))
        for user in users[i : i + 2]
    ]


LONG_CHAIN = random.Random(3).sample(range(1000, 2000), 301)
HOT_DEVICE_LINKS = [(user, "kiosk") for user in range(3000, 3700)] + chain_links(
    [3000, *range(4000, 4006)]
)
HOT_DEVICE_LINKS += [(user, "mall") for user in (3001, *range(10_000, 13_000))]
HOT_DEVICE_LINKS += chain_links(
    [10_000, *random.Random(4).sample(range(5000, 6000), 200)]
)
LINKS = [
    *chain_links(LONG_CHAIN),
    *HOT_DEVICE_LINKS,
    *chain_links([-1, -2, -3]),
    (9, "private"),
]
SOURCES = [LONG_CHAIN[0], LONG_CHAIN[-1], 4005, 9]


def search(sources: list[int]) -> dict[int, tuple[int, int]]:
    """Map each reachable user to (hop count, nearest source), breaking ties by lowest source ID."""
    nearest = {user: (0, user) for user in sources}
    while True:
        devices = defaultdict(list)
        for user, device in LINKS:
            if user in nearest:
                devices[device].append(nearest[user])
        frontier = [
            (min(devices[d]), u) for u, d in LINKS if u not in nearest and d in devices
        ]
        if not frontier:
            return nearest
        for (distance, source), user in sorted(frontier):
            nearest.setdefault(user, (distance + 1, source))


@pytest.fixture
def links(spark):
    return create_local_dataframe(spark, LINKS, "user_id bigint, device_id string")


def test_connected_components_match_reference_bfs(links):
    members = defaultdict(set)
    for user, component in find_user_components(links, task_links=50).rows.collect():
        members[component].add(user)
    expected = [set(search([user])) for user in (-1, LONG_CHAIN[0], 3000)]
    assert sorted(members.values(), key=min) == expected


def test_nearest_sources_converge_in_few_iterations_with_long_chains_and_hot_devices(
    spark, links
):
    sources = create_local_dataframe(spark, zip(SOURCES), "user_id bigint")
    expected = sorted((user, *nearest) for user, nearest in search(SOURCES).items())
    assert max(distance for _, distance, _ in expected) == 208
    repartitioned_df = links.repartition(8)
    with patch.object(hops, "_offers", side_effect=hops._offers) as step_spy:
        assert (
            collect_sorted_tuples(
                hops.find_nearest_sources(repartitioned_df, sources, task_links=650)
            )
            == expected
        )
    assert step_spy.call_count < 20
