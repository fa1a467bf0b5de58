"""Tests for SimHash grouping against an independent implementation and all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from fraudsieve.llm.columns import WORD_PATTERN
from fraudsieve.llm.queries import near_duplicate_groups, read_table
from fraudsieve.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from fraudsieve.sources.workspace import create_local_dataframe
from tests.comparison import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)


def simhash(text: str | None) -> int:
    words = re.findall(WORD_PATTERN.encode(), (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def expected_near_duplicate_groups(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    def is_near_duplicate(pair):
        return (
            (fingerprints[pair[0]] ^ fingerprints[pair[1]]) % 2**64
        ).bit_count() <= max_distance

    return reference_connected_components(
        fingerprints, filter(is_near_duplicate, combinations(fingerprints, 2))
    )


@pytest.mark.parametrize(
    "settings",
    [
        SimHashSettings(tile_size=4),
        SimHashSettings(max_distance=8, segments=4, tile_size=16),
    ],
    ids=["three bits", "eight bits"],
)
def test_fingerprint_components_match_brute_force(strained_spark, settings):
    rng, fingerprints = random.Random(5), {0, -1, -(2**63), 2**63 - 1}
    for _ in range(30):
        fingerprint = rng.getrandbits(64)
        for _ in range(12):
            bits_to_flip = rng.sample(
                range(64), settings.max_distance + rng.randint(-1, 1)
            )
            fingerprint ^= sum(1 << bit for bit in bits_to_flip)
            fingerprints.add(fingerprint - 2**63)
    fingerprints |= {77 << 32 | rng.getrandbits(20) for _ in range(300)}
    fingerprints_df = create_local_dataframe(
        strained_spark, [(value,) for value in fingerprints], "fingerprint long"
    )

    edges = link_fingerprints(fingerprints_df, settings).collect()

    expected = expected_near_duplicate_groups(
        {value: value for value in fingerprints}, settings.max_distance
    )
    assert reference_connected_components(fingerprints, edges) == expected


def test_dense_cluster_produces_few_edges(spark):
    fingerprints_df = spark.range(1 << 12).toDF("fingerprint")
    num_close_pairs = (1 << 12) * (12 + 66 + 220) // 2
    assert (
        link_fingerprints(fingerprints_df, SimHashSettings()).count()
        < num_close_pairs / 8
    )


def test_groups_match_brute_force(strained_spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        "a b c d",
        "ÉA b",
        "éa B",
        generate_text(0, 60_000),
    ]
    texts += [
        f"{generate_text(seed, 400)} {suffix}"
        for seed in range(1, 6)
        for suffix in "xyzxx"
    ]
    fingerprints = dict(enumerate(map(simhash, texts)))

    rows_by_id = collect_by_doc_id(
        group_near_duplicates(documents(strained_spark, enumerate(texts)))
    )

    assert {
        doc_id: row.fingerprint % 2**64 for doc_id, row in rows_by_id.items()
    } == fingerprints
    assert {
        doc_id: row.component_id for doc_id, row in rows_by_id.items()
    } == expected_near_duplicate_groups(fingerprints)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    first, second, third = (generate_text(seed, 300) for seed in range(3))
    rows = [
        (5, first),
        (2, first.upper()),
        (None, first),
        (7, second),
        (7, second),
        (9, second),
    ]
    rows += [(None, third), (None, third), (3, None), (4, ""), (2, "another text")]
    expected = [
        (None, third),
        (2, first.upper()),
        (2, "another text"),
        (3, None),
        (7, second),
    ]
    assert (
        collect_sorted_tuples(drop_near_duplicates(documents(spark, rows))) == expected
    )


def test_near_duplicate_query_matches_brute_force(spark, sample_dir):
    docs = collect_by_doc_id(read_table(spark, sample_dir, "documents"))
    fingerprints = {doc_id: simhash(row.text) for doc_id, row in docs.items()}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group)
        for doc_id, group in expected_near_duplicate_groups(fingerprints).items()
    ]
    assert collect_sorted_tuples(near_duplicate_groups(spark, sample_dir)) == sorted(
        expected
    )
