"""Tests for source mixing against an exact water-filling reference implementation."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from fraudsieve.llm.mixing import (
    MixBudget,
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
)
from fraudsieve.llm.queries import source_mix
from fraudsieve.llm.quotas import sample_texts
from fraudsieve.sources.workspace import create_local_dataframe
from tests.comparison import collect_sorted_tuples
from tests.llm.corpus import documents


def water_fill(sizes: dict, weights: dict, budget: Fraction) -> dict:
    targets, remaining = {}, set(sizes)
    while remaining:
        level = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = {
            source
            for source in remaining
            if weights[source] * level > 2 * sizes[source]
        }
        targets |= {source: 2 * sizes[source] for source in capped}
        remaining -= capped
        if not capped:
            return targets | {source: weights[source] * level for source in remaining}
    return targets


def assert_meets_targets(rows: list) -> None:
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = water_fill(sizes, weights, Fraction(3, 2) * sizes.total())
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(float(targets[row.source]))
        assert (
            abs(sampled_sizes[row.source] - row.target) <= max_doc_sizes[row.source] / 2
        )
        assert (
            abs(row.copies - row.target / max(row.source_size, 1)) < 1
            and row.copies <= 2
        )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    sources = ["hot"] * 6 + ["Zed", "a", "é", "\uffff", "😀", "", None]
    random_rows = [
        (i, "w " * rng.randint(0, 50), rng.choice(sources)) for i in range(400)
    ]
    return [
        *random_rows,
        (400, None, "mute"),
        (None, "w w", "a"),
        (401, "w " * 3000, "long"),
    ]


def test_sources_meet_their_capped_targets(strained_spark, rows):
    docs = documents(strained_spark, rows, "source string")
    plan_rows = plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1))).collect()
    assert len(plan_rows) == len(rows)
    assert_meets_targets(plan_rows)


def test_mix_matches_plan_and_depends_on_seed_not_partitioning(spark, rows):
    docs = documents(spark, rows + rows[:9], "source string")
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    planned_copies = Counter()
    for doc_id, copies in collect_sorted_tuples(
        plan_mix(docs, weights), "doc_id", "copies"
    ):
        planned_copies[doc_id] += copies

    def count_mixed_copies(df, seed):
        mixed_df = mix_sources(df, weights, MixBudget(seed=seed))
        return Counter(row.doc_id for row in mixed_df.collect())

    assert count_mixed_copies(docs.repartition(7), MixBudget.seed) == planned_copies
    assert count_mixed_copies(docs, 1) != planned_copies


def test_unweighted_sources_get_zero_copies_and_upsampling_is_capped(spark):
    docs = documents(
        spark, [(i, "w w", source) for i, source in enumerate("abcd")], "source string"
    )
    weight_rows = [("a", 1.0), ("a", 1.0), ("b", float("nan")), ("c", None), ("z", 9.0)]
    plan_df = plan_mix(
        docs, create_local_dataframe(spark, weight_rows, "source string, weight double")
    )
    expected = [("a", 4.0, 2), ("b", 0.0, 0), ("c", 0.0, 0), ("d", 0.0, 0)]
    assert collect_sorted_tuples(plan_df, "source", "target", "copies") == expected


def test_sample_budget_is_split_equally_across_strata(strained_spark):
    rows = [(i, f"{i:010d}", "many") for i in range(500)]
    rows += [(i, "copy", "copies") for i in range(500, 800)] + [
        (800, "x" * 9000, "long")
    ]
    docs = documents(strained_spark, rows, "kind string")
    sample_df = sample_texts(docs, col("kind"), max_bytes=600, seed=1)
    assert collect_sorted_tuples(sample_df.groupBy("kind").count()) == [
        ("copies", 300),
        ("long", 1),
        ("many", 20),
    ]


def test_source_mix_query_meets_targets(spark, sample_dir):
    rows = source_mix(spark, sample_dir).collect()
    assert all(row.taken == row.size * row.copies for row in rows)
    assert_meets_targets(rows)
