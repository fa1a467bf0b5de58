"""Test distributed operators against brute-force results on skewed data and small partitions."""

import math
import statistics
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from fraudsieve.operators import distributions, joins, moments, ordered, roc, sampling
from fraudsieve.operators.neighbours import find_nearest_neighbours
from fraudsieve.operators.periods import Periods
from fraudsieve.operators.records import deduplicate_within_batches
from fraudsieve.sources.workspace import create_local_dataframe
from tests.comparison import pairwise_auc, physical_plan, collect_sorted_tuples

SKEWED_ROWS = [
    (None if i % 10 == 1 else 0 if i % 2 else i % 7, i, i % 5 - 1) for i in range(300)
]


@pytest.fixture
def skewed(strained_spark):
    return create_local_dataframe(
        strained_spark, SKEWED_ROWS, "key bigint, no bigint, x bigint"
    )


@pytest.mark.parametrize("block", [None, "no div 13"])
def test_running_totals_and_previous_rows_carry_across_blocks(skewed, block):
    block = expr(block) if block else None
    totals_df = ordered.with_running_totals(
        skewed, ["key"], ["no"], {"total": "x"}, block
    )
    result_df = ordered.with_previous_row(totals_df, ["key"], ["no"], block=block)
    expected = []
    for key in {row[0] for row in SKEWED_ROWS}:
        row_numbers, values = zip(
            *((i, x) for k, i, x in SKEWED_ROWS if k == key), strict=True
        )
        expected += zip(
            row_numbers, accumulate(values), (None, *row_numbers[:-1]), strict=True
        )
    assert collect_sorted_tuples(result_df, "no", "total", "previous.no") == sorted(
        expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    lookup_df = create_local_dataframe(
        skewed.sparkSession, [(0, "a"), (2, "b"), (9, "c")], "key int, y string"
    )
    joined_df = joins.lookup_join(skewed, lookup_df, "key", "no", how)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed.join(lookup_df, "key", how)
    )
    assert "Broadcast" not in physical_plan(joined_df)


def test_hot_keys_and_nulls_are_spread_across_partitions(skewed):
    joined_df = joins.lookup_join(
        skewed, skewed.groupBy("key").count(), "key", "no", "left"
    )
    rows = joined_df.select("key", "count", spark_partition_id()).collect()
    for hot_key in (0, None):
        assert (
            len({partition_id for key, _, partition_id in rows if key == hot_key}) > 1
        )


def test_deduplicates_within_batches_without_shuffle(spark):
    df = spark.range(0, 9000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, NULL, id) AS id"
    )
    deduplicated_df = deduplicate_within_batches(df)
    assert collect_sorted_tuples(deduplicated_df) == [
        (None,),
        *collect_sorted_tuples(df.distinct()),
    ]
    assert "Exchange" not in physical_plan(deduplicated_df)


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    session = spark.newSession()
    session.conf.set(joins.BROADCAST_BYTES[0], "1000")
    small_df, large_df = (
        create_local_dataframe(session, [(1, "x" * n)], "key int, y string")
        for n in (10, 2000)
    )
    assert joins.Lookup.of(small_df).is_small
    assert not joins.Lookup.of(large_df).is_small

    filtered_lookup = joins.Lookup.of(session.range(500).toDF("key")).narrowed_to(
        joins.Lookup.of(small_df), "key"
    )
    assert (collect_sorted_tuples(filtered_lookup.rows), filtered_lookup.is_small) == (
        [(1,)],
        True,
    )


@pytest.mark.parametrize(
    "values", [[i / 100 for i in range(101)], [-3.7, 0.1, 1e9], [2.5] * 3, []], ids=len
)
def test_histogram_matches_numpy(spark, values):
    df = create_local_dataframe(
        spark, zip([*values, None, math.nan, math.inf]), "x double"
    )
    counts, edges = np.histogram(values, 20)
    expected = list(zip(range(20), edges[:-1], edges[1:], counts, strict=True))
    assert collect_sorted_tuples(distributions.histogram(df, "x")) == expected


def test_prior_moments_are_numerically_stable_with_large_offset(strained_spark):
    values = [1e9 + 0.1] * 5 + [1e9 + i % 7 / 10 for i in range(40)]
    df = create_local_dataframe(strained_spark, enumerate(values), "time int, x double")
    moments_df = moments.compute_prior_moments(df, [], "time", "x", expr("time div 4"))
    for time, n, mean, m2 in collect_sorted_tuples(
        moments_df, "time", "n", "mean", "m2"
    )[2:]:
        assert (n, mean) == (
            time,
            pytest.approx(statistics.mean(values[:time]), rel=1e-15),
        )
        assert m2 / (n - 1) == pytest.approx(
            statistics.variance(values[:time]), rel=1e-5, abs=0
        )


@pytest.fixture
def scored(strained_spark):
    rng = np.random.default_rng(1)
    labels = (rng.random(400) < 0.3).astype(int)
    scores = np.where(rng.random(400) < 0.3, 0.25, np.round(rng.random(400), 2) ** 2)
    rows = zip(["m"] * 400, range(400), labels.tolist(), scores.tolist(), strict=True)
    schema = "model_name string, txn_id bigint, label int, probability double"
    return create_local_dataframe(strained_spark, rows, schema), labels, scores


def test_roc_auc_counts_ties_as_half(scored):
    df, labels, scores = scored
    counts_df = roc.score_counts(df, [], "probability")
    for block in (None, roc.probability_block()):
        auc = roc.area_under_roc(counts_df, [], block).first().roc_auc
        assert auc == pytest.approx(pairwise_auc(labels, scores), abs=1e-12)


def test_nearest_neighbours_are_exact_in_dense_cells(strained_spark):
    rng = np.random.default_rng(2)
    points = np.round(rng.normal(size=(600, 3)), 1)
    points[::3] = 0.0
    queries = np.vstack([points[:90], rng.normal(size=(30, 3)) * 20])

    def make_vector_df(matrix: np.ndarray):
        schema = "id bigint, vector array<double>"
        return create_local_dataframe(
            strained_spark, enumerate(matrix.tolist()), schema
        )

    expected = []
    for query_id, query in enumerate(queries):
        distances = np.sqrt(((query - points) ** 2).sum(axis=1))
        nearest = sorted(
            (distance, i) for i, distance in enumerate(distances) if i != query_id
        )[:4]
        expected += [
            (query_id, rank, i, distance)
            for rank, (distance, i) in enumerate(nearest, start=1)
        ]
    result_df = find_nearest_neighbours(
        make_vector_df(queries), make_vector_df(points), 4, group_rows=25
    )
    assert collect_sorted_tuples(result_df) == expected


@pytest.mark.parametrize(("n", "size_hint"), [(10, None), (10, 10**5), (500, None)])
def test_distinct_sample_is_independent_of_duplicates_and_size_hint(
    spark, n, size_hint
):
    df = spark.range(200).union(spark.range(2000).select(lit(7)))
    expected_df = sampling.sample_rows(spark.range(200), n, sampling.SEED, "id")
    assert collect_sorted_tuples(
        sampling.sample_distinct(df, n, "id", size_hint=size_hint)
    ) == collect_sorted_tuples(expected_df)


def test_unseeded_sample_varies_between_calls_but_is_stable_across_actions(spark):
    first_df, second_df = (
        sampling.sample_rows(spark.range(100_000), 3) for _ in range(2)
    )
    assert (
        collect_sorted_tuples(first_df, "id")
        == collect_sorted_tuples(first_df, "id")
        != collect_sorted_tuples(second_df, "id")
    )


@pytest.mark.parametrize("key", [None, "id"])
def test_split_assigns_each_row_once_and_folds_are_balanced(spark, key):
    train_df, test_df = sampling.train_test_split(spark.range(9000), key=key)
    assert collect_sorted_tuples(train_df.union(test_df)) == collect_sorted_tuples(
        spark.range(9000)
    )
    assert abs(test_df.count() - 1800) < 5 * math.sqrt(9000 * 0.2 * 0.8)
    fold_sizes = dict(
        train_df.select(sampling.fold_column(key).alias("no"))
        .groupBy("no")
        .count()
        .collect()
    )
    assert fold_sizes == pytest.approx({0: 2400, 1: 2400, 2: 2400}, abs=210)


@pytest.mark.parametrize(
    "days", [[], [0, 19_900, 19_901], [-5, *range(0, 900, 3)], range(10_001)], ids=len
)
def test_periods_cover_all_minutes_with_bounded_range_count(spark, days):
    minutes = [day * 1440 + offset for day in days for offset in (0, 1439)]
    df = create_local_dataframe(spark, zip(minutes), "minute bigint")
    periods = Periods.covering(df)
    assert len(periods.ranges) <= 16
    assert df.filter(periods.contain()).count() == len(minutes)


def test_outlier_timestamp_gets_separate_range(spark):
    df = create_local_dataframe(spark, zip([3, 14_400, 15_900]), "minute bigint")
    assert Periods.covering(df).ranges == ((0, 1439), (14_400, 17_279))
