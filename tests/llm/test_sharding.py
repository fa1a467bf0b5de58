"""Tests for sharding: balanced sizes, key ordering and contiguous slots."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from fraudsieve.llm.queries import balanced_shards, read_table
from fraudsieve.llm.sharding import RANGES_PER_SHARD, assign_shards, write_shards
from fraudsieve.sources.workspace import create_local_dataframe
from tests.comparison import collect_sorted_tuples

RECORDS_SCHEMA = "doc_id long, key string, size long"


def assert_balanced(rows: list, num_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    sizes = [0] * num_shards
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row.size or 0
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    mean = sum(sizes) / num_shards
    tolerance = mean * 4 / RANGES_PER_SHARD + max(row.size or 0 for row in rows)
    assert all(abs(size - mean) <= tolerance for size in sizes)


def test_splits_hot_key_and_preserves_order(strained_spark):
    rng = random.Random(4)
    keys = ["hot"] * 2000 + [None] * 300 + [f'k"{i}é' for i in range(3700)]
    rows = [(i, key, rng.choice([None, 0, 5, 20, 300])) for i, key in enumerate(keys)]
    records_df = create_local_dataframe(
        strained_spark, rows, RECORDS_SCHEMA
    ).repartition(4)

    sharded_df = assign_shards(records_df, 5, "key", "size")

    sorted_rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    assert_balanced(sorted_rows, 5)
    expected = sorted(rows, key=lambda row: (row[1] is not None, row[1], row[0]))
    assert [row[:3] for row in sorted_rows] == expected
    assert collect_sorted_tuples(
        assign_shards(records_df.coalesce(1), 5, "key", "size")
    ) == collect_sorted_tuples(sharded_df)


def test_zero_size_rows_do_not_cause_partition_skew(spark):
    size = when(col("id") < 100, 10**6).otherwise(0)
    records_df = spark.range(20_000).select(
        col("id").alias("doc_id"), size.alias("size")
    )
    sharded_df = assign_shards(records_df, 2, "doc_id", "size")
    assert max(
        collect_sorted_tuples(sharded_df.groupBy(spark_partition_id()).count(), "count")
    ) < (4000,)


def test_duplicate_rows_share_shard_and_large_rows_get_separate_shards(spark):
    rows = [(None, None, 1)] * 50 + [(i, "k", 50) for i in range(3)]
    sharded_df = assign_shards(
        create_local_dataframe(spark, rows, RECORDS_SCHEMA), 4, "key", "size"
    )
    expected = [(None, 0, slot) for slot in range(50)] + [
        (0, 1, 0),
        (1, 2, 0),
        (2, 3, 0),
    ]
    assert collect_sorted_tuples(sharded_df, "doc_id", "shard", "slot") == expected


def test_heavily_duplicated_rows_are_split_across_shards_and_partitions(strained_spark):
    rows = [(None, "same", 7)] * 3000 + [
        (i, f"{i % 2 * 'z'}{i}", 7) for i in range(1000)
    ]
    records_df = create_local_dataframe(
        strained_spark, rows, RECORDS_SCHEMA
    ).repartition(4)

    sharded_df = assign_shards(records_df, 8, "key", "size").withColumn(
        "task", spark_partition_id()
    )

    sorted_rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    assert_balanced(sorted_rows, 8)
    assert [row[:3] for row in sorted_rows] == sorted(rows, key=lambda row: row[1])
    assert max(Counter(row.task for row in sorted_rows).values()) < 2000


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    records_df = create_local_dataframe(
        spark, [(i, str(i), 1) for i in range(90)], RECORDS_SCHEMA
    )
    write_shards(assign_shards(records_df, 3, "key", "size"), str(tmp_path / "shards"))
    second_shard_df = spark.read.parquet(str(tmp_path / "shards" / "shard=1"))
    assert [row.slot for row in second_shard_df.collect()] == list(range(30))


def test_keys_must_be_integers_or_strings(spark):
    with pytest.raises(TypeError, match="key"):
        assign_shards(
            create_local_dataframe(spark, [], RECORDS_SCHEMA), 2, lit(0.5), "size"
        )


def test_sharding_query_balances_shards_by_bytes(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    rows = balanced_shards(spark, sample_dir).join(docs, "doc_id", "full").collect()
    assert_balanced(rows, 8)
    for row in rows:
        content = row.text.encode()
        assert (row.size, row.text_crc32) == (len(content) + 1, zlib.crc32(content))
