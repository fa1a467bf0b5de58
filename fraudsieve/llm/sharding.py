"""Size-balanced sharding from sampled range bounds, using only DataFrame operations.

The bounds partition the sorted keys into many small ranges. Each range's load is computed exactly,
oversized ranges are split again, and consecutive ranges are packed into shards. The number of
ranges depends on the shard and task counts rather than the data volume, which limits both the
sample sizes and the data collected to the driver.
"""

import json
from itertools import count

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    col,
    collect_set,
    concat,
    floor,
    from_json,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, IntegralType, StringType

from fraudsieve.functions.columns import ColumnOrName, as_column, alias_columns
from fraudsieve.llm.columns import let, pack_rows, get_shuffle_partitions, unpack_rows
from fraudsieve.llm.quotas import seeded_uniform, ordered_running_totals
from fraudsieve.operators.joins import Lookup, lookup_join
from fraudsieve.sources.workspace import materialize, stage

RANGES_PER_SHARD = 256

_RANGES_PER_TASK = 4
_SAMPLES_PER_RANGE = 16
_MAX_RANGE_LOAD_FACTOR = 2


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: ColumnOrName,
    size: ColumnOrName,
    tiebreak: ColumnOrName = "doc_id",
    ranges_per_shard: int = RANGES_PER_SHARD,
    seed: int = 42,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (position in the shard), both zero-based and in ``key`` order.

    ``key`` and ``tiebreak`` must be integers or strings; nulls sort first. A shard's total ``size``
    differs from the mean by at most ``8 / ranges_per_shard`` of the mean plus one row, so a very
    large row or a very small table can leave shards empty. Null and negative sizes count as 0.

    Rows with the same key stay together unless they overflow a range, in which case they are split
    by ``tiebreak``. Rows that tie on both are adjacent, in arbitrary order, and may also be split.
    """
    if num_shards < 1 or ranges_per_shard < 1:
        raise ValueError("There must be at least one shard, and one range for each")
    packed_df = pack_rows(
        df,
        point=struct(
            *alias_columns(
                {"key": key, "tiebreak": tiebreak, "copy": lit(0).cast("long")}
            )
        ),
        size=greatest(as_column(size).cast("long"), lit(0)),
    )
    for field in packed_df.schema["point"].dataType:
        if not isinstance(field.dataType, IntegralType | StringType):
            raise TypeError(f"The {field.name} must be an integer or a string")

    num_partitions = get_shuffle_partitions(df)
    key_stats = _aggregate_by_sort_key(packed_df)
    load = _load(
        key_stats, max(num_shards * ranges_per_shard, num_partitions * _RANGES_PER_TASK)
    )
    hot_keys = key_stats.filter(
        (col("rows") > 1) & (load > _MAX_RANGE_LOAD_FACTOR)
    ).select("point")
    if not hot_keys.isEmpty():
        packed_df = _number_duplicates(packed_df, Lookup.of(hot_keys))
        key_stats = _aggregate_by_sort_key(packed_df)
    range_id, range_stats = _partition_into_ranges(key_stats, load, seed)
    shard_by_range, first_slot_by_range = _assign_ranges_to_shards(
        range_stats, num_shards
    )

    partitioned_df = packed_df.withColumn("range", range_id).repartitionById(
        num_partitions, "range"
    )
    position = row_number().over(Window.partitionBy("range").orderBy("point")) - 1
    return unpack_rows(
        partitioned_df,
        shard=get(_array_literal(shard_by_range), "range").cast("int"),
        slot=get(_array_literal(first_slot_by_range), "range") + position,
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new path, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _aggregate_by_sort_key(packed_df: DataFrame) -> DataFrame:
    """Compute the total ``size`` and number of ``rows`` for each sort key (``point``)."""
    totals = (F.sum("size").alias("size"), F.count("*").alias("rows"))
    return stage(packed_df.groupBy("point").agg(*totals))


def _load(key_stats: DataFrame, num_ranges: int) -> Column:
    """Return a sort key's load as a fraction of one of ``num_ranges`` equal ranges."""
    total_size, total_rows = key_stats.agg(F.sum("size"), F.sum("rows")).first()
    # Add the mean size to each row's weight, or many empty rows could end up in a single task.
    return (col("size") / (total_size or 1) + col("rows") / (total_rows or 1)) * (
        num_ranges / 2
    )


def _number_duplicates(packed_df: DataFrame, hot_keys: Lookup) -> DataFrame:
    """Give each hot-key row a unique sort key, materialized so it is stable across reads."""
    df = packed_df.withColumn("origin", spark_partition_id())
    hot_df = lookup_join(df, hot_keys, "point", "origin", "left_semi")
    remaining_df = lookup_join(df, hot_keys, "point", "origin", "left_anti")
    unique_sort_key = col("point").withField("copy", monotonically_increasing_id())
    return remaining_df.unionByName(
        materialize(hot_df.withColumn("point", unique_sort_key))
    )


def _partition_into_ranges(
    key_stats: DataFrame, load: Column, seed: int
) -> tuple[Column, list[Row]]:
    """Return the range id of ``point``, and each non-empty range's exact ``size`` and ``rows``."""
    bounds_type = ArrayType(key_stats.schema["point"].dataType)

    bounds_json, num_bounds = "[]", 0
    for attempt in count():
        bounds = from_json(lit(bounds_json), bounds_type)
        range_id = _search_range_bounds(col("point"), bounds, num_bounds)
        assigned_df = key_stats.withColumns({"range": range_id, "load": load})
        is_oversized = F.sum("load") - F.max("load") > _MAX_RANGE_LOAD_FACTOR
        aggregations = {
            "size": F.sum("size"),
            "rows": F.sum("rows"),
            "is_overfull": is_oversized,
        }
        range_stats = sorted(
            assigned_df.groupBy("range").agg(*alias_columns(aggregations)).collect()
        )
        oversized_ranges = [row.range for row in range_stats if row.is_overfull]
        if not oversized_ranges:
            return range_id, range_stats

        oversized_df = assigned_df.filter(
            array_contains(_array_literal(oversized_ranges), col("range"))
        )
        new_bound = col("point")
        if attempt == 0:
            null_tiebreak = lit(None).cast(bounds_type.elementType["tiebreak"].dataType)
            new_bound = new_bound.withField("tiebreak", null_tiebreak).withField(
                "copy", lit(0).cast("long")
            )
        merged_bounds = sort_array(concat(bounds, collect_set(new_bound)))
        quantiles = _sampled_quantiles(oversized_df, seed + attempt)
        bounds_json, num_bounds = quantiles.agg(
            to_json(merged_bounds), F.size(merged_bounds)
        ).first()


def _sampled_quantiles(key_stats: DataFrame, seed: int) -> DataFrame:
    """Sample keys by load and return those where a range's cumulative load crosses an integer."""
    sample_df = key_stats.filter(
        seeded_uniform(seed, "point") < col("load") * _SAMPLES_PER_RANGE
    )
    sample_weight = greatest("load", lit(1 / _SAMPLES_PER_RANGE))
    cumulative_df = ordered_running_totals(
        sample_df, ["range"], ["point"], through=sample_weight
    )
    return cumulative_df.filter(
        floor("through") > floor(col("through") - sample_weight)
    )


def _search_range_bounds(sort_key: Column, bounds: Column, num_bounds: int) -> Column:
    """Count the sorted bounds less than or equal to ``sort_key``, using binary search."""
    strides = _array_literal(
        [1 << bit for bit in reversed(range(num_bounds.bit_length()))]
    )

    def search(target: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            can_advance = get(bounds, index + stride - 1) <= target
            return when(can_advance, index + stride).otherwise(index)

        return aggregate(strides.cast("array<int>"), lit(0), advance)

    return let(sort_key, search)


def _assign_ranges_to_shards(
    range_stats: list[Row], num_shards: int
) -> tuple[list[int], list[int]]:
    """Return each range's shard (chosen by its midpoint) and first slot, indexed by range id."""
    num_ranges = range_stats[-1].range + 1 if range_stats else 0
    shard_by_range = [0] * num_ranges
    first_slot_by_range = [0] * num_ranges
    shard_row_counts = [0] * num_shards
    total_size = sum(row.size for row in range_stats)
    preceding_size = 0
    for row in range_stats:
        shard = min(
            (2 * preceding_size + row.size) * num_shards // max(2 * total_size, 1),
            num_shards - 1,
        )
        shard_by_range[row.range], first_slot_by_range[row.range] = (
            shard,
            shard_row_counts[shard],
        )
        shard_row_counts[shard] += row.rows
        preceding_size += row.size
    return shard_by_range, first_slot_by_range


def _array_literal(values: list[int]) -> Column:
    """Build a constant array from a single literal, avoiding one Spark expression per element."""
    return from_json(lit(json.dumps(values)), "array<bigint>")
