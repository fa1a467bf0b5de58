"""Deterministic sampling up to a size quota, for groups with any number of rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, shiftrightunsigned, struct, xxhash64

from fraudsieve.functions.columns import ColumnOrName
from fraudsieve.llm.columns import get_shuffle_partitions, text_bytes
from fraudsieve.operators.joins import lookup_join
from fraudsieve.operators.ordered import (
    BLOCK,
    with_running_totals,
    materialize_range_blocks,
)
from fraudsieve.sources.workspace import stage


def seeded_uniform(seed: int, *columns: ColumnOrName) -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on the seed and the columns."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)


def ordered_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **totals: Column
) -> DataFrame:
    """Apply ``with_running_totals`` over any sort order, using only DataFrame operations."""
    return with_running_totals(
        materialize_range_blocks(df, keys, order_by), keys, order_by, totals, col(BLOCK)
    )


def with_preceding_size(draws: DataFrame) -> DataFrame:
    """Add ``ahead``, the total ``size`` of the rows in the same ``group`` with a lower ``draw``.

    Draws must be unique within a group. They are summed in blocks, so no task holds a whole group.
    """
    block = floor(col("draw") * get_shuffle_partitions(draws))
    cumulative_df = with_running_totals(
        draws, ["group"], ["draw"], {"ahead": "size"}, block
    )
    return cumulative_df.withColumn("ahead", col("ahead") - col("size"))


def compute_sampling_cutoffs(candidates: DataFrame, is_selected: Column) -> DataFrame:
    """Return each group's highest selected draw as ``cutoff``, to filter rows without a shuffle."""
    return (
        candidates.filter(is_selected)
        .groupBy("group")
        .agg(F.max("draw").alias("cutoff"))
    )


def sample_texts(
    df: DataFrame, stratum: Column, max_bytes: int, seed: int
) -> DataFrame:
    """Return a seeded stratified sample of whole texts, splitting ``max_bytes`` evenly by stratum.

    Duplicate texts count once and are included or excluded together. Each stratum is sampled until
    its quota is reached, so it gets at least one text and exceeds the quota by less than one text.
    """
    candidates = df.withColumns(
        {
            "group": struct(stratum.alias("stratum")),
            "draw": seeded_uniform(seed, "text"),
        }
    )
    draws = stage(
        candidates.groupBy("group", "draw").agg(F.max(text_bytes("text")).alias("size"))
    )
    bytes_per_stratum = max_bytes / max(draws.select("group").distinct().count(), 1)
    cutoffs = compute_sampling_cutoffs(
        with_preceding_size(draws), col("ahead") < bytes_per_stratum
    )
    joined_df = lookup_join(candidates, cutoffs, "group", spread_by="doc_id")
    return joined_df.filter(col("draw") <= col("cutoff")).select(df.columns)
