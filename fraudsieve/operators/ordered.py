"""Running totals, row numbers and lagged values for groups of any size.

A plain window sorts each group in one task. Here each group is split into consecutive blocks that
are sorted in parallel. Each block starts with a carry-in row that holds the aggregate of all
preceding blocks, as in a parallel prefix scan.

Pass ``block`` if a column is available that is non-decreasing in the sort order and has a bounded
number of rows per value. Otherwise blocks are Spark range partitions, which suit any data. To
reuse the materialized blocks elsewhere, pass in the output of ``materialize_range_blocks``.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, struct

from fraudsieve.functions.columns import ColumnOrName, as_column
from fraudsieve.sources.workspace import materialize

BLOCK = "_block"
IS_CARRY_IN = "_is_opening"


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    totals: Mapping[str, ColumnOrName],
    block: Column | None = None,
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry in ``totals``.

    ``order_by`` must be unique within a group. Summing ``lit(1)`` produces row numbers.
    """
    exprs = {name: as_column(expr) for name, expr in totals.items()}
    return _prefix_scan(df, keys, order_by, exprs, F.sum, Window.currentRow, block)


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] = (),
    block: Column | None = None,
) -> DataFrame:
    """Add ``previous``: the ``order_by`` and ``columns`` of the group's preceding row, or null."""
    return _prefix_scan(
        df, keys, order_by, {"previous": struct(*order_by, *columns)}, F.max, -1, block
    )


def assign_range_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Assign balanced range blocks. The bounds are sampled, so the result must be read only once."""
    return df.repartitionByRange(*keys, *order_by).withColumn(
        BLOCK, spark_partition_id()
    )


def materialize_range_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Materialize the output of ``assign_range_blocks`` so that it can be read repeatedly."""
    return materialize(assign_range_blocks(df, keys, order_by))


def preceding_blocks_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over each group's preceding blocks, for a table with one row per block."""
    return (
        Window.partitionBy(*keys)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_carry_in_rows(df: DataFrame, carry_in_df: DataFrame) -> DataFrame:
    """Union ``df`` with the carry-in rows of its blocks, flagged by ``IS_CARRY_IN``."""
    return df.withColumn(IS_CARRY_IN, lit(False)).unionByName(
        carry_in_df.withColumn(IS_CARRY_IN, lit(True)), allowMissingColumns=True
    )


def within_block_window(
    keys: Sequence[str], order_by: Sequence[ColumnOrName], frame_end: int
) -> WindowSpec:
    """Return a window from a block's carry-in row to offset ``frame_end`` from the current row."""
    block_window = Window.partitionBy(*keys, BLOCK).orderBy(
        desc(IS_CARRY_IN), *order_by
    )
    return block_window.rowsBetween(Window.unboundedPreceding, frame_end)


def _prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    exprs: dict[str, Column],
    agg_func: Callable[[str], Column],
    frame_end: int,
    block: Column | None,
) -> DataFrame:
    if block is None:
        df = df if BLOCK in df.columns else materialize_range_blocks(df, keys, order_by)
        blocked = df.withColumns(exprs)
    else:
        blocked = df.withColumns({BLOCK: block} | exprs)
    carry_in_df = (
        blocked.groupBy(*keys, BLOCK)
        .agg(*(agg_func(name).alias(name) for name in exprs))
        .withColumns(
            {name: agg_func(name).over(preceding_blocks_window(keys)) for name in exprs}
        )
        .dropna("all", subset=list(exprs))
    )
    combined = with_carry_in_rows(blocked, carry_in_df)
    if block is None:
        # Each range block fills a task, and hash partitioning would assign several to some tasks.
        combined = combined.repartitionById(max(df.rdd.getNumPartitions(), 1), BLOCK)
    running_aggs = {
        name: agg_func(name).over(within_block_window(keys, order_by, frame_end))
        for name in exprs
    }
    return (
        combined.withColumns(running_aggs)
        .filter(~col(IS_CARRY_IN))
        .drop(BLOCK, IS_CARRY_IN)
    )
