"""Exact order statistics and equal-width histograms, without collecting a column onto one node."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from fraudsieve.functions.columns import alias_columns
from fraudsieve.functions.numbers import finite_or_null, is_finite
from fraudsieve.operators.ordered import with_running_totals, materialize_range_blocks
from fraudsieve.sources.workspace import create_local_dataframe


def value_positions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the 1-based rank range of each distinct ``value`` within its group.

    Returns ``keys, value, first_position, last_position, group_rows``, which can be filtered for
    any exact quantile. The number of groups must be small, but each group can be any size.
    """
    counts = df.groupBy(*keys, "value").agg(count("*").alias("copies"))
    counts = materialize_range_blocks(counts, keys, ["value"])
    group_sizes = counts.groupBy(*keys).agg(F.sum("copies").alias("group_rows"))
    return (
        with_running_totals(counts, keys, ["value"], {"last_position": "copies"})
        .withColumn("first_position", col("last_position") - col("copies") + 1)
        .join(broadcast(group_sizes), list(keys))
        .select(*keys, "value", "first_position", "last_position", "group_rows")
    )


def contains_position(position: Column) -> Column:
    """Check whether ``position`` is within the rank range of a ``value_positions`` row."""
    return position.between(col("first_position"), col("last_position"))


def histogram(
    df: DataFrame, column: str = "anomaly_score", bins: int = 20
) -> DataFrame:
    """Return ``bin, lower, upper, count`` for a column's finite values, using NumPy's binning."""
    return histograms(df, [column], {"count": lit(True)}, bins).select(
        "bin",
        col("lower_edge").alias("lower"),
        col("upper_edge").alias("upper"),
        "count",
    )


def histograms(
    df: DataFrame,
    columns: Sequence[str],
    conditions: Mapping[str, Column],
    bins: int = 20,
) -> DataFrame:
    """Compute histograms of several columns in two scans: one for ranges and one for counts.

    Returns ``measure, bin, lower_edge, upper_edge`` and a count of matching rows for each
    condition. Empty bins are kept, and only the last bin includes its upper edge.
    """
    if bins < 1:
        raise ValueError("A histogram needs at least one bin")
    ranges = df.agg(
        *(
            struct(F.min(finite_or_null(name)), F.max(finite_or_null(name))).alias(name)
            for name in columns
        )
    ).first()
    edges = {name: _bin_edges(*ranges[name], bins) for name in columns}
    bin_indices = {
        name: when(
            is_finite(name), expr(_build_bin_search_sql(name, edges[name], 0, bins))
        )
        for name in columns
    }
    bin_counts = (
        df.select(*alias_columns(bin_indices), *alias_columns(conditions))
        .unpivot(list(conditions), list(columns), "measure", "bin")
        .groupBy("measure", "bin")
        .agg(*(count_if(name).alias(name) for name in conditions))
    )
    all_bins = create_local_dataframe(
        df.sparkSession,
        [
            (name, i, *bounds)
            for name in columns
            for i, bounds in enumerate(pairwise(edges[name]))
        ],
        "measure string, bin int, lower_edge double, upper_edge double",
    )
    joined = all_bins.join(broadcast(bin_counts), ["measure", "bin"], "left")
    return joined.fillna(0, list(conditions))


def _bin_edges(low: float | None, high: float | None, bins: int) -> list[float]:
    if low is None:
        low, high = 0.0, 1.0
    elif low == high:
        low, high = low - 0.5, high + 0.5
    width = (high - low) / bins
    return [low + i * width for i in range(bins)] + [high]


def _build_bin_search_sql(
    column: str, edges: Sequence[float], start: int, end: int
) -> str:
    """Build a SQL expression that finds a value's bin by binary search over the edges.

    Dividing by the bin width instead could assign values on an edge to the wrong bin.
    """
    if end - start == 1:
        return str(start)
    mid = (start + end) // 2
    left_sql = _build_bin_search_sql(column, edges, start, mid)
    right_sql = _build_bin_search_sql(column, edges, mid, end)
    return f"if(`{column}` < double('{edges[mid]!r}'), {left_sql}, {right_sql})"
