"""Means, variances and covariances that stay numerically stable for values with large offsets."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_samp,
    first,
    lit,
    posexplode,
    stddev_pop,
    struct,
    var_pop,
    when,
)

from fraudsieve.operators.ordered import (
    BLOCK,
    IS_CARRY_IN,
    preceding_blocks_window,
    with_carry_in_rows,
    within_block_window,
)
from fraudsieve.operators.reshape import unpivot_finite_values


class Scale(NamedTuple):
    """A column's mean and population standard deviation, which is exactly 0 for a constant."""

    mean: float | None
    stddev: float | None

    def standardise(self, column: str) -> Column:
        """Return the column's z-score, or 0 if the column is constant."""
        return (col(column) - self.mean) / self.stddev if self.stddev else lit(0.0)


class Covariance(NamedTuple):
    """Means and sample covariances. All covariances of a constant column are exactly 0."""

    means: np.ndarray
    matrix: np.ndarray

    @property
    def stddevs(self) -> np.ndarray:
        """The sample standard deviation of each column."""
        return np.sqrt(self.matrix.diagonal())

    def correlation(self, i: int, j: int) -> float | None:
        """Return the Pearson correlation of two columns, or None if either is constant."""
        stddev_product = self.stddevs[i] * self.stddevs[j]
        return (
            float(np.clip(self.matrix[i, j] / stddev_product, -1, 1))
            if stddev_product
            else None
        )


def column_scales(df: DataFrame, columns: Sequence[str]) -> dict[str, Scale]:
    """Compute each column's scale in one scan. Grouping by column keeps the aggregation narrow."""
    summaries = (
        unpivot_finite_values(df, columns, "name")
        .groupBy("name")
        .agg(struct(avg("value"), zero_if_constant("value", stddev_pop("value"))))
    )
    stats_by_column = dict(summaries.collect())
    return {name: Scale(*stats_by_column.get(name, (None, None))) for name in columns}


def stable_mean(column: str) -> Column:
    """Return a mean aggregate that has no rounding error when all values are equal."""
    return when(F.min(column) == F.max(column), F.min(column)).otherwise(avg(column))


def zero_if_constant(column: str, dispersion: Column) -> Column:
    """Zero ``dispersion`` for a constant column, removing rounding error from partial aggregation."""
    return when(F.min(column) == F.max(column), dispersion * 0).otherwise(dispersion)


def covariance_matrix(df: DataFrame, columns: Sequence[str]) -> Covariance:
    """Compute the means and sample covariances of non-null columns in one scan.

    Each matrix row is aggregated as a separate group, which keeps the aggregation narrow enough
    for code generation.
    """
    values = array(*(col(name).cast("double") for name in columns))
    column_stats = (
        df.select(*columns, posexplode(values).alias("column_no", "value"))
        .groupBy("column_no")
        .agg(
            avg("value").alias("mean"),
            (F.min("value") < F.max("value")).alias("varies"),
            array(*(covar_samp("value", name) for name in columns)).alias(
                "covariances"
            ),
        )
    )
    means = np.zeros(len(columns))
    matrix = np.zeros((len(columns), len(columns)))
    for row in column_stats.collect():
        means[row.column_no] = row.mean
        matrix[row.column_no] = row.covariances if row.varies else 0
    return Covariance(means, matrix * (matrix.diagonal() > 0))


def compute_prior_moments(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, block: Column
) -> DataFrame:
    """For each group and time, compute the moments of the group's values at strictly earlier times.

    Returns ``keys, time_col, n, mean, m2``, where ``m2`` is the sum of squared deviations. The last
    three are null at a group's earliest time. ``block`` splits time into independently sorted ranges.
    """
    blocked = df.withColumn(BLOCK, block)
    per_block = _aggregate_moments(blocked, [*keys, BLOCK], value_col)
    carry_in_df = _merge_prior_moments(per_block, preceding_blocks_window(keys)).filter(
        col("n").isNotNull()
    )
    per_time = with_carry_in_rows(
        _aggregate_moments(blocked, [*keys, BLOCK, time_col], value_col), carry_in_df
    )
    return (
        _merge_prior_moments(per_time, within_block_window(keys, [time_col], -1))
        .filter(~col(IS_CARRY_IN))
        .drop(BLOCK, IS_CARRY_IN)
    )


def _aggregate_moments(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        count("*").alias("n"),
        stable_mean(value_col).alias("mean"),
        zero_if_constant(value_col, var_pop(value_col) * count("*")).alias("m2"),
    )


def _merge_prior_moments(partials: DataFrame, prior_window: WindowSpec) -> DataFrame:
    """Replace each row's partial moments with the merged moments of the preceding rows.

    Means are shifted by the first row's mean. This avoids the catastrophic cancellation of raw
    sums of squares, and gives exactly zero variance when all values are equal.
    """
    anchored = partials.withColumn(
        "anchor", coalesce(first("mean").over(prior_window), col("mean"))
    )
    offset = col("mean") - col("anchor")
    n = F.sum("n").over(prior_window)
    offset_sum = F.sum(col("n") * offset).over(prior_window)
    sum_squares = F.sum(col("m2") + col("n") * offset * offset).over(prior_window)
    merged = {
        "n": n,
        "mean": col("anchor") + offset_sum / n,
        "m2": F.abs(sum_squares - offset_sum * offset_sum / n),
    }
    return anchored.withColumns(merged).drop("anchor")
