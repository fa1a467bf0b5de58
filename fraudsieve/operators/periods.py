"""The time ranges that a batch covers, expressed as filters for Parquet predicate pushdown."""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, floor

from fraudsieve.functions.times import MINUTES_PER_DAY

_MAX_DAYS = 10_000
_MAX_PERIODS = 16
_ALL_TIME = (-(2**62), 2**62)


@dataclass(frozen=True)
class Periods:
    """A small set of inclusive minute ranges.

    A single min-to-max range is not enough: one outlier, such as a clock reset to 1970, would
    extend it over the whole history and defeat data skipping.
    """

    ranges: tuple[tuple[int, int], ...]

    @classmethod
    def covering(cls, df: DataFrame, minute_col: str = "minute") -> "Periods":
        """Build whole-day ranges that cover every row's minute, split at the largest gaps."""
        distinct_days = df.select(floor(col(minute_col) / MINUTES_PER_DAY)).distinct()
        days = sorted(day for (day,) in distinct_days.limit(_MAX_DAYS + 1).collect())
        if len(days) > _MAX_DAYS:
            return cls((_ALL_TIME,))
        gaps = {i: days[i] - days[i - 1] - 1 for i in range(1, len(days))}
        split_indices = sorted(filter(gaps.get, gaps), key=gaps.get, reverse=True)[
            : _MAX_PERIODS - 1
        ]
        return cls(
            tuple(
                (
                    days[start] * MINUTES_PER_DAY,
                    (days[end - 1] + 1) * MINUTES_PER_DAY - 1,
                )
                for start, end in pairwise(sorted({0, *split_indices, len(days)}))
            )
        )

    def widened(self, before: int = 0, after: int = 0) -> "Periods":
        """Return a copy with each range padded by ``before`` and ``after`` minutes."""
        return Periods(
            tuple((start - before, end + after) for start, end in self.ranges)
        )

    def contain(self, minute_col: str = "minute") -> Column:
        """Return a predicate for whether ``minute_col`` falls within any range."""
        return self.overlap(minute_col, minute_col)

    def overlap(self, start_col: str, end_col: str) -> Column:
        """Return a predicate for whether ``[start_col, end_col]`` overlaps any range."""
        predicates = (
            f"`{end_col}` >= {start} AND `{start_col}` <= {end}"
            for start, end in self.ranges
        )
        return expr(" OR ".join(predicates) or "false")
