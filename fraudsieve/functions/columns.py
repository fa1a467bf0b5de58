"""Helpers for building column expressions."""

from collections.abc import Callable, Iterable, Mapping
from functools import lru_cache, reduce, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(lambda left, right: left & right, conditions, lit(True))


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each expression in the mapping to its key."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def built_once(
    build: Callable[[], dict[str, Column]],
) -> Callable[[], dict[str, Column]]:
    """Cache static expressions per SparkContext, since building each node costs a JVM call."""
    cached_build = lru_cache(maxsize=1)(lambda _context: build())

    @wraps(build)
    def wrapper() -> dict[str, Column]:
        return dict(cached_build(SparkContext.getOrCreate()))

    return wrapper
