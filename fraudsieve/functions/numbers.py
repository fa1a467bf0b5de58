"""Numeric expressions that tolerate nulls, NaN and infinities."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, shiftrightunsigned, when, xxhash64

from fraudsieve.functions.columns import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Return false for null, NaN and infinite values. Spark orders NaN above infinity."""
    value = as_column(value)
    return value.isNotNull() & (F.abs(value.cast("double")) < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Cast to double, replacing non-finite values with null so that aggregates skip them."""
    return when(is_finite(value), as_column(value).cast("double"))


def keyed_uniform(key: ColumnOrName, seed: int, salt: str) -> Column:
    """Hash the key, seed and salt to a deterministic pseudorandom number in [0, 1).

    Unlike ``rand``, it is stable across repartitioning and task retries. Different salts give
    independent draws, even with the same seed.
    """
    key_hash = xxhash64(lit(f"{salt}:{seed}"), as_column(key))
    return shiftrightunsigned(key_hash, 11) / float(1 << 53)


def keyed_bucket(
    key: ColumnOrName, num_buckets: int | Column, seed: int, salt: str
) -> Column:
    """Hash the key to a deterministic, uniformly distributed bucket in ``0 .. num_buckets - 1``."""
    return floor(keyed_uniform(key, seed, salt) * num_buckets).cast("int")
