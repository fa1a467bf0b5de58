"""Broadcast and salted joins for data with skewed join keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from fraudsieve.sources.workspace import materialize

# Session config keys and their defaults: the maximum size of a broadcast table, and the row count
# at which a join key is considered hot and is salted across several tasks.
BROADCAST_BYTES = ("spark.fraudsieve.broadcastBytes", str(64 << 20))
HOT_KEY_ROWS = ("spark.fraudsieve.hotKeyRows", "100000")

# Any key outside the 1,000 most frequent holds under 0.1% of the rows and is joined unsalted.
MAX_HOT_KEYS = 1000
_SAMPLES_PER_HOT_KEY = 100

# A join key: one column name or a list of them.
Key = str | list[str]


@dataclass(frozen=True)
class Lookup:
    """A materialized table with one row per key, and whether it is small enough to broadcast."""

    rows: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Materialize a table and estimate its size once, for reuse across joins."""
        materialized = materialize(df)
        non_numeric_columns = (
            f.name
            for f in materialized.schema
            if not isinstance(f.dataType, NumericType)
        )
        size_exprs = [str(8 * (len(materialized.columns) + 1))]
        size_exprs += [
            f"coalesce(octet_length(string(`{name}`)), 0)"
            for name in non_numeric_columns
        ]
        (size_bytes,) = materialized.selectExpr(
            f"coalesce(sum({' + '.join(size_exprs)}), 0)"
        ).first()
        return cls(
            materialized, size_bytes <= int(df.sparkSession.conf.get(*BROADCAST_BYTES))
        )

    def part(self, df: DataFrame) -> "Lookup":
        """Wrap a subset or renaming of ``self.rows``, reusing ``is_small`` as it cannot be larger."""
        return Lookup(df, self.is_small)

    def narrowed_to(self, batch: "Lookup", *keys: str) -> "Lookup":
        """Prefilter a large lookup by a broadcast semi join if ``batch`` is small, else return self."""
        if self.is_small or not batch.is_small:
            return self
        return Lookup.of(self.rows.join(broadcast(batch.rows), list(keys), "left_semi"))


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | Lookup,
    key: str,
    spread_by: str,
    how: str = "inner",
    hot_keys: Sequence[int] | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per ``key``, using an inner or any left join.

    The lookup is materialized and sized first. A small one is broadcast. A large one uses a
    sort-merge join, with the hot keys of ``df`` salted.
    """
    lookup = lookup if isinstance(lookup, Lookup) else Lookup.of(lookup)
    if lookup.is_small:
        return df.join(broadcast(lookup.rows), key, how)
    return salted_join(df, lookup.rows.hint("merge"), key, spread_by, hot_keys, how)


def find_hot_keys(df: DataFrame, key: Key) -> list[int]:
    """Return hashes of the ``key`` values, including null, that have too many rows for one task.

    Hot keys are detected from a sample. They affect only a join's partitioning, never its result.
    """
    hot_key_threshold = int(df.sparkSession.conf.get(*HOT_KEY_ROWS))
    sample_threshold = min(hot_key_threshold, _SAMPLES_PER_HOT_KEY)
    top_keys = (
        df.sample(sample_threshold / hot_key_threshold, seed=0)
        .groupBy(_hash_key(key).alias("key_hash"))
        .agg(count("*").alias("key_rows"))
        .filter(col("key_rows") >= sample_threshold)
        .orderBy(desc("key_rows"))
        .limit(MAX_HOT_KEYS)
    )
    return [row.key_hash for row in top_keys.collect()]


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Key,
    spread_by: str,
    hot_keys: Sequence[int] | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join on ``key``, salting the rows of each hot key with a hash of ``spread_by``.

    Only the lookup rows of hot keys are replicated, once per shuffle partition. Hot keys are
    detected automatically unless ``hot_keys`` is provided.
    """
    if hot_keys is None:
        hot_keys = find_hot_keys(df, key)
    if not hot_keys:
        return df.join(lookup, key, how)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = when(_hash_key(key).isin(list(hot_keys)), num_partitions).otherwise(1)
    salted_df = df.withColumn("_salt", pmod(xxhash64(spread_by), num_salts).cast("int"))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup, [*_key_columns(key), "_salt"], how).drop(
        "_salt"
    )


def _key_columns(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else key


def _hash_key(key: Key) -> Column:
    """Hash the key columns as strings, so both sides match even if their integer widths differ."""
    return xxhash64(*(col(name).cast("string") for name in _key_columns(key)))
