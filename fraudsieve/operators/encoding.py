"""Category vocabularies and one-hot feature arrays, as plain DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    count,
    desc,
    lit,
    when,
)

from fraudsieve.operators.joins import Lookup, find_hot_keys, lookup_join
from fraudsieve.operators.ordered import with_running_totals
from fraudsieve.operators.reshape import unpivot_categories
from fraudsieve.schema import CATEGORIES, NUMERIC_FEATURES


def count_categories(df: DataFrame, columns: Sequence[str] = CATEGORIES) -> DataFrame:
    """Count each column's non-null values in one scan, as ``column_name, category, row_count``."""
    return (
        unpivot_categories(df, columns=columns)
        .filter(col("category").isNotNull())
        .groupBy("column_name", "category")
        .agg(count("*").alias("row_count"))
    )


def build_vocabularies(df: DataFrame, columns: Sequence[str] = CATEGORIES) -> DataFrame:
    """Add ``category_index`` to ``count_categories``, by descending frequency, then code point."""
    ranked = with_running_totals(
        count_categories(df, columns),
        ["column_name"],
        [desc("row_count"), "category"],
        {"category_index": lit(1)},
    )
    return ranked.withColumn("category_index", (col("category_index") - 1).cast("int"))


def encode(
    df: DataFrame, vocabularies: DataFrame, id_col: str, drop_last: bool
) -> DataFrame:
    """Add ``features`` (numeric features, then one-hot vectors) and ``unknown_categories``.

    Null and unknown values are encoded as all zeros. With ``drop_last``, each vector has one slot
    fewer than its vocabulary, and the least frequent value is also encoded as all zeros.
    """
    lookup = Lookup.of(vocabularies)
    vocab_sizes = dict(lookup.rows.groupBy("column_name").count().collect())
    index_cols = [f"{name}_index" for name in CATEGORIES]
    hot_keys = {
        name: () if lookup.is_small else find_hot_keys(df, name) for name in CATEGORIES
    }
    vectors = []
    for name, index_col in zip(CATEGORIES, index_cols, strict=True):
        vocabulary = lookup.rows.filter(col("column_name") == name).select(
            col("category").alias(name), col("category_index").alias(index_col)
        )
        df = lookup_join(
            df, lookup.part(vocabulary), name, id_col, "left", hot_keys[name]
        )
        vectors.append(
            _one_hot(col(index_col), max(vocab_sizes.get(name, 0) - drop_last, 0))
        )
    numeric = array(*(col(name).cast("double") for name in NUMERIC_FEATURES))
    unknown_count = sum(col(index_col).isNull().cast("int") for index_col in index_cols)
    encoded = {
        "features": concat(numeric, *vectors),
        "unknown_categories": unknown_count,
    }
    return df.withColumns(encoded).drop(*index_cols)


def _one_hot(index: Column, size: int) -> Column:
    zero = lit(0.0)
    vector = concat(
        array_repeat(zero, index), array(lit(1.0)), array_repeat(zero, size - index - 1)
    )
    return when(index < size, vector).otherwise(array_repeat(zero, size))
