"""Spark expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    greatest,
    isnull,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    transform,
    xxhash64,
)

from fraudsieve.functions.columns import ColumnOrName, alias_columns

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: ColumnOrName) -> Column:
    """Split text into words without normalizing them. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def text_bytes(text: ColumnOrName) -> Column:
    """Return the UTF-8 byte length of the text, or 0 if it is null."""
    return coalesce(octet_length(text), lit(0)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression referenced in a lambda for every array element.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def sliding_ngrams(tokens: Column, n: int, separator: str) -> Column:
    """Return a string array's n-grams joined by ``separator``; empty for under ``n`` tokens."""

    def build_ngrams(array: Column) -> Column:
        def join_ngram(first: Column, index: Column) -> Column:
            return concat_ws(
                separator, first, *(array[index + offset] for offset in range(1, n))
            )

        num_ngrams = greatest(size(array) - (n - 1), lit(0))
        return transform(F.slice(array, 1, num_ngrams), join_ngram)

    return let(tokens, build_ngrams)


def document_key() -> Column:
    """Build a non-null join key that sorts by ``doc_id`` (nulls last), then by text hash.

    It distinguishes different texts with the same id. Rows with the same id and text share a key.
    """
    fields = {
        "unnamed": isnull("doc_id"),
        "doc_id": "doc_id",
        "text_hash": xxhash64("text"),
    }
    return F.struct(*alias_columns(fields))


def pack_rows(df: DataFrame, **temp_cols: ColumnOrName) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name clashes, and add ``temp_cols``."""
    return df.select(F.struct("*").alias("row"), *alias_columns(temp_cols))


def unpack_rows(packed_df: DataFrame, **new_cols: ColumnOrName) -> DataFrame:
    """Restore the columns nested by ``pack_rows`` and append ``new_cols``.

    A new column replaces any restored column of the same name, ignoring case.
    """
    replaced = {name.lower() for name in new_cols}
    names = (
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in replaced
    )
    # Compute new columns first, or Spark could resolve their inputs to same-named restored columns.
    aliases = {name: f"added_{i}" for i, name in enumerate(new_cols)}
    df = packed_df.select(
        "row", *alias_columns({aliases[name]: col for name, col in new_cols.items()})
    )
    return df.select(
        *alias_columns({name: F.col("row")[name] for name in names} | aliases)
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once."""
    packed_df = pack_rows(df, fields=struct)
    names = packed_df.schema["fields"].dataType.names
    return unpack_rows(packed_df, **{name: F.col("fields")[name] for name in names})


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
