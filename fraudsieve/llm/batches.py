"""Array helpers for processing Arrow batches on executors."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Maximum bytes of text a task processes at once. A longer text gets its own slice, unsplit.
SLICE_BYTES = 4 << 20

_NON_WORD_PATTERN = r"[^\pL\pM\pN]+"
_UNSPACED_SCRIPT = r"[\p{Han}\p{Hiragana}\p{Katakana}]"


def broadcast_with_code[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a value of bounded size and its code via cloudpickle, and return its loader."""
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: cloudpickle.loads(broadcast.value)


def map_texts(
    spark: SparkSession, map_func: Callable[[pa.Array], pa.Array], schema: str
) -> Column:
    """Apply ``map_func`` to the ``text`` column as an Arrow UDF, in slices of bounded size."""
    load_func = broadcast_with_code(spark, map_func)

    @arrow_udf(schema)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = load_func()
        for texts in batches:
            yield pa.concat_arrays(
                [func(texts[chunk]) for chunk in slice_by_text_bytes(texts)]
            )

    return map_batches("text")


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices, each with a total weight within ``limit`` or a single element."""
    totals, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1, int(np.searchsorted(totals, totals[start] + limit, "right")) - 1
        )
        yield slice(start, end)
        start = end


def slice_by_text_bytes(
    texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES
) -> Iterator[slice]:
    """Apply ``slice_by_weight``, weighting each text by its byte length plus one."""
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit)


def split_batches_by_text_bytes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split each record batch using ``slice_by_text_bytes``."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_text_bytes(batch["text"])
    )


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lists_of(values: pa.Array | np.ndarray, lengths: ArrayLike) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def get_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the index of each value's parent list."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


def replace_list_values(lists: pa.ListArray, values: pa.Array) -> pa.ListArray:
    """Replace the list elements with ``values`` by position, dropping null replacements."""
    valid_offsets = lengths_to_offsets(values.is_valid().to_numpy(zero_copy_only=False))
    return lists_of(
        values.drop_null(), np.diff(valid_offsets[lists.offsets.to_numpy()])
    )


def flat_map_lookup(lists: pa.ListArray, lookup_table: pa.ListArray) -> pa.ListArray:
    """Replace each index in the lists with all the values in that row of ``lookup_table``."""
    lookup_rows = lookup_table.take(lists.values)
    return pa.ListArray.from_arrays(
        lookup_rows.offsets.take(lists.offsets), lookup_rows.values
    )


def tokenize_words(texts: pa.Array) -> tuple[pa.ListArray, pa.Array]:
    """Return a list of normalized word ids for each text, and the vocabulary they index.

    A normalized word is a lowercased run of letters, marks and digits, or one Chinese or Japanese
    character. Null texts yield empty lists. The expensive regexes run only on distinct tokens.
    """
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    encoded = tokens.values.dictionary_encode()
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(encoded.dictionary), _NON_WORD_PATTERN, " "
    )
    parts = pc.split_pattern(
        pc.replace_substring_regex(cleaned, _UNSPACED_SCRIPT, r" \0 "), " "
    )
    words = pc.if_else(
        pc.equal(parts.values, ""), None, parts.values
    ).dictionary_encode()
    token_ids = pa.ListArray.from_arrays(tokens.offsets, encoded.indices)
    return (
        flat_map_lookup(token_ids, replace_list_values(parts, words.indices)),
        words.dictionary,
    )
