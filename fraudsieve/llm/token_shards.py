"""Sharded storage for a tokenized corpus that supports lookups without decoding.

A shard is one Zstandard-compressed file holding the wavelet matrix and lengths of consecutive
documents. It is stored as a single-row Parquet file, so it can be written to any Hadoop path and
Spark's commit protocol hides the output of failed tasks. The row follows ``SHARD_SCHEMA``:

- ``shard`` increases with the position in the corpus, but values are not consecutive;
- ``n_tokens``, ``alphabet``, ``planes`` and ``ranks`` are the serialized ``WaveletMatrix``;
- ``doc_ids`` and ``doc_tokens`` list document ids and lengths in order. The EOS token may also
  occur inside a text, so only these lengths define document boundaries.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, lit, spark_partition_id

from fraudsieve.llm.batches import (
    SLICE_BYTES,
    lists_of,
    lengths_to_offsets,
    broadcast_with_code,
    slice_by_weight,
    slice_by_text_bytes,
)
from fraudsieve.llm.columns import document_key
from fraudsieve.llm.tokenizing import TextEncoder
from fraudsieve.llm.wavelet import WaveletMatrix
from fraudsieve.operators.joins import Lookup, lookup_join
from fraudsieve.operators.ordered import with_running_totals

SHARD_TEXT_BYTES = 32 << 20
SHARD_SCHEMA = (
    "shard long, n_tokens long, alphabet binary, planes binary, ranks binary, "
    "doc_ids array<long>, doc_tokens array<long>"
)

_FILE_OPTIONS = {
    "maxRecordsPerFile": 1,
    "compression": "zstd",
    "parquet.enable.dictionary": False,
}
_MATRIX_ARRAYS = ("alphabet", "planes", "ranks")
_ID_BYTES = 4


def write_token_shards(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    eos_token_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> "TokenShards":
    """Tokenize each full text, append ``eos_token_id`` and write to a new path in ``doc_id`` order.

    A shard holds up to ``shard_text_bytes`` of text, or one longer document, which bounds task
    memory. Null or empty text produces only the EOS token. Null ids sort last, and different texts
    with the same id are ordered by hash. Duplicate rows are preserved. Other columns are ignored,
    and an empty table produces a store with no tokens.
    """
    get_encoder = broadcast_with_code(docs.sparkSession, encoder)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_shard_id = TaskContext.get().partitionId() << 32
        for shard_id, rows in enumerate(
            _rebatch(batches, shard_text_bytes), first_shard_id
        ):
            tokens, lengths = _append_eos_tokens(
                get_encoder().encode(rows["text"]), eos_token_id
            )
            pa.default_memory_pool().release_unused()
            yield _build_shard_row(
                shard_id, WaveletMatrix.of(tokens), rows["doc_id"], lengths
            )

    # Duplicate rows are interchangeable, so split them by input partition to avoid skew.
    sorted_df = (
        docs.select(document_key().alias("document"), "text")
        .withColumn("origin", spark_partition_id())
        .repartitionByRange("document", "origin")
        .sortWithinPartitions("document")
        .select(col("document.doc_id").cast("long").alias("doc_id"), "text")
    )
    shards = sorted_df.mapInArrow(build_shards, SHARD_SCHEMA)
    shards.write.options(**_FILE_OPTIONS).parquet(path)
    return TokenShards(docs.sparkSession, path)


class Shard:
    """A shard loaded in a task. ``start`` is the number of tokens in all earlier shards."""

    def __init__(self, row: pa.RecordBatch) -> None:
        buffers = (row[name][0].as_buffer() for name in _MATRIX_ARRAYS)
        self.matrix = WaveletMatrix.from_bytes(row["n_tokens"][0].as_py(), *buffers)
        self.start = row["start"][0].as_py()
        self.doc_ids = row["doc_ids"].flatten()
        self.doc_offsets = lengths_to_offsets(row["doc_tokens"].flatten().to_numpy())

    def documents(self) -> Iterator[pa.RecordBatch]:
        """Decode this shard into rows for ``TokenShards.documents``."""
        lengths = np.diff(self.doc_offsets)
        data_buffer = pa.py_buffer(self.matrix.decode())
        offsets_buffer = pa.array(self.doc_offsets * _ID_BYTES, pa.int32()).buffers()[1]
        ids = pa.Array.from_buffers(
            pa.binary(), len(lengths), [None, offsets_buffer, data_buffer]
        )
        starts = self.start + self.doc_offsets[:-1]
        batch = pa.record_batch(
            {"doc_id": self.doc_ids, "start": starts, "n_tokens": lengths, "ids": ids}
        )
        return (
            batch[row_slice]
            for row_slice in slice_by_weight(lengths * _ID_BYTES, SLICE_BYTES)
        )

    def located(
        self, positions: np.ndarray, tokens: np.ndarray | int
    ) -> pa.RecordBatch:
        """Build rows with the ``TokenShards.LOCATED`` schema for shard-local token positions."""
        doc_indices = np.searchsorted(self.doc_offsets, positions, "right") - 1
        return pa.record_batch(
            {
                "token": np.full(len(positions), tokens, np.int64),
                "position": self.start + positions,
                "doc_id": self.doc_ids.take(doc_indices),
                "offset": positions - self.doc_offsets[doc_indices],
            }
        )


class TokenShards:
    """Reader for a directory of shards. Positions are zero-based token offsets in the corpus."""

    LOCATED = "token long, position long, doc_id long, offset long"
    _LOOKUPS_AT_ONCE = 1 << 16

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._files = spark.read.schema(SHARD_SCHEMA).parquet(path)
        shard_sizes = self._files.select("shard", "n_tokens")
        end_offsets = with_running_totals(
            shard_sizes, [], ["shard"], {"end": "n_tokens"}
        )
        start = col("end") - col("n_tokens")
        self._extents = Lookup.of(
            end_offsets.select("shard", start.alias("start"), "end")
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids``, with ``ids`` packed as little-endian uint32."""
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return self._ask(self._files, Shard.documents, schema)

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Return ``token, occurrences`` using only rank queries. Absent tokens are omitted."""
        unique_tokens = np.unique(np.asarray(tokens, np.int64))

        def count_tokens(shard: Shard) -> Iterator[pa.RecordBatch]:
            counts = np.array(
                [shard.matrix.rank(token) for token in unique_tokens], np.int64
            )
            yield pa.record_batch(
                {"token": unique_tokens, "occurrences": counts}
            ).filter(counts > 0)

        counts_by_shard = self._ask(
            self._files, count_tokens, "token long, occurrences long"
        )
        return counts_by_shard.groupBy("token").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token: int) -> DataFrame:
        """Find each occurrence of a token, with its document and ``offset``, via select queries."""
        batch_size = self._LOOKUPS_AT_ONCE

        def find_occurrences(shard: Shard) -> Iterator[pa.RecordBatch]:
            for start in range(0, shard.matrix.rank(token), batch_size):
                yield shard.located(
                    shard.matrix.select(token, slice(start, start + batch_size)), token
                )

        return self._ask(self._files, find_occurrences, self.LOCATED)

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the token at each in-range position, reading only the shards needed."""
        unique_positions = np.unique(np.asarray(positions, np.int64))
        contains_position = exists(
            lit(unique_positions),
            lambda pos: (col("start") <= pos) & (pos < col("end")),
        )
        shard_ids = [
            row.shard for row in self._extents.rows.filter(contains_position).collect()
        ]

        def read_tokens(shard: Shard) -> Iterator[pa.RecordBatch]:
            local_positions = unique_positions - shard.start
            local_positions = local_positions[
                (local_positions >= 0) & (local_positions < shard.matrix.length)
            ]
            yield shard.located(local_positions, shard.matrix.access(local_positions))

        return self._ask(
            self._files.filter(col("shard").isin(shard_ids)), read_tokens, self.LOCATED
        )

    def _ask(
        self,
        shards: DataFrame,
        query_fn: Callable[[Shard], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        def query_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index in range(len(batch)):
                    yield from query_fn(Shard(batch.slice(row_index, 1)))

        shards_with_offsets = lookup_join(
            shards, self._extents, "shard", "shard", hot_keys=()
        )
        return shards_with_offsets.mapInArrow(query_shards, schema)


def _rebatch(batches: Iterator[pa.RecordBatch], max_bytes: int) -> Iterator[pa.Table]:
    """Regroup rows with ``slice_by_text_bytes``, allowing slices to span batch boundaries."""
    remainder: list[pa.RecordBatch] = []
    for batch in batches:
        buffered_rows = pa.Table.from_batches([*remainder, batch])
        *full_slices, last_slice = slice_by_text_bytes(buffered_rows["text"], max_bytes)
        yield from (buffered_rows[row_slice] for row_slice in full_slices)
        remainder = buffered_rows[last_slice].to_batches()
    if remainder:
        yield pa.Table.from_batches(remainder)


def _append_eos_tokens(
    encoded_batches: Iterator[pa.ListArray], eos_token_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append EOS to each text; return the flat ids in the narrowest dtype and per-text lengths."""
    tokens, lengths = [], []
    for ids in encoded_batches:
        ids_with_eos = np.insert(
            ids.values.to_numpy(), ids.offsets.to_numpy()[1:], eos_token_id
        )
        tokens.append(ids_with_eos.astype(np.min_scalar_type(ids_with_eos.max())))
        lengths.append(ids.value_lengths().to_numpy() + 1)
    return np.concatenate(tokens), np.concatenate(lengths, dtype=np.int64)


def _build_shard_row(
    shard_id: int, matrix: WaveletMatrix, doc_ids: pa.ChunkedArray, lengths: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard": [shard_id],
            "n_tokens": [matrix.length],
            **{name: [getattr(matrix, name).tobytes()] for name in _MATRIX_ARRAYS},
            "doc_ids": lists_of(doc_ids.combine_chunks(), [len(lengths)]),
            "doc_tokens": lists_of(lengths, [len(lengths)]),
        }
    )
