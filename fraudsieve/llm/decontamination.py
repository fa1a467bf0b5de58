"""Benchmark decontamination: find exact and fuzzy matches of benchmark items in a corpus.

An item-sized window slides over the normalized words of each text. Windows with enough benchmark
bigrams to be a match are embedded by CGK random walks and hashed by sampling the embedding.
Each hash collision with an item is verified by the exact edit distance to the whole item.

Texts are searched map-side against a broadcast index, with no shuffle. A benchmark too large for
one index is split into blocks, and each additional block requires another scan of the corpus.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    sort_array,
)

from fraudsieve.llm.batches import map_texts
from fraudsieve.llm.benchmark_index import BenchmarkIndex, MatchSettings
from fraudsieve.llm.columns import document_key, pack_rows, text_bytes, unpack_rows
from fraudsieve.operators.joins import lookup_join
from fraudsieve.operators.ordered import with_running_totals
from fraudsieve.sources.workspace import stage

BLOCK_BYTES = 8 << 20
MATCHES_SCHEMA = (
    "array<struct<item_id: long, edits: long, start_word: long, end_word: long>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a ``contaminated`` flag and the ``matches`` against ``benchmark`` (``item_id, text``).

    Case, punctuation and whitespace are ignored. ``matches`` is sorted, and each entry has the
    word-level ``edits``, a zero-based ``start_word`` and an exclusive ``end_word``. Texts and items
    are never truncated; those that are null or have no words match nothing. Duplicate items count
    once, identical items with different ids match separately, and null ids are reported as null.
    Duplicate documents get identical results. Each index holds ``block_bytes`` of item text plus
    at most one item, and uses about twenty times that in memory.
    """
    packed_df = _with_matches(docs, benchmark, settings, block_bytes)
    matches = sort_array(array_distinct("matches"))
    return unpack_rows(packed_df, contaminated=F.size("matches") > 0, matches=matches)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, leaving the rest unchanged."""
    return unpack_rows(
        _with_matches(docs, benchmark, settings, block_bytes).filter(
            "size(matches) = 0"
        )
    )


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings, block_bytes: int
) -> DataFrame:
    """Return the packed rows with their ``matches``. No task holds more than one block's index."""

    def search_block(items: pa.Table) -> Column:
        index = BenchmarkIndex(
            *(column.combine_chunks() for column in items.columns), settings
        )
        return map_texts(docs.sparkSession, index.search, MATCHES_SCHEMA)

    def stage_matches(matches: Column) -> DataFrame:
        keyed_df = docs.select(document_key().alias("document"), "text")
        return stage(keyed_df.select("document", explode(matches).alias("match")))

    first_col, *extra_cols = map(
        search_block, _iter_benchmark_blocks(benchmark, block_bytes)
    )
    packed_df = pack_rows(docs, document=document_key(), matches=first_col)
    if not extra_cols:
        return packed_df
    extra_matches_df = reduce(DataFrame.union, map(stage_matches, extra_cols))
    grouped_df = extra_matches_df.groupBy("document").agg(
        collect_set("match").alias("more")
    )
    joined_df = lookup_join(
        packed_df, grouped_df, "document", "document", "left", hot_keys=()
    )
    return joined_df.withColumn(
        "matches", coalesce(concat("matches", "more"), "matches")
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the sorted, deduplicated items in blocks. Always yields at least one block."""
    sort_cols = ["item_id", "text"]
    items_df = benchmark.select(col("item_id").cast("long"), "text").distinct()
    size = text_bytes("text") + 1
    sums_df = with_running_totals(items_df, [], sort_cols, {"through": size})
    blocks_df = stage(
        sums_df.withColumn("block", floor((col("through") - size) / block_bytes))
    )
    for block in sorted(
        row.block for row in blocks_df.select("block").distinct().collect()
    ) or [0]:
        table = blocks_df.filter(col("block") == block).select(sort_cols).toArrow()
        yield table.sort_by([(name, "ascending") for name in sort_cols])
