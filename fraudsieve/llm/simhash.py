"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

Fingerprints within Hamming distance ``d`` differ by at most ``d // m`` bits in at least one of
``m`` segments. Each segment is therefore probed within that radius, and the candidates are verified
on all 64 bits (Norouzi, Punjani and Fleet, CVPR 2012). The search has no false negatives.

Fingerprints are deduplicated before the search. Skewed buckets are split into tiles across tasks,
and each task emits only a spanning forest of its verified matches, so the pairs of a large group
are never materialized as rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    translate,
    when,
    xxhash64,
)

from fraudsieve.llm.batches import (
    lengths_to_offsets,
    get_parent_indices,
    ranges,
    slice_by_weight,
)
from fraudsieve.llm.columns import (
    document_key,
    let,
    pack_rows,
    unpack_rows,
    sliding_ngrams,
    words,
)
from fraudsieve.operators.components import connected_components, find_component_roots
from fraudsieve.operators.joins import Lookup, lookup_join
from fraudsieve.sources.workspace import stage

FINGERPRINT_BITS = 64

_EDGE_SCHEMA = "node long, neighbour long"
_HASH_BATCH_SIZE = 1 << 15
_COMPARISON_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class SimHashSettings:
    """Near-duplicate matching criteria and search tuning parameters.

    ``segments`` and ``tile_size`` (fingerprints per row of a segment's index) affect performance
    but never the result. Segments should have about log2(documents) bits.
    """

    shingle_words: int = 3
    max_distance: int = 3
    segments: int = 2
    tile_size: int = 256

    def __post_init__(self) -> None:
        if self.segments < 2 or FINGERPRINT_BITS % self.segments:
            raise ValueError(
                f"Two or more segments must divide the {FINGERPRINT_BITS} bits evenly"
            )
        if self.shingle_words < 1 or self.tile_size < 1 or self.max_distance < 0:
            raise ValueError(
                "Shingles and tiles cannot be empty, nor the distance negative"
            )


def fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's ``document`` key and the ``fingerprint`` of its full text as a ``bigint``.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` words, including repeats,
    is joined by spaces and hashed with XXH64 (seed 42). A shorter text forms a single shingle. A
    bit is set if it is set in more than half the hashes, so ties give 0, and text that is null or
    has no words gets an all-zero fingerprint.
    """

    def build_shingles(tokens: Column) -> Column:
        is_short = size(tokens).between(1, shingle_words - 1)
        single_shingle = array(concat_ws(" ", tokens))
        return when(is_short, single_shingle).otherwise(
            sliding_ngrams(tokens, shingle_words, " ")
        )

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for documents, hashes in (batch.columns for batch in batches):
            row_slices = slice_by_weight(
                hashes.value_lengths().to_numpy(), _HASH_BATCH_SIZE
            )
            fingerprints = np.concatenate(
                [_majority_bits(hashes[row_slice]) for row_slice in row_slices]
            )
            yield pa.record_batch({"document": documents, "fingerprint": fingerprints})

    lowercase_text = translate("text", ascii_uppercase, ascii_lowercase)
    hashes = transform(
        let(words(lowercase_text), build_shingles), lambda shingle: xxhash64(shingle)
    )
    hashed_df = docs.select(document_key().alias("document"), hashes)
    return hashed_df.mapInArrow(
        compute_fingerprints, hashed_df.schema[:1].add("fingerprint", "long")
    )


def group_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row, including duplicate rows.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits; texts that
    are null or have no words get no special treatment. ``component_id`` is the smallest id in the
    document's connected component. It is null only if every id in the component is null.
    """
    return _with_canonical_documents(docs, settings).select(
        "document.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each ``group_near_duplicates`` group, unchanged.

    Null ids sort last, and ties are broken by a hash of the text. Among rows with the same id and
    text, an arbitrary one is kept. Other texts are shuffled only if there are too many ids to drop
    for a broadcast join.
    """
    duplicate_keys = Lookup.of(
        _with_canonical_documents(docs, settings)
        .groupBy("document", (col("document") == col("first")).alias("stays"))
        .agg(count("*").alias("rows"))
        .filter(~col("stays") | (col("rows") > 1))
    )
    repeated_canonical_keys = duplicate_keys.part(duplicate_keys.rows.filter("stays"))
    packed_df = pack_rows(docs, document=document_key())
    deduplicated_df = lookup_join(
        packed_df, duplicate_keys, "document", "document", "left_anti", hot_keys=()
    )
    if not repeated_canonical_keys.rows.isEmpty():
        exact_duplicates = lookup_join(
            packed_df,
            repeated_canonical_keys,
            "document",
            "document",
            "left_semi",
            hot_keys=(),
        )
        deduplicated_df = deduplicated_df.unionByName(
            exact_duplicates.dropDuplicates(["document"])
        )
    return unpack_rows(deduplicated_df)


def link_fingerprints(fingerprints: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return ``node, neighbour`` edges spanning each group of distinct, matching fingerprints."""
    segment_bits = FINGERPRINT_BITS // settings.segments
    buckets = (
        shiftrightunsigned("fingerprint", segment * segment_bits).bitwiseAND(
            (1 << segment_bits) - 1
        )
        + (segment << segment_bits)
        for segment in range(settings.segments)
    )
    entries = fingerprints.select(
        "fingerprint", explode(array(*buckets)).alias("bucket")
    )
    tile_counts = entries.groupBy("bucket").agg(
        ceil(count("*") / settings.tile_size).alias("tiles")
    )
    skewed_buckets = Lookup.of(tile_counts.filter(col("tiles") > 1))
    num_tiles = coalesce("tiles", lit(1))

    index_df = stage(
        lookup_join(entries, skewed_buckets, "bucket", "fingerprint", "left")
        .groupBy("bucket", pmod(xxhash64("fingerprint"), num_tiles).alias("tile"))
        .agg(collect_list("fingerprint").alias("members"))
    )
    neighbour_buckets = _lower_neighbour_buckets(
        col("bucket"), segment_bits, settings.max_distance // settings.segments
    )
    probes = index_df.select(
        explode(neighbour_buckets).alias("bucket"), col("members").alias("seekers")
    )
    candidates = (
        lookup_join(probes, skewed_buckets, "bucket", "seekers", "left")
        .withColumn("tile", explode(sequence(lit(0), num_tiles - 1)))
        .join(index_df, ["bucket", "tile"])
        .filter((size("members") > 1) | (col("seekers") != col("members")))
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probe_counts, member_counts = (
                column.value_lengths().to_numpy() for column in batch.columns
            )
            for row_slice in slice_by_weight(
                probe_counts.astype(np.int64) * member_counts, _COMPARISON_BATCH_SIZE
            ):
                yield _build_spanning_edges(
                    *batch[row_slice].columns, settings.max_distance
                )

    # Stage the edges: a retried task may pick a different forest, and a shuffle could mix the two.
    return stage(
        candidates.select("seekers", "members").mapInArrow(
            verify_candidates, _EDGE_SCHEMA
        )
    )


def _with_canonical_documents(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return each row's ``document, fingerprint`` and its group's canonical document, ``first``."""
    fingerprints = stage(fingerprint_documents(docs, settings.shingle_words))
    aggregations = (F.min("document").alias("first"), count("*").alias("rows"))
    distinct_fingerprints = stage(
        fingerprints.groupBy("fingerprint").agg(*aggregations)
    )

    node_components = connected_components(
        link_fingerprints(distinct_fingerprints, settings)
    )
    components = node_components.part(
        node_components.rows.toDF("fingerprint", "component")
    )
    duplicate_groups = (
        lookup_join(
            distinct_fingerprints,
            components,
            "fingerprint",
            "fingerprint",
            "left",
            hot_keys=(),
        )
        .filter(isnotnull("component") | (col("rows") > 1))
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    canonical_by_component = duplicate_groups.groupBy("component").agg(
        F.min("first").alias("first")
    )
    canonical_by_fingerprint = lookup_join(
        duplicate_groups.drop("first", "rows"),
        canonical_by_component,
        "component",
        "fingerprint",
    )
    labelled_df = lookup_join(
        fingerprints,
        canonical_by_fingerprint.drop("component"),
        "fingerprint",
        "document",
        "left",
    )
    return labelled_df.withColumn("first", coalesce("first", "document"))


def _lower_neighbour_buckets(bucket: Column, segment_bits: int, radius: int) -> Column:
    """Return the buckets <= ``bucket`` within Hamming ``radius``; higher buckets probe this one."""
    flip_masks = [
        sum(1 << bit for bit in bits)
        for distance in range(radius + 1)
        for bits in combinations(range(segment_bits), distance)
    ]
    neighbours = transform(lit(flip_masks), lambda mask: bucket.bitwiseXOR(mask))
    return F.filter(neighbours, lambda neighbour: neighbour <= bucket)


def _majority_bits(hashes: pa.ListArray) -> np.ndarray:
    values = hashes.flatten().to_numpy()
    counts = hashes.value_lengths().to_numpy()
    nonempty_rows = np.flatnonzero(counts)
    starts = lengths_to_offsets(counts)[nonempty_rows]
    thresholds = counts[nonempty_rows] // 2
    fingerprints = np.zeros(len(counts), np.int64)
    for bit in range(FINGERPRINT_BITS):
        is_set = np.add.reduceat(values >> bit & 1, starts) > thresholds
        fingerprints[nonempty_rows] |= is_set.astype(np.int64) << bit
    return fingerprints


def _build_spanning_edges(
    probes: pa.ListArray, members: pa.ListArray, max_distance: int
) -> pa.RecordBatch:
    """Compare each row's probes with its members and link matches to their component's minimum."""
    member_counts = members.value_lengths().to_numpy()
    row_indices = get_parent_indices(probes)
    left = np.repeat(probes.flatten().to_numpy(), member_counts[row_indices])
    right = members.flatten().to_numpy()[
        ranges(
            lengths_to_offsets(member_counts)[row_indices], member_counts[row_indices]
        )
    ]
    is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
    nodes, endpoints = np.unique(
        np.concatenate([left[is_match], right[is_match]]), return_inverse=True
    )
    roots = nodes[find_component_roots(endpoints.reshape(2, -1), len(nodes))]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "neighbour": roots[nodes != roots]}
    )
