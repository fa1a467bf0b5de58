"""Deduplicate runs of lines across a corpus using only DataFrame operations.

Only window digests are shuffled to find duplicates. Each task pre-aggregates its occurrences
of a window to one row, and the join back handles skew from windows shared by many documents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    flatten,
    get,
    isnotnull,
    isnull,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from fraudsieve.llm.columns import (
    WORD_PATTERN,
    document_key,
    let,
    pack_rows,
    unpack_rows,
    sliding_ngrams,
)
from fraudsieve.operators.joins import lookup_join
from fraudsieve.sources.workspace import stage

WINDOW_LINES = 3

_SPANS_SCHEMA = "array<struct<start_line: int, end_line: int>>"


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Remove from ``text`` every line in a window that duplicates an earlier window.

    Lines are split on ``\\n`` and compared exactly. Each run of ``window_lines`` lines is a window,
    unless it is all whitespace. The first occurrence has the lowest ``doc_id``, then line number.
    All others are removed, including those in the same document, even if they overlap the first.

    Adds ``removed_spans``, the merged ranges of removed lines (``start_line`` zero-based,
    ``end_line`` exclusive), and ``n_removed_lines``. Every row is kept, with empty text if all its
    lines are removed. Null texts and texts shorter than a window are unchanged, and long texts are
    not truncated. Null IDs sort last, and different texts with the same ID are ordered by hash.
    Rows with the same ID and text count as one document and get the same result.
    """
    if window_lines < 1:
        raise ValueError("A window needs at least one line")
    starts = sort_array(collect_set("line"))
    duplicate_spans = (
        _find_duplicate_windows(docs, window_lines)
        .groupBy("document")
        .agg(starts.alias("starts"))
        .select("document", _merge_windows(col("starts"), window_lines).alias("spans"))
    )
    packed_docs = pack_rows(docs, document=document_key())
    docs_with_spans = lookup_join(
        packed_docs, duplicate_spans, "document", "document", "left", hot_keys=()
    )
    text = col("row.text")
    spans = coalesce("spans", array().cast(_SPANS_SCHEMA))
    return unpack_rows(
        docs_with_spans,
        text=when(isnull("spans"), text).otherwise(
            _remove_lines(text, _expand_spans(spans))
        ),
        removed_spans=spans,
        n_removed_lines=size(_expand_spans(spans)).cast("long"),
    )


def _find_duplicate_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return the ``document, line`` start position of each window occurrence after the first."""
    # Use 128-bit digests, since 64-bit hashes would collide on a large corpus.
    digests = transform(
        sliding_ngrams(split("text", "\n"), window_lines, "\n"),
        lambda window: when(window.rlike(WORD_PATTERN), unhex(md5(window))),
    )
    occurrences = stage(
        docs.select(document_key().alias("document"), "text")
        .select("document", posexplode(digests).alias("line", "digest"))
        .filter(isnotnull("digest"))
    )
    position = struct("document", "line")
    duplicate_digests = (
        occurrences.groupBy("digest")
        .agg(F.min(position).alias("first"), count("*").alias("occurrences"))
        .filter(col("occurrences") > 1)
        .drop("occurrences")
    )
    matched = lookup_join(
        occurrences, duplicate_digests, "digest", spread_by="document"
    )
    return matched.filter(position > col("first")).select("document", "line")


def _merge_windows(starts: Column, window_lines: int) -> Column:
    """Convert sorted window starts to spans, merging overlapping or adjacent windows."""

    def has_gap(earlier: Column, later: Column) -> Column:
        return coalesce(later - earlier > window_lines, lit(True))

    first_starts = F.filter(starts, lambda start, i: has_gap(get(starts, i - 1), start))
    last_starts = F.filter(starts, lambda start, i: has_gap(start, get(starts, i + 1)))
    spans = zip_with(
        first_starts,
        last_starts,
        lambda first, last: struct(first, last + window_lines),
    )
    return spans.cast(_SPANS_SCHEMA)


def _expand_spans(spans: Column) -> Column:
    line_ranges = transform(
        spans, lambda span: sequence(span.start_line, span.end_line - 1)
    )
    return flatten(line_ranges)


def _remove_lines(text: Column, line_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_indices
        )
        return concat_ws("\n", transform(remaining_indices, lambda i: lines[i]))

    return let(split(text, "\n"), join_remaining_lines)
