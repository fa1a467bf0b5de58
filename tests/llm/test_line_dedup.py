"""Tests for line deduplication against brute-force and SQL reference implementations."""

import random

import duckdb
import pytest

from fraudsieve.llm.definitions import DEDUPLICATED_LINES_SQL
from fraudsieve.llm.line_dedup import remove_repeated_lines
from fraudsieve.llm.queries import deduplicated_lines
from tests.comparison import assert_same_table, collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, documents


def expected_removed_lines(texts: list[str | None], width: int) -> list[set[int]]:
    seen, removed_per_doc = set(), []
    for text in texts:
        lines = (text or "").split("\n")
        removed_indices = set()
        for start in range(len(lines) - width + 1):
            window = tuple(lines[start : start + width])
            if window in seen and "".join(window).strip(" \t\r\x0b\x0c"):
                removed_indices.update(range(start, start + width))
            seen.add(window)
        removed_per_doc.append(removed_indices)
    return removed_per_doc


@pytest.mark.parametrize("width", [1, 3])
def test_duplicate_window_removal_matches_brute_force(strained_spark, width):
    rng = random.Random(1)
    lines = ["a", "b", "c", "A", "", " ", "é"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 14))) for _ in range(80)]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *["menu\nhome\nhelp"] * 40]
    texts += ["\n".join(str(i % 15_000) for i in range(40_000))]

    rows_by_id = collect_by_doc_id(
        remove_repeated_lines(documents(strained_spark, enumerate(texts)), width)
    )

    for doc_id, (text, removed_indices) in enumerate(
        zip(texts, expected_removed_lines(texts, width), strict=True)
    ):
        row = rows_by_id[doc_id]
        expected_lines = [
            line
            for i, line in enumerate((text or "").split("\n"))
            if i not in removed_indices
        ]
        assert row.text == (text and "\n".join(expected_lines))
        assert row.n_removed_lines == len(removed_indices)
        assert [i for span in row.removed_spans for i in range(*span)] == sorted(
            removed_indices
        )
        assert all(span.end_line not in removed_indices for span in row.removed_spans)


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    rows = [
        (None, "a\nb\nc\nx"),
        (7, "a\nb\nc"),
        (7, "a\nb\nc"),
        (9, "a\nb\nc"),
        (9, "a\nb\nc"),
    ]
    result = collect_sorted_tuples(
        remove_repeated_lines(documents(spark, rows)), "doc_id", "text"
    )
    assert result == [(None, "x"), (7, "a\nb\nc"), (7, "a\nb\nc"), (9, ""), (9, "")]


def test_deduplicates_window_across_distinct_texts_with_same_id(spark):
    result = remove_repeated_lines(
        documents(spark, [(1, "a\nb\nc\nx"), (1, "a\nb\nc\ny")])
    )
    assert collect_sorted_tuples(result, "n_removed_lines") == [(0,), (3,)]


def test_line_dedup_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(DEDUPLICATED_LINES_SQL).to_arrow_table()
    assert_same_table(deduplicated_lines(spark, sample_dir).toArrow(), expected)
