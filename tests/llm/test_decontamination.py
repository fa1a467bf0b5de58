"""Tests for decontamination, using a reference edit distance and injected benchmark items."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fraudsieve.llm.batches import tokenize_words
from fraudsieve.llm.benchmark_index import BenchmarkIndex, MatchSettings
from fraudsieve.llm.decontamination import decontaminate, find_contamination
from fraudsieve.llm.edit_distance import find_closest_span
from fraudsieve.llm.queries import benchmark_contamination, read_table
from fraudsieve.sources.workspace import create_local_dataframe
from tests.comparison import physical_plan, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_edit_distance(pattern, text, anywhere: bool = True) -> int:
    text, offsets = np.array(text), np.arange(len(text) + 1)
    row = offsets * (not anywhere)
    for word in pattern:
        row = np.append(row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (text != word)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min() if anywhere else row[-1]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        new_word = generate_text(rng.getrandbits(30), 1)
        words[pos : pos + 1] = rng.choice([[], [new_word], [new_word, words[pos]]])
    return " ".join(words)


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_closest_span_matches_reference_edit_distance(pattern, text):
    edits, start, end = find_closest_span(pattern, text)
    assert edits == reference_edit_distance(pattern, text)
    assert edits == reference_edit_distance(pattern, text[start:end], anywhere=False)


@pytest.mark.parametrize(
    "lengths", [range(1, 15), range(15, 60), range(60, 300, 12)], ids=str
)
def test_search_meets_target_recall_at_max_allowed_edits(lengths):
    rng, settings = random.Random(7), MatchSettings()
    items = [generate_text(1000 + num_words, num_words) for num_words in lengths]
    index = BenchmarkIndex(pa.array(range(len(items))), pa.array(items), settings)
    injected_ids = [rng.randrange(len(items)) for _ in range(600)]
    copies = [
        apply_random_edits(items[i], settings.allowed_edits(lengths[i]), rng)
        for i in injected_ids
    ]
    texts = [
        f"{generate_text(i, i % 40)} {copy} {generate_text(-i, i % 7)}"
        for i, copy in enumerate(copies)
    ]

    results = index.search(pa.array(texts)).to_pylist()

    hits = [
        item_id in {match["item_id"] for match in matches}
        for item_id, matches in zip(injected_ids, results)
    ]
    assert np.mean(hits) >= settings.target_recall
    for text, matches in zip(texts, results, strict=True):
        for item_id, edits, start, end in map(dict.values, matches):
            assert edits == reference_edit_distance(
                items[item_id].split(), text.split()[start:end], False
            )
            assert edits <= settings.allowed_edits(lengths[item_id])


@pytest.mark.parametrize("block_bytes", [200, 10**6])
def test_find_contamination_handles_edge_case_items_and_documents(
    strained_spark, block_bytes
):
    first = generate_text(1, 20)
    second = generate_text(2, 130)
    items = [
        (1, first),
        (1, first),
        (2, first),
        (None, second),
        (3, None),
        (4, "?!"),
        (5, ""),
    ]
    contaminated_texts = [
        first.upper().replace(" ", ",  "),
        f"{generate_text(3, 50_000)} {second}",
        f"{second} between {second}",
        "x y " + " ".join(first.split()[:9] + ["typo"] + first.split()[10:]),
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        " ".join(first.split()[:10]),
        " ".join(first.split()[10:]),
        generate_text(4, 500),
    ]
    docs = documents(strained_spark, enumerate(contaminated_texts + clean_texts))
    benchmark_df = create_local_dataframe(strained_spark, items, ITEMS_SCHEMA)

    rows_by_id = collect_by_doc_id(
        find_contamination(docs, benchmark_df, block_bytes=block_bytes)
    )

    assert {
        doc_id: list(map(tuple, row.matches))
        for doc_id, row in rows_by_id.items()
        if row.contaminated
    } == {
        0: [(1, 0, 0, 20), (2, 0, 0, 20)],
        1: [(None, 0, 50_000, 50_130)],
        2: [(None, 0, 0, 130), (None, 0, 131, 261)],
        3: [(1, 1, 2, 22), (2, 1, 2, 22)],
    }
    assert len(rows_by_id) == len(contaminated_texts + clean_texts)


def test_decontaminate_filters_by_text_not_doc_id(spark):
    item = generate_text(1, 20)
    docs = documents(
        spark, [(1, item), (1, "clean"), (1, "clean"), (None, item), (None, None)]
    )
    clean_df = decontaminate(
        docs, create_local_dataframe(spark, [(1, item)], ITEMS_SCHEMA)
    )
    assert collect_sorted_tuples(clean_df) == [(None, None), (1, "clean"), (1, "clean")]
    assert "Join" not in physical_plan(clean_df)
    assert (
        decontaminate(docs, create_local_dataframe(spark, [], ITEMS_SCHEMA)).count()
        == 5
    )


def test_contamination_query_matches_brute_force(spark, small_dir):
    docs = collect_sorted_tuples(
        read_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    items = collect_sorted_tuples(read_table(spark, small_dir, "benchmark"))
    word_ids = tokenize_words(pa.array([text for _, text in items + docs]))[
        0
    ].to_pylist()
    expected = {
        (doc_id, item_id)
        for (item_id, _), item in zip(items, word_ids)
        for (doc_id, _), text in zip(docs, word_ids[len(items) :])
        if reference_edit_distance(item, text) <= len(item) // 5
    }
    rows = benchmark_contamination(spark, small_dir).collect()
    assert {
        (row.doc_id, match.item_id) for row in rows for match in row.matches
    } == expected
    assert expected
