"""Tests for token shards: the wavelet matrix, the encoder and lossless file round trips."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fraudsieve.llm.queries import (
    EOS_TOKEN_ID,
    TOKENIZER_FILE,
    read_table,
    stored_tokens,
)
from fraudsieve.llm.token_shards import write_token_shards
from fraudsieve.llm.tokenizing import TextEncoder
from fraudsieve.llm.wavelet import WaveletMatrix
from tests.comparison import collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, tokenizer_path

EDGE_CASE_FRAGMENTS = [*" \n\xa0\u3000\x85'.,aé1", "  ", "'s", "<|endoftext|>"]


def reference_token_ids(
    texts: list[str | None], tokenizer_file: str = TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def encode_to_lists(encoder: TextEncoder, texts: list[str | None]) -> list[list[int]]:
    chunks = pa.chunked_array([["skipped", *texts[:99]], texts[99:]], pa.string())[1:]
    return [ids for batch in encoder.encode(chunks) for ids in batch.to_pylist()]


@pytest.mark.parametrize(
    ("length", "kinds"),
    [
        (0, 1),
        (1, 1),
        (511, 2),
        (512, 3),
        (513, 9),
        (4096, 256),
        (5000, 257),
        (300_000, 70_000),
    ],
)
def test_wavelet_matrix_operations_match_numpy(length, kinds):
    rng = np.random.default_rng(length)
    tokens = rng.integers(kinds, size=length) * 3
    original = WaveletMatrix.of(tokens)
    arrays = (original.alphabet, original.planes, original.ranks)
    matrix = WaveletMatrix.from_bytes(length, *(array.tobytes() for array in arrays))

    assert np.array_equal(matrix.decode(), tokens)
    assert np.array_equal(matrix.access(np.arange(length)[-5000:]), tokens[-5000:])
    for token in [1, *tokens[:3], *tokens[-2:]]:
        positions = np.flatnonzero(tokens == token)
        assert np.array_equal(matrix.select(token), positions)
        assert np.array_equal(matrix.select(token, slice(1, 3)), positions[1:3])
        assert matrix.rank(token) == len(positions)
        assert matrix.rank(token, length // 2) == (positions < length // 2).sum()
    with pytest.raises(IndexError):
        matrix.access([length])


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
@settings(max_examples=8, deadline=None)
@given(seed=st.integers(0, 2**32), more=st.lists(st.text(), max_size=20))
def test_chunked_encoding_matches_reference_token_ids(name, seed, more):
    fuzzed_texts = map(
        "".join, np.random.default_rng(seed).choice(EDGE_CASE_FRAGMENTS, (500, 9))
    )
    texts = [*EDGE_CASE_TEXTS, *fuzzed_texts, *more]
    assert encode_to_lists(
        TextEncoder(tokenizer_path(name)), texts
    ) == reference_token_ids(texts, name)


@pytest.mark.parametrize(
    "texts", [[], [None], ["", None], [" ", "a\n", "\n", "b"]], ids=str
)
def test_encodes_empty_null_and_short_inputs(texts):
    assert encode_to_lists(TextEncoder(tokenizer_path()), texts) == reference_token_ids(
        texts
    )


def test_encodes_large_texts_without_truncation():
    texts = [generate_text(1, 200_000), None, "x" * 70_000, generate_text(2, 9)]
    assert encode_to_lists(TextEncoder(tokenizer_path()), texts) == reference_token_ids(
        texts
    )


def test_special_tokens_can_be_encoded_as_text():
    encoder = TextEncoder(tokenizer_path(), special_tokens_as_text=True)
    assert len(encode_to_lists(encoder, ["<|endoftext|>"])[0]) > 1


def test_shards_round_trip_token_ids_and_support_lookups(strained_spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "#a#",
        generate_text(0, 30_000),
        *(generate_text(seed, 60) for seed in range(60)),
    ]
    rows = [(-3, "same"), (-3, "same"), *enumerate(texts), (None, "last")]
    ids = [
        [*token_ids, EOS_TOKEN_ID]
        for token_ids in reference_token_ids([text for _, text in rows])
    ]
    token_offsets = [
        (token, doc_id, offset)
        for (doc_id, _), token_ids in zip(rows, ids)
        for offset, token in enumerate(token_ids)
    ]
    occurrences = [
        (token, position, doc_id, offset)
        for position, (token, doc_id, offset) in enumerate(token_offsets)
    ]
    encoder = TextEncoder(tokenizer_path())
    path = tmp_path / "shards"

    store = write_token_shards(
        documents(strained_spark, rows), str(path), encoder, EOS_TOKEN_ID, 2000
    )

    assert len(list(path.glob("*.zstd.parquet"))) > 10
    stored_rows = sorted(store.documents().collect(), key=lambda row: row.start)
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows] == ids
    assert [row.start + row.n_tokens for row in stored_rows] == np.cumsum(
        list(map(len, ids))
    ).tolist()

    counts = Counter(token for token, *_ in token_offsets)
    assert dict(store.count([EOS_TOKEN_ID, 262, 50_000]).collect()) == {
        2: counts[2],
        262: counts[262],
    }
    assert collect_sorted_tuples(store.occurrences(EOS_TOKEN_ID)) == [
        row for row in occurrences if row[0] == EOS_TOKEN_ID
    ]
    lookup_positions = [0, 77, 40_000, len(token_offsets) - 1]
    actual = (
        store.tokens_at([*lookup_positions, -1, len(token_offsets)])
        .orderBy("position")
        .collect()
    )
    assert list(map(tuple, actual)) == [
        occurrences[position] for position in lookup_positions
    ]


def test_heavily_duplicated_rows_are_split_across_partitions(strained_spark, tmp_path):
    ids_df = strained_spark.range(0, 600, numPartitions=6)
    docs = ids_df.selectExpr("if(id % 100 = 0, id, 250) AS doc_id", "'same' AS text")
    path = tmp_path / "shards"

    store = write_token_shards(
        docs, str(path), TextEncoder(tokenizer_path()), EOS_TOKEN_ID
    )

    expected = [
        (2 * i, doc_id)
        for i, (doc_id,) in enumerate(collect_sorted_tuples(docs, "doc_id"))
    ]
    assert collect_sorted_tuples(store.documents(), "start", "doc_id") == expected
    assert max(
        collect_sorted_tuples(strained_spark.read.parquet(str(path)), "n_tokens")
    ) < (800,)


def test_stored_tokens_query_checksums_match_reference_tokenizer(spark, sample_dir):
    docs = collect_sorted_tuples(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected, start = [], 0
    for (doc_id, _), token_ids in zip(
        docs, reference_token_ids([text for _, text in docs]), strict=True
    ):
        ids = np.array([*token_ids, EOS_TOKEN_ID], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert collect_sorted_tuples(stored_tokens(spark, sample_dir)) == expected
