"""Batch text tokenization using a vocabulary file from the ``tokenizers`` library.

A plain byte-level tokenizer always splits at the last whitespace before a word, and at a period or
comma after a letter. Texts are split at those boundaries and each distinct segment is encoded once,
which gives the same ids in a quarter of the time. Other tokenizers encode the full texts.
"""

import json
import os
import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fraudsieve.llm.batches import (
    lists_of,
    lengths_to_offsets,
    flat_map_lookup,
    slice_by_text_bytes,
)

# Leading bytes of UTF-8 characters that may be whitespace: ASCII control characters and space,
# U+0085 and U+00A0, U+1680, U+2000 to U+205F, and U+3000.
_MAY_START_WHITE_SPACE = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))

_BYTES_PER_CALL = 1 << 16
_BYTES_PER_SCAN = 1 << 20


class TextEncoder:
    """A tokenizer whose definition is serialized with tasks, so executors do not need its file.

    As in the library, a special token's string in a text is encoded as that token, unless
    ``special_tokens_as_text`` is set.
    """

    def __init__(self, path: str, special_tokens_as_text: bool = False) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._special_tokens_as_text = special_tokens_as_text
        config = json.loads(self._definition)
        added_first_bytes = [
            token["content"].encode()[0] for token in config["added_tokens"]
        ]
        self._starts_word = ~np.isin(
            np.arange(256), [*_MAY_START_WHITE_SPACE, *added_first_bytes]
        )
        self._token_bytes = (
            _token_bytes(config) if _is_plain_byte_level(config) else None
        )

    def encode(self, texts: pa.ChunkedArray) -> Iterator[pa.ListArray]:
        """Yield each text's token ids in batches, untruncated. Null texts give empty lists."""
        if self._token_bytes is None or not len(texts):
            yield self._encode_whole(texts)
            return
        index_batches, segments = self._cut(texts)
        ids = self._encode_pieces(segments)
        yield from (flat_map_lookup(batch, ids) for batch in index_batches)

    def _load(self) -> Tokenizer:
        """Load the tokenizer with parallelism and caching disabled.

        A task has one core, and the library's threads and word caches would outlive the task.
        """
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        if hasattr(tokenizer.model, "_resize_cache"):
            tokenizer.model._resize_cache(0)
        tokenizer.encode_special_tokens = self._special_tokens_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_whole(self, texts: pa.Array | pa.ChunkedArray) -> pa.ListArray:
        tokenizer = self._load()
        ids = [pa.array([], pa.list_(pa.uint32()))]
        for batch_slice in slice_by_text_bytes(texts, _BYTES_PER_CALL):
            batch = texts[batch_slice].fill_null("").to_pylist()
            encodings = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            ids.append(pa.array([encoding.ids for encoding in encodings], ids[0].type))
        return pa.concat_arrays(ids)

    def _encode_pieces(self, segments: pa.Array) -> pa.ListArray:
        """Encode segments in runs to reduce call overhead, then split the ids by byte offset."""
        data, offsets = _strings_to_buffers(segments)
        can_concat = self._may_cut(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        is_run_start = ~can_concat | (np.diff(offsets // _BYTES_PER_CALL) > 0)
        is_run_start[:1] = True
        runs = self._encode_whole(
            _buffers_to_strings(data, offsets[np.append(is_run_start, True)])
        )
        token_ends = pc.cumulative_sum(
            pc.take(self._token_bytes, runs.values)
        ).to_numpy()
        return lists_of(
            runs.values, np.diff(np.searchsorted(token_ends, offsets, "right"))
        )

    def _cut(self, texts: pa.ChunkedArray) -> tuple[list[pa.ListArray], pa.Array]:
        """Split texts and return each text's segment indices and the distinct segments."""
        segments, counts = [], []
        for chunk in texts.chunks:
            for batch_slice in slice_by_text_bytes(chunk, _BYTES_PER_SCAN):
                data, offsets = _strings_to_buffers(chunk[batch_slice])
                is_boundary = self._may_cut(data)
                is_boundary[offsets[1:] - 1], is_boundary[offsets] = False, True
                boundaries = np.flatnonzero(is_boundary)
                segments.append(_buffers_to_strings(data, boundaries))
                counts.append(np.diff(np.searchsorted(boundaries, offsets)))
        dict_encoded = pa.chunked_array(segments).dictionary_encode().combine_chunks()
        spans = pairwise(lengths_to_offsets([len(batch) for batch in segments]))
        indices = (dict_encoded.indices[start:end] for start, end in spans)
        return list(map(lists_of, indices, counts)), dict_encoded.dictionary

    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of guaranteed token boundaries, with one entry per byte plus the end."""
        whitespace = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        punctuation = (
            np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[whitespace] = self._starts_word[data[whitespace + 1]]
        is_boundary[punctuation] = _IS_LETTER[data[punctuation - 1]]
        return is_boundary


def _is_plain_byte_level(config: dict) -> bool:
    """Check that tokens map exactly to the input bytes and never span a segment boundary."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    spans_boundary = (
        token["lstrip"] or token["rstrip"] or re.search(r"[\s.,]", token["content"])
        for token in config["added_tokens"]
    )
    return (
        (pre_tokenizer.get("type"), model.get("type", "BPE")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not (any(map(model.get, unsupported_options)) or any(spans_boundary))
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
    )


def _token_bytes(config: dict) -> np.ndarray:
    """Return the byte length of each token, indexed by token id."""
    sizes = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    sizes |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int32)


def _strings_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.string()).fill_null("")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )
