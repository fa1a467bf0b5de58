"""In-memory index that tasks use to fuzzy-match benchmark items against a batch of texts."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fraudsieve.llm.batches import lists_of, tokenize_words, ranges
from fraudsieve.llm.edit_distance import (
    FIRST_WORD_ID,
    FOREIGN,
    PADDING,
    WalkHasher,
    find_closest_span,
)

# Items of similar length share one of these window widths. Windows of that width tile the whole
# item, and a hit on any of them makes the item a candidate.
WINDOW_WIDTHS = (1, 2, 3, 4, 5, 6, 8, 10, 12, 15, 20, 25, 30, 40, 50, 60)
MATCH_TYPE = pa.struct(
    dict.fromkeys(("item_id", "edits", "start_word", "end_word"), pa.int64())
)

_KEY_BATCH_SIZE = 1 << 15
_PAIR_SLOTS_PER_WORD = 16


@dataclass(frozen=True)
class MatchSettings:
    """Edit distance threshold and recall settings for matching benchmark items.

    A match has at most ``max_edit_share`` of the item's length in word insertions, deletions or
    substitutions. Exact matches are always found. Hashing is repeated until it reaches
    ``target_recall`` on simulated matches with the maximum edits at random positions; recall is
    higher with fewer edits. More ``sampled_steps`` reduce false positives but need more
    repetitions.
    """

    max_edit_share: float = 0.2
    target_recall: float = 0.95
    sampled_steps: int = 4
    seed: int = 42

    def __post_init__(self) -> None:
        if not (0 <= self.max_edit_share <= 0.4 and 0 < self.target_recall < 1):
            raise ValueError(
                "The edit share must be 0 to 0.4, and the recall between 0 and 1"
            )

    def allowed_edits(self, num_words: int) -> int:
        """Return the maximum edit distance allowed for an item of ``num_words`` words."""
        return int(round(self.max_edit_share * num_words, 9))


@dataclass(frozen=True)
class WindowTable:
    """Sorted hash ``keys`` for item windows of one width, each with its item index and word offset.

    Any match of one of these items contains a window with at most ``edits`` edits.
    """

    width: int
    edits: int
    hasher: WalkHasher
    keys: np.ndarray
    items: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, width: int, items: dict[int, list[int]], settings: MatchSettings
    ) -> "WindowTable":
        """Build a table by hashing the windows that tile each item's word ids."""
        tiles = [
            (item, min(offset, len(words) - width))
            for item, words in items.items()
            for offset in range(0, len(words), width)
        ]
        windows = np.array(
            [items[item][offset : offset + width] for item, offset in tiles]
        )
        max_edits = max(
            settings.allowed_edits(n) // (n // width) for n in map(len, items.values())
        )
        rng = np.random.default_rng([settings.seed, width])
        hasher = WalkHasher.reaching(
            settings.target_recall, windows, max_edits, settings.sampled_steps, rng
        )
        keys = hasher.keys(windows).ravel()
        order = np.argsort(keys)
        sorted_tiles = np.array(tiles, np.int32)[order // hasher.repetitions]
        return cls(width, max_edits, hasher, keys[order], *sorted_tiles.T)

    def collisions(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, item, offset)`` for each window that shares a hash key with an item.

        ``ends`` holds the end offset of the text containing each window.
        """
        batch_size = max(_KEY_BATCH_SIZE // self.hasher.repetitions, 1)
        for batch_start in range(0, len(starts), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            idx = starts[batch, None] + np.arange(self.width)
            windows = np.where(
                idx < ends[batch, None], words.take(idx, mode="clip"), PADDING
            )
            keys = self.hasher.keys(windows).ravel()
            low = np.searchsorted(self.keys, keys)
            hits = np.flatnonzero(self.keys.take(low, mode="clip") == keys)
            counts = np.searchsorted(self.keys, keys[hits], "right") - low[hits]
            entries = ranges(low[hits], counts)
            hit_starts = starts[batch][hits // self.hasher.repetitions].repeat(counts)
            columns = (hit_starts, self.items[entries], self.offsets[entries])
            yield from set(zip(*(column.tolist() for column in columns), strict=True))


class BenchmarkIndex:
    """Benchmark items encoded as word ids, with a ``WindowTable`` for each width in use."""

    def __init__(
        self, item_ids: pa.Array, texts: pa.Array, settings: MatchSettings
    ) -> None:
        encoded, self.vocabulary = tokenize_words(texts)
        self.item_ids, self.settings = item_ids, settings
        self.items = lists_of(
            encoded.values.to_numpy() + FIRST_WORD_ID, encoded.value_lengths()
        )

        by_width: dict[int, dict[int, list[int]]] = defaultdict(dict)
        for item, words in enumerate(self.items.to_pylist()):
            if words:
                by_width[_choose_window_width(len(words))][item] = words
        self.tables = [
            WindowTable.of(width, items, settings) for width, items in by_width.items()
        ]

        # For each bigram hash slot, a bitmask of the tables whose items contain such a bigram.
        self._slot_bits = max(
            len(encoded.values) * _PAIR_SLOTS_PER_WORD, 1
        ).bit_length()
        self._pair_tables = np.zeros(1 << self._slot_bits, np.uint16)
        for bit, items in enumerate(by_width.values()):
            for words in items.values():
                self._pair_tables[self._pair_slots(np.array(words))] |= 1 << bit

    def search(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's verified matches as a list of ``MATCH_TYPE``, sorted by position."""
        encoded, text_vocab = tokenize_words(texts)
        id_map = pc.add(
            pc.index_in(text_vocab, self.vocabulary), FIRST_WORD_ID
        ).fill_null(FOREIGN)
        words = id_map.take(encoded.values).to_numpy()
        bounds = encoded.offsets.to_numpy()

        records = []
        for (text, item), starts in self._candidates(words, bounds).items():
            pattern, text_words = (
                self.items[item].as_py(),
                words[bounds[text] : bounds[text + 1]],
            )
            records += [
                (text, *match, item)
                for match in self._verify(pattern, text_words, starts)
            ]
        text, start, end, edits, item = (
            np.array(sorted(records), np.int64).reshape(-1, 5).T
        )
        fields = [self.item_ids.take(item), edits, start, end]
        matches = pa.StructArray.from_arrays(fields, fields=list(MATCH_TYPE))
        return lists_of(matches, np.bincount(text, minlength=len(texts)))

    def _candidates(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """Map (text index, item index) to candidate start positions within the text."""
        candidates = defaultdict(set)
        bigram_masks = self._pair_tables[self._pair_slots(words)]
        for bit, table in enumerate(self.tables):
            starts = _find_candidate_starts(
                bigram_masks & (1 << bit) != 0, len(words), table
            )
            text_indices = np.searchsorted(bounds, starts, "right") - 1
            text_by_start = dict(
                zip(starts.tolist(), text_indices.tolist(), strict=True)
            )
            for start, item, offset in table.collisions(
                words, starts, bounds[text_indices + 1]
            ):
                text = text_by_start[start]
                candidates[text, item].add(start - offset - int(bounds[text]))
        return candidates

    def _verify(
        self, pattern: list[int], words: np.ndarray, candidate_starts: set[int]
    ) -> set[tuple[int, int, int]]:
        """Return ``(start, end, edits)`` for the best match, if any, near each group of starts."""
        max_edits = self.settings.allowed_edits(len(pattern))
        intervals = []
        for start in sorted(candidate_starts):
            if not intervals or start - intervals[-1][1] > 2 * max_edits:
                intervals.append([start, start])
            intervals[-1][1] = start
        matches = set()
        for first, last in intervals:
            low = max(first - 2 * max_edits, 0)
            high = last + len(pattern) + 2 * max_edits
            edits, start, end = find_closest_span(pattern, words[low:high].tolist())
            if edits <= max_edits:
                matches.add((low + start, low + end, edits))
        return matches

    def _pair_slots(self, words: np.ndarray) -> np.ndarray:
        pairs = (words[:-1] << 32 | words[1:]).view(np.uint64)
        return (
            pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self._slot_bits)
        ).view(int)


def _choose_window_width(num_words: int) -> int:
    """Return the largest width whose remainder is at most a quarter of the item's length.

    A small remainder limits how densely edits can concentrate in the full windows.
    """
    return max(width for width in WINDOW_WIDTHS if num_words % width <= num_words / 4)


def _find_candidate_starts(
    is_known_pair: np.ndarray, size: int, table: WindowTable
) -> np.ndarray:
    """Return the starts of windows with enough benchmark bigrams to be worth embedding.

    An edit changes at most two bigrams, so this prefilter has no false negatives.
    """
    pairs = table.width - 1
    totals = np.cumsum(np.pad(is_known_pair, (1, pairs)), dtype=np.int32)
    return np.flatnonzero(
        totals[pairs : pairs + size] - totals[:size] >= pairs - 2 * table.edits
    )
