"""Locality-sensitive hashing and exact edit distance for sequences of word IDs.

The CGK embedding (Chakraborty, Goldenberg and Koucký, STOC 2016) is a random walk over a sequence.
Each step emits the word at the current position, and a random bit that depends on the step and the
word decides whether to advance. Two walks on equal words advance together, and two misaligned by an
edit drift until they realign, so a small edit distance becomes a small Hamming distance. The words
emitted at a few sampled steps form a locality-sensitive hash key.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Reserved word IDs: padding past the end of a text, and a word that appears in no pattern.
PADDING, FOREIGN = 0, 1
FIRST_WORD_ID = 2

_STEPS_PER_WORD = 2
_RECALL_TRIALS = 500


@dataclass(frozen=True)
class WalkHasher:
    """LSH over repeated CGK walks, defined by random multipliers of shape ``[step, repetition]``.

    The top bit of a word hash times ``coins`` decides whether the walk advances. The hash times
    ``samples``, which is 0 except at the sampled steps, is added to the key.
    """

    coins: np.ndarray
    samples: np.ndarray

    @classmethod
    def draw(
        cls, width: int, sampled_steps: int, repetitions: int, rng: np.random.Generator
    ) -> "WalkHasher":
        """Sample random walks with the expected number of steps to traverse ``width`` words."""
        shape = (_STEPS_PER_WORD * width, repetitions)
        coins, weights = rng.integers(1 << 64, size=(2, *shape), dtype=np.uint64) | 1
        return cls(coins, weights * (rng.random(shape).argsort(axis=0) < sampled_steps))

    @classmethod
    def reaching(
        cls,
        recall: float,
        patterns: np.ndarray,
        num_edits: int,
        sampled_steps: int,
        rng: np.random.Generator,
    ) -> "WalkHasher":
        """Build a hasher with the fewest repetitions that reach ``recall`` under random edits."""
        originals = rng.choice(patterns, _RECALL_TRIALS)
        edited = np.array(
            [
                _apply_random_edits(word_ids, num_edits, rng)
                for word_ids in originals.tolist()
            ]
        )
        repetitions = 16
        while True:
            hasher = cls.draw(patterns.shape[1], sampled_steps, repetitions, rng)
            collisions = hasher.keys(originals) == hasher.keys(edited)
            meets_recall = (
                np.logical_or.accumulate(collisions, axis=1).mean(axis=0) >= recall
            )
            if meets_recall.any():
                min_repetitions = meets_recall.argmax() + 1
                return cls(
                    hasher.coins[:, :min_repetitions].copy(),
                    hasher.samples[:, :min_repetitions].copy(),
                )
            repetitions *= 2

    @property
    def repetitions(self) -> int:
        """The number of hash keys per window."""
        return self.coins.shape[1]

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Hash ``[window, word]`` IDs to ``[window, repetition]`` keys. Walks stop at padding."""
        padded = np.pad(windows, ((0, 0), (0, 1)), constant_values=PADDING)
        word_hashes = _hash_word_ids(padded).ravel()
        positions = np.arange(0, word_hashes.size, padded.shape[1])[:, None].repeat(
            self.repetitions, axis=1
        )
        keys = np.zeros(positions.shape, np.uint64)
        for coins, samples in zip(self.coins, self.samples, strict=True):
            emitted = word_hashes.take(positions)
            keys += emitted * samples
            positions += (emitted * coins).view(np.int64) < 0
        return keys


def find_closest_span(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int, int]:
    """Return ``(edit_distance, start, end)`` for the span of ``text`` closest to ``pattern``.

    Ties are broken by earliest end, then by shortest span.
    """
    distances = _edit_distances_by_end(pattern, text)
    min_distance = min(distances)
    end = distances.index(min_distance)
    return (
        min_distance,
        end
        - _edit_distances_by_end(pattern[::-1], text[:end][::-1]).index(min_distance),
        end,
    )


def _edit_distances_by_end(pattern: Sequence[int], text: Sequence[int]) -> list[int]:
    """Return the minimum edit distance from the pattern to a span ending at each offset from 0.

    Uses the bit-parallel algorithm of Myers (JACM 1999), which stores the positive and negative
    deltas of each edit matrix column as two bit vectors.
    """
    match_masks: dict[int, int] = {}
    for position, word_id in enumerate(pattern):
        match_masks[word_id] = match_masks.get(word_id, 0) | 1 << position
    last_bit = len(pattern) - 1
    full_mask = (1 << len(pattern)) - 1
    vert_pos = full_mask
    vert_neg = 0
    distances = [len(pattern)]
    for word_id in text:
        match_mask = match_masks.get(word_id, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos) ^ vert_pos | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distances.append(
            distances[-1] + (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        )
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return distances


def _hash_word_ids(word_ids: np.ndarray) -> np.ndarray:
    """Map word IDs to distinct pseudorandom 64-bit values, keeping padding at 0."""
    mixed = word_ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ mixed >> np.uint64(29)


def _apply_random_edits(
    word_ids: list[int], num_edits: int, rng: np.random.Generator
) -> list[int]:
    """Apply random edits in place and return a copy padded or truncated to the original width."""
    width = len(word_ids)
    for position in sorted(rng.choice(width, num_edits, replace=False), reverse=True):
        deletion = []
        substitution = [FOREIGN]
        insertion = [FOREIGN, word_ids[position]]
        word_ids[position : position + 1] = (deletion, substitution, insertion)[
            rng.integers(3)
        ]
    return (word_ids + [FOREIGN] * num_edits)[:width]
