"""A wavelet matrix over token ids (Claude, Navarro and Ordóñez, Information Systems 2015).

Tokens are assigned codes by descending frequency. Bit plane 0 holds the most significant bit of
every code. Each later plane holds the next bit, after a stable partition of the codes by the
previous bit, zeros first. Rank queries map a position or token down through the planes, and select
queries map it back up. The upper planes are mostly zeros, and the lower ones have long runs, so
they compress well.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np

# The rank directory stores the number of set bits before each block, a 1/16 space overhead.
BLOCK_BITS = 512

_WORD_BITS = 64
_BLOCK_WORDS = BLOCK_BITS // _WORD_BITS

# Planes are built and decoded in chunks that fit in the CPU cache.
_CHUNK_TOKENS = 1 << 15


@dataclass(frozen=True)
class WaveletMatrix:
    """A token sequence that supports access, rank and select queries.

    Stored as ``alphabet[code]``, ``planes[level, block, word]`` and ``ranks[level, block]``.
    """

    length: int
    alphabet: np.ndarray
    planes: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from a sequence of token ids."""
        size = int(tokens.max(initial=0)) + 1
        frequency = sum(
            np.bincount(chunk, minlength=size) for chunk in _split_into_chunks(tokens)
        )
        alphabet = np.argsort(-frequency, kind="stable")[: np.count_nonzero(frequency)]
        token_to_code = np.zeros(size, np.min_scalar_type(len(alphabet)))
        token_to_code[alphabet] = np.arange(len(alphabet))
        codes = np.concatenate(
            [token_to_code.take(chunk) for chunk in _split_into_chunks(tokens)]
        )

        levels = max(len(alphabet) - 1, 1).bit_length()
        blocks = len(tokens) // BLOCK_BITS + 1
        packed = np.zeros((levels, blocks * BLOCK_BITS // 8), np.uint8)
        for level in range(levels):
            zeros, ones = [], []
            for chunk, offset in zip(
                _split_into_chunks(codes), count(0, _CHUNK_TOKENS // 8)
            ):
                bits = chunk & (1 << (levels - 1 - level)) != 0
                chunk_bytes = np.packbits(bits, bitorder="little")
                packed[level, offset : offset + len(chunk_bytes)] = chunk_bytes
                zeros.append(chunk.compress(~bits))
                ones.append(chunk.compress(bits))
            np.concatenate(zeros + ones, out=codes)
        planes = packed.view("<u8").reshape(levels, blocks, _BLOCK_WORDS)
        block_popcounts = np.bitwise_count(planes).sum(axis=2)
        ranks = (block_popcounts.cumsum(axis=1) - block_popcounts).astype("<u4")
        return cls(len(tokens), alphabet.astype("<u4"), planes, ranks)

    @classmethod
    def from_bytes(
        cls, length: int, alphabet: bytes, planes: bytes, ranks: bytes
    ) -> "WaveletMatrix":
        """Load a matrix from its three little-endian buffers without decoding the tokens."""
        blocks = length // BLOCK_BITS + 1
        return cls(
            length,
            np.frombuffer(alphabet, "<u4"),
            np.frombuffer(planes, "<u8").reshape(-1, blocks, _BLOCK_WORDS),
            np.frombuffer(ranks, "<u4").reshape(-1, blocks),
        )

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions."""
        positions = np.asarray(positions, np.int64)
        if ((positions < 0) | (positions >= self.length)).any():
            raise IndexError(f"Positions must lie among the {self.length} tokens")
        codes = np.zeros(len(positions), np.int64)
        for level, plane in enumerate(self.planes):
            bits = (
                plane.reshape(-1).view(np.uint8)[positions // 8] >> (positions % 8) & 1
            )
            codes = codes << 1 | bits
            positions = self._descend(level, bits, positions)
        return self.alphabet[codes]

    def rank(self, token: int, end: int | None = None) -> int:
        """Count a token's occurrences before position ``end``, by default in the full sequence."""
        end = self.length if end is None else min(max(end, 0), self.length)
        return len(self._run_of(self._bits_of(token), end))

    def select(self, token: int, occurrences: slice = slice(None)) -> np.ndarray:
        """Return a token's positions in ascending order, optionally sliced by ``occurrences``."""
        bits = self._bits_of(token)
        run = self._run_of(bits, self.length)[occurrences]
        positions = np.arange(run.start, run.stop, run.step)
        for level, bit in reversed(list(enumerate(bits))):
            positions = self._find_bits(
                level, bit, positions - bit * self._zeros(level)
            )
        return positions

    def decode(self) -> np.ndarray:
        """Decode the full token sequence by undoing the stable partitions in reverse order."""
        codes, grouped = np.zeros(
            (2, self.length), np.min_scalar_type(len(self.alphabet))
        )
        for shift, level in enumerate(reversed(range(len(self.planes)))):
            codes, grouped, data = (
                grouped,
                codes,
                self.planes[level].reshape(-1).view(np.uint8),
            )
            zeros, ones = np.split(grouped, [self._zeros(level)])
            ones |= 1 << shift
            for chunk, offset in zip(
                _split_into_chunks(codes), count(0, _CHUNK_TOKENS // 8)
            ):
                bits = np.unpackbits(
                    data[offset:], count=len(chunk), bitorder="little"
                ).view(bool)
                zero_idx = np.flatnonzero(~bits)
                one_idx = np.flatnonzero(bits)
                chunk[zero_idx], zeros = zeros[: len(zero_idx)], zeros[len(zero_idx) :]
                chunk[one_idx], ones = ones[: len(one_idx)], ones[len(one_idx) :]
        tokens = np.empty(self.length, self.alphabet.dtype)
        for chunk, out in zip(
            _split_into_chunks(codes), _split_into_chunks(tokens), strict=True
        ):
            self.alphabet.take(chunk, out=out)
        return tokens

    def _bits_of(self, token: int) -> list[int]:
        """Return a token's code bits, most significant first, or an empty list if it is absent."""
        codes = np.flatnonzero(self.alphabet == token).tolist()
        return [
            code >> shift & 1
            for code in codes
            for shift in reversed(range(len(self.planes)))
        ]

    def _run_of(self, bits: list[int], end: int) -> range:
        """Map a code's occurrences before ``end`` to their range after the last partition."""
        bounds = np.array([0, end if bits else 0])
        for level, bit in enumerate(bits):
            bounds = self._descend(level, bit, bounds)
        return range(*bounds)

    def _descend(
        self, level: int, bits: np.ndarray | int, positions: np.ndarray
    ) -> np.ndarray:
        ones = self._ones_before(level, positions)
        return np.where(bits, self._zeros(level) + ones, positions - ones)

    def _zeros(self, level: int) -> int:
        return self.length - int(self._ones_before(level, np.array([self.length]))[0])

    def _ones_before(self, level: int, positions: np.ndarray) -> np.ndarray:
        blocks, offsets = np.divmod(positions, BLOCK_BITS)
        prefix_bits = (offsets[:, None] - np.arange(0, BLOCK_BITS, _WORD_BITS)).clip(
            0, _WORD_BITS
        )
        words = self.planes[level, blocks] << (_WORD_BITS - prefix_bits).astype(
            np.uint64
        )
        return self.ranks[level, blocks] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )

    def _find_bits(self, level: int, bit: int, target_ranks: np.ndarray) -> np.ndarray:
        """Return the positions of ``bit`` in a plane at the given zero-based ranks."""

        def bit_rank(positions: np.ndarray, ones: np.ndarray) -> np.ndarray:
            return ones if bit else positions - ones

        starts = np.arange(self.ranks.shape[1]) * BLOCK_BITS
        lo = starts[
            np.searchsorted(bit_rank(starts, self.ranks[level]), target_ranks, "right")
            - 1
        ]
        for shift in reversed(range(BLOCK_BITS.bit_length() - 1)):
            mid = lo + (1 << shift)
            can_advance = bit_rank(mid, self._ones_before(level, mid)) <= target_ranks
            lo = np.where(can_advance, mid, lo)
        return lo


def _split_into_chunks(values: np.ndarray) -> list[np.ndarray]:
    return np.split(values, range(_CHUNK_TOKENS, len(values), _CHUNK_TOKENS))
