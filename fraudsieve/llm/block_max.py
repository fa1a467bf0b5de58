"""Exact nearest neighbour search by cosine similarity, using a block-max inverted index.

Rows are split into blocks, and the index stores each term's maximum weight per block. This gives
an upper bound on a query's similarity to any row in a block. Blocks are scored in descending order
of that bound until none can improve the current top k (Ding and Suel, SIGIR 2011).
"""

from dataclasses import dataclass

import numpy as np

from fraudsieve.llm.batches import ranges

BLOCK_ROWS = 64

# Round similarities so that identical vectors tie regardless of summation order.
_DECIMALS = 12


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix of ``count`` rows in COO format (``row, term, weight``), sorted by row."""

    count: int
    row: np.ndarray
    term: np.ndarray
    weight: np.ndarray

    def bounds(self) -> np.ndarray:
        """Return each row's start offset, followed by the final end offset."""
        return np.searchsorted(self.row, np.arange(self.count + 1))

    def tf_idf(self, idf: np.ndarray) -> "SparseRows":
        """Convert term counts to L2-normalized ``(1 + ln count) * idf``; drop zero-idf terms."""
        mask = idf[self.term] > 0
        row, term = self.row[mask], self.term[mask]
        weight = (1 + np.log(self.weight[mask])) * idf[term]
        return SparseRows(
            self.count, row, term, weight / np.sqrt(np.bincount(row, weight**2))[row]
        )


@dataclass(frozen=True)
class BlockMaxIndex:
    """Postings (``rows``, ``weights``) sorted by term and row, with one run per term and block."""

    term_runs: np.ndarray
    run_starts: np.ndarray
    run_blocks: np.ndarray
    run_maxima: np.ndarray
    rows: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, vectors: SparseRows, n_terms: int, block_rows: int = BLOCK_ROWS
    ) -> "BlockMaxIndex":
        """Index unit vectors with positive weights on the terms ``0 .. n_terms - 1``."""
        order = np.lexsort((vectors.row, vectors.term))
        term = vectors.term[order]
        rows = vectors.row[order]
        weights = vectors.weight[order]
        blocks = rows // block_rows
        starts = np.flatnonzero(np.diff(term, prepend=-1) | np.diff(blocks, prepend=-1))
        term_runs = np.searchsorted(term[starts], np.arange(n_terms + 1))
        maxima = np.maximum.reduceat(weights, starts)
        return cls(
            term_runs,
            np.append(starts, len(rows)),
            blocks[starts],
            maxima,
            rows,
            weights,
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the top ``k`` rows by positive cosine similarity, and their similarities.

        Ties go to the lower row index.
        """
        run_counts = self.term_runs[terms + 1] - self.term_runs[terms]
        runs = ranges(self.term_runs[terms], run_counts)
        query = np.repeat(weights, run_counts)
        blocks = self.run_blocks[runs]
        upper_bounds = np.bincount(blocks, query * self.run_maxima[runs])
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]

        rows = np.empty(0, np.int64)
        cosines = np.empty(0)
        batch_size = k
        while len(pending):
            in_batch = (
                np.bincount(pending[:batch_size], minlength=len(upper_bounds))[blocks]
                > 0
            )
            scored_rows, scores = self._score(runs[in_batch], query[in_batch])
            rows = np.concatenate([rows, scored_rows])
            cosines = np.concatenate([cosines, scores])
            top_k = np.lexsort((rows, -cosines))[:k]
            rows, cosines = rows[top_k], cosines[top_k]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            pending = pending[upper_bounds[pending] + 10.0**-_DECIMALS >= cosines[-1]]
        return rows, cosines

    def _score(
        self, runs: np.ndarray, query: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = self.run_starts[runs + 1] - self.run_starts[runs]
        postings = ranges(self.run_starts[runs], lengths)
        rows, inverse = np.unique(self.rows[postings], return_inverse=True)
        products = np.repeat(query, lengths) * self.weights[postings]
        return rows, np.bincount(inverse, products).round(_DECIMALS)
