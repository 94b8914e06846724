"""Exact top-k inner products of sparse vectors with a block-max index (Ding and Suel, 2011).

Rows are grouped into blocks. For each term, the index stores its postings and its maximum weight
per block. These give an upper bound on any row's score in a block, so most blocks can be skipped.
"""

import numpy as np

from tracklake.llm.ragged import SparseMatrix, concat_ranges, find_run_starts

_BLOCK_ROWS = 32
_INITIAL_BLOCKS = 8


class BlockMaxIndex:
    """An inverted index over the rows of a sparse matrix with positive entries."""

    def __init__(self, matrix: SparseMatrix) -> None:
        # Cluster rows by their top IDF-weighted term to tighten the per-block upper bounds.
        idf = np.log(matrix.shape[0] / np.bincount(matrix.columns)[matrix.columns])
        weight_order = np.argsort(matrix.values * idf, kind="stable")
        top_terms = np.full(matrix.shape[0], matrix.shape[1])
        top_terms[matrix.rows[weight_order]] = matrix.columns[weight_order]
        self._row_at = np.argsort(top_terms, kind="stable")
        self._blocks = -(-matrix.shape[0] // _BLOCK_ROWS)
        self._least_rows = np.minimum.reduceat(
            self._row_at, np.arange(self._blocks) * _BLOCK_ROWS
        )

        positions = np.argsort(self._row_at)[matrix.rows]
        order = np.lexsort((positions, matrix.columns))
        terms = matrix.columns[order].astype(np.int64)
        self._weights = matrix.values[order]
        blocks, self._seats = np.divmod(positions[order], _BLOCK_ROWS)

        # A run is the postings of one term in one block.
        self._run_starts = find_run_starts(terms * self._blocks + blocks)
        self._run_lengths = np.diff(self._run_starts, append=len(terms))
        self._run_blocks = blocks[self._run_starts]
        self._run_maxima = np.maximum.reduceat(self._weights, self._run_starts)
        self._term_runs = np.searchsorted(
            terms[self._run_starts], np.arange(matrix.shape[1] + 1)
        )

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows matching any query term, with scores. Row id breaks ties."""
        counts = self._term_runs[terms + 1] - self._term_runs[terms]
        runs = concat_ranges(self._term_runs[terms], counts)
        query_weights = np.repeat(weights, counts)
        blocks = self._run_blocks[runs]
        upper_bounds = np.bincount(
            blocks, query_weights * self._run_maxima[runs], self._blocks
        )
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]

        rows = np.zeros(0, np.int64)
        scores = np.zeros(0)
        batch_size = _INITIAL_BLOCKS
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            batch_rows, batch_scores = self._score(batch, runs, query_weights)
            rows = np.append(rows, batch_rows)
            scores = np.append(scores, batch_scores)
            if len(scores) >= k:
                threshold = np.partition(scores, -k)[-k]
                rows = rows[scores >= threshold]
                scores = scores[scores >= threshold]
                top_k = np.lexsort((rows, -scores))[:k]
                rows, scores = rows[top_k], scores[top_k]
                pending = pending[upper_bounds[pending] >= threshold]
                # Prune blocks that can at best tie, unless they contain a lower row id.
                has_lower_row = self._least_rows[pending] < rows[-1]
                pending = pending[has_lower_row | (upper_bounds[pending] > threshold)]
        top_k = np.lexsort((rows, -scores))[:k]
        return rows[top_k], scores[top_k]

    def _score(
        self, blocks: np.ndarray, runs: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows of ``blocks`` that appear in the query's ``runs``, with exact scores."""
        block_slots = np.full(self._blocks, -1)
        block_slots[blocks] = np.arange(len(blocks))
        run_slots = block_slots[self._run_blocks[runs]]
        active = np.flatnonzero(run_slots >= 0)
        lengths = self._run_lengths[runs[active]]
        postings = concat_ranges(self._run_starts[runs[active]], lengths)
        bins = (
            np.repeat(run_slots[active] * _BLOCK_ROWS, lengths) + self._seats[postings]
        )
        scores = np.bincount(
            bins, np.repeat(query_weights[active], lengths) * self._weights[postings]
        )
        matched = np.flatnonzero(scores)
        positions = blocks[matched // _BLOCK_ROWS] * _BLOCK_ROWS + matched % _BLOCK_ROWS
        return self._row_at[positions], scores[matched]
