"""Exact nearest neighbour search over sparse unit vectors, using a block-max inverted index."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from flatworth.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_offsets,
)

# Round similarities before comparing them, so that floating-point summation order cannot affect tie-breaking.
_DECIMALS = 9


class SparseVectors(NamedTuple):
    """Term ids and positive weights of a batch of vectors, in compressed sparse row (CSR) layout.

    ``n_other`` counts each text's out-of-vocabulary words. They have weight 1 and match nothing, so they only
    increase the vector's norm, giving a term less weight in a long text than in a short one.
    """

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    n_other: np.ndarray

    def tf_idf(self, idf: np.ndarray) -> SparseVectors:
        """Convert term counts to L2-normalized vectors of ``(1 + ln count) * idf``."""
        weights = (1 + np.log(self.weights)) * idf[self.terms]
        row = lengths_to_segment_ids(np.diff(self.offsets))
        squared_norms = (
            np.bincount(row, weights**2, len(self.offsets) - 1) + self.n_other
        )
        return self._replace(weights=weights / np.sqrt(squared_norms)[row])

    def at(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the terms and weights of the vector at ``row``."""
        span = slice(self.offsets[row], self.offsets[row + 1])
        return self.terms[span], self.weights[span]


class CosineIndex:
    """Posting lists split into blocks of consecutive vectors, with the maximum weight per block.

    A query sums these maxima to get an upper bound for each block. It then scores blocks in descending order of
    bound, and stops when no remaining bound reaches the k-th best similarity.
    """

    def __init__(
        self, vectors: SparseVectors, n_terms: int, block_size: int = 64
    ) -> None:
        row = lengths_to_segment_ids(np.diff(vectors.offsets))
        # Cluster vectors by their highest-weight term, which keeps the upper bounds of the other blocks low.
        top_term_idx = np.lexsort((-vectors.weights, row))[run_offsets(row)[:-1]]
        self._row_at = row[
            top_term_idx[
                np.lexsort((vectors.weights[top_term_idx], vectors.terms[top_term_idx]))
            ]
        ]
        row_to_slot = np.zeros(len(vectors.offsets), np.int64)
        row_to_slot[self._row_at] = np.arange(len(self._row_at))

        order = np.lexsort((row_to_slot[row], vectors.terms))
        term = vectors.terms[order]
        self._slots = row_to_slot[row[order]]
        self._weights = vectors.weights[order]
        self._postings = run_offsets(term, self._slots // block_size)
        block_starts = self._postings[:-1]
        self._blocks, self._maxima = self._slots[
            block_starts
        ] // block_size, np.maximum.reduceat(self._weights, block_starts)
        self._lists = lengths_to_offsets(
            np.bincount(term[block_starts], minlength=n_terms)
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and cosine similarities of the top ``k`` vectors that share a term with the query.

        Ties are broken by the lowest row index.
        """
        n_segments = self._lists[terms + 1] - self._lists[terms]
        segments = concat_ranges(self._lists[terms], n_segments)
        query_weights = np.repeat(weights, n_segments)
        blocks = self._blocks[segments]
        upper_bounds = np.bincount(blocks, self._maxima[segments] * query_weights)

        rows = np.empty(0, np.int64)
        similarities = np.empty(0)
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        batch_size = 4
        while len(pending_blocks):
            in_batch = np.zeros(len(upper_bounds), dtype=bool)
            in_batch[pending_blocks[:batch_size]] = True
            batch_rows, batch_similarities = self._score(
                segments[in_batch[blocks]], query_weights[in_batch[blocks]]
            )
            rows = np.append(rows, batch_rows)
            similarities = np.append(similarities, batch_similarities)
            top_k = np.lexsort((rows, -similarities))[:k]
            rows = rows[top_k]
            similarities = similarities[top_k]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 4 * batch_size
            if len(rows) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= similarities[-1] - 10.0**-_DECIMALS
                ]
        return rows, similarities

    def _score(
        self, segments: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_postings = self._postings[segments + 1] - self._postings[segments]
        postings = concat_ranges(self._postings[segments], n_postings)
        slots, inverse = np.unique(self._slots[postings], return_inverse=True)
        similarities = np.bincount(
            inverse, self._weights[postings] * np.repeat(query_weights, n_postings)
        )
        return self._row_at[slots], similarities.round(_DECIMALS)
