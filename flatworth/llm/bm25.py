"""A BM25 inverted index that finds all entries above a threshold with block-max WAND (Ding and Suel, 2011).

Scores are normalized by each entry's score against its own text, so a single threshold between 0 and 1 works for
entries of any length. Blocks are ranges of entry ids, with the same boundaries in every posting list.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pandas as pd

from flatworth.llm.arrays import (
    names,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_offsets,
    iter_chunk_bounds,
    sorted_unique,
)

_K1, _B = 1.2, 0.75
_ROUNDING_TOLERANCE = 1e-9
_BLOCKS_AT_ONCE = 1 << 20


class CollectionStats(NamedTuple):
    """Collection-wide statistics that let an index of one shard produce the same scores as a full index."""

    n_entries: int
    mean_length: float
    n_entries_by_term: pd.Series


@dataclass(slots=True)
class _PostingCursor:
    entry: int
    posting: int
    end: int
    list_maximum: float


class Bm25Index:
    """Postings sorted by term and entry, with the maximum weight per posting list and per block."""

    def __init__(
        self,
        term_hashes: np.ndarray,
        lengths: np.ndarray,
        threshold: float,
        block_size: int = 2,
        whole: CollectionStats | None = None,
    ) -> None:
        """Index concatenated entries of the given ``lengths``. Requires one or more entries, all non-empty."""
        self._threshold = threshold - _ROUNDING_TOLERANCE
        self._block_size = block_size
        vocabulary, term = np.unique(term_hashes, return_inverse=True)
        postings, term_freq = np.unique(
            term * len(lengths) + lengths_to_segment_ids(lengths), return_counts=True
        )
        term, entry = np.divmod(postings, len(lengths))

        local_doc_freq = np.bincount(term)
        whole = whole or CollectionStats(
            len(lengths), lengths.mean(), pd.Series(local_doc_freq, vocabulary)
        )
        doc_freq = whole.n_entries_by_term.loc[vocabulary].to_numpy()
        idf = np.log1p((whole.n_entries - doc_freq + 0.5) / (doc_freq + 0.5))
        weight = (
            idf[term]
            * term_freq
            / (term_freq + _K1 * (1 - _B + _B * lengths[entry] / whole.mean_length))
        )
        weight /= np.bincount(entry, weight)[entry]

        block_offsets = run_offsets(term, entry // block_size)
        self._vocabulary = pd.Index(vocabulary)
        self._offsets = lengths_to_offsets(local_doc_freq)
        self._entries, self._weights = entry, weight
        self._list_maxima = np.maximum.reduceat(weight, self._offsets[:-1])
        self._block_maxima = np.repeat(
            np.maximum.reduceat(weight, block_offsets[:-1]), np.diff(block_offsets)
        )
        self._bounds = _BlockBounds(
            term, entry, weight, block_size, slack=threshold / 8
        )

    def search(
        self, term_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Run each ``term_hashes[start:end]`` slice as a query and yield ``(query, entry, score)`` for every hit."""
        terms = self._vocabulary.get_indexer(term_hashes)
        for query in self._bounds.promising(
            terms, starts, ends, self._threshold
        ).tolist():
            query_terms = terms[starts[query] : ends[query]]
            for entry, score in self._block_max_wand(
                sorted_unique(query_terms[query_terms >= 0])
            ):
                yield query, entry, score

    def _block_max_wand(self, terms: np.ndarray) -> Iterator[tuple[int, float]]:
        entries, weights, block_maxima = map(
            memoryview, (self._entries, self._weights, self._block_maxima)
        )
        starts = self._offsets[terms]
        columns = (
            self._entries[starts],
            starts,
            self._offsets[terms + 1],
            self._list_maxima[terms],
        )
        cursors = list(map(_PostingCursor, *(column.tolist() for column in columns)))
        while n_leading := self._up_to_pivot(cursors):
            leading, remaining = cursors[:n_leading], cursors[n_leading:]
            pivot = leading[-1].entry
            block_end = (pivot // self._block_size + 1) * self._block_size
            next_postings = (
                (bisect_left(entries, pivot, cur.posting, cur.end), cur.end)
                for cur in leading
            )
            in_block = [
                posting
                for posting, end in next_postings
                if posting < end and entries[posting] < block_end
            ]
            if sum(map(block_maxima.__getitem__, in_block)) < self._threshold:
                target = min(block_end, remaining[0].entry) if remaining else block_end
            else:
                target = pivot + 1
                score = sum(
                    weights[posting]
                    for posting in in_block
                    if entries[posting] == pivot
                )
                if score >= self._threshold:
                    yield pivot, score
            for cursor in leading:
                cursor.posting = bisect_left(
                    entries, target, cursor.posting, cursor.end
                )
                if cursor.posting < cursor.end:
                    cursor.entry = entries[cursor.posting]
                    remaining.append(cursor)
            cursors = remaining

    def _up_to_pivot(self, cursors: list[_PostingCursor]) -> int:
        """Sort the cursors in place and count those at or before the pivot, or return 0 if there is no pivot.

        The pivot is the first entry whose score upper bound reaches the threshold.
        """
        cursors.sort(key=attrgetter("entry"))
        upper_bound = 0.0
        for count, cursor in enumerate(cursors, 1):
            upper_bound += cursor.list_maximum
            if upper_bound >= self._threshold and (
                count == len(cursors) or cursors[count].entry != cursor.entry
            ):
                return count
        return 0


class _BlockBounds:
    """Vectorized prefilter that sums block maxima to prune queries that would skip every block, without cursors.

    Each entry's lowest-weight terms, up to a total weight of ``slack``, are assumed to match every query. These are
    the frequent terms, so the long posting lists are never expanded.
    """

    def __init__(
        self,
        term: np.ndarray,
        entry: np.ndarray,
        weight: np.ndarray,
        block_size: int,
        slack: float,
    ) -> None:
        order = np.lexsort((weight, entry))
        is_low_weight = np.empty(len(term), dtype=bool)
        # Each entry's weights sum to 1, so its id equals the total weight of all preceding entries.
        is_low_weight[order] = np.cumsum(weight[order]) - entry[order] <= slack
        base_scores = np.bincount(entry, weight * is_low_weight)
        self._granted = np.maximum.reduceat(
            base_scores, np.arange(0, len(base_scores), block_size)
        )

        n_terms = term[-1] + 1
        term = term[~is_low_weight]
        block = entry[~is_low_weight] // block_size
        block_starts = run_offsets(term, block)[:-1]
        self._blocks = block[block_starts]
        self._maxima = np.maximum.reduceat(weight[~is_low_weight], block_starts)
        # Append a sentinel term with no blocks, which unknown terms (id -1) resolve to.
        self._n_blocks = np.bincount(term[block_starts], minlength=n_terms + 1)
        self._offsets = lengths_to_offsets(self._n_blocks)

    def promising(
        self, terms: np.ndarray, starts: np.ndarray, ends: np.ndarray, threshold: float
    ) -> np.ndarray:
        positions = np.flatnonzero(self._n_blocks[terms])
        start = np.searchsorted(positions, starts)
        end = np.searchsorted(positions, ends)
        query_term_keys = sorted_unique(
            lengths_to_segment_ids(end - start) << 32
            | terms[positions][concat_ranges(start, end - start)]
        )
        query = query_term_keys >> 32
        term = query_term_keys & 0xFFFFFFFF
        if not len(query):
            return query
        query_offsets = run_offsets(query)
        block_offsets = lengths_to_offsets(self._n_blocks[term])[query_offsets]
        chunks = (
            slice(query_offsets[start], query_offsets[end])
            for start, end in iter_chunk_bounds(block_offsets, _BLOCKS_AT_ONCE)
        )
        return np.concatenate(
            [self._reaching(threshold, query[chunk], term[chunk]) for chunk in chunks]
        )

    def _reaching(
        self, threshold: float, query: np.ndarray, term: np.ndarray
    ) -> np.ndarray:
        indices = concat_ranges(self._offsets[term], self._n_blocks[term])
        query = np.repeat(query, self._n_blocks[term])
        block = self._blocks[indices]
        pair_ids = names(query << 32 | block)
        return sorted_unique(
            query[
                np.bincount(pair_ids, self._maxima[indices])[pair_ids]
                + self._granted[block]
                >= threshold
            ]
        )
