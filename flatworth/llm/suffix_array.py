"""The enhanced suffix array of one shard's texts, and its maximal repeats (Abouelhoda, Kurtz and Ohlebusch, 2004)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from flatworth.llm.arrays import lengths_to_offsets, run_offsets
from flatworth.llm.texts import Texts

_NO_BYTE = -1
_INITIAL_PREFIX_BYTES = 4


class LcpIntervals(NamedTuple):
    """Rank intervals ``[first, end)``, each covering all the suffixes that share a prefix of ``length`` bytes."""

    first: np.ndarray
    end: np.ndarray
    length: np.ndarray


class EnhancedSuffixArray(NamedTuple):
    """Suffix array (``starts``), longest common prefix (LCP) array (``common``) and preceding bytes (``left``).

    All three are indexed by rank. Each suffix stops at the end of its text, so matches never cross text boundaries.
    """

    starts: np.ndarray
    common: np.ndarray
    left: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> EnhancedSuffixArray:
        """Build the enhanced suffix array of non-empty texts."""
        data, offsets = texts
        suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
        preceding_bytes = np.roll(data, 1).astype(np.int16)
        preceding_bytes[offsets[:-1]] = _NO_BYTE
        starts = _build_suffix_array(data, suffix_lengths)
        left = preceding_bytes[starts]
        return cls(
            starts,
            _build_lcp_array(
                data, suffix_lengths, starts, _differs_from_previous(left)
            ),
            left,
        )

    def maximal_repeats(self, min_length: int) -> LcpIntervals:
        """Find repeats of at least ``min_length`` bytes that cannot be extended without losing an occurrence.

        These are the left-diverse LCP intervals, whose suffixes have different preceding bytes. A stack holds the
        open intervals, a path in the LCP interval tree. Subtrees that are not left-diverse have none and are skipped.
        """
        depth = np.where(self.common >= min_length, self.common, 0)
        cumulative_changes = lengths_to_offsets(_differs_from_previous(self.left))

        def is_left_diverse(first: np.ndarray, end: np.ndarray) -> np.ndarray:
            return cumulative_changes[end] > cumulative_changes[first + 1]

        subtrees = np.append(np.flatnonzero(depth == 0), len(depth))
        depth = np.append(
            depth
            * np.repeat(
                is_left_diverse(subtrees[:-1], subtrees[1:]), np.diff(subtrees)
            ),
            0,
        )
        boundaries = np.flatnonzero(np.diff(depth)) + 1

        closed, stack = [], [(0, 0)]
        for rank, length in zip(boundaries.tolist(), depth[boundaries].tolist()):
            first = rank - 1
            while length < stack[-1][1]:
                first, interval_lcp = stack.pop()
                closed.append((first, rank, interval_lcp))
            if length > stack[-1][1]:
                stack.append((first, length))
        intervals = np.array(closed, dtype=np.int64).reshape(-1, 3)
        return LcpIntervals(
            *intervals[is_left_diverse(intervals[:, 0], intervals[:, 1])].T
        )


def _differs_from_previous(left: np.ndarray) -> np.ndarray:
    """Flag entries that differ from the previous one. Start-of-text sentinels always differ, even from each other."""
    return np.append(True, (left[1:] != left[:-1]) | (left[1:] == _NO_BYTE))


def _build_suffix_array(data: np.ndarray, suffix_lengths: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling (Manber and Myers, 1993), re-sorting only those that are still tied."""
    size = len(data)
    keys = np.zeros(size, np.int64)
    for offset in range(_INITIAL_PREFIX_BYTES):
        keys = keys * 257 + (np.roll(data, -offset) + np.int16(1)) * (
            suffix_lengths > offset
        )

    starts = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int64)
    tied = np.arange(size)
    slots = np.arange(size)
    depth = _INITIAL_PREFIX_BYTES
    while len(tied):
        keys, tied = _sort_pairs(keys, tied, size)
        starts[slots] = tied
        runs = run_offsets(keys)
        run_starts, run_lengths = runs[:-1], np.diff(runs)
        current_rank = np.repeat(slots[run_starts] + 1, run_lengths)
        rank[tied] = current_rank
        still_tied = np.repeat(
            (run_lengths > 1) & (suffix_lengths[tied[run_starts]] >= depth), run_lengths
        )
        tied, slots = tied[still_tied], slots[still_tied]
        keys = current_rank[still_tied] * (size + 1) + rank[tied + depth] * (
            suffix_lengths[tied] > depth
        )
        depth *= 2
    return starts


def _sort_pairs(
    keys: np.ndarray, positions: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort by key, then position. Both are packed into one integer when they fit, which is several times faster."""
    bits = size.bit_length()
    if int(keys.max()).bit_length() + bits > 63:
        order = np.lexsort((positions, keys))
        return keys[order], positions[order]
    packed = np.sort(keys << bits | positions)
    return packed >> bits, packed & (1 << bits) - 1


def _build_lcp_array(
    data: np.ndarray,
    suffix_lengths: np.ndarray,
    starts: np.ndarray,
    left_differs: np.ndarray,
) -> np.ndarray:
    """Build the LCP array from its irreducible values (Karkkainen, Manzini and Puglisi, 2009).

    Adjacent suffixes are compared only where their preceding bytes differ. Any other suffix has an LCP one less than
    that of the suffix starting one byte earlier.
    """
    ranks = np.flatnonzero(left_differs)[1:]
    current = starts[ranks]
    previous = starts[ranks - 1]
    match_ends = np.zeros(len(data), np.int64)
    match_ends[starts[0]] = starts[0]
    match_ends[current] = current + _match_lengths(
        data,
        current,
        previous,
        np.minimum(suffix_lengths[current], suffix_lengths[previous]),
    )
    return np.maximum.accumulate(match_ends)[starts] - starts


def _match_lengths(
    data: np.ndarray, starts_a: np.ndarray, starts_b: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    lengths = np.zeros(len(starts_a), np.int64)
    matching = np.arange(len(starts_a))
    offset = 0
    while len(matching):
        difference = (
            uint64_view[starts_a[matching] + offset]
            ^ uint64_view[starts_b[matching] + offset]
        )
        equal_bytes = np.bitwise_count(~difference & (difference - 1)) // 8
        lengths[matching] += equal_bytes
        offset += 8
        matching = matching[(equal_bytes == 8) & (limits[matching] > offset)]
    return np.minimum(lengths, limits)
