"""Shingle sets and their b-bit MinHash signatures (Li and König, 2010)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flatworth.errors import ConfigurationError
from flatworth.llm.arrays import mix64, lengths_to_offsets, concat_ranges, window_hashes
from flatworth.llm.texts import Words


class ShingleSets(NamedTuple):
    """The distinct 64-bit shingle hashes of each text, stored as a flat array with offsets."""

    hashes: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class MinHashScheme:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Texts are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``min_percent``. With the defaults, the probability that a pair shares no band is 1 in 200,000 at the threshold,
    and 1 in 20 billion at 85% similarity.
    """

    shingle_words: int = 5
    min_percent: int = 75
    n_bands: int = 32
    band_rows: int = 4
    bits: int = 4
    estimate_miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.n_minima * self.bits % 64:
            raise ConfigurationError(
                "signatures need 1, 2, 4 or 8 bits a minimum, and must fill whole 64-bit words"
            )

    @property
    def n_minima(self) -> int:
        """The number of hash functions."""
        return self.n_bands * self.band_rows

    def shingles(self, texts: pa.Array | pa.ChunkedArray) -> ShingleSets:
        """Return the distinct shingle hashes of each text, ignoring ASCII case.

        A text shorter than the shingle width yields one shingle, and a text with no words yields none.
        """
        words = Words.of(pc.ascii_lower(texts))
        width = self.shingle_words
        padded_offsets = words.offsets + np.arange(len(words.offsets)) * width
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        hashes = window_hashes(padded, width)[
            concat_ranges(padded_offsets[:-1], counts)
        ]
        offsets = lengths_to_offsets(counts)

        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        is_first = hashes != np.roll(hashes, 1)
        is_first[offsets[:-1][counts > 0]] = True
        return ShingleSets(hashes[is_first], lengths_to_offsets(is_first)[offsets])

    def minima(self, sets: ShingleSets) -> np.ndarray:
        """Return a row of MinHash values per set, mixed so that all bits are random. Empty sets get identical rows."""
        multipliers = (
            mix64(np.arange(1, self.n_minima + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        values = sets.hashes.astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(sets.offsets))
        min_hashes = np.zeros((len(sets.offsets) - 1, self.n_minima), np.uint64)
        starts = sets.offsets[non_empty]
        min_hashes[non_empty] = np.column_stack(
            [np.minimum.reduceat(values * factor, starts) for factor in multipliers]
        )
        return mix64(min_hashes << 32 | multipliers)

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Hash each LSH band of untruncated MinHash values. Sets that share a band key are candidates."""
        return (
            minima.reshape(-1, self.n_bands, self.band_rows).sum(axis=2).view(np.int64)
        )

    def packed(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of each MinHash value into 64-bit words."""
        low_bits = (minima & (1 << self.bits) - 1).reshape(
            len(minima), -1, 64 // self.bits
        )
        return (
            (low_bits << np.arange(0, 64, self.bits, dtype=np.uint64))
            .sum(axis=2)
            .view(np.int64)
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of pairs of packed signatures from a popcount of their mismatches."""
        mismatches = (left ^ right).view(np.uint64)
        for shift in (1, 2, 4)[: self.bits.bit_length() - 1]:
            mismatches |= mismatches >> shift
        mismatches &= np.uint64(((1 << 64) - 1) // ((1 << self.bits) - 1))
        return self._corrected(
            self.n_minima - np.bitwise_count(mismatches).sum(axis=-1)
        )

    @cached_property
    def least_estimate(self) -> float:
        """The estimate cutoff whose false negative rate at ``min_percent`` is at most ``estimate_miss_rate``."""
        n = self.n_minima
        p_match = 1 - (1 - self.min_percent / 100) * (1 - 2.0**-self.bits)
        cdf = accumulate(
            math.comb(n, k) * p_match**k * (1 - p_match) ** (n - k)
            for k in range(n + 1)
        )
        return self._corrected(
            sum(probability <= self.estimate_miss_rate for probability in cdf)
        )

    def _corrected(self, n_matches):
        """Convert a match count to a similarity estimate, correcting for random collisions in the low bits."""
        p_collision = 2.0**-self.bits
        return (n_matches / self.n_minima - p_collision) / (1 - p_collision)
