"""Sliding windows over the bytes or words of texts, and the anchors used to match identical windows.

A window's anchor is its minimizer (Roberts et al., 2004): the fixed-length substring with the smallest hash.
Identical windows have identical anchors, and adjacent windows usually share an anchor.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa

from flatworth.errors import ConfigurationError
from flatworth.llm.arrays import mix64, run_offsets, sorted_unique, window_hashes
from flatworth.llm.texts import Texts, Words

_WINDOWS_PER_BATCH = 1 << 15
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Anchor width as a fraction of window width. Longer anchors give fewer chance matches, but there are more of them.
_ANCHOR_SHARE = {"bytes": 0.6, "words": 0.45}


class Units(NamedTuple):
    """Texts as sequences of bytes or word hashes. For words, ``edges`` holds the byte offsets of word boundaries."""

    texts: Texts
    values: np.ndarray
    offsets: np.ndarray
    edges: np.ndarray | None = None

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Extract the text between each pair of unit positions."""
        return (
            self.texts.cut(starts, ends)
            if self.edges is None
            else self.texts.cut(*self.edges[[starts, ends]])
        )

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of the text containing each position."""
        return np.searchsorted(self.offsets, positions, "right") - 1


class AnchorRuns(NamedTuple):
    """Runs of windows that share an anchor and start in ``[starts, ends)``. Each window is in exactly one run."""

    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray


@dataclass(frozen=True)
class SlidingWindows:
    """All spans of ``width`` consecutive bytes or words within a single text."""

    width: int
    unit: Literal["bytes", "words"]

    def __post_init__(self) -> None:
        if self.width < 2:
            raise ConfigurationError(f"a window needs at least two {self.unit}")

    def units(self, column: pa.Array | pa.ChunkedArray) -> Units:
        """Split texts into units. For words, whitespace is normalized to a single space after each word."""
        if self.unit == "bytes":
            texts = Texts.of(column)
            return Units(texts, *texts)
        words = Words.of(column).spaced()
        return Units(
            words.texts,
            words.hashes(),
            words.offsets,
            np.append(words.starts, len(words.texts.data)),
        )

    def anchor_runs(self, units: Units) -> AnchorRuns:
        """Group consecutive windows into runs by anchor."""
        n_windows = len(units.values) - self.width + 1
        if n_windows < 1:
            return AnchorRuns(
                np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
            )
        batch_changes = [
            self._changes(units.values, start)
            for start in range(0, n_windows, _WINDOWS_PER_BATCH)
        ]
        changes, anchors = map(np.concatenate, zip(*batch_changes))

        limits = np.maximum(units.offsets[1:] - self.width + 1, units.offsets[:-1])
        boundaries = sorted_unique(np.concatenate([changes, units.offsets, limits]))
        starts, ends = boundaries[:-1], boundaries[1:]
        in_bounds = ends <= limits[units.rows_at(starts)]
        starts, ends = starts[in_bounds], ends[in_bounds]
        return AnchorRuns(
            starts, ends, mix64(anchors)[np.searchsorted(changes, starts, "right") - 1]
        )

    def _changes(
        self, values: np.ndarray, batch_start: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions where the anchor changes and the new anchor hashes, for one CPU-cache-sized batch."""
        anchor_width = max(1, round(self.width * _ANCHOR_SHARE[self.unit]))
        slice_start = max(batch_start - 1, 0)
        hashes = _hash_windows(
            values[slice_start : batch_start + _WINDOWS_PER_BATCH + self.width - 1],
            anchor_width,
        )
        # Pack the position into the low 32 bits so the minimum also gives its index; ties go to the leftmost.
        packed = hashes & ~_LOW_32_MASK | np.arange(len(hashes), dtype=np.uint64)
        minima = _sliding_minimum(packed, self.width - anchor_width + 1)
        changes = run_offsets(minima)[batch_start - slice_start : -1]
        return changes + slice_start, hashes[minima[changes] & _LOW_32_MASK]


def _hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    if values.dtype != np.uint8:
        return window_hashes(values, width)
    if width < 8:
        return window_hashes(mix64(values + _HASH_MULTIPLIER), width)
    block_hashes = mix64(
        np.ndarray(len(values) - 7, "<u8", values, strides=(1,)) + _HASH_MULTIPLIER
    )
    n_windows = len(values) - width + 1
    hashes = block_hashes[width - 8 :].copy()
    for offset in range(0, width - 8, 8):
        hashes *= _HASH_MULTIPLIER
        hashes += block_hashes[offset : offset + n_windows]
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
