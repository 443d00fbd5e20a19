"""Array representations of the bytes and words in a batch of texts, so tasks avoid a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from flatworth.llm.arrays import (
    mix64,
    numbers,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    iter_chunk_bounds,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_WORD_BYTE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
_TERM_BYTE_TABLE = bytes(bytes([byte]).isalnum() or byte >= 0x80 for byte in range(256))
_NON_ASCII_SEPARATOR = r"[^\p{L}\p{M}\p{N}\x00-\x7F]"
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64)
_LONG_WORD_BYTES = 48


class Texts(NamedTuple):
    """UTF-8 texts stored as one contiguous byte buffer with offsets."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Create a view of a string or binary column, treating nulls as empty texts."""
        array = pc.fill_null(column.cast(pa.large_binary()), b"")
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        if not len(array):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offset_buffer, data = array.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Convert the texts to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Extract each byte range ``[start, end)`` as a separate text."""
        lengths = ends - starts
        offsets = lengths_to_offsets(lengths)
        chunks = [
            self.data[concat_ranges(starts[first:end], lengths[first:end])]
            for first, end in iter_chunk_bounds(offsets, 1 << 18)
        ]
        return Texts(np.concatenate([self.data[:0], *chunks]), offsets)


class Words(NamedTuple):
    """Tokenized texts: the start and end byte positions of each word, and the offsets of each text's words."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Words:
        """Tokenize on ASCII whitespace, without normalization."""
        return cls._split(Texts.of(column), _WORD_BYTE_TABLE)

    @classmethod
    def terms_of(cls, column: pa.Array | pa.ChunkedArray) -> Words:
        """Tokenize into search terms: lowercased runs of letters and digits."""
        return cls._split(
            Texts.of(
                pc.replace_substring_regex(
                    pc.utf8_lower(column), _NON_ASCII_SEPARATOR, " "
                )
            ),
            _TERM_BYTE_TABLE,
        )

    @classmethod
    def _split(cls, texts: Texts, byte_table: bytes) -> Words:
        in_word = np.frombuffer(
            b"\0" + texts.data.tobytes().translate(byte_table) + b"\0", dtype=bool
        )
        continues_word = in_word[:-1] & in_word[1:]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(in_word[1:] ^ continues_word)
        ends = np.flatnonzero(in_word[:-1] ^ continues_word)
        return cls(texts, starts, ends, np.searchsorted(starts, texts.offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each word's text."""
        return lengths_to_segment_ids(self.counts)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing eight bytes at a time."""
        data = self.texts.data
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(
            len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
        )
        hashes = mix64(
            uint64_view[self.starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            block = (
                uint64_view[self.starts[pending] + offset]
                & _PREFIX_MASKS[np.minimum(lengths[pending] - offset, 8)]
            )
            hashes[pending] = mix64(mix64(hashes[pending]) ^ block)
            pending = pending[lengths[pending] > offset + 8]
        for word_index in pending:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes

    def spaced(self) -> Words:
        """Return the same words with separators normalized to exactly one space after each word."""
        padded = Texts(np.append(self.texts.data, np.uint8(0)), self.texts.offsets)
        data, boundaries = padded.cut(self.starts, self.ends + 1)
        data[boundaries[1:] - 1] = ord(" ")
        return Words(
            Texts(data, boundaries[self.offsets]),
            boundaries[:-1],
            boundaries[1:] - 1,
            self.offsets,
        )


def slice_batches(
    batches: Iterable[pa.RecordBatch | pa.Table], n_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``n_bytes`` in their ``text`` column, to bound a task's memory usage."""
    for batch in batches:
        lengths = numbers(pc.fill_null(pc.binary_length(batch["text"]), 0))
        for first, end in iter_chunk_bounds(lengths_to_offsets(lengths), n_bytes):
            yield batch.slice(first, end - first)
