"""Tokenize texts with a ``tokenizers`` file that is available at the same path on every executor."""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from flatworth.errors import ConfigurationError
from flatworth.llm.arrays import numbers, lengths_to_offsets, concat_ranges
from flatworth.llm.corpus import Columns, map_batches
from flatworth.llm.texts import Texts, slice_batches

ID_TYPE = np.dtype("<u4")

SLICE_BYTES = 2 << 20
_WORD_CACHE_SIZE = 500_000

# Lookup tables for the first and second-to-last UTF-8 bytes of every non-ASCII whitespace character.
_UNICODE_SPACE_LEAD_BYTE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
_UNICODE_SPACE_PENULTIMATE_BYTE = np.isin(
    np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2]
)


class TokenIds(NamedTuple):
    """Concatenated token ids of several documents, with per-document offsets."""

    ids: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file and the end-of-document token id."""

    path: str
    end_id: int = 0

    @classmethod
    def installed(cls, name: str, end_id: int = 0) -> "Vocabulary":
        """Resolve a tokenizer file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
        if "TOKENIZER_DIR" not in os.environ:
            raise ConfigurationError(
                f"set TOKENIZER_DIR to the folder that holds {name}"
            )
        return cls(os.path.join(os.environ["TOKENIZER_DIR"], name), end_id)

    def size(self) -> int:
        """Return the highest token id plus one."""
        return 1 + max(
            self.end_id, *Tokenizer.from_file(self.path).get_vocab().values()
        )

    def encode(self, texts: pa.Array) -> TokenIds:
        """Tokenize each text without adding special tokens, then append ``end_id``."""
        ids, offsets = _load_encoder(self.path)(texts)
        return TokenIds(
            np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(len(offsets))
        )

    def map_ids(
        self,
        df: DataFrame,
        func: Callable[[pa.RecordBatch, TokenIds], Columns],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each batch and the token ids of its ``text`` column, without a shuffle."""

        def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            return (
                func(batch, self.encode(batch["text"]))
                for batch in slice_batches(batches, SLICE_BYTES)
            )

        return map_batches(df, encode_batches, schema)


@lru_cache(maxsize=1)
def _load_encoder(path: str) -> Callable[[pa.Array], TokenIds]:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _CachingWordEncoder.suits(tokenizer):
        return _CachingWordEncoder(tokenizer).encode

    def encode_uncached(texts: pa.Array) -> TokenIds:
        encodings = tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        id_arrays = [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
        return TokenIds(
            np.concatenate(id_arrays),
            lengths_to_offsets([len(ids) for ids in id_arrays]),
        )

    return encode_uncached


def _find_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets that no byte-level token spans.

    Boundaries fall before a space or newline that starts a whitespace run, after a single newline, and between a
    lowercase letter and a comma or period.
    """
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    space_starts = (
        np.flatnonzero((data[2:-1] == ord(" ")) | (data[2:-1] == ord("\n"))) + 2
    )
    space_starts = space_starts[
        (data[space_starts - 1] > ord(" "))
        & ~_UNICODE_SPACE_PENULTIMATE_BYTE[data[space_starts - 2]]
    ]
    line_starts = space_starts[data[space_starts] == ord("\n")] + 1
    punctuation = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    is_boundary[space_starts] = True
    is_boundary[
        line_starts[
            (data[line_starts] > ord(" "))
            & ~_UNICODE_SPACE_LEAD_BYTE[data[line_starts]]
        ]
    ] = True
    is_boundary[
        punctuation[
            (data[punctuation - 1] >= ord("a")) & (data[punctuation - 1] <= ord("z"))
        ]
    ] = True
    return is_boundary


class _CachingWordEncoder:
    """Produces the same ids as a byte-level tokenizer, but caches them to tokenize each distinct word only once."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._known: dict[bytes, bytes] = {}
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        return (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                tokenizer.token_to_id(symbol) is not None
                for symbol in ByteLevel.alphabet()
            )
            and not any(
                token.lstrip or token.rstrip or set(" \n,.") & set(token.content)
                for token in added_tokens
            )
            and all(token.content.isascii() for token in added_tokens)
        )

    def encode(self, texts: pa.Array) -> TokenIds:
        data, offsets = Texts.of(texts)
        is_boundary = _find_token_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = Texts(data, boundaries).to_arrow().dictionary_encode()
        word_tokens = self._ids_of(words.dictionary.to_pylist())
        word_indices = numbers(words.indices)
        token_counts = np.diff(word_tokens.offsets)[word_indices]
        ids = word_tokens.ids[
            concat_ranges(word_tokens.offsets[word_indices], token_counts)
        ]
        return TokenIds(
            ids, lengths_to_offsets(token_counts)[np.searchsorted(boundaries, offsets)]
        )

    def _ids_of(self, words: list[bytes]) -> TokenIds:
        encoded_words = list(map(self._known.get, words))
        cache_misses = [
            i for i, packed_ids in enumerate(encoded_words) if packed_ids is None
        ]
        for i, packed_ids in zip(
            cache_misses, self._ask_tokenizer([words[i] for i in cache_misses])
        ):
            encoded_words[i] = packed_ids
            if len(self._known) < _WORD_CACHE_SIZE:
                self._known[words[i]] = packed_ids
        offsets = (
            lengths_to_offsets(np.fromiter(map(len, encoded_words), np.int64))
            // ID_TYPE.itemsize
        )
        return TokenIds(np.frombuffer(b"".join(encoded_words), ID_TYPE), offsets)

    def _ask_tokenizer(self, words: list[bytes]) -> list[bytes]:
        """Tokenize all words in one call, then split the ids per word by cumulative byte length."""
        batch = [[word.decode() for word in words]]
        (encoding,) = self._tokenizer.encode_batch_fast(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            lengths_to_offsets([len(word) for word in words]),
        )
        packed_ids, offsets = ids.tobytes(), (offsets * ID_TYPE.itemsize).tolist()
        return [packed_ids[start:end] for start, end in zip(offsets, offsets[1:])]
