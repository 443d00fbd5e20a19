"""Test token IDs against the reference tokenizer, and best-fit packing against a linear search."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flatworth.llm.best_fit import pack_best_fit
from flatworth.llm.packing import pack_documents, build_packed_sequences
from flatworth.llm.plans import standard_vocabulary
from flatworth.llm.tokens import Vocabulary
from tests.llm.by_hand import tokenize
from tests.llm.support import EDGE_CASE_CORPUS, EDGE_CASE_ROWS, documents, generate_text

TEXT_FRAGMENTS = [
    *" \n\t\x1c\x00\x85\u00a0\u1680\u2003\u205f\u3000aZ7é🏠.,'",
    "  ",
    "so\n",
    "'s",
    " the",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=15).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_token_ids_match_reference_tokenizer(name, texts):
    vocabulary = Vocabulary.installed(name)
    token_ids, offsets = vocabulary.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == [
        tokenize(vocabulary.path, t) for t in texts
    ]


@given(st.sampled_from([1, 7, 16]), st.lists(st.integers(1, 16), max_size=60))
def test_best_fit_selects_fullest_bin_with_enough_space(capacity, raw_lengths):
    lengths, bin_loads = [min(length, capacity) for length in raw_lengths], []
    for length, (bin_id, offset) in zip(
        lengths, pack_best_fit(lengths, capacity), strict=True
    ):
        assert offset == max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        bin_loads += [0] * (offset == 0)
        assert bin_loads[bin_id] == offset
        bin_loads[bin_id] += length


def test_sequences_contain_each_token_once_with_high_utilization(spark):
    corpus = (
        EDGE_CASE_CORPUS
        | {n: generate_text(n, n % 45) for n in range(100, 700)}
        | {12: " the" * 127, 13: " the" * 128}
    )
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            *(row for row in corpus.items() if row[0] not in EDGE_CASE_CORPUS),
        ],
    )
    vocabulary = standard_vocabulary()
    placements = pack_documents(docs, vocabulary, capacity=128, shard_pieces=500)
    sequences = {
        row.sequence_id: row.ids
        for row in build_packed_sequences(docs, placements, vocabulary).collect()
    }

    expected = {
        doc_id: tokenize(vocabulary.path, text) for doc_id, text in corpus.items()
    }
    unpacked = {}
    for doc_id, piece, start, length, checksum, sequence_id, offset in sorted(
        placements.collect()
    ):
        token_ids = sequences[sequence_id][offset : offset + length]
        doc_tokens = unpacked.setdefault(doc_id, [])
        assert (start, checksum) == (
            len(doc_tokens),
            zlib.crc32(np.array(token_ids, "<u4")),
        )
        assert piece == -(-start // 128) and (length == 128 or piece == 0)
        doc_tokens += token_ids
    n_tokens = sum(map(len, expected.values()))
    assert unpacked == expected and sum(map(len, sequences.values())) == n_tokens
    assert (
        max(map(len, sequences.values())) == 128
        and len(sequences) <= 1.02 * n_tokens / 128
    )


def test_empty_corpus_produces_no_placements(spark):
    assert pack_documents(documents(spark, []), standard_vocabulary()).isEmpty()
