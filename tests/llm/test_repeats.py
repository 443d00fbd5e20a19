"""Test phrase and byte deduplication, suffix arrays and anchor selection against brute-force references."""

import random
import re
from collections import defaultdict
from contextlib import nullcontext
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from flatworth.llm.byte_dedup import maximal_repeats, remove_repeated_bytes
from flatworth.llm.corpus import assign_hash_groups
from flatworth.llm.excerpts import find_recurring_excerpts
from flatworth.llm.phrase_dedup import remove_repeated_phrases
from flatworth.llm.suffix_array import EnhancedSuffixArray
from flatworth.llm.texts import Texts, Words
from flatworth.llm.windows import SlidingWindows
from tests.llm import by_hand
from tests.llm.support import (
    EDGE_CASE_CORPUS,
    EDGE_CASE_ROWS,
    PASSAGE,
    as_if_large,
    documents,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows

small_alphabet_texts = st.lists(
    st.text("ab\0", min_size=1, max_size=25).map(str.encode), min_size=1, max_size=5
)


def make_repetitive_corpus() -> dict[int, str]:
    """Build a roughly equal mix of texts sharing a passage, edited copies and texts with a two-word vocabulary."""
    rng, corpus = random.Random(3), {}
    for doc_id in rng.sample(range(100, 900), 150):
        edited_words = [
            generate_text(doc_id, 1) if rng.random() < 0.04 else word
            for word in generate_text(0, 90).split()
        ]
        text_with_passage = f"{generate_text(doc_id, 9)} {PASSAGE[: rng.randint(90, 300)]} {generate_text(doc_id + 1000, 5)}"
        corpus[doc_id] = [
            text_with_passage,
            " ".join(edited_words),
            " ".join(rng.choices(["a", "bc"], [9, 1], k=50)),
        ][doc_id % 3]
    return corpus


@pytest.fixture(params=["small", "as if large"])
def corpus(request, spark):
    """Yield the texts keyed by document ID, and a DataFrame that also includes null and duplicate IDs."""
    with as_if_large(spark) if request.param == "as if large" else nullcontext():
        yield EDGE_CASE_CORPUS | make_repetitive_corpus(), documents(
            spark, [*EDGE_CASE_ROWS, *make_repetitive_corpus().items()]
        )


@given(
    st.lists(
        st.none()
        | st.text(" \n\x0b\x1c\u00a0aé", max_size=12)
        | st.text("ab", min_size=40),
        max_size=6,
    )
)
def test_word_splitting_and_hashing_match_string_semantics(texts):
    words = Words.of(pa.array(texts, pa.string()))
    expected = [by_hand.split_words(text) for text in texts]
    assert words.spaced().texts.to_arrow().to_pylist() == [
        "".join(f"{w} " for w in row).encode() for row in expected
    ]
    pairs = set(zip(sum(expected, []), words.hashes().tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len({word_hash for _, word_hash in pairs})


@pytest.mark.parametrize("width", [2, 9, 21])
def test_each_window_has_one_content_defined_anchor(width):
    rng = random.Random(width)
    texts = [
        "".join(rng.choices("ab", [5, 1], k=length))
        for length in (0, width - 1, width, 40_000, 1, 30_000)
    ]
    windows = SlidingWindows(width, "bytes")
    units = windows.units(pa.array(texts))
    anchors, starts = {}, []
    for first, end, anchor in zip(*windows.anchor_runs(units)):
        for start in range(first, end):
            starts.append(start)
            assert (
                anchors.setdefault(
                    units.values[start : start + width].tobytes(), anchor
                )
                == anchor
            )
    assert starts == [
        offset
        for first, end in pairwise(units.offsets)
        for offset in range(first, end - width + 1)
    ]


@settings(deadline=None)
@given(small_alphabet_texts, st.integers(1, 6))
def test_suffix_array_finds_all_maximal_repeats_and_occurrences(strings, min_length):
    suffix_array = EnhancedSuffixArray.of(Texts.of(pa.array(strings)))
    positions = [
        (row, start)
        for row, string in enumerate(strings)
        for start in range(len(string))
    ]
    suffixes = [
        strings[row][start:] for row, start in np.array(positions)[suffix_array.starts]
    ]
    assert suffixes == sorted(strings[row][start:] for row, start in positions)
    assert suffix_array.common.tolist() == [
        len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    repeats = [
        (
            suffixes[first][:length],
            {positions[start] for start in suffix_array.starts[first:end]},
        )
        for first, end, length in zip(*suffix_array.maximal_repeats(min_length))
    ]
    assert sorted(repeats) == sorted(
        by_hand.maximal_repeats(strings, min_length).items()
    )


def test_removes_repeated_phrases_and_records_their_source(corpus):
    texts, docs = corpus
    rows = remove_repeated_phrases(docs).collect()
    assert_same_rows(
        [row[:4] for row in rows], by_hand.without_repeated_phrases(texts, 20)
    )
    words = {doc_id: by_hand.split_words(text) for doc_id, text in texts.items()}
    for row in rows:
        for start, length, source, source_start in row.occurrences:
            assert (source, source_start) < (row.doc_id, start) and length >= 20
            assert (
                words[row.doc_id][start : start + length]
                == words[source][source_start : source_start + length]
            )


def test_fully_removes_passage_exceeding_pattern_length_limit(spark):
    texts = {
        1: generate_text(1, 5000),
        2: f"{generate_text(2, 3)} {generate_text(1, 5000)}",
        3: "again " * 21,
    }
    deduped_df = remove_repeated_phrases(documents(spark, texts.items())).drop(
        "occurrences"
    )
    assert_same_rows(
        deduped_df,
        [
            (1, texts[1], 5000, 0),
            (2, generate_text(2, 3), 5003, 5000),
            (3, "again", 21, 20),
        ],
    )


def test_removes_bytes_duplicated_from_earlier_documents(corpus):
    texts, docs = corpus
    deduped_df = remove_repeated_bytes(docs).withColumn("spans", size("spans"))
    assert_same_rows(deduped_df, by_hand.without_repeated_bytes(texts, 50))


def test_deduplicates_long_periodic_texts_without_enumerating_nested_repeats(spark):
    texts = dict(
        enumerate(
            [
                "-" * 100_000,
                "buy now " * 20_000,
                "ab" * 12_000,
                f"{generate_text(1, 300)} " * 30,
            ]
            * 2
        )
    )
    docs = documents(spark, texts.items())
    deduped_df = remove_repeated_bytes(docs).withColumn("spans", size("spans"))
    assert_same_rows(deduped_df, by_hand.without_repeated_bytes(texts, 50))
    assert_same_rows(
        remove_repeated_phrases(docs).drop("occurrences"),
        by_hand.without_repeated_phrases(texts, 20),
    )


def test_repeat_groups_include_non_adjacent_occurrences(spark):
    inner = generate_text(1, 12)
    outer = f"{generate_text(1, 12)}+{generate_text(2, 3)}"
    texts = {
        1: f"A{outer}A",
        2: f"B{inner}B",
        3: f"C{outer}CD{inner}D",
        4: generate_text(4, 20),
        5: generate_text(4, 20),
    }
    groups = defaultdict(set)
    for row in maximal_repeats(documents(spark, texts.items())).collect():
        substring = texts[row.doc_id].encode()[row.start : row.start + row.length]
        groups[row.repeat_id, substring, row.n_occurrences, row.first_doc_id].add(
            (row.doc_id, row.start)
        )
    expected = by_hand.maximal_repeats(
        [b"", *(text.encode() for text in texts.values())], 50
    )
    assert sorted((*key[1:], positions) for key, positions in groups.items()) == sorted(
        (substring, len(positions), min(positions)[0], positions)
        for substring, positions in expected.items()
    )


def test_repeat_groups_are_complete_and_cover_all_repeated_windows(corpus):
    texts, docs = corpus
    doc_bytes = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    windows = defaultdict(set)
    groups = defaultdict(list)
    for doc_id, text in doc_bytes.items():
        for start in range(len(text) - 49):
            windows[text[start : start + 50]].add((doc_id, start))
    for repeat_id, length, count, first_doc_id, doc_id, start in collect_rows(
        maximal_repeats(docs)
    ):
        groups[
            repeat_id, doc_bytes[doc_id][start : start + length], count, first_doc_id
        ].append((doc_id, start))

    assert (
        len(groups)
        == len({key[0] for key in groups})
        == len({key[1] for key in groups})
    )
    for (_, substring, count, first_doc_id), positions in groups.items():
        expected = sorted(
            pos
            for pos in windows[substring[:50]]
            if doc_bytes[pos[0]].startswith(substring, pos[1])
        )
        assert (sorted(positions), count, first_doc_id) == (
            expected,
            len(expected),
            expected[0][0],
        )
        for shift in (-1, len(substring)):
            assert (
                len(
                    {
                        doc_bytes[doc_id][offset + shift : offset + shift + 1] or doc_id
                        for doc_id, offset in positions
                    }
                )
                > 1
            )
    covered_windows = {
        substring[start : start + 50]
        for _, substring, _, _ in groups
        for start in range(len(substring) - 49)
    }
    assert covered_windows == {
        window for window, positions in windows.items() if len(positions) > 1
    }


def test_long_duplicate_and_nested_passage_form_one_group_each(spark):
    passage = f"<{generate_text(1, 400)}>"
    duplicated_text = f"{generate_text(2, 6000)}{passage}{generate_text(3, 6000)}"
    texts = {
        1: f"A{duplicated_text}A",
        2: f"BB{duplicated_text}B",
        **dict.fromkeys(range(10, 110), passage),
    }
    expected = [
        (len(substring), count, 1, doc_id, match.start())
        for substring, count in ((duplicated_text.encode(), 2), (passage.encode(), 102))
        for doc_id, text in texts.items()
        for match in re.finditer(re.escape(substring), text.encode())
    ]
    assert_same_rows(
        maximal_repeats(documents(spark, texts.items())).drop("repeat_id"), expected
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, ""), (3, PASSAGE)]], ids=["no rows", "no repeats"]
)
def test_corpus_without_repeats_has_no_groups(spark, rows):
    assert maximal_repeats(documents(spark, rows)).isEmpty()


def test_phrase_shared_by_all_documents_does_not_cause_skew(spark):
    docs = documents(
        spark,
        [
            (n, f"{generate_text(n, 9)} {PASSAGE[:45]} {generate_text(n + 999, 9)}")
            for n in range(400)
        ],
    )
    with as_if_large(spark):
        excerpts = find_recurring_excerpts(
            assign_hash_groups(docs), SlidingWindows(50, "bytes")
        ).rows
    assert excerpts.groupBy("home").count().agg(F.max("count")).first()[0] <= 10


@pytest.mark.parametrize("operator", [remove_repeated_phrases, remove_repeated_bytes])
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["no rows", "no text"])
def test_deduplication_handles_empty_input(spark, operator, rows):
    assert_same_rows(
        operator(documents(spark, rows)).select("doc_id", "n_removed"),
        [(row[0], 0) for row in rows],
    )
