"""Test block-max WAND against exhaustive scoring, and contamination detection on synthetic benchmark items."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import inline, lit

from flatworth.llm.arrays import lengths_to_offsets
from flatworth.llm.bm25 import Bm25Index
from flatworth.llm.decontamination import (
    find_contamination,
    parse_benchmark_items,
    filter_uncontaminated_documents,
)
from flatworth.session import BROADCAST_BYTES_CONF, setting
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, frame, get_physical_plan

ITEM = {"item_id": "bigint", "question": "string", "answer": "string"}


def compute_relative_bm25(entries, queries):
    doc_freq = Counter(term for entry in entries for term in set(entry))
    mean_length = np.mean([*map(len, entries)])
    for entry_id, entry in enumerate(entries):
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / mean_length)
        weights = {
            term: np.log(
                1 + (len(entries) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            * tf
            / (tf + length_norm)
            for term, tf in Counter(entry).items()
        }
        for query_id, query in enumerate(queries):
            yield query_id, entry_id, sum(
                weights.get(term, 0) for term in set(query)
            ) / sum(weights.values())


@pytest.mark.parametrize(
    ("threshold", "block_size"), [(0.1, 1), (0.4, 2), (0.4, 16), (0.9, 5)]
)
@pytest.mark.parametrize("blocks_at_once", [50, 1 << 20])
def test_retrieves_all_entries_above_threshold(
    threshold, block_size, blocks_at_once, monkeypatch
):
    monkeypatch.setattr("flatworth.llm.bm25._BLOCKS_AT_ONCE", blocks_at_once)
    rng = np.random.default_rng(block_size)
    entries = [(rng.zipf(1.3, rng.integers(1, 15)) % 300).tolist() for _ in range(150)]
    queries = [
        (rng.zipf(1.2, rng.integers(0, 40)) % 400).tolist() for _ in range(100)
    ] + entries[:9]
    index = Bm25Index(
        np.array(sum(entries, [])),
        np.array([*map(len, entries)]),
        threshold,
        block_size,
    )
    offsets = lengths_to_offsets([*map(len, queries)])
    hits = index.search(np.array(sum(queries, [])), offsets[:-1], offsets[1:])
    assert_same_rows(
        hits,
        [hit for hit in compute_relative_bm25(entries, queries) if hit[2] >= threshold],
    )


def test_detects_quoted_items_at_any_offset_without_false_positives(spark, either_size):
    question = generate_text(901, 30)
    answer = generate_text(902, 10)
    essay = generate_text(903, 300)
    items = [
        (1, question, answer),
        (1, question, answer),
        (2, question, answer),
        (3, essay, None),
    ]
    items += [
        (None, None, generate_text(904, 9)),
        (4, "Two", "words"),
        (5, None, None),
        (6, "", " "),
    ]
    items += [(7, "Why is that?", generate_text(905, 20))]
    edited = " ".join(
        "changed" if position == 12 else word
        for position, word in enumerate(question.split())
    )
    item_ids_by_text = {
        **{
            f"{generate_text(size, size)} {question}? {answer}. {generate_text(1, 70)}": [
                1,
                2,
            ]
            for size in range(0, 200, 13)
        },
        f"«{question.upper().replace(' ', ',\u00a0')}» — {answer}": [1, 2],
        f"{edited} The answer is {answer}": [1, 2],
        f"{question} {generate_text(2, 10)}": [1, 2],
        f"{generate_text(3, 20_000)} {essay}": [3],
        generate_text(904, 9): [None],
        generate_text(905, 20): [7],
        "Why is that?": [],
        " ".join(sorted(f"{question} {answer}".split())): [],
        f"{generate_text(4, 30)} {answer}": [],
        " ".join(essay.split()[:70]): [],
    }
    docs = documents(spark, [*EDGE_CASE_ROWS, *enumerate(item_ids_by_text, 100)])
    result_df = find_contamination(docs, frame(spark, ITEM, items))
    expected = [(doc_id, False, []) for doc_id, _ in EDGE_CASE_ROWS]
    expected += [
        (doc_id, bool(item_ids), item_ids)
        for doc_id, item_ids in enumerate(item_ids_by_text.values(), 100)
    ]
    assert_same_rows(
        result_df.selectExpr("doc_id", "contaminated", "matches.item_id"), expected
    )


@pytest.mark.parametrize("limit", [4000, 1 << 20])
def test_single_and_multi_pass_filtering_keep_same_rows(spark, limit):
    items = frame(
        spark,
        ITEM,
        [
            (seed, generate_text(seed, 20), generate_text(-seed, 10))
            for seed in range(900, 912)
        ],
    )
    contaminated_rows = [
        (
            None if seed % 2 else 6,
            f"{generate_text(seed, 20)} {generate_text(-seed, 10)}",
        )
        for seed in range(900, 912)
    ]
    docs = documents(spark, [*EDGE_CASE_ROWS, *contaminated_rows * 3]).withColumn(
        "digest", lit("other")
    )
    with setting(spark, BROADCAST_BYTES_CONF, str(limit)):
        filtered_df = filter_uncontaminated_documents(docs, items)
    assert filtered_df.columns == docs.columns and (
        "EvalPython" in get_physical_plan(filtered_df)
    ) == (limit > 4000)
    assert_same_rows(filtered_df.select("doc_id", "text"), EDGE_CASE_ROWS)


def test_scores_are_independent_of_pass_count(spark):
    rows = [
        (
            seed,
            f"{generate_text(seed % 3, 6)} {generate_text(seed, 15 + seed % 9)}",
            generate_text(-seed, 10),
        )
        for seed in range(900, 912)
    ]
    docs = documents(
        spark,
        [
            (seed, f"{question.split(' ', 4)[4]} {answer}")
            for seed, question, answer in rows
        ],
    )
    items = frame(spark, ITEM, rows)
    single_pass_matches = (
        find_contamination(docs, items).select("doc_id", inline("matches")).collect()
    )
    assert len(single_pass_matches) == len(rows) and all(
        match.bm25 < 0.99 for match in single_pass_matches
    )
    with setting(spark, BROADCAST_BYTES_CONF, "6000"):
        assert_same_rows(
            find_contamination(docs, items).select("doc_id", inline("matches")),
            single_pass_matches,
        )


def test_splits_items_at_last_question_mark_or_middle_word_boundary(spark):
    parts_by_text = {
        "Who? Or why? Me.": ("Who? Or why?", " Me."),
        "one twenty three": ("one twenty", " three"),
        None: ("", ""),
    }
    items = parse_benchmark_items(
        frame(spark, {"item_id": "bigint", "text": "string"}, enumerate(parts_by_text))
    )
    assert_same_rows(
        items,
        [(item_id, *parts) for item_id, parts in enumerate(parts_by_text.values())],
    )


def test_empty_tables(spark):
    assert_same_rows(
        find_contamination(documents(spark, [(1, "text")]), frame(spark, ITEM, [])),
        [(1, False, [])],
    )
    assert find_contamination(
        documents(spark, []), frame(spark, ITEM, [(1, generate_text(1, 9), "")])
    ).isEmpty()
