"""Test near-duplicate detection against an all-pairs reference, and its individual steps."""

import itertools
import random
import re
from contextlib import nullcontext

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from flatworth.llm.components import connected_components
from flatworth.llm.linking import build_spanning_forest
from flatworth.llm.minhash import MinHashScheme
from flatworth.llm.near_dedup import find_near_duplicates
from flatworth.llm.prefix_filter import find_candidate_links
from flatworth.session import TASK_ROWS_CONF, setting
from tests.llm import by_hand
from tests.llm.support import (
    EDGE_CASE_CORPUS,
    EDGE_CASE_ROWS,
    PASSAGE,
    documents,
    generate_text,
)
from tests.support import assert_same_rows, frame, get_physical_plan


def make_near_duplicate_corpus() -> dict[int, str]:
    """Build edited copies, a chain of overlapping texts, boilerplate-heavy texts and pairs near the threshold."""
    rng = random.Random(5)
    words = generate_text(1, 400).split()
    texts = [
        " ".join(
            f"edit{i}" if rng.random() < i / 2000 else word
            for word in generate_text(0, 120).split()
        )
        for i in range(90)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [f"{PASSAGE} {generate_text(i, i)}" for i in range(5, 35)]
    texts += [
        generate_text(seed, length)
        for seed, lengths in {500: (79, 104), 501: (78, 104)}.items()
        for length in lengths
    ]
    return dict(zip(rng.sample(range(100, 999), len(texts)), texts))


@pytest.mark.parametrize("crowds", ["small", "large", "huge"])
def test_groups_match_all_pairs_reference(spark, monkeypatch, crowds):
    docs = documents(spark, [*EDGE_CASE_ROWS, *make_near_duplicate_corpus().items()])
    if crowds == "huge":
        monkeypatch.setattr("flatworth.llm.near_dedup._HUGE", 8)
    with setting(spark, TASK_ROWS_CONF, "40") if crowds == "large" else nullcontext():
        assert_same_rows(
            find_near_duplicates(docs),
            by_hand.near_duplicates(EDGE_CASE_CORPUS | make_near_duplicate_corpus()),
        )


def test_prefix_filter_prunes_boilerplate_and_heavy_edits(spark):
    rows = [(n, f"{PASSAGE} {generate_text(n, 30)}") for n in range(50)] + [
        (50, f"{PASSAGE} {generate_text(7, 29)}")
    ]
    rows += [
        (n, f"{generate_text(0, 84)} {generate_text(n, 20)}") for n in range(60, 99)
    ]
    assert_same_rows(
        connected_components(
            find_candidate_links(documents(spark, rows), MinHashScheme())
        ).frame,
        [(50, 7)],
    )


def test_null_and_blank_texts_form_singleton_groups(spark):
    groups = find_near_duplicates(documents(spark, [(1, None), (2, None), (3, " ")]))
    assert_same_rows(groups, [(doc_id, 0, doc_id, True) for doc_id in (1, 2, 3)])


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
@pytest.mark.parametrize("n_shared", [1, 40, 75])
def test_b_bit_minhash_estimate_is_unbiased(bits, n_shared):
    scheme = MinHashScheme(bits=bits)
    full_texts, prefixes = (
        pa.array([generate_text(seed, size + 4) for seed in range(300)])
        for size in (100, n_shared)
    )
    signatures = [
        scheme.minima(scheme.shingles(texts)) for texts in (full_texts, prefixes)
    ]
    estimates = scheme.estimate(*map(scheme.packed, signatures))
    assert scheme.packed(signatures[0]).nbytes == 300 * 128 * bits // 8
    assert estimates.mean() == pytest.approx(n_shared / 100, abs=0.02)
    if n_shared == 75:
        assert estimates.min() >= scheme.least_estimate
        assert np.equal(*map(scheme.band_keys, signatures)).any(axis=1).all()


@given(
    st.lists(st.integers(0, 2), min_size=12, max_size=12),
    st.sets(st.frozensets(st.integers(0, 11), max_size=2)),
)
def test_spanning_forest_matches_components_within_each_tile(tiles, edges):
    tiles = np.sort(tiles)
    roots = build_spanning_forest(
        tiles,
        lambda *endpoints: np.array(
            [frozenset(pair) in edges for pair in zip(*endpoints)], dtype=bool
        ),
    )
    intra_tile_edges = [
        (a, b)
        for a, b in itertools.combinations(range(12), 2)
        if {a, b} in edges and tiles[a] == tiles[b]
    ]
    assert dict(enumerate(roots)) == by_hand.find_connected_components(
        range(12), intra_tile_edges
    )


def test_spanning_forest_uses_one_comparison_per_duplicate():
    compared = []
    build_spanning_forest(
        np.zeros(500, int),
        lambda left, right: compared.extend(right) or np.ones(len(left), dtype=bool),
    )
    assert len(compared) == 499


def test_connected_components_on_shuffled_chain_star_and_random_graph(spark):
    rng = random.Random(1)
    edges = [
        *itertools.pairwise(rng.sample(range(60), 60)),
        *((199, leaf) for leaf in range(100, 200)),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    expected_roots = by_hand.find_connected_components(range(300), edges)
    components_df = connected_components(
        frame(spark, {"a": "bigint", "b": "bigint"}, edges)
    ).frame
    assert_same_rows(
        components_df, [pair for pair in expected_roots.items() if pair[0] != pair[1]]
    )
    # A size estimate that grew with each iteration would stall query planning on longer chains.
    assert set(
        re.findall(
            r"sizeInBytes=[\d.]+ ?(\w+)", get_physical_plan(components_df, "cost")
        )
    ) <= {"B", "KiB"}
