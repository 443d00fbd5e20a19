"""Test the block-max index against brute-force search, and toxicity scoring on held-out documents."""

import random

import numpy as np
import pytest

from flatworth.llm.arrays import lengths_to_offsets
from flatworth.llm.cosine_index import CosineIndex, SparseVectors
from flatworth.llm.toxicity import (
    fit_logistic_calibration,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import LABEL, EDGE_CASE_ROWS, documents, generate_text
from tests.support import frame

# Synthetic placeholders for abusive words.
TOXIC_WORDS = ["grumpfle", "snarkwit", "Blörg", "dunderpate"]


def test_index_finds_exact_nearest_neighbors_and_prunes_blocks(monkeypatch):
    counts = np.random.default_rng(0).poisson(0.06, (2000, 40))
    idf = np.linspace(1, 3, 40)
    n_other_terms = np.arange(2000) % 3
    rows, terms = np.nonzero(counts)
    vectors = SparseVectors(
        terms,
        counts[rows, terms],
        lengths_to_offsets(np.count_nonzero(counts, axis=1)),
        n_other_terms,
    ).tf_idf(idf)
    dense = (counts > 0) * (1 + np.log(np.maximum(counts, 1))) * idf
    dense /= np.maximum(np.sqrt(np.square(dense).sum(axis=1) + n_other_terms), 1e-9)[
        :, None
    ]

    index = CosineIndex(vectors, 40, block_size=16)
    scored_batches = []
    n_candidates = 0
    original_score = index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda *args: scored_batches.append(original_score(*args))
        or scored_batches[-1],
    )
    for row in range(300):
        cosines = (dense @ dense[row]).round(9)
        expected = [
            candidate
            for candidate in np.argsort(-cosines, stable=True)[:7]
            if cosines[candidate] > 0
        ]
        neighbors, similarities = index.nearest(*vectors.at(row), 7)
        assert (
            neighbors.tolist() == expected
            and similarities.tolist() == pytest.approx(cosines[expected])
        )
        n_candidates += np.count_nonzero(cosines)
    assert sum(len(rows) for rows, _ in scored_batches) < n_candidates / 2


def test_calibration_recovers_logistic_coefficients():
    rng = np.random.default_rng(1)
    votes = rng.normal(0, 2, 20_000)
    labels = rng.random(len(votes)) < 1 / (1 + np.exp(1 - 0.5 * votes))
    assert fit_logistic_calibration(votes, labels.astype(int)) == pytest.approx(
        (0.5, -1), abs=0.05
    )


def test_classifies_held_out_documents_with_evidence(spark):
    rng = random.Random(2)
    rows = [
        (
            n,
            f"{generate_text(n, 40)} {', '.join(rng.choices(TOXIC_WORDS, k=3 * (n % 5 == 0)))}!",
        )
        for n in range(100, 500)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(100, 400)] + [
        (None, 1),
        (1, 0),
        (2, None),
        (6, 0),
        (6, 0),
        (7, 3),
    ]
    long_texts = [
        (500, f"{generate_text(0, 20_000)} {' '.join(TOXIC_WORDS * 400)}"),
        (501, f"{generate_text(0, 20_000)} BLÖRG"),
    ]
    docs = documents(spark, [*EDGE_CASE_ROWS, *rows, *long_texts])
    scores = score_toxicity(
        docs, fit_toxicity(docs, frame(spark, LABEL, labels))
    ).collect()
    assert len(scores) == docs.count()
    for doc_id, score, evidence in scores:
        is_toxic = doc_id in range(100, 501, 5)
        assert 0.9 < score <= 1 if is_toxic else 0 <= score < 0.1, (doc_id, score)
        assert [(example_id % 5, label) for example_id, label, _ in evidence] == [
            (0, 1)
        ] * 5 * (is_toxic or doc_id == 501)
        assert evidence == sorted(
            evidence, key=lambda example: (-example.similarity, example.example_id)
        )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "a text")]], ids=["no rows", "no labels"]
)
def test_scores_default_to_one_half_without_labeled_examples(spark, rows):
    docs = documents(spark, rows)
    scores = score_toxicity(docs, fit_toxicity(docs, frame(spark, LABEL, [])))
    assert sorted(map(tuple, scores.collect())) == [
        (doc_id, 0.5, []) for doc_id, _ in rows
    ]
