"""Test the predefined corpus plans on sample data against brute-force references and held-out labels."""

import pytest

from flatworth.llm import plans
from tests.llm import by_hand
from tests.support import assert_same_rows, collect_rows, get_sample_data_dir


@pytest.fixture(scope="module")
def data():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="module")
def corpus(spark, data):
    return dict(
        collect_rows(plans.read_corpus_table(spark, data).select("doc_id", "text"))
    )


def replace_text_with_digests(rows):
    return [(doc_id, *counts, by_hand.sha256(text)) for doc_id, text, *counts in rows]


def test_repeated_phrases(spark, data, corpus):
    expected = replace_text_with_digests(by_hand.without_repeated_phrases(corpus, 20))
    assert_same_rows(plans.repeated_phrases(spark, data), expected)


def test_repeated_bytes(spark, data, corpus):
    expected = replace_text_with_digests(by_hand.without_repeated_bytes(corpus, 50))
    assert_same_rows(plans.repeated_bytes(spark, data), expected)


def test_near_duplicate_groups(spark, data, corpus):
    assert_same_rows(
        plans.near_duplicate_groups(spark, data), by_hand.near_duplicates(corpus)
    )


def test_benchmark_contamination(spark, data, corpus):
    items = [
        row.text.lower()
        for row in plans.read_corpus_table(spark, data, "benchmark").collect()
    ]
    expected = [
        (doc_id, any(item in text.lower() for item in items))
        for doc_id, text in corpus.items()
    ]
    assert_same_rows(
        plans.benchmark_contamination(spark, data).drop("matches"), expected
    )


def test_packing_and_sharding_preserve_token_count(spark, data, corpus):
    n_tokens = sum(
        len(by_hand.tokenize(plans.standard_vocabulary().path, text))
        for text in corpus.values()
    )
    assert collect_rows(plans.packed_pieces(spark, data).groupBy().sum("length")) == [
        (n_tokens,)
    ]
    assert collect_rows(
        plans.training_shards(spark, data).groupBy().sum("n_tokens")
    ) == [(n_tokens,)]


def test_pseudonymization_changes_only_texts_with_pii(spark, data, corpus):
    rows = plans.pseudonymized_texts(spark, data).collect()
    assert all(
        (row.text != corpus[row.doc_id]) == (row.n_replaced > 0) >= ("@" in row.text)
        for row in rows
    )
    assert len(rows) == len(corpus) and any(row.n_replaced for row in rows)


def test_quality_verdicts_match_labels(spark):
    data = get_sample_data_dir("sf0.01")
    labeled_df = plans.quality_verdicts(spark, data).join(
        plans.read_labels(spark, data, "quality"), "doc_id"
    )
    assert (
        labeled_df.where("NOT base_failed")
        .selectExpr("avg(int(kept = (label = 1)))")
        .first()[0]
        > 0.95
    )


def test_toxicity_f1_on_held_out_labels(spark):
    data = get_sample_data_dir("sf0.1")
    labels = plans.read_labels(spark, data, "toxic")
    held_out_df = (
        plans.toxicity_scores(spark, data).where("held_out").join(labels, "doc_id")
    )
    assert (
        held_out_df.selectExpr(
            "2 * sum(label * predicted) / sum(label + predicted)"
        ).first()[0]
        > 0.9
    )
