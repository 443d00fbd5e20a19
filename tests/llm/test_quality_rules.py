"""Test text statistics, decision list learning and quality filtering."""

import random

import numpy as np

from flatworth.llm.decision_list import (
    DecisionList,
    Rule,
    Threshold,
    learn_decision_list,
)
from flatworth.llm.quality_rules import (
    evaluate_quality,
    filter_by_quality,
    learn_quality_rules,
)
from tests.llm import by_hand
from tests.llm.support import LABEL, EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, frame, get_physical_plan


def test_statistics_and_base_rules(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("ab#é🏠 \n\r\u00a0", [5, 3, 1, 1, 1, 6, 3, 1, 1], k=size))
        for size in range(120)
    ]
    texts += [
        generate_text(1, 49),
        generate_text(1, 50),
        *(
            f"{generate_text(2, 15)} {generate_text(3, n_filler)} {generate_text(2, 15)}"
            for n_filler in (29, 30)
        ),
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    quality_df = evaluate_quality(documents(spark, rows), DecisionList())
    expected = [
        (doc_id, *by_hand.compute_base_statistics(text)) for doc_id, text in rows
    ]
    assert_same_rows(quality_df, [(*row, not row[-1], None) for row in expected])
    assert not any(
        operator in get_physical_plan(quality_df)
        for operator in ("Python", "Arrow", "Exchange")
    )


def test_conjunctions_are_recovered_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = {name: rng.random(6000) for name in ("a", "b", "c", "noise")}
    is_low_quality = (features["a"] > 0.9) | (features["b"] <= 0.3) & (
        features["c"] > 0.6
    )
    model = learn_decision_list(
        features, ~is_low_quality ^ (rng.random(6000) < 0.05), np.arange(6000) % 3 == 0
    )
    assert model.default and len(model.rules) <= 4
    assert (
        np.mean(
            np.any([rule.holds(features) for rule in model.rules], axis=0)
            == is_low_quality
        )
        > 0.99
    )
    assert not learn_decision_list(
        features, rng.random(6000) < 0.9, np.arange(6000) % 3 == 0
    ).rules


def test_first_matching_rule_takes_precedence(spark):
    allow, reject = (Threshold("symbols_per_word", True, limit) for limit in (2.0, 0.5))
    rules = DecisionList([Rule((allow,), True), Rule((reject,), False)])
    docs = documents(
        spark,
        [
            (count, generate_text(1, 60).replace(" ", "#" * count + " "))
            for count in (0, 1, 3)
        ],
    )
    expected = [
        (0, True, None),
        (1, False, "symbols_per_word > 0.5"),
        (3, True, "symbols_per_word > 2"),
    ]
    assert_same_rows(
        evaluate_quality(docs, rules).select("doc_id", "kept", "rule"), expected
    )


def test_learned_rules_generalize_to_unlabeled_documents(spark):
    transforms = [str.upper, lambda text: text.replace(" ", " | "), str, str, str]
    rows = [
        (doc_id, transforms[doc_id % 5](generate_text(doc_id, 80)))
        for doc_id in range(300)
    ]
    edge_case_labels = [
        (None, 0),
        (200, None),
        (201, 7),
        (202, 0),
        (202, 1),
        (3, 1),
        (999, 0),
    ]
    labels = frame(
        spark,
        LABEL,
        [(doc_id, int(doc_id % 5 > 1)) for doc_id in range(150)] + edge_case_labels,
    )
    docs = documents(spark, rows)
    filtered_df = filter_by_quality(docs, learn_quality_rules(docs, labels))
    assert filtered_df.columns == docs.columns
    assert_same_rows(
        filtered_df.select("doc_id", "text"), [row for row in rows if row[0] % 5 > 1]
    )


def test_empty_input_produces_no_rules_or_results(spark):
    rules = learn_quality_rules(documents(spark, []), frame(spark, LABEL, []))
    assert (
        rules == DecisionList()
        and evaluate_quality(documents(spark, []), rules).isEmpty()
    )
