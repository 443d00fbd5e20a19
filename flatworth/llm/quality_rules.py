"""Document quality filtering with two fixed rules and a decision list learned from labelled documents.

Executors run built-in expressions only, in one pass without a shuffle. The rules are learned from the
statistics of a bounded sample of the labelled documents.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    greatest,
    inline,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from flatworth.frames import alias_columns
from flatworth.llm.corpus import sample_labels, precedence, text_or_empty, select_texts
from flatworth.llm.decision_list import DecisionList, learn_decision_list
from flatworth.llm.text_statistics import bind, text_statistics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_REPORTED_STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]

# Features available to the learned rules, as (numerator, denominator) pairs of statistics.
_RATIO_FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "n_letters"),
    "letter_share": ("n_letters", "word_chars"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DecisionList:
    """Learn rules from ``labels`` (``doc_id``, and ``label`` 1 for good, 0 for bad), using at most ``max_examples``.

    The base rules apply first, so documents they reject are excluded from training. Null, conflicting and unmatched
    labels are ignored, and duplicate rows count once. With no training examples, the list keeps every document.
    """

    def build_feature_vector(statistics: Column) -> Column:
        return when(
            ~_fails_base_rules(statistics),
            array(*_compute_features(statistics).values()),
        )

    examples = select_texts(docs).join(
        broadcast(sample_labels(labels, max_examples)), "doc_id"
    )
    ratios = bind(text_statistics(col("text")), build_feature_vector)
    featurized = examples.select(
        "doc_id", "label", ratios.alias("ratios"), precedence().alias("precedence")
    )
    deduplicated = (
        featurized.groupBy("doc_id", "label")
        .agg(max_by("ratios", "precedence").alias("ratios"))
        .dropna()
    )
    # Split by feature hash so that duplicate texts cannot leak from the growing set into the pruning set.
    rows = deduplicated.select(
        "ratios", "label", (pmod(xxhash64("ratios"), lit(3)) == 0).alias("for_pruning")
    ).collect()

    feature_matrix = np.array([row.ratios for row in rows]).reshape(
        len(rows), len(_RATIO_FEATURES)
    )
    is_good = np.array([row.label for row in rows], dtype=bool)
    for_pruning = np.array([row.for_pruning for row in rows], dtype=bool)
    return learn_decision_list(
        dict(zip(_RATIO_FEATURES, feature_matrix.T)), is_good, for_pruning
    )


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return each row's ``doc_id``, main statistics, ``base_failed``, ``kept`` and the learned ``rule`` that matched.

    A text fails the base rules if it has under 50 words or more than half of them are in repeated trigrams, so null
    and empty texts fail. Otherwise ``rules`` determine the result. Long texts are not truncated, rows with null or
    duplicate ids are evaluated normally, extra columns are ignored, and empty input produces empty output.
    """
    evaluated = select_texts(docs).select(
        "doc_id", _quality_verdict(col("text"), rules).alias("judgement")
    )
    return evaluated.select("doc_id", inline(array("judgement")))


def filter_by_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` marks as kept, preserving all columns."""
    return docs.where(_quality_verdict(text_or_empty(), rules)["kept"])


def _fails_base_rules(statistics: Column) -> Column:
    n_words = statistics["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _compute_features(statistics: Column) -> dict[str, Column]:
    return {
        name: statistics[num] / greatest(statistics[denom], lit(1))
        for name, (num, denom) in _RATIO_FEATURES.items()
    }


def _quality_verdict(text: Column, rules: DecisionList) -> Column:
    def apply_rules(statistics: Column) -> Column:
        base_failed = _fails_base_rules(statistics)
        decision = rules.decide(_compute_features(statistics))
        verdicts = {
            "base_failed": base_failed,
            "kept": ~base_failed & decision["verdict"],
            "rule": decision["rule"],
        }
        return struct(
            *alias_columns(
                {name: statistics[name] for name in _REPORTED_STATISTICS} | verdicts
            )
        )

    return bind(bind(text, text_statistics), apply_rules)
