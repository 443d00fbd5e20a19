"""Ordered if-then rules over numeric features, learned by sequential covering and run as one CASE expression.

The learner follows IREP (Fürnkranz and Widmer, 1994): grow a conjunction on two thirds of the examples, prune it
on the other third, remove the examples it covers, and repeat while the rules are significantly better than chance.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, struct, when

Features = Mapping[str, Column] | Mapping[str, np.ndarray]

_STANDARD_ERRORS = 2.0


@dataclass(frozen=True)
class Threshold:
    """A predicate of the form ``feature > value`` or ``feature <= value``."""

    feature: str
    above: bool
    value: float

    def holds(self, features: Features):
        """Evaluate the predicate on Spark columns or NumPy arrays."""
        return (
            features[self.feature] > self.value
            if self.above
            else features[self.feature] <= self.value
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds, and the label predicted for examples that satisfy all of them."""

    thresholds: tuple[Threshold, ...]
    verdict: bool

    def holds(self, features: Features):
        """Evaluate the conjunction on Spark columns or NumPy arrays."""
        return reduce(
            operator.and_, (threshold.holds(features) for threshold in self.thresholds)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.thresholds))


@dataclass(frozen=True)
class DecisionList:
    """A classifier that applies the first matching rule, or predicts ``default`` if none matches."""

    rules: Sequence[Rule] = ()
    default: bool = True

    def decide(self, features: Mapping[str, Column]) -> Column:
        """Return a struct of the predicted ``verdict`` and the matching ``rule`` as text (null for the default)."""
        case_expr = when(lit(False), None)
        for rule in self.rules:
            case_expr = case_expr.when(
                rule.holds(features), _decision_struct(rule.verdict, str(rule))
            )
        return case_expr.otherwise(_decision_struct(self.default, None))

    def __str__(self) -> str:
        return "\n".join(
            [
                *(f"if {rule}: {rule.verdict}" for rule in self.rules),
                f"else: {self.default}",
            ]
        )


def learn_decision_list(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    pruning_mask: np.ndarray,
    max_thresholds: int = 4,
    min_coverage: float = 0.001,
) -> DecisionList:
    """Learn rules for the minority class, each covering at least a ``min_coverage`` fraction of the examples.

    ``labels`` and ``pruning_mask`` are boolean. The default prediction is true for empty input or balanced classes.
    """
    default = bool(2 * labels.sum() >= len(labels))
    is_target, uncovered, rules = (
        labels != default,
        np.ones(len(labels), dtype=bool),
        [],
    )
    while thresholds := _grow_rule(
        features, is_target, uncovered & ~pruning_mask, max_thresholds
    ):
        prefixes = [
            Rule(thresholds[:length], not default)
            for length in range(1, len(thresholds) + 1)
        ]
        rule = max(
            prefixes,
            key=lambda prefix: _net_hits(
                is_target[prefix.holds(features) & uncovered & pruning_mask]
            ),
        )
        covered = rule.holds(features) & uncovered
        n_covered = int(covered.sum())
        is_significant = _net_hits(is_target[covered]) >= _STANDARD_ERRORS * math.sqrt(
            n_covered
        )
        if (
            not is_significant
            or _net_hits(is_target[covered & pruning_mask]) < 0
            or n_covered < min_coverage * len(labels)
        ):
            break
        rules.append(rule)
        uncovered &= ~covered
    return DecisionList(tuple(rules), default)


def _decision_struct(verdict: bool, rule: str | None) -> Column:
    return struct(lit(verdict).alias("verdict"), lit(rule).cast("string").alias("rule"))


def _net_hits(hits: np.ndarray) -> int:
    return 2 * int(hits.sum()) - len(hits)


def _grow_rule(
    features: Mapping[str, np.ndarray],
    is_target: np.ndarray,
    covered: np.ndarray,
    max_thresholds: int,
) -> tuple[Threshold, ...]:
    """Greedily add the highest-gain threshold until the rule covers only examples of the target class."""
    thresholds = []
    while (
        len(thresholds) < max_thresholds
        and is_target[covered].any()
        and not is_target[covered].all()
    ):
        candidates = [
            _find_best_threshold(name, above, values[covered], is_target[covered])
            for name, values in features.items()
            for above in (True, False)
        ]
        gain, threshold = max(candidates, key=operator.itemgetter(0))
        if gain <= 0:
            break
        thresholds.append(threshold)
        covered = covered & threshold.holds(features)
    return tuple(thresholds)


def _find_best_threshold(
    name: str, above: bool, values: np.ndarray, is_target: np.ndarray
) -> tuple[float, Threshold | None]:
    """Find the split between adjacent feature values that maximizes FOIL information gain."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return 0.0, None
    true_positives = np.cumsum(np.bincount(inverse, is_target))[:-1]
    n_covered = np.cumsum(np.bincount(inverse))[:-1]
    if above:
        true_positives = is_target.sum() - true_positives
        n_covered = len(values) - n_covered
    gains = true_positives * (
        np.log2(np.maximum(true_positives, 1) / n_covered) - math.log2(is_target.mean())
    )
    split_idx = int(gains.argmax())
    return float(gains[split_idx]), Threshold(
        name, above, float(unique_values[split_idx] + unique_values[split_idx + 1]) / 2
    )
