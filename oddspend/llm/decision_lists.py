"""Ordered threshold rules, learned by sequential covering with reduced-error pruning (Cohen, 1995)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Features = Mapping[str, np.ndarray] | Mapping[str, Column]


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features) -> np.ndarray | Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions, evaluated on NumPy arrays during training and on Spark columns at inference."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Features) -> np.ndarray | Column:
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null if none matches."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def _find_best_condition(
    features: Mapping[str, np.ndarray], labels: np.ndarray, indices: np.ndarray
) -> Condition | None:
    """Return the split with the highest information gain on ``indices``, midway between two adjacent values."""
    best_condition = None
    best_gain = 0.0
    num_positives = labels[indices].sum()
    for name, column in features.items():
        sorted_indices = indices[np.argsort(column[indices])]
        values = column[sorted_indices]
        splits = np.flatnonzero(np.diff(values) > 0)
        if not len(splits):
            continue
        positives_below = np.cumsum(labels[sorted_indices])[splits]
        for above, true_positives, support in (
            (True, num_positives - positives_below, len(indices) - splits - 1),
            (False, positives_below, splits + 1),
        ):
            gains = true_positives * np.log2(
                np.maximum(true_positives, 1) / support * len(indices) / num_positives
            )
            if gains.max() > best_gain:
                split = splits[gains.argmax()]
                best_condition = Condition(
                    name, above, float(values[split : split + 2].mean())
                )
                best_gain = gains.max()
    return best_condition


def _grow_rule(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    covered: np.ndarray,
    max_conditions: int,
) -> list[Condition]:
    conditions = []
    while (
        len(conditions) < max_conditions and 0 < labels[covered].sum() < covered.sum()
    ):
        condition = _find_best_condition(features, labels, np.flatnonzero(covered))
        if condition is None:
            break
        conditions.append(condition)
        covered = covered & condition.holds(features)
    return conditions


def learn_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    *,
    min_precision: float = 0.8,
    min_support: int = 3,
    max_conditions: int = 4,
    seed: int = 0,
) -> tuple[Rule, ...]:
    """Learn rules that cover the rows where ``labels`` is true, and return them in evaluation order.

    Each rule is grown on two thirds of the rows not covered by earlier rules, then pruned of trailing conditions
    that do not improve precision on the held-out third. Learning stops at the first rule that covers fewer than
    ``min_support`` rows or falls below ``min_precision`` on either the held-out rows or all remaining rows.
    """
    rng = np.random.default_rng(seed)
    rules = []
    remaining = np.ones(len(labels), bool)

    def smoothed_precision(rule: Rule) -> float:
        covered_labels = labels[held_out & rule.holds(features)]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

    while True:
        held_out = np.zeros(len(labels), bool)
        for class_mask in (labels, ~labels):
            held_out[rng.permutation(np.flatnonzero(remaining & class_mask))[2::3]] = (
                True
            )
        conditions = _grow_rule(features, labels, remaining & ~held_out, max_conditions)
        if not conditions:
            return tuple(rules)
        rule = max(
            (Rule(tuple(conditions[: last + 1])) for last in range(len(conditions))),
            key=smoothed_precision,
        )
        covered = remaining & rule.holds(features)
        meets_precision = all(
            labels[mask].sum() >= min_precision * mask.sum()
            for mask in (covered, covered & held_out)
        )
        if covered.sum() < min_support or not meets_precision:
            return tuple(rules)
        # Keep only the last threshold per feature and direction, since it implies the earlier ones.
        rules.append(
            Rule(
                tuple(
                    {
                        (condition.feature, condition.above): condition
                        for condition in rule.conditions
                    }.values()
                )
            )
        )
        remaining &= ~covered
