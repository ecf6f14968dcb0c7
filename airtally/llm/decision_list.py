"""Ordered threshold rules, learned by sequential covering with reduced-error pruning (Cohen, 1995)."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from airtally.functions.sql import literal

Examples = Mapping[str, np.ndarray]

MIN_SUPPORT = 2
MIN_PRECISION = 0.75


@dataclass(frozen=True)
class Condition:
    """A threshold test: ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {self._operator} {self.threshold:.4g}"

    def sql(self, feature_exprs: Mapping[str, str]) -> str:
        """Render the condition as a SQL predicate on its feature's expression."""
        return f"({feature_exprs[self.feature]}) {self._operator} {literal(self.threshold)}"

    def covers(self, examples: Examples) -> np.ndarray:
        """Return a boolean mask of the examples that satisfy the condition."""
        return (examples[self.feature] > self.threshold) == self.above

    @property
    def _operator(self) -> str:
        return ">" if self.above else "<="


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules for the positive class. Examples that match no rule are classified as negative."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, feature_exprs: Mapping[str, str]) -> str:
        """Build a ``CASE`` expression that returns the first matching rule's description, or null."""
        branches = [
            f"WHEN {' AND '.join(c.sql(feature_exprs) for c in rule)} THEN {literal(' and '.join(map(str, rule)))}"
            for rule in self.rules
        ]
        return f"CASE {' '.join(branches)} END" if branches else "CAST(NULL AS STRING)"


def learn_decision_list(examples: Examples, is_positive: np.ndarray) -> DecisionList:
    """Learn rules until the next one falls below the minimum precision or support.

    Examples must be in random order. Each rule is grown on two thirds of the uncovered examples
    and pruned on the remaining third.
    """
    rules = []
    uncovered = np.ones(len(is_positive), bool)
    while (uncovered & is_positive).any():
        held_out = np.zeros(len(is_positive), bool)
        for label in (True, False):
            held_out[np.flatnonzero(uncovered & (is_positive == label))[2::3]] = True
        rule = _prune_rule(
            _grow_rule(examples, is_positive, uncovered & ~held_out),
            examples,
            is_positive,
            held_out,
        )
        covered = _coverage_mask(rule, examples, uncovered)
        eval_mask = covered & held_out if (held_out & is_positive).any() else covered
        meets_precision = (
            eval_mask.any() and is_positive[eval_mask].mean() >= MIN_PRECISION
        )
        if not rule or not meets_precision or is_positive[covered].sum() < MIN_SUPPORT:
            break
        rules.append(rule)
        uncovered &= ~covered
    return DecisionList(tuple(rules))


def _coverage_mask(rule: Rule, examples: Examples, mask: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce(
        [mask, *(condition.covers(examples) for condition in rule)]
    )


def _grow_rule(examples: Examples, is_positive: np.ndarray, mask: np.ndarray) -> Rule:
    """Greedily add the highest-gain condition until no negative example is covered or no gain remains."""
    rule = ()
    while (mask & ~is_positive).any():
        splits = [
            split
            for feature, values in examples.items()
            for split in _find_best_splits(feature, values[mask], is_positive[mask])
        ]
        gain, _, condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        rule += (condition,)
        mask = mask & condition.covers(examples)
    return rule


def _find_best_splits(
    feature: str, values: np.ndarray, is_positive: np.ndarray
) -> list[tuple]:
    """Return (FOIL gain, margin, condition) for the best threshold in each direction."""
    unique_values, value_indices = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    n_below = np.cumsum(np.bincount(value_indices))[:-1]
    n_positive_below = np.cumsum(np.bincount(value_indices, is_positive))[:-1]
    sides = {
        False: (n_positive_below, n_below),
        True: (is_positive.sum() - n_positive_below, len(values) - n_below),
    }
    splits = []
    for above, (n_positive, n_covered) in sides.items():
        gains = n_positive * np.log2(
            np.maximum(n_positive, 1) / n_covered / is_positive.mean()
        )
        low, high = unique_values[gains.argmax() :][:2]
        condition = Condition(
            feature, above, float(min((low + high) / 2, np.nextafter(high, low)))
        )
        splits.append((round(gains.max(), 9), (high - low) / values.std(), condition))
    return splits


def _prune_rule(
    rule: Rule, examples: Examples, is_positive: np.ndarray, held_out: np.ndarray
) -> Rule:
    """Drop trailing conditions that do not improve the rule's score on the held-out examples."""

    def score_prefix(prefix: Rule) -> float:
        labels = is_positive[_coverage_mask(prefix, examples, held_out)]
        return (2 * labels.sum() - len(labels)) / (len(labels) + 2)

    return max(
        (rule[:length] for length in range(1, len(rule) + 1)),
        key=score_prefix,
        default=(),
    )
