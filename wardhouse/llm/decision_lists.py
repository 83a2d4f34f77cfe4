"""Learn a decision list of threshold rules by sequential covering (Fürnkranz and Widmer, ICML 1994).

Each rule is grown on two thirds of the examples, one condition at a time, and pruned on the remaining third. Covered
examples are then removed, and the next rule is learned from the rest. If a rule is rejected, its bad examples are not
used to grow later rules. Learning continues until every bad example has been covered or tried.
"""

from collections.abc import Iterator, Mapping
from math import comb
from typing import NamedTuple

import numpy as np

MAX_CONDITIONS = 4

# Minimum number of bad examples a rule must cover, and minimum fraction of covered examples that must be bad.
MIN_SUPPORT = 2
MIN_PRECISION = 0.9


class Condition(NamedTuple):
    """A threshold test on one feature: `measure > threshold` or `measure <= threshold`."""

    measure: str
    is_above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.is_above else '<='} {self.threshold}"

    def holds(self, features: Mapping):
        """Evaluate the condition on features given as NumPy arrays or Spark columns."""
        return (
            features[self.measure] > self.threshold
            if self.is_above
            else features[self.measure] <= self.threshold
        )


Rule = tuple[Condition, ...]


def learn_rules(features: Mapping[str, np.ndarray], is_bad: np.ndarray) -> list[Rule]:
    """Learn rules that identify bad examples and return them in evaluation order."""
    rules = []
    is_uncovered = np.ones(len(is_bad), bool)
    is_tried = np.zeros(len(is_bad), bool)
    while ((is_eligible := is_uncovered & ~is_tried) & is_bad).any():
        rank_in_class = np.where(
            is_bad, np.cumsum(is_eligible & is_bad), np.cumsum(is_eligible & ~is_bad)
        )
        prune_mask = is_eligible & (rank_in_class % 3 == 0)
        grow_mask = is_eligible & ~prune_mask
        unpruned_rule = _grow_rule(features, is_bad, grow_mask)
        candidates = (
            (_prune_rule(unpruned_rule, features, is_bad, prune_mask), unpruned_rule)
            if unpruned_rule
            else ()
        )
        for rule in candidates:
            covered = _coverage_mask(rule, features)
            if _is_acceptable_rule(
                covered[is_uncovered], is_bad[is_uncovered], len(rule), len(features)
            ):
                rules.append(rule)
                is_uncovered &= ~covered
                break
        else:
            is_tried |= grow_mask & is_bad & _coverage_mask(unpruned_rule, features)
    return rules


def _is_acceptable_rule(
    covered: np.ndarray, is_bad: np.ndarray, n_conditions: int, n_features: int
) -> bool:
    """Check that a rule meets the support and precision thresholds and is statistically significant.

    With randomly permuted labels, the expected number of equal-length rules that perform as well must be below one.
    Each condition has a feature, a direction and a threshold, and the last threshold is fixed by the coverage count.
    """
    n_bad = is_bad[covered].sum()
    n_covered = covered.sum()
    if n_bad < max(MIN_SUPPORT, MIN_PRECISION * n_covered):
        return False
    total_bad = is_bad.sum()
    total_good = (~is_bad).sum()
    n_tail_subsets = sum(
        comb(total_bad, k) * comb(total_good, n_covered - k)
        for k in range(n_bad, n_covered + 1)
    )
    n_rules = (2 * n_features) ** n_conditions * len(is_bad) ** (n_conditions - 1)
    return n_rules * n_tail_subsets < comb(len(is_bad), n_covered)


def _coverage_mask(rule: Rule, features: Mapping[str, np.ndarray]) -> np.ndarray:
    return np.all([condition.holds(features) for condition in rule], axis=0)


def _grow_rule(
    features: Mapping[str, np.ndarray], is_bad: np.ndarray, covered: np.ndarray
) -> Rule:
    rule = ()
    while len(rule) < MAX_CONDITIONS and 0 < is_bad[covered].sum() < covered.sum():
        splits = [
            split
            for name in features
            for split in _find_best_splits(
                name, features[name][covered], is_bad[covered]
            )
        ]
        if not splits:
            break
        rule += (max(splits)[-1],)
        covered = covered & rule[-1].holds(features)
    return rule


def _find_best_splits(
    feature: str, values: np.ndarray, is_bad: np.ndarray
) -> Iterator[tuple[float, float, Condition]]:
    """Yield (information gain, margin, condition) for the best split in each direction. Margin is the scaled gap width."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    bad_below = np.cumsum(np.bincount(inverse, is_bad))[:-1]
    total_below = np.cumsum(np.bincount(inverse))[:-1]
    counts_by_side = {
        False: (bad_below, total_below),
        True: (is_bad.sum() - bad_below, len(values) - total_below),
    }
    for is_above, (n_bad, n_total) in counts_by_side.items():
        gains = n_bad * np.log2(np.maximum(n_bad, 1) / n_total / is_bad.mean())
        if gains.max(initial=0) > 0:
            low, high = unique_values[gains.argmax() :][:2]
            margin = (high - low) / (values[~is_bad].std() + values.std() / 100)
            yield round(gains.max(), 9), margin, Condition(
                feature, is_above, _round_number_between(low, high)
            )


def _round_number_between(low: float, high: float) -> float:
    """Return a number with few significant digits from the middle half of the interval, to keep rules readable."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}e}") for digits in range(17))
    return next(
        candidate
        for candidate in candidates
        if abs(candidate - midpoint) <= (high - low) / 4
    )


def _prune_rule(
    rule: Rule,
    features: Mapping[str, np.ndarray],
    is_bad: np.ndarray,
    prune_mask: np.ndarray,
) -> Rule:
    """Return the shortest rule prefix with the best score on the held-out pruning set."""

    def score_prefix(prefix: Rule) -> float:
        covered = prune_mask & _coverage_mask(prefix, features)
        return is_bad[covered].sum() - MIN_PRECISION * covered.sum()

    return max((rule[:length] for length in range(1, len(rule) + 1)), key=score_prefix)
