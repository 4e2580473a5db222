"""Ordered rules that reject rows, learned by sequential covering with reduced-error pruning.

Implements IREP (Fürnkranz and Widmer, 1994) with the pruning metric of Cohen (1995).
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

Statistics = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """The predicate ``statistic > threshold`` if ``above``, otherwise ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, value: np.ndarray | Column) -> np.ndarray | Column:
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules where the first full match rejects a row. Rows that match no rule are kept."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Build a ``CASE WHEN`` that returns the first matching rule as text, or null if none match."""
        cases = when(lit(False), "")
        for rule in self.rules:
            predicate = reduce(
                lambda a, b: a & b, (c.holds(col(c.statistic)) for c in rule)
            )
            cases = cases.when(predicate, _format_rule(rule))
        return cases

    def __str__(self) -> str:
        return "\n".join(
            [*(f"reject if {_format_rule(rule)}" for rule in self.rules), "else keep"]
        )


def learn_decision_list(
    statistics: Statistics,
    is_bad: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 2,
) -> DecisionList:
    """Learn rules that reject bad rows, one rule at a time. The sample must be in random order.

    Each rule is grown on two thirds of the rows that no earlier rule covers, and pruned on the rest.
    Learning stops at the first rule that covers fewer than ``min_support`` bad rows, falls below
    ``min_precision``, or has more false positives than true positives on the holdout rows.
    """
    rules, uncovered = [], np.ones(len(is_bad), bool)
    while (uncovered & is_bad).any():
        holdout = np.zeros_like(uncovered)
        for label in (False, True):
            holdout[np.flatnonzero(uncovered & (is_bad == label))[2::3]] = True
        rule = _grow_rule(statistics, is_bad, uncovered & ~holdout)
        if not rule:
            break
        rule = _prune_rule(rule, statistics, is_bad, holdout)
        covered = _coverage_mask(rule, statistics, uncovered)
        bad_count = np.count_nonzero(is_bad[covered])
        if bad_count < max(min_support, min_precision * covered.sum()):
            break
        if _pruning_score(is_bad[covered & holdout]) < 0:
            break
        rules.append(rule)
        uncovered &= ~covered
    return DecisionList(tuple(rules))


def _grow_rule(statistics: Statistics, is_bad: np.ndarray, mask: np.ndarray) -> Rule:
    """Greedily add conditions by information gain until no good row is covered or no gain remains."""
    rule = ()
    while not is_bad[mask].all():
        candidates = (
            _find_best_condition(name, above, values[mask], is_bad[mask])
            for name, values in statistics.items()
            for above in (True, False)
        )
        gain, condition = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        rule += (condition,)
        mask = _coverage_mask(rule, statistics, mask)
    return rule


def _find_best_condition(
    name: str, above: bool, values: np.ndarray, is_bad: np.ndarray
) -> tuple[float, Condition | None]:
    order = np.argsort(-values if above else values)
    values = values[order]
    splits = np.flatnonzero(values[1:] != values[:-1])
    if not len(splits):
        return 0.0, None
    bad_counts = is_bad[order].cumsum()[splits]
    gains = bad_counts * np.log2(
        np.maximum(bad_counts, 1) / (splits + 1) / is_bad.mean()
    )
    best_split = splits[gains.argmax()]
    return gains.max(), Condition(
        name, above, _round_between(*sorted(values[best_split : best_split + 2]))
    )


def _round_between(low: float, high: float) -> float:
    """Pick a readable threshold: the value with the fewest digits in the middle half of the range."""
    rounded = (float(f"{(low + high) / 2:.{digits}g}") for digits in range(1, 17))
    margin = (high - low) / 4
    return next(
        (value for value in rounded if low + margin <= value < high - margin),
        float(low),
    )


def _prune_rule(
    rule: Rule, statistics: Statistics, is_bad: np.ndarray, mask: np.ndarray
) -> Rule:
    """Return the shortest best-scoring prefix on the ``mask`` rows, or the full rule if none is bad."""
    if not is_bad[mask].any():
        return rule
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    return max(
        prefixes,
        key=lambda prefix: _pruning_score(
            is_bad[_coverage_mask(prefix, statistics, mask)]
        ),
    )


def _pruning_score(is_bad: np.ndarray) -> float:
    return 2 * is_bad.mean() - 1 if len(is_bad) else 0.0


def _coverage_mask(rule: Rule, statistics: Statistics, mask: np.ndarray) -> np.ndarray:
    return reduce(
        np.logical_and, (c.holds(statistics[c.statistic]) for c in rule), mask
    )


def _format_rule(rule: Rule) -> str:
    return " AND ".join(map(str, rule))
