"""Ordered threshold rules, learned by sequential covering with reduced-error pruning (Cohen, 1995)."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

# Every Nth example is held out of the growing set and used for pruning.
_PRUNE_EVERY = 3


class Condition(NamedTuple):
    """A threshold test: ``statistic > threshold`` if ``is_above``, otherwise ``statistic <= threshold``."""

    statistic: str
    is_above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:.4g}"

    def holds(self, statistics: Column | np.ndarray) -> Column | np.ndarray:
        """Evaluate the condition on a struct column or a NumPy structured array."""
        value = statistics[self.statistic]
        return value > self.threshold if self.is_above else value <= self.threshold


Rule = Sequence[Condition]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejection rules, each a conjunction of conditions. Rows that match no rule are kept."""

    rules: Sequence[Rule]

    def __str__(self) -> str:
        return "\n".join(
            [
                *(f"reject if {_format_rule(rule)}" for rule in self.rules),
                "otherwise keep",
            ]
        )

    def reason(self, statistics: Column) -> Column:
        """Build a ``CASE`` expression that returns the text of the first rule matching the struct, or null."""
        case_expr = when(lit(False), "")
        for rule in self.rules:
            case_expr = case_expr.when(_covers(rule, statistics), _format_rule(rule))
        return case_expr


def learn_decision_list(
    examples: np.ndarray, is_bad: np.ndarray, min_coverage: int = 3
) -> DecisionList:
    """Learn rules that cover the bad examples in a shuffled structured array of numeric features.

    Each rule is grown on two thirds of the remaining examples and pruned on the rest. Training stops at the first
    rule that has at most 50% precision on the pruning set, or covers fewer than ``min_coverage`` bad examples.
    """
    rules = []
    while is_bad.sum() >= min_coverage:
        # Stratify the split so that a rare class is represented proportionally in both sets.
        holdout = (
            np.where(is_bad, is_bad.cumsum(), (~is_bad).cumsum()) % _PRUNE_EVERY == 0
        )
        rule = _prune_rule(
            _grow_rule(examples[~holdout], is_bad[~holdout]),
            examples[holdout],
            is_bad[holdout],
        )
        if not rule or is_bad[covered := _covers(rule, examples)].sum() < min_coverage:
            break
        rules.append(rule)
        examples = examples[~covered]
        is_bad = is_bad[~covered]
    return DecisionList(rules)


def _grow_rule(examples: np.ndarray, is_bad: np.ndarray) -> Rule:
    """Greedily add conditions by information gain until only bad examples are covered or no gain remains."""
    rule = []
    while not is_bad.all():
        candidates = product(examples.dtype.names, (True, False))
        splits = (
            _find_best_split(examples, is_bad, statistic, is_above)
            for statistic, is_above in candidates
        )
        gain, _, condition = max(filter(None, splits), default=(0, 0, None))
        if gain <= 0:
            break
        rule.append(condition)
        covered = condition.holds(examples)
        examples, is_bad = examples[covered], is_bad[covered]
    return rule


def _find_best_split(
    examples: np.ndarray, is_bad: np.ndarray, statistic: str, is_above: bool
) -> tuple[float, float, Condition] | None:
    """Return the gain, normalized margin and condition of the best split, or None if the statistic is constant."""
    order = np.argsort(examples[statistic])[:: -1 if is_above else 1]
    values = examples[statistic][order]
    split_indices = np.flatnonzero(values[:-1] != values[1:])
    if not len(split_indices):
        return None
    n_bad = is_bad[order].cumsum()[split_indices]
    gains = n_bad * np.log(np.maximum(n_bad, 1) / (split_indices + 1) / is_bad.mean())
    left, right = values[split_indices[gains.argmax()] :][:2]
    return (
        gains.max(),
        abs(left - right) / values.std(),
        Condition(statistic, is_above, float(left + right) / 2),
    )


def _prune_rule(rule: Rule, examples: np.ndarray, is_bad: np.ndarray) -> Rule:
    """Return the shortest rule prefix with the best smoothed precision, or an empty rule if none exceeds 0.5."""

    def smoothed_precision(length: int) -> float:
        covered_labels = (
            is_bad[_covers(rule[:length], examples)] if length else is_bad[:0]
        )
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

    return rule[: max(range(len(rule) + 1), key=smoothed_precision)]


def _covers(rule: Rule, statistics: Column | np.ndarray) -> Column | np.ndarray:
    return reduce(and_, (condition.holds(statistics) for condition in rule))


def _format_rule(rule: Rule) -> str:
    return " and ".join(map(str, rule))
