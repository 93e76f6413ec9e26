"""Interpretable quality rules, learned from labelled documents and applied as one CASE expression.

Rules are learned by sequential covering as in IREP (Fürnkranz and Widmer 1994; Cohen 1995): grow a
conjunction of threshold conditions on two thirds of the examples, prune it on the remaining third,
remove the examples it covers, and repeat while the next rule has at least 50% held-out precision.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglens.llm.sampling import sample_labelled_texts
from listinglens.llm.text_statistics import ratios, with_statistics

type Statistics = Mapping[str, np.ndarray]

_COMPARISONS = {"<=": operator.le, ">": operator.gt}
_PRUNING_FRACTION = 1 / 3


@dataclass(frozen=True)
class Condition:
    statistic: str
    comparison: str
    threshold: float

    def holds[Values: (np.ndarray, Column)](
        self, stats: Mapping[str, Values]
    ) -> Values:
        return _COMPARISONS[self.comparison](stats[self.statistic], self.threshold)

    def __str__(self) -> str:
        return f"{self.statistic} {self.comparison} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions that rejects the documents matching all of them."""

    conditions: tuple[Condition, ...]

    def holds[Values: (np.ndarray, Column)](
        self, stats: Mapping[str, Values]
    ) -> Values:
        return reduce(
            operator.and_, (condition.holds(stats) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rejection rules. A document that matches none of them is kept."""

    rules: tuple[Rule, ...]

    def first_rejection(self) -> Column:
        """Return the text of the first rule matching a row's statistics, or null if none does."""
        stats = ratios()
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(rule.holds(stats), str(rule))
        return case_expr


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    min_support: int = 3,
) -> DecisionList:
    """Learn rules that reject documents whose ``quality`` in ``labels`` is 0.

    Collects nine statistics per document to the driver, for at most ``max_examples`` labelled
    documents. Rules are added as long as each rejects at least ``min_support`` bad examples not
    covered by earlier rules. Ties between conditions are broken by statistic order, then ``<=``
    before ``>``, then the lower threshold. Null and conflicting labels are ignored. The list is
    empty unless both classes are present.
    """
    if min_support < 1:
        raise ValueError("A rule must reject at least one bad example")
    sample = with_statistics(
        sample_labelled_texts(docs, labels, "quality", max_examples)
    )
    stat_cols = ratios()
    rows = sorted(sample.select("doc_id", "label", *stat_cols.values()).collect())
    matrix = (
        np.array([row[1:] for row in rows], dtype=float)
        .reshape(-1, len(stat_cols) + 1)
        .T
    )
    return fit_sequential_covering(
        dict(zip(stat_cols, matrix[1:], strict=True)), matrix[0] == 0, min_support
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: DecisionList,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add text statistics, ``base_failed``, ``rejected_by`` and ``kept`` to ``docs``.

    A text fails the base check if it has fewer than ``min_words`` words, as null and empty texts
    do, or if more than ``max_repeat_percent`` percent of its words are in repeated windows.
    ``rejected_by`` is the first matching learned rule. A text is kept if neither applies. Each row
    is evaluated independently on its full text, without a shuffle or Python UDFs. Duplicate rows
    get the same result, and empty input gives empty output.
    """
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    flagged = with_statistics(docs).withColumns(
        {"base_failed": base_failed, "rejected_by": rules.first_rejection()}
    )
    return flagged.withColumn(
        "kept", ~F.col("base_failed") & F.col("rejected_by").isNull()
    )


def fit_sequential_covering(
    stats: Statistics, is_bad: np.ndarray, min_support: int
) -> DecisionList:
    """Learn rules one at a time to cover the examples flagged by ``is_bad``."""
    in_pruning_set = np.random.default_rng(0).random(len(is_bad)) < _PRUNING_FRACTION
    uncovered = np.ones(len(is_bad), dtype=bool)
    rules: list[Rule] = []
    while True:
        unpruned_rule = _grow_rule(stats, is_bad, uncovered & ~in_pruning_set)
        if not unpruned_rule.conditions:
            break
        rule = _prune_rule(unpruned_rule, stats, is_bad, uncovered & in_pruning_set)
        covered = uncovered & rule.holds(stats)
        if (covered & is_bad).sum() < min_support or _margin(
            covered & in_pruning_set, is_bad
        ) < 0:
            break
        rules.append(rule)
        uncovered &= ~covered
    return DecisionList(tuple(rules))


def _grow_rule(stats: Statistics, is_bad: np.ndarray, covered: np.ndarray) -> Rule:
    """Greedily add the best condition until only bad examples are covered or there is no gain."""
    conditions = []
    while is_bad[covered].any() and not is_bad[covered].all():
        candidates = [
            candidate
            for name in stats
            for candidate in _best_thresholds(
                name, stats[name][covered], is_bad[covered]
            )
        ]
        gain, condition = max(candidates, key=operator.itemgetter(0), default=(0, None))
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(stats)
    return Rule(tuple(conditions))


def _best_thresholds(name: str, values: np.ndarray, is_bad: np.ndarray) -> list[tuple]:
    """Return the highest FOIL gain and its condition for each comparison operator."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    n_below = np.cumsum(np.bincount(inverse))[:-1]
    n_bad_below = np.cumsum(np.bincount(inverse, weights=is_bad))[:-1]
    split_counts = {
        "<=": (n_bad_below, n_below),
        ">": (is_bad.sum() - n_bad_below, len(is_bad) - n_below),
    }
    candidates = []
    for comparison, (true_positives, n_covered) in split_counts.items():
        gains = true_positives * np.log2(
            np.maximum(true_positives, 1) / n_covered / is_bad.mean()
        )
        best_split = gains.argmax()
        threshold = _round_number_between(
            float(unique_values[best_split]), float(unique_values[best_split + 1])
        )
        candidates.append((gains[best_split], Condition(name, comparison, threshold)))
    return candidates


def _prune_rule(
    rule: Rule, stats: Statistics, is_bad: np.ndarray, in_pruning_set: np.ndarray
) -> Rule:
    """Return the rule prefix that scores best on the pruning set, preferring the shortest on ties."""
    prefixes = [Rule(rule.conditions[: end + 1]) for end in range(len(rule.conditions))]
    best = max(
        prefixes,
        key=lambda prefix: _margin(in_pruning_set & prefix.holds(stats), is_bad),
    )
    # Keep the last condition per statistic and operator, since it is always the tightest.
    tightest = {(cond.statistic, cond.comparison): cond for cond in best.conditions}
    return Rule(tuple(tightest.values()))


def _margin(rejected: np.ndarray, is_bad: np.ndarray) -> int:
    """Return the number of true positives minus false positives among the rejected examples."""
    return int((rejected & is_bad).sum() - (rejected & ~is_bad).sum())


def _round_number_between(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of the interval."""
    midpoint = (low + high) / 2
    tolerance = (high - low) / 4
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (x for x in rounded if abs(x - midpoint) <= tolerance and x < high), low
    )
