"""A sparse ensemble of rules (Friedman and Popescu, "Predictive Learning via Rule Ensembles").

Shallow gradient-boosted trees generate candidate rules: each path from a root is a conjunction of
threshold conditions. Lasso logistic regression then selects a few of them, which are compiled into
a single Spark expression.
"""

import operator
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_MIN_LEAF_ROWS = 2
_LEARNING_RATE = 0.05
_RULES_ADMITTED_PER_STEP = 20
_MAX_STEPS = 100
_TOLERANCE = 1e-6


class Condition(NamedTuple):
    """A threshold test: ``statistic > threshold`` if ``above``, else ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def holds(
    rule: Rule, statistics: Mapping[str, np.ndarray] | Column
) -> np.ndarray | Column:
    """Evaluate a rule on NumPy arrays (training) or on a struct column (inference)."""
    return reduce(
        operator.and_,
        (
            statistics[name] > cutoff if above else statistics[name] <= cutoff
            for name, above, cutoff in rule
        ),
    )


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of label 1 as an intercept plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """Return the probability of label 1 as a column expression over a struct of statistics."""
        terms = (
            F.when(holds(r, statistics), w).otherwise(0.0)
            for r, w in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def __str__(self) -> str:
        ranked_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{w:+.2f} if {' and '.join(map(str, rule))}" for rule, w in ranked_rules
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit(
    statistics: Mapping[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int = 100,
    max_depth: int = 3,
    penalty: float = 0.01,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 labels. With fewer than two classes, the model is constant.

    The L1 strength is ``penalty`` times the square root of the row count, because the log loss
    reduction from a rule that fits only noise grows at that rate.
    """
    num_positives = labels.sum()
    prior = float(np.log((num_positives + 1) / (len(labels) - num_positives + 1)))
    if not 0 < num_positives < len(labels):
        return RuleEnsemble(prior, {})

    candidates = _generate_boosted_rules(
        statistics, labels, prior, num_trees, max_depth, seed
    )
    by_coverage = {}
    for rule in sorted(
        candidates, key=lambda rule: (-_threshold_margin(rule, statistics), len(rule))
    ):
        by_coverage.setdefault(np.packbits(holds(rule, statistics)).tobytes(), rule)
    rules = list(by_coverage.values())
    coverage = np.array(
        [np.ones(len(labels), bool), *(holds(rule, statistics) for rule in rules)]
    )
    intercept, *weights = fit_lasso_logistic(
        coverage, labels, penalty * len(labels) ** 0.5
    ).tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def _threshold_margin(rule: Rule, statistics: Mapping[str, np.ndarray]) -> float:
    """Return the standardised distance from the rule's decision boundary to the nearest row.

    Used to break ties between rules with identical coverage.
    """
    signed_distances = [
        (statistics[name] - cutoff) * (1 if above else -1) / statistics[name].std()
        for name, above, cutoff in rule
    ]
    return np.abs(np.min(signed_distances, axis=0)).min()


def _generate_boosted_rules(
    statistics: Mapping[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    num_trees: int,
    max_depth: int,
    seed: int,
) -> Iterator[Rule]:
    """Grow boosted trees and yield the path to every non-root node as a candidate rule.

    Rows are subsampled per tree, and statistics per split.
    """
    rng = np.random.default_rng(seed)
    margins = np.full(len(labels), prior)
    for _ in range(num_trees):
        predicted = _sigmoid(margins)
        residuals = labels - predicted
        hessians = predicted * (1 - predicted)
        in_bag = rng.random(len(labels)) < 0.7
        nodes = [((), np.arange(len(labels)))]
        for path, rows in nodes:
            names = rng.permutation(list(statistics))[
                : len(statistics) // 3 + 1
            ].tolist()
            sampled_rows = rows[in_bag[rows]]
            values = (
                {name: statistics[name][sampled_rows] for name in names}
                if len(path) < max_depth
                else {}
            )
            split = _find_best_split(
                values, residuals[sampled_rows], hessians[sampled_rows]
            )
            if not split:
                leaf_value = residuals[sampled_rows].sum() / (
                    hessians[sampled_rows].sum() + 1
                )
                margins[rows] += _LEARNING_RATE * leaf_value
            for condition in split:
                nodes.append(
                    ((*path, condition), rows[holds((condition,), statistics)[rows]])
                )
                yield nodes[-1][0]


def _find_best_split(
    values: Mapping[str, np.ndarray], residuals: np.ndarray, hessians: np.ndarray
) -> Sequence[Condition]:
    """Return both conditions of the highest-gain split, or an empty list if none reduces loss."""
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_gain = residual_sum**2 / (hessian_sum + 1)
    best_split = []
    for name, column in values.items():
        distinct, inverse, counts = np.unique(
            column, return_inverse=True, return_counts=True
        )
        left_residual, left_hessian = (
            np.bincount(inverse, x).cumsum() for x in (residuals, hessians)
        )
        gains = left_residual**2 / (left_hessian + 1) + (
            residual_sum - left_residual
        ) ** 2 / (hessian_sum - left_hessian + 1)
        gains[
            np.minimum(counts.cumsum(), len(column) - counts.cumsum()) < _MIN_LEAF_ROWS
        ] = 0
        if gains.max(initial=0) > best_gain:
            index = gains.argmax()
            cutoff = float(distinct[index : index + 2].mean())
            best_gain = gains[index]
            best_split = [Condition(name, above, cutoff) for above in (False, True)]
    return best_split


def fit_lasso_logistic(
    coverage: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise total log loss plus ``penalty`` times the weights' L1 norm by proximal Newton steps.

    ``coverage`` has one boolean row per rule. The first row is the intercept and is not penalised.
    """
    weights, margins = np.zeros(len(coverage)), np.zeros(len(labels))
    penalties = np.r_[0.0, np.full(len(coverage) - 1, penalty)]

    def loss(weights: np.ndarray, margins: np.ndarray) -> float:
        return (np.logaddexp(0, margins) - labels * margins).sum() + penalties @ np.abs(
            weights
        )

    for _ in range(_MAX_STEPS):
        predicted = _sigmoid(margins)
        gradient = np.einsum("rn,n->r", coverage, predicted - labels)
        kkt_violations = np.where(weights == 0, np.abs(gradient) - penalties, 0)
        candidates = np.argsort(-kkt_violations, kind="stable")[
            :_RULES_ADMITTED_PER_STEP
        ]
        active = np.union1d(
            np.flatnonzero(weights), [0, *candidates[kkt_violations[candidates] > 0]]
        )
        active_coverage = coverage[active].astype(float)
        hessian = (
            active_coverage * (predicted * (1 - predicted) + 1e-9)
        ) @ active_coverage.T

        step = np.zeros_like(weights)
        step[active] = _newton_step(
            hessian, gradient[active], weights[active], penalties[active]
        )
        margin_step = step[active] @ active_coverage
        old_loss = loss(weights, margins)
        while (new_loss := loss(weights + step, margins + margin_step)) > old_loss:
            step, margin_step = step / 2, margin_step / 2
        weights, margins = weights + step, margins + margin_step
        if old_loss - new_loss <= _TOLERANCE * old_loss:
            break
    return weights


def _newton_step(
    hessian: np.ndarray,
    gradient: np.ndarray,
    weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Run coordinate descent with soft thresholding on the quadratic approximation of the loss."""
    step = np.zeros_like(weights)
    for _ in range(_MAX_STEPS):
        previous_step = step.copy()
        for j, row in enumerate(hessian):
            rho = (weights[j] + step[j]) * row[j] - gradient[j] - row @ step
            step[j] = (
                np.sign(rho) * max(abs(rho) - penalties[j], 0) / row[j] - weights[j]
            )
        if np.abs(step - previous_step).max() < _TOLERANCE:
            break
    return step


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
