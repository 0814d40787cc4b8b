"""Fit a sparse rule ensemble to a bounded sample using RuleFit (Friedman and Popescu, 2008).

Shallow gradient-boosted trees generate candidate rules: the path to each node is a conjunction of
threshold conditions. L1-regularised logistic regression then weights the rules and drops most.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, exp, lit, when

NUM_TREES = 30
TREE_DEPTH = 3
LEARNING_RATE = 0.3
THRESHOLDS_PER_STATISTIC = 63
MIN_SAMPLES_LEAF = 3
NEWTON_STEPS = 50
SWEEPS_PER_STEP = 20
TOLERANCE = 1e-3


class Condition(NamedTuple):
    """``statistic > threshold`` if ``above``, else ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"

    def column(self) -> Column:
        value = col(self.statistic)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of label 1 as the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self) -> Column:
        """Return the probability of label 1 as a single expression over the feature columns."""
        terms = [lit(self.intercept)] + [
            when(reduce(and_, map(Condition.column, rule)), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum(terms)))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rule_ensemble(
    features: np.ndarray,
    feature_names: Sequence[str],
    labels: np.ndarray,
    penalty: float,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit an ensemble to features and 0/1 labels. It has no rules unless both classes appear."""
    prior = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(prior, {})
    candidates = _generate_tree_rules(features, feature_names, labels, prior, seed)
    # Deduplicate rules that match the same rows, keeping the shortest.
    longest_first = sorted(candidates, key=lambda candidate: -len(candidate[0]))
    distinct = {
        np.packbits(mask).tobytes(): (rule, mask) for rule, mask in longest_first
    }
    rules = [rule for rule, _ in distinct.values()]
    design = np.array(
        [np.ones(len(labels), bool), *(mask for _, mask in distinct.values())]
    )
    intercept, *weights = _fit_lasso_logistic(design, labels, prior, penalty).tolist()
    nonzero_weights = {
        rule: weight for rule, weight in zip(rules, weights, strict=True) if weight
    }
    return RuleEnsemble(intercept, nonzero_weights)


def _generate_tree_rules(
    features: np.ndarray,
    feature_names: Sequence[str],
    labels: np.ndarray,
    prior: float,
    seed: int,
) -> Iterator[tuple[Rule, np.ndarray]]:
    """Grow boosted trees on 50% subsamples and yield each node's path and mask over all rows."""
    thresholds = [_candidate_thresholds(column) for column in features.T]
    bins = np.array(
        [np.searchsorted(*pair) for pair in zip(thresholds, features.T, strict=True)]
    )
    rng = np.random.default_rng(seed)
    log_odds = np.full(len(labels), prior)
    for _ in range(NUM_TREES):
        probs = _sigmoid(log_odds)
        residual = labels - probs
        hessian = probs * (1 - probs)
        subsample_mask = rng.random(len(labels)) < 0.5
        nodes = [((), np.ones(len(labels), bool))]
        while nodes:
            path, mask = nodes.pop()
            in_bag = mask & subsample_mask
            split = None
            if len(path) < TREE_DEPTH:
                split = _find_best_split(
                    bins[:, in_bag], residual[in_bag], hessian[in_bag]
                )
            if split is None:
                log_odds[mask] += (
                    LEARNING_RATE * residual[in_bag].sum() / (hessian[in_bag].sum() + 1)
                )
                continue
            feature, split_bin = split
            for above in (False, True):
                condition = Condition(
                    feature_names[feature], above, float(thresholds[feature][split_bin])
                )
                nodes.append(
                    ((*path, condition), mask & ((bins[feature] > split_bin) == above))
                )
                yield nodes[-1]


def _candidate_thresholds(column: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values, at quantiles and at the widest gaps."""
    distinct = np.unique(column)
    if len(distinct) < 2:
        return distinct[:0]
    n_per_method = THRESHOLDS_PER_STATISTIC // 2
    quantile_indices = np.searchsorted(
        distinct[1:-1], np.quantile(column, np.linspace(0, 1, n_per_method))
    )
    indices = np.union1d(
        quantile_indices, np.argsort(-np.diff(distinct), kind="stable")[:n_per_method]
    )
    return (distinct[indices] + distinct[indices + 1]) / 2


def _find_best_split(
    bins: np.ndarray, residual: np.ndarray, hessian: np.ndarray
) -> tuple[int, int] | None:
    """Return the feature and threshold indices that most reduce log loss, or None if none do."""

    def sum_left_right(weights: np.ndarray | None) -> np.ndarray:
        histograms = [
            np.bincount(row, weights, THRESHOLDS_PER_STATISTIC + 1) for row in bins
        ]
        left_sums = np.cumsum(histograms, axis=1)
        return np.array([left_sums, left_sums[:, -1:] - left_sums])

    gains = (sum_left_right(residual) ** 2 / (sum_left_right(hessian) + 1)).sum(axis=0)
    gains = np.where(
        sum_left_right(None).min(axis=0) >= MIN_SAMPLES_LEAF, gains - gains[:, -1:], 0
    )
    return (
        np.unravel_index(gains.argmax(), gains.shape)
        if gains.max() > TOLERANCE
        else None
    )


def _fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, prior: float, penalty: float
) -> np.ndarray:
    """Fit L1-regularised logistic regression, solving each Newton step by coordinate descent.

    Row 0 of the design matrix is the unpenalised intercept.
    """
    design = design.astype(np.float32)
    penalties = np.append(0.0, np.full(len(design) - 1, penalty))
    weights = np.append(prior, np.zeros(len(design) - 1))

    def loss(weights: np.ndarray) -> float:
        log_odds = weights.astype(np.float32) @ design
        return np.mean(
            np.logaddexp(0, log_odds) - labels * log_odds
        ) + penalties @ np.abs(weights)

    for _ in range(NEWTON_STEPS):
        probs = _sigmoid(weights.astype(np.float32) @ design)
        neg_gradient = (design @ (labels.astype(np.float32) - probs)).astype(
            float
        ) / len(labels)
        weighted_design = design * np.sqrt(np.maximum(probs * (1 - probs), 1e-5))
        hessian = (weighted_design @ weighted_design.T).astype(float) / len(labels)
        new_weights = weights.copy()
        for _ in range(SWEEPS_PER_STEP):
            for j in np.flatnonzero(
                (new_weights != 0) | (np.abs(neg_gradient) > penalties)
            ):
                rho = neg_gradient[j] + hessian[j, j] * new_weights[j]
                soft_thresholded = (
                    np.sign(rho) * max(abs(rho) - penalties[j], 0) / hessian[j, j]
                )
                neg_gradient -= hessian[j] * (soft_thresholded - new_weights[j])
                new_weights[j] = soft_thresholded
        prev_loss = loss(weights)
        while (
            loss(new_weights) > prev_loss
            and np.abs(new_weights - weights).max() > TOLERANCE
        ):
            new_weights = (new_weights + weights) / 2
        weights = new_weights
        if prev_loss - loss(weights) < TOLERANCE * penalty:
            break
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _balanced_sum(terms: list[Column]) -> Column:
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
