"""Sparse rule ensembles: extract rules from the paths of boosted trees, then select and weight them with the lasso.

See Friedman and Popescu, "Predictive learning via rule ensembles" (2008).
"""

import json
import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.functions import total

_Statistics = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    """The predicate ``statistic > threshold`` if ``above`` is true, otherwise ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def met_by(self, values: np.ndarray | Column) -> np.ndarray | Column:
        """Evaluate the condition element-wise on an array or a column."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log odds of label 1 are ``intercept`` plus the weights of all matching ``rules``."""

    intercept: float
    rules: Mapping[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """Return the probability of label 1 as a single column expression over the ``statistics`` struct."""
        terms = [
            F.when(_evaluate_rule(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.rules.items()
        ]
        return 1 / (1 + F.exp(-total([F.lit(self.intercept), *terms])))

    def to_json(self) -> str:
        """Serialise the ensemble to JSON that :meth:`from_json` can load."""
        return json.dumps(
            {"intercept": self.intercept, "rules": list(self.rules.items())}
        )

    @classmethod
    def from_json(cls, text: str) -> "RuleEnsemble":
        """Load an ensemble from the output of :meth:`to_json`."""
        data = json.loads(text)
        return cls(
            data["intercept"],
            {
                tuple(map(Condition._make, rule)): weight
                for rule, weight in data["rules"]
            },
        )

    def __str__(self) -> str:
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.rules.items()
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rule_ensemble(
    statistics: _Statistics,
    labels: np.ndarray,
    n_trees: int = 30,
    max_depth: int = 3,
    penalty: float = 0.1,
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 labels. The L1 strength is ``penalty`` divided by the square root of the row count.

    If no statistic distinguishes the two classes, the model predicts the smoothed class prior.
    """
    # Deduplicate rules that match identical or complementary sets of rows, keeping the shortest.
    unique_rules: dict[bytes, Rule] = {}
    for rule in sorted(
        _generate_tree_rules(statistics, labels, n_trees, max_depth), key=len
    ):
        matches = _evaluate_rule(rule, statistics)
        unique_rules.setdefault(np.packbits(matches ^ matches[0]).tobytes(), rule)
    if not unique_rules:
        return RuleEnsemble(_smoothed_log_odds(labels), {})
    design = np.stack(
        [_evaluate_rule(rule, statistics) for rule in unique_rules.values()], axis=1
    ).astype(np.float64)
    intercept, weights = fit_lasso_logistic(
        design, labels, penalty / np.sqrt(len(labels))
    )
    ranked_rules = sorted(
        zip(unique_rules.values(), weights.tolist(), strict=True),
        key=lambda pair: -abs(pair[1]),
    )
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in ranked_rules if weight}
    )


def fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, l1_strength: float
) -> tuple[float, np.ndarray]:
    """Minimise the mean log loss plus ``l1_strength`` times the weights' L1 norm. The intercept is not penalised.

    Each Newton step is solved by coordinate descent on the columns' weighted covariances.
    """
    intercept = 0.0
    weights = np.zeros(design.shape[1])
    for _ in range(20):
        predicted = _sigmoid(intercept + design @ weights)
        curvature = np.maximum(predicted * (1 - predicted), 1e-4)
        residuals = labels - predicted
        means = curvature @ design / curvature.sum()
        scaled = (design - means) * np.sqrt(curvature / len(labels))[:, None]
        neg_gradient = (residuals @ design - residuals.sum() * means) / len(labels)
        weight_step = (
            _run_coordinate_descent(
                scaled.T @ scaled, neg_gradient, weights, l1_strength
            )
            - weights
        )
        intercept_step = residuals.sum() / curvature.sum() - means @ weight_step
        intercept = intercept + intercept_step
        weights = weights + weight_step
        if np.abs(intercept_step + design @ weight_step).max() < 1e-2:
            break
    return float(intercept), weights


def _run_coordinate_descent(
    covariances: np.ndarray,
    neg_gradient: np.ndarray,
    initial_weights: np.ndarray,
    l1_strength: float,
) -> np.ndarray:
    weights = initial_weights.copy()
    neg_gradient = neg_gradient.copy()
    for _ in range(200):
        previous_weights = weights.copy()
        for j in np.flatnonzero((weights != 0) | (np.abs(neg_gradient) > l1_strength)):
            rho = neg_gradient[j] + covariances[j, j] * weights[j]
            new_weight = (
                np.sign(rho) * max(abs(rho) - l1_strength, 0) / covariances[j, j]
            )
            neg_gradient -= covariances[j] * (new_weight - weights[j])
            weights[j] = new_weight
        if np.abs(weights - previous_weights).max() < 1e-4:
            break
    return weights


def _generate_tree_rules(
    statistics: _Statistics, labels: np.ndarray, n_trees: int, max_depth: int
) -> Iterator[Rule]:
    """Yield the path to every non-root node of gradient-boosted trees grown with row and feature subsampling."""
    rng = np.random.default_rng(0)
    log_odds = np.full(len(labels), _smoothed_log_odds(labels))
    for _ in range(n_trees):
        residuals = labels - _sigmoid(log_odds)
        in_sample = rng.random(len(labels)) < 0.7
        sampled_features = rng.permutation(list(statistics))[
            : -(-2 * len(statistics) // 3)
        ].tolist()
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.ones(len(labels), bool))]
        while nodes:
            path, in_node = nodes.pop()
            rows = np.flatnonzero(in_node & in_sample)
            splits = [
                (*_find_best_split(statistics[name][rows], residuals[rows]), name)
                for name in sampled_features
                if len(path) < max_depth
            ]
            gain, threshold, name = max(splits, default=(0, 0, ""))
            if gain > 1e-9:
                for condition in (
                    Condition(name, False, threshold),
                    Condition(name, True, threshold),
                ):
                    nodes.append(
                        (
                            (*path, condition),
                            in_node & condition.met_by(statistics[name]),
                        )
                    )
                    yield nodes[-1][0]
            elif len(rows):
                log_odds[in_node] += residuals[rows].mean()


def _find_best_split(values: np.ndarray, residuals: np.ndarray) -> tuple[float, float]:
    """Return the best split's reduction in squared error and its threshold, the midpoint of two adjacent values."""
    order = np.argsort(values)
    values = values[order]
    left_counts = np.flatnonzero(values[1:] > values[:-1]) + 1
    if not len(left_counts):
        return 0.0, 0.0
    gains = (
        np.cumsum(residuals[order] - residuals.mean())[left_counts - 1] ** 2
        * len(values)
        / (left_counts * (len(values) - left_counts))
    )
    best_split = left_counts[gains.argmax()]
    return float(gains.max()), float((values[best_split - 1] + values[best_split]) / 2)


def _evaluate_rule(rule: Rule, statistics: _Statistics | Column) -> np.ndarray | Column:
    return reduce(
        operator.and_,
        [condition.met_by(statistics[condition.statistic]) for condition in rule],
    )


def _smoothed_log_odds(labels: np.ndarray) -> float:
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
