"""Rule ensemble training on a bounded sample: rule extraction from random trees and lasso weight fitting."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

from wattledger.errors import ConvergenceError

Sample = Mapping[str, np.ndarray]

# The lasso has converged when no optimality (KKT) violation exceeds this fraction of the penalty.
_TOLERANCE = 0.02
_NEW_RULES_PER_PASS = 16
_SWEEPS_PER_PASS = 20


@dataclass(frozen=True, order=True)
class Condition:
    """Threshold predicate: ``statistic > threshold`` if ``above``, otherwise ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, features: Sample) -> np.ndarray:
        """Return a boolean mask of the examples that satisfy the condition."""
        return (features[self.statistic] > self.threshold) == self.above

    def sql(self, prefix: str = "") -> str:
        """Return the condition as a Spark SQL predicate on the column ``prefix + statistic``."""
        return f"{prefix}{self.statistic} {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def generate_tree_rules(
    features: Sample, labels: np.ndarray, max_depth: int, rng: np.random.Generator
) -> Iterator[Rule]:
    """Grow a tree on a random half of the examples and yield the decision path to each node as a rule.

    Each node uses the best split among a random third of the features. Within a rule, a later bound
    on a feature replaces the earlier, looser bound in the same direction.
    """
    stack: list[tuple[Rule, np.ndarray]] = [((), rng.random(len(labels)) < 0.5)]
    while stack:
        path, node_mask = stack.pop()
        if (
            len(path) == max_depth
            or labels[node_mask].all()
            or not labels[node_mask].any()
        ):
            continue
        candidate_features = rng.choice(
            list(features), max(len(features) // 3, 1), replace=False
        ).tolist()
        gain, threshold, statistic = max(
            (*_find_best_split(features[name][node_mask], labels[node_mask]), name)
            for name in candidate_features
        )
        for above in (False, True) if gain > 0 else ():
            child_path = (*path, Condition(statistic, above, threshold))
            stack.append((child_path, node_mask & child_path[-1].holds(features)))
            yield tuple(
                sorted(
                    {
                        (condition.statistic, condition.above): condition
                        for condition in child_path
                    }.values()
                )
            )


def fit_logistic_lasso(
    rule_matrix: np.ndarray, labels: np.ndarray, penalty: float, max_passes: int
) -> np.ndarray:
    """Minimise mean log loss plus the L1 penalty; return the intercept, then one weight per ``rule_matrix`` row.

    Each pass is a Newton step, solved by coordinate descent over the nonzero weights and the largest KKT violators.
    """
    rule_matrix = np.vstack([np.ones(len(labels), bool), rule_matrix])
    penalties = np.append(0.0, np.full(len(rule_matrix) - 1, penalty))
    weights = np.zeros(len(rule_matrix))

    def compute_log_odds(coefs: np.ndarray) -> np.ndarray:
        return coefs[coefs != 0] @ rule_matrix[coefs != 0]

    def compute_objective(coefs: np.ndarray) -> float:
        return np.logaddexp(
            0, np.where(labels, -1, 1) * compute_log_odds(coefs)
        ).mean() + penalties @ np.abs(coefs)

    for _ in range(max_passes):
        probabilities = 1 / (1 + np.exp(-compute_log_odds(weights)))
        gradient = np.einsum("re,e->r", rule_matrix, probabilities - labels) / len(
            labels
        )
        violations = np.where(
            weights != 0,
            np.abs(gradient + penalties * np.sign(weights)),
            np.abs(gradient) - penalties,
        )
        if violations.max() <= _TOLERANCE * penalty:
            return weights
        active = np.union1d(
            np.flatnonzero(weights), np.argsort(-violations)[:_NEW_RULES_PER_PASS]
        )
        scaled = rule_matrix[active] * np.sqrt(
            probabilities * (1 - probabilities) / len(labels)
        )
        step = np.zeros(len(rule_matrix))
        step[active] = (
            _run_coordinate_descent(
                scaled @ scaled.T, gradient[active], weights[active], penalties[active]
            )
            - weights[active]
        )
        while compute_objective(weights + step) > compute_objective(weights):
            step /= 2
        weights += step
    raise ConvergenceError(f"the rule weights did not settle in {max_passes} passes")


def _find_best_split(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the largest Gini gain and its split threshold, the midpoint between two adjacent values."""
    order = np.argsort(values)
    values, left_counts = values[order], np.arange(1, len(values))
    excess_positives = np.cumsum(labels[order])[:-1] - left_counts * labels.mean()
    gains = (
        excess_positives**2
        / (left_counts * (len(values) - left_counts))
        * (values[1:] > values[:-1])
    )
    best_idx = gains.argmax()
    return float(gains[best_idx]), float(values[best_idx : best_idx + 2].mean())


def _run_coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimise the L1-penalised quadratic approximation around ``weights`` by cyclic coordinate descent."""
    gradient = gradient.copy()
    weights = weights.copy()
    for idx in np.tile(np.flatnonzero(hessian.diagonal()), _SWEEPS_PER_PASS):
        linear_term = weights[idx] * hessian[idx, idx] - gradient[idx]
        new_weight = (
            np.sign(linear_term)
            * max(abs(linear_term) - penalties[idx], 0)
            / hessian[idx, idx]
        )
        gradient += hessian[idx] * (new_weight - weights[idx])
        weights[idx] = new_weight
    return weights
