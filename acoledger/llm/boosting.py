"""Gradient-boosted trees for binary classification (Friedman, 2001), fitted on a bounded sample.

The model is stored as plain tuples. It can score NumPy arrays inside a task, or be compiled
to a SQL expression for operators that use only built-in functions.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from acoledger.llm.calibration import sigmoid

_NUM_BINS = 32
_RIDGE_PENALTY = 1.0
_MIN_GAIN = 0.5
_ROWS_PER_TREE = 12_000


class Split(NamedTuple):
    """An internal tree node. Leaves are floats.

    Rows whose ``feature`` is at most ``threshold`` go to the ``low`` child, the rest to ``high``.
    """

    feature: int
    threshold: float
    low: "Split | float"
    high: "Split | float"


Tree = Split | float


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    depth: int,
    learning_rate: float = 0.3,
) -> list[Tree]:
    """Fit trees by Newton boosting of the logistic loss on quantile bins. Training is deterministic."""
    bin_edges = np.quantile(
        features, np.arange(_NUM_BINS - 1) / (_NUM_BINS - 1), axis=0, method="lower"
    ).T
    for edges, column in zip(bin_edges, features.T):
        if len(unique_values := np.unique(column)) < _NUM_BINS:
            edges[:] = np.pad(
                unique_values, (0, _NUM_BINS - 1 - len(unique_values)), "edge"
            )
    bins = np.column_stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)]
    )
    hist_indices = bins + _NUM_BINS * np.arange(len(bin_edges))

    def grow_tree(
        rows: np.ndarray, grad_hess: np.ndarray, remaining_depth: int
    ) -> Tree:
        grad_sum, hess_sum = grad_hess[:, rows].sum(1)
        leaf_value = float(learning_rate * grad_sum / (hess_sum + _RIDGE_PENALTY))
        if not remaining_depth:
            return leaf_value
        node_hist_indices = hist_indices[rows].ravel()
        low_grad_sum, low_hess_sum = (
            np.bincount(
                node_hist_indices,
                np.repeat(weights, len(bin_edges)),
                _NUM_BINS * len(bin_edges),
            )
            .reshape(-1, _NUM_BINS)[:, :-1]
            .cumsum(1)
            for weights in grad_hess[:, rows]
        )
        gains = (
            low_grad_sum**2 / (low_hess_sum + _RIDGE_PENALTY)
            + (grad_sum - low_grad_sum) ** 2
            / (hess_sum - low_hess_sum + _RIDGE_PENALTY)
            - grad_sum**2 / (hess_sum + _RIDGE_PENALTY)
        )
        best_feature, best_bin = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best_feature, best_bin] < _MIN_GAIN:
            return leaf_value
        is_low = bins[rows, best_feature] <= best_bin
        low, high = (
            grow_tree(rows[mask], grad_hess, remaining_depth - 1)
            for mask in (is_low, ~is_low)
        )
        return Split(
            int(best_feature), float(bin_edges[best_feature, best_bin]), low, high
        )

    rng = np.random.default_rng(0)
    trees = []
    margins = np.zeros(len(labels))
    column_major_features = np.asfortranarray(features)
    for _ in range(n_trees):
        probs = sigmoid(margins)
        grad_hess = np.stack([labels - probs, probs * (1 - probs)])
        # Sample rows in proportion to their absolute gradient and reweight by inverse
        # probability, so well-fitted rows add little training cost.
        sample_probs = np.minimum(
            1, _ROWS_PER_TREE * abs(grad_hess[0]) / (abs(grad_hess[0]).sum() + 1e-9)
        )
        sampled_rows = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        trees.append(
            grow_tree(sampled_rows, grad_hess / np.maximum(sample_probs, 1e-9), depth)
        )
        margins += predict_log_odds(trees[-1:], column_major_features)
    return trees


def predict_log_odds(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    """Return the model's raw score (log odds) for each row of ``features``."""
    columns = np.asfortranarray(features).T
    scores = np.zeros(len(features))
    stack = [(tree, np.arange(len(features))) for tree in trees]
    while stack:
        node, rows = stack.pop()
        if isinstance(node, float):
            scores[rows] += node
        elif len(rows):
            is_low = columns[node.feature].take(rows) <= node.threshold
            stack += [(node.low, rows[is_low]), (node.high, rows[~is_low])]
    return scores


def build_log_odds_sql(trees: Sequence[Tree], features_expr: str) -> str:
    """Build the SQL equivalent of ``predict_log_odds`` for the array expression ``features_expr``."""

    def node_to_sql(node: Tree) -> str:
        if isinstance(node, float):
            return f"{node!r}D"
        condition = f"{features_expr}[{node.feature}] <= {node.threshold!r}D"
        return f"if({condition}, {node_to_sql(node.low)}, {node_to_sql(node.high)})"

    return f"aggregate(array({', '.join(map(node_to_sql, trees))}), 0D, (so_far, leaf) -> so_far + leaf)"
