"""Gradient-boosted decision trees for binary classification, scored as a plain SQL expression."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Split:
    """An internal tree node. Leaves are floats holding their contribution to the log odds."""

    feature: str
    threshold: float
    at_most: "Split | float"
    above: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose outputs sum to log odds. An empty ensemble always predicts 0.5."""

    trees: tuple[Split | float, ...]

    def probability(self) -> Column:
        """Return the positive-class probability. Input columns must match the feature names."""
        log_odds = " + ".join(map(_tree_to_sql, self.trees)) or "0D"
        return F.expr(f"1 / (1 + exp(-({log_odds})))")


@dataclass(frozen=True)
class Booster:
    """Newton boosting of the logistic loss, with splits chosen from quantile histograms."""

    trees: int = 40
    depth: int = 4
    learning_rate: float = 0.3
    l2: float = 1.0
    min_gain: float = 0.1
    bins: int = 64

    def fit(
        self, names: Sequence[str], features: np.ndarray, labels: np.ndarray
    ) -> BoostedTrees:
        """Fit an ensemble to a feature matrix (one row per example) and 0/1 labels."""
        if not len(labels):
            return BoostedTrees(())
        thresholds = [self._cuts(feature) for feature in features.T]
        binned = np.stack(
            [np.searchsorted(*pair) for pair in zip(thresholds, features.T)]
        )
        log_odds = np.zeros(len(labels))

        def grow_tree(rows: np.ndarray, depth: int) -> Split | float:
            predicted = 1 / (1 + np.exp(-log_odds[rows]))
            residual = labels[rows] - predicted
            hessian = predicted * (1 - predicted)
            if depth:
                gains = np.stack(
                    [self._gains(bins[rows], residual, hessian) for bins in binned]
                )
                feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
                if gains[feature, split_bin] > self.min_gain:
                    left = binned[feature, rows] <= split_bin
                    children = grow_tree(rows[left], depth - 1), grow_tree(
                        rows[~left], depth - 1
                    )
                    return Split(
                        names[feature], float(thresholds[feature][split_bin]), *children
                    )
            leaf_value = self.learning_rate * residual.sum() / (hessian.sum() + self.l2)
            log_odds[rows] += leaf_value
            return float(leaf_value)

        all_rows = np.arange(len(labels))
        return BoostedTrees(
            tuple(grow_tree(all_rows, self.depth) for _ in range(self.trees))
        )

    def _cuts(self, feature: np.ndarray) -> np.ndarray:
        quantiles = np.unique(
            np.quantile(feature, np.linspace(0, 1, self.bins), method="nearest")
        )
        return (quantiles[:-1] + quantiles[1:]) / 2

    def _gains(
        self, bins: np.ndarray, residual: np.ndarray, hessian: np.ndarray
    ) -> np.ndarray:
        """Compute the loss reduction from splitting after each bin."""
        cum_resid, cum_hess = (
            np.bincount(bins, w, self.bins).cumsum() for w in (residual, hessian)
        )
        left_score = cum_resid**2 / (cum_hess + self.l2)
        right_score = (cum_resid[-1] - cum_resid) ** 2 / (
            cum_hess[-1] - cum_hess + self.l2
        )
        return (left_score + right_score - left_score[-1]) / 2


def _tree_to_sql(node: Split | float) -> str:
    if not isinstance(node, Split):
        return f"{node!r}D"
    condition = f"`{node.feature}` <= {node.threshold!r}D"
    return f"if({condition}, {_tree_to_sql(node.at_most)}, {_tree_to_sql(node.above)})"
