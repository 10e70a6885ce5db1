"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Every tree is complete and laid out as a heap: node `i` has the children `2i + 1` and `2i + 2`. A
node with no positive-gain split has an infinite threshold, which sends all rows to the left.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


class TreeEnsemble(NamedTuple):
    """Split features, split thresholds and leaf values of a trained model, one row per tree."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return class 1 probabilities, traversing all trees for all samples level by level."""
        n_trees, n_internal = self.features.shape
        tree_ids = np.arange(n_trees)
        node_ids = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + 1 + (values > self.thresholds[tree_ids, node_ids])
        return sigmoid(
            self.bias + self.leaves[tree_ids, node_ids - n_internal].sum(axis=1)
        )


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters. `feature_share` is the fraction of features sampled per tree."""

    n_trees: int = 120
    depth: int = 4
    n_bins: int = 128
    learning_rate: float = 0.1
    l2: float = 1.0
    min_leaf_weight: float = 0.2
    feature_share: float = 0.5
    seed: int = 0

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> TreeEnsemble:
        """Minimise the logistic loss by Newton steps. With no samples, the model predicts 0.5."""
        edges = np.array([self._bin_edges(column) for column in samples.T])
        bins = np.array([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        logits = np.full(len(labels), bias)
        rng, trees = np.random.default_rng(self.seed), []
        for _ in range(self.n_trees):
            feature_subset = rng.permutation(len(bins))[
                : max(1, int(self.feature_share * len(bins)))
            ]
            probs = sigmoid(logits)
            features, split_bins, leaf_values, leaf_ids = self._grow(
                bins[feature_subset], probs - labels, probs * (1 - probs)
            )
            logits += leaf_values[leaf_ids]
            trees.append(
                (
                    feature_subset[features],
                    edges[feature_subset[features], split_bins],
                    leaf_values,
                )
            )
        return TreeEnsemble(*map(np.array, zip(*trees)), bias)

    def _bin_edges(self, column: np.ndarray) -> np.ndarray:
        """Compute upper edges of quantile bins as midpoints between values; the last is infinite."""
        values, counts = np.unique(column, return_counts=True)
        midpoints = np.append((values[:-1] + values[1:]) / 2, np.inf)
        ranks = np.arange(1, self.n_bins + 1) * len(column) // self.n_bins
        return midpoints[np.searchsorted(np.cumsum(counts), ranks)]

    def _grow(
        self, bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
    ) -> tuple:
        """Grow one tree.

        Returns the split features, the split bins (the last bin sent left), the leaf values and
        each sample's leaf index.
        """
        sample_ids = np.arange(len(gradients))
        node_ids, features, split_bins = np.zeros(len(gradients), np.int64), [], []
        for level in range(self.depth):
            feature, split_bin = self._best_splits(
                bins, node_ids, 1 << level, gradients, hessians
            )
            node_ids = 2 * node_ids + (
                bins[feature[node_ids], sample_ids] > split_bin[node_ids]
            )
            features.append(feature)
            split_bins.append(split_bin)
        grad_sum, hess_sum = (
            np.bincount(node_ids, values, 1 << self.depth)
            for values in (gradients, hessians)
        )
        leaf_values = -self.learning_rate * grad_sum / (hess_sum + self.l2)
        return (
            np.concatenate(features),
            np.concatenate(split_bins),
            leaf_values,
            node_ids,
        )

    def _best_splits(
        self,
        bins: np.ndarray,
        node_ids: np.ndarray,
        n_nodes: int,
        gradients: np.ndarray,
        hessians: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        hist_indices = node_ids * self.n_bins + bins

        def sum_left_right(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            histograms = [
                np.bincount(row, values, n_nodes * self.n_bins) for row in hist_indices
            ]
            left = (
                np.reshape(histograms, (len(bins), n_nodes, -1))
                .swapaxes(0, 1)
                .cumsum(axis=2)
            )
            return left, left[:, :, -1:] - left

        (left_grad, right_grad), (left_hess, right_hess) = sum_left_right(
            gradients
        ), sum_left_right(hessians)
        scores = left_grad**2 / (left_hess + self.l2) + right_grad**2 / (
            right_hess + self.l2
        )
        is_valid_split = np.minimum(left_hess, right_hess) >= self.min_leaf_weight
        gains = np.where(is_valid_split, scores - scores[:, :, -1:], 0).reshape(
            n_nodes, -1
        )
        feature, split_bin = np.divmod(gains.argmax(axis=1), self.n_bins)
        return feature, np.where(gains.max(axis=1) > 0, split_bin, self.n_bins - 1)
