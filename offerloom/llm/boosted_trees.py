"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Each feature is discretized once into at most 256 bins, so finding the best splits for a whole level
takes one pass over the rows and a cumulative sum (Ke et al., "LightGBM"). All trees are complete
and have the same depth: node ``i`` has children ``2i + 1`` and ``2i + 2``, and a batch of rows
traverses all trees at once, one level per step.
"""

from dataclasses import dataclass

import numpy as np

from offerloom.llm.training import sigmoid

N_TREES, DEPTH, LEARNING_RATE = 60, 4, 0.2
N_BINS = 256
# L2 penalty on leaf values, and the minimum hessian sum per leaf.
PENALTY, MIN_HESSIAN = 1.0, 0.1
# Fraction of features sampled per tree, so that the ensemble does not rely on a single feature.
FEATURE_SAMPLE_FRACTION = 0.5


@dataclass(frozen=True)
class Forest:
    """A tree ensemble, with one row of split features, thresholds and leaf values per tree.

    A sample goes right if its value exceeds the threshold, which is infinite for an unsplit node.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the positive class probability for each sample."""
        n_trees, n_internal_nodes = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(
            self.bias + self.leaves[trees, nodes - n_internal_nodes].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = N_TREES,
    depth: int = DEPTH,
    learning_rate: float = LEARNING_RATE,
) -> Forest:
    """Fit the ensemble by minimizing log loss with Newton steps. Training is deterministic."""
    n_features = samples.shape[1]
    edges = np.array([_compute_bin_edges(column) for column in samples.T])
    bins = np.array(
        [np.searchsorted(*pair) for pair in zip(edges, samples.T)], np.uint8
    )
    bias = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    margins = np.full(len(labels), bias)
    rng = np.random.default_rng(0)
    trees = []
    for _ in range(n_trees):
        probabilities = sigmoid(margins)
        gradients, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        feature_subset = rng.permutation(n_features)[
            : max(2, int(FEATURE_SAMPLE_FRACTION * n_features))
        ]
        nodes, split_features, split_bins = np.zeros(len(labels), np.intp), [], []
        for level in range(depth):
            best_features, best_bins = _find_best_splits(
                bins[feature_subset], nodes, 2**level, gradients, hessians
            )
            nodes = 2 * nodes + (
                bins[feature_subset[best_features][nodes], np.arange(len(nodes))]
                > best_bins[nodes]
            )
            split_features.extend(feature_subset[best_features])
            split_bins.extend(best_bins)
        grad_sums, hess_sums = (
            np.bincount(nodes, values, 2**depth) for values in (gradients, hessians)
        )
        leaf_values = learning_rate * grad_sums / (hess_sums + PENALTY)
        margins += leaf_values[nodes]
        trees.append((split_features, edges[split_features, split_bins], leaf_values))
    return Forest(bias, *map(np.array, zip(*trees)))


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges: midpoints between values, or infinity for the last and unused bins."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) > N_BINS:
        quantiles = np.cumsum(counts)[:-1] * N_BINS // len(values)
        midpoints = midpoints[np.diff(quantiles, prepend=0) > 0]
    return np.pad(midpoints, (0, N_BINS - len(midpoints)), constant_values=np.inf)


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and the highest bin assigned to its left child.

    If no split has positive gain, the bin is ``N_BINS - 1``, which sends all samples left.
    """
    flat_indices = bins + nodes * N_BINS

    def compute_split_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        histograms = np.array(
            [np.bincount(indices, values, n_nodes * N_BINS) for indices in flat_indices]
        )
        left_sums = (
            histograms.reshape(len(bins), n_nodes, N_BINS).swapaxes(0, 1).cumsum(axis=2)
        )
        return left_sums, left_sums[..., -1:] - left_sums

    (grad_left, grad_right), (hess_left, hess_right) = compute_split_sums(
        gradients
    ), compute_split_sums(hessians)
    split_scores = grad_left**2 / (hess_left + PENALTY) + grad_right**2 / (
        hess_right + PENALTY
    )
    is_valid_split = np.minimum(hess_left, hess_right) >= MIN_HESSIAN
    gains = ((split_scores - split_scores[..., -1:]) * is_valid_split).reshape(
        n_nodes, -1
    )
    best_features, best_bins = np.divmod(gains.argmax(axis=1), N_BINS)
    return best_features, np.where(gains.max(axis=1) > 0, best_bins, N_BINS - 1)
