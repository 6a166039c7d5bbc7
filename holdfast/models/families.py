"""Churn model families. Each model stores its feature encoding and maps an input matrix to probabilities."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from holdfast.models.encoding import Encoding, SparseInputs

BATCH_NORM_EPSILON = 1e-5
LEAF = -1

# Approximate number of (row, tree) pairs traversed per vectorised batch.
_TRAVERSAL_BATCH_SIZE = 1 << 13

Inputs = SparseInputs | np.ndarray


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-log_odds))


@dataclass(frozen=True, eq=False)
class LinearModel:
    """Logistic regression."""

    encoding: Encoding
    weights: np.ndarray
    intercept: float

    def probability(self, inputs: Inputs) -> np.ndarray:
        """Return the churn probability for each row."""
        return logistic(inputs @ self.weights + self.intercept)


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """Decision trees stored as parallel arrays with one entry per node.

    A row moves to the child at index ``left`` if its feature value is at most the threshold. Its leaf values
    sum to log-odds if ``is_boosted``, or directly to a probability for a random forest.
    """

    encoding: Encoding
    is_boosted: bool
    intercept: float
    roots: np.ndarray
    input_index: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    leaf_value: np.ndarray
    cover: np.ndarray

    def output(self, inputs: Inputs) -> np.ndarray:
        """Return each row's raw prediction: the intercept plus the sum of its leaf values."""
        split_features, children, max_depth = self._routes
        predictions = np.full(len(inputs), self.intercept)
        rows = np.arange(len(inputs))
        trees_per_batch = _TRAVERSAL_BATCH_SIZE // (len(inputs) + 1) + 1
        for start in range(0, len(self.roots), trees_per_batch):
            nodes = self.roots[start : start + trees_per_batch, None]
            for _ in range(max_depth):
                goes_left = inputs[
                    rows, split_features.take(nodes)
                ] <= self.threshold.take(nodes)
                nodes = children.take(2 * nodes + goes_left)
            for leaf_values in self.leaf_value.take(nodes):
                predictions += leaf_values
        return predictions

    @cached_property
    def _routes(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Split feature indexes, flattened (right, left) child pairs and maximum depth. Leaves point to themselves."""
        is_split = self.input_index != LEAF
        children = np.where(
            is_split, [self.right, self.left], np.arange(len(is_split))
        ).T
        depth, level_nodes = 0, self.roots
        while is_split[level_nodes].any():
            depth = depth + 1
            level_nodes = children[level_nodes[is_split[level_nodes]]].ravel()
        return (
            np.where(is_split, self.input_index, 0).astype(np.intp),
            children.ravel(),
            depth,
        )

    def probability(self, inputs: Inputs) -> np.ndarray:
        """Return the churn probability for each row."""
        output = self.output(inputs)
        return logistic(output) if self.is_boosted else np.clip(output, 0, 1)


@dataclass(frozen=True, eq=False)
class Layer:
    """A dense layer. Hidden layers are followed by batch normalisation and ReLU."""

    matrix: np.ndarray
    bias: np.ndarray
    norm_mean: np.ndarray
    norm_var: np.ndarray
    norm_gain: np.ndarray
    norm_shift: np.ndarray


@dataclass(frozen=True, eq=False)
class Network:
    """A feed-forward network whose last layer outputs log-odds."""

    encoding: Encoding
    layers: tuple[Layer, ...]

    @cached_property
    def _affine_maps(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Each layer's weights and bias, with the stored batch normalisation folded in."""
        *hidden_layers, output_layer = self.layers
        fused_layers = []
        for layer in hidden_layers:
            scale = layer.norm_gain / np.sqrt(layer.norm_var + BATCH_NORM_EPSILON)
            fused_layers.append(
                (
                    layer.matrix.T * scale,
                    (layer.bias - layer.norm_mean) * scale + layer.norm_shift,
                )
            )
        return [*fused_layers, (output_layer.matrix.T, output_layer.bias)]

    def probability(self, inputs: Inputs) -> np.ndarray:
        """Return the churn probability for each row, computed in the input dtype."""
        activations = inputs
        for layer_index, (weights, bias) in enumerate(self._affine_maps):
            if layer_index:
                # ReLU: np.maximum is about twice as fast with a row of zeros as with a scalar.
                np.maximum(
                    activations,
                    np.zeros(activations.shape[1], activations.dtype),
                    out=activations,
                )
            activations = activations @ weights.astype(inputs.dtype, copy=False)
            activations += bias.astype(inputs.dtype, copy=False)
        return logistic(activations[:, 0])


@dataclass(frozen=True, eq=False)
class Mixture:
    """A randomised ensemble that samples one linear classifier per customer with the probabilities in ``shares``."""

    encoding: Encoding
    weights: np.ndarray
    intercepts: np.ndarray
    shares: np.ndarray

    def probability(self, inputs: Inputs) -> np.ndarray:
        """Return the probability that the sampled classifier predicts churn for each row."""
        return np.clip(
            (inputs @ self.weights.T + self.intercepts >= 0) @ self.shares, 0, 1
        )


@dataclass(frozen=True, eq=False)
class PriorBaseline:
    """A baseline that ignores the features and predicts churn at the training set's churn rate."""

    encoding: Encoding
    rate: float

    def probability(self, inputs: Inputs) -> np.ndarray:
        """Return the prior churn probability for each row."""
        return np.full(len(inputs), self.rate)


Model = LinearModel | TreeEnsemble | Network | Mixture | PriorBaseline
